"""Readers for the landed tables.

Each table is read from ``<root>/<name>.parquet`` with its declared schema, so
a scan reads only the columns a plan uses (Parquet column pruning) and filters
reach the scan. The declared feed schemas mark every column required; Spark
readers make every field nullable, so required-ness is checked explicitly
(see :func:`tarmac.operators.fact.feed_null_violations`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Standard ad-server feed: one row per impression or click event.
STD_FEED_COLUMNS = ["auction_id_64", "date_time", "is_imp", "publisher_id", "site_id",
                    "tag_id", "insertion_order_id", "line_item_id", "creative_id", "is_click"]
# Auction key/value label feed, long form.
KV_FEED_COLUMNS = ["date_time", "auction_id_64", "key", "value"]

STD_FEED_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType()) for c in STD_FEED_COLUMNS]
    + [T.StructField("file_name", T.StringType())])
KV_FEED_SCHEMA = T.StructType([
    T.StructField("date_time", T.LongType()),
    T.StructField("auction_id_64", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("file_name", T.StringType()),
])

SCHEMAS: dict[str, str] = {
    "std_feed": ", ".join(f"{c} bigint" for c in STD_FEED_COLUMNS) + ", file_name string",
    "kv_feed": "date_time bigint, auction_id_64 bigint, key string, value string, file_name string",
    "landing_files": "object_name string, size_bytes bigint, updated_ts timestamp, content string",
    "placements": "placement_id bigint, publisher_name string, page_cd string, position string",
    "page_action_map": "page_cd string, action_cd string",
    "snapshot_lines": "snapshot_name string, member_name string, line_no bigint, line_txt string",
    "agencies": ("pcc string, agency_name string, country_cd string, region_cd string, "
                 "city_cd string, status_cd string, record_load_ts timestamp"),
    "optin_lines": "bundle_name string, member_name string, line_no bigint, line_txt string",
    "shop_requests": ("request_id bigint, shop_dttm timestamp, pcc string, pos_country_cd string, "
                      "origin_cd string, destination_cd string, depart_dt date, return_dt date, "
                      "pax_count bigint, cabin_cd string, source_cd string"),
    "shop_responses": ("request_id bigint, option_no bigint, carrier_cd string, fare_amt bigint, "
                       "currency_cd string, brand_cd string, cabin_cd string, shop_dttm timestamp"),
    "carrier_config": ("carrier_cd string, included_robotic_flag boolean, send_data_start_dt date, "
                       "send_data_end_dt date, mi_flag boolean, request_extract_ind boolean, "
                       "response_extract_ind boolean, load_ts timestamp"),
    "shop_lookups": "lookup_name string, lookup_key string, lookup_value string",
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table under its declared schema."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(path)


class Tables:
    """Lazy access to the tables of one landing root: ``Tables(spark, root).std_feed``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A copy whose table ``name`` is ``df`` (e.g. the objects a stream has seen so far)."""
        other = Tables(self.spark, self.root)
        other._cache = {**self._cache, name: df}
        return other

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
