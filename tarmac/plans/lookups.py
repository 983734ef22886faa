"""Carrier subscriptions and shopping lookups, loaded from delivered CSV files.

The files replace the tables of the load before. Codes are text whatever they look like, and
an empty field is null while a quoted empty one is empty text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.dml import read_current_version, write_version
from tarmac.sources.tables import SCHEMAS

CARRIERS = "carrier_config"
LOOKUPS = ("groupprefix", "subgroupprefix", "category_set", "excluded_source")
LOOKUP_SCHEMA = "lookup_key string, lookup_value string"
#: Without a null text of its own, the reader takes quoted empty fields for nulls.
CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
               "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "multiLine": True}
READ_OPTIONS = CSV_OPTIONS | {"nullValue": "\u0001", "emptyValue": "", "mode": "FAILFAST", "enforceSchema": False}


def _schema(table: str) -> str:
    return SCHEMAS[CARRIERS] if table == CARRIERS else LOOKUP_SCHEMA


def load_lookup_files(spark: SparkSession, folder: str, tables_root: str, version: str,
                      lookups: tuple[str, ...] = LOOKUPS) -> None:
    """Load ``<folder>/<table>`` for the carriers and each lookup as new versions of the tables below ``tables_root``.

    A file with a wrong header or a value that is not of its declared type fails the load
    before any table changes.
    """
    files = {name: spark.read.schema(_schema(name)).options(**READ_OPTIONS).csv(f"{folder}/{name}") for name in (CARRIERS, *lookups)}
    for rows in files.values():
        rows.write.format("noop").mode("overwrite").save()
    for name, rows in files.items():
        write_version(rows, f"{tables_root}/{name}", version)


def loaded_lookups(spark: SparkSession, tables_root: str, lookups: tuple[str, ...] = LOOKUPS) -> DataFrame:
    """All rows of the loaded tables: their table, key and value, and the carriers' settings."""
    carriers = read_current_version(spark, f"{tables_root}/{CARRIERS}", SCHEMAS[CARRIERS]).select(
        F.lit(CARRIERS).alias("table_name"), F.col("carrier_cd").alias("row_key"), F.lit(None).cast("string").alias("row_value"),
        "included_robotic_flag", "send_data_start_dt", "send_data_end_dt", "mi_flag", "request_extract_ind",
        "response_extract_ind", "load_ts")
    others = [read_current_version(spark, f"{tables_root}/{name}", LOOKUP_SCHEMA).select(
        F.lit(name).alias("table_name"), F.col("lookup_key").alias("row_key"), F.col("lookup_value").alias("row_value"))
        for name in lookups]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), others, carriers)
