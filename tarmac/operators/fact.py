"""The daily impression and click fact built from the two hourly ad-server feeds.

Plan shape (for a day or for all days):

1. keep the current rows of each feed: a semi-join of the feed rows to the
   small set of current delivery folders (one per feed, member and hour);
2. ``auction_totals``: sum impressions and clicks per auction and its ids
   (partial aggregation happens map-side, so a hot placement or auction is
   combined before the shuffle);
3. ``auction_labels``: pivot the key/value labels per auction and label day
   with conditional ``max`` aggregates (no ``pivot`` shuffle of raw values);
4. ``transaction_fact``: join totals to placements (a small lookup that Spark
   broadcasts only while it is under the broadcast threshold), left-join the
   labels on the auction id and sum by the eleven fact keys.

Everything is built-in expressions, so the stages run inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.names import epoch_day, strict_date
from tarmac.sources.tables import KV_FEED_COLUMNS, STD_FEED_COLUMNS

# Keys of the daily fact as it is aggregated (before codes are standardised).
FACT_GROUP_KEYS = ["transaction_dt", "campaign_id", "creative_id", "site_cd", "page_cd",
                   "position_cd", "host_cd", "pcc", "segment_start_dt",
                   "kv_ecy_start_city_value", "kv_aac_end_city_value"]
# Twelve-column key of the coded fact, used by the duplicate checks.
CODED_FACT_KEYS = ["transaction_dt", "campaign_id", "creative_id", "site_cd", "page_cd",
                   "position_cd", "host_cd", "action_cd", "pcc", "segment_start_dt",
                   "kv_ecy_start_city_value", "kv_aac_end_city_value"]
# Published fact columns, in table order.
FACT_COLUMNS = ["transaction_dt", "campaign_id", "creative_id", "site_cd", "page_cd",
                "position_cd", "host_cd", "action_cd", "pcc", "segment_start_dt",
                "kv_ecy_start_city_value", "segment_start_city_cd", "kv_aac_end_city_value",
                "segment_end_city_cd", "impressions", "clicks", "load_dt"]
# Label keys pivoted from the key/value feed, with their fact column names.
LABEL_KEYS = {"hst": "host_cd", "pcc": "pcc", "pdt": "pdt_raw",
              "ecy": "kv_ecy_start_city_value", "aac": "kv_aac_end_city_value"}


def delivery_folder(file_name):
    """``feeds/<member>/<feed>/<hour>/<stamp>`` of a data file name."""
    return F.substring_index(file_name, "/", 5)


def current_folders(manifests: DataFrame, feed: str) -> DataFrame:
    """Delivery folders of the latest manifest per member and hour of one feed.

    Stamps are fixed-width digits, so the greatest text is the latest stamp;
    one aggregate replaces a window over the manifests.
    """
    latest = (manifests.filter(F.col("feed") == feed)
              .groupBy("feed", "member_txt", "hour_txt").agg(F.max("stamp_txt").alias("stamp_txt")))
    return latest.select(F.concat_ws("/", F.lit("feeds"), "member_txt", "feed", "hour_txt", "stamp_txt")
                         .alias("_folder"))


def current_feed_rows(feed_rows: DataFrame, manifests: DataFrame, feed: str) -> DataFrame:
    """Rows of ``feed`` read from the latest delivery of their feed, member and hour.

    Repeats inside a file are kept. The folder set is small, so the semi-join
    filters the feed map-side without shuffling it.
    """
    folders = current_folders(manifests, feed)
    return (feed_rows.withColumn("_folder", delivery_folder(F.col("file_name")))
            .join(folders, "_folder", "left_semi").drop("_folder"))


def name_ranges(names: DataFrame, most: int = 64) -> list[tuple[str, str]]:
    """At most ``most`` ranges that cover all ``file_name``: one per member, feed and delivery day, or neighbours merged."""
    day = F.regexp_extract("file_name", r"^(?:[^/]*/){3}[0-9]{0,8}", 0)
    rows = names.groupBy(day).agg(F.min("file_name").alias("lo"), F.max("file_name").alias("hi")).collect()
    ranges = sorted((r.lo, r.hi) for r in rows if r.lo is not None)
    while len(ranges) > most:
        ranges = [(pair[0][0], max(hi for _, hi in pair)) for pair in (ranges[i:i + 2] for i in range(0, len(ranges), 2))]
    return ranges


def rows_of_files(feed_rows: DataFrame, files: DataFrame, prune: bool = True) -> DataFrame:
    """Rows whose ``file_name`` is one of ``files.file_path`` (a semi-join on the file name).

    With ``prune`` the ranges of the listed names become a filter on ``file_name``
    that reaches the Parquet scan, so row groups of other days and members are
    skipped by their statistics; the semi-join still decides exactly which rows belong.
    """
    wanted = files.select(F.col("file_path").alias("file_name")).distinct()
    if prune:
        ranges = name_ranges(wanted)
        if not ranges:
            return feed_rows.limit(0)
        feed_rows = feed_rows.filter(reduce(Column.__or__, (F.col("file_name").between(lo, hi) for lo, hi in ranges)))
    return feed_rows.join(wanted, "file_name", "left_semi")


def feed_null_violations(std_feed: DataFrame, kv_feed: DataFrame) -> DataFrame:
    """Null counts of the declared-required feed columns, one row per column with nulls.

    One scan per feed with partial aggregation; empty strings are not null.
    """
    parts = []
    for table, df, cols in (("std_feed", std_feed, STD_FEED_COLUMNS),
                            ("kv_feed", kv_feed, KV_FEED_COLUMNS)):
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in cols
        ])).alias("s")).select(F.lit(table).alias("table_name"), "s.column_name", "s.null_count")
        parts.append(stacked)
    return reduce(DataFrame.unionByName, parts).filter(F.col("null_count") > 0)


def auction_totals(std_rows: DataFrame) -> DataFrame:
    """Impressions and clicks per auction, tag, UTC day, publisher, site, order, line item, creative."""
    return (std_rows.groupBy(
        "auction_id_64", "tag_id", epoch_day(F.col("date_time")).alias("transaction_dt"),
        "publisher_id", "site_id", "insertion_order_id",
        F.col("line_item_id").alias("campaign_id"), "creative_id")
        .agg(F.sum("is_imp").alias("impressions"), F.sum("is_click").alias("clicks")))


def auction_labels(kv_rows: DataFrame, lenient_pdt: bool = False) -> DataFrame:
    """One row per auction and label day with the greatest value of each label key.

    ``segment_start_dt`` is the greatest ``pdt`` read strictly as ``yyyyMMdd``
    (null when not eight digits or not a real day); ``lenient_pdt`` also
    accepts ``yyyy-MM-dd``.
    """
    # Every (auction, day) with any label row gets a row, even when it carries
    # none of the pivoted keys: it still counts as a match in the fact join.
    labels = kv_rows.groupBy(
        "auction_id_64", epoch_day(F.col("date_time")).alias("transaction_dt_kv")).agg(
        *[F.max(F.when(F.col("key") == k, F.col("value"))).alias(c) for k, c in LABEL_KEYS.items()])
    pdt = F.col("pdt_raw")
    start = F.when(pdt.rlike(r"^[0-9]{8}$"), strict_date(pdt))
    if lenient_pdt:
        start = F.coalesce(start, F.when(pdt.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                                         strict_date(pdt, "yyyy-MM-dd")))
    return labels.select("auction_id_64", "transaction_dt_kv", "host_cd", "pcc", "pdt_raw",
                         start.alias("segment_start_dt"), "kv_ecy_start_city_value",
                         "kv_aac_end_city_value")


def transaction_fact(totals: DataFrame, labels: DataFrame, placements: DataFrame,
                     load_dt: dt.date, match_day: bool = False, how: str = "inner") -> DataFrame:
    """Daily fact: auction totals x placements x labels, summed by the eleven fact keys.

    Labels join on the auction id alone, so an auction labelled on two days is
    counted twice; ``match_day=True`` also requires the label day to equal the
    event day. Unknown placements are dropped (``how="left"`` keeps them with
    null placement columns; :func:`unknown_placements` reports them).
    """
    pl = placements.select(F.col("placement_id").alias("tag_id"),
                           F.col("publisher_name").alias("site_cd"), "page_cd",
                           F.col("position").alias("position_cd"))
    placed = totals.join(pl, "tag_id", how)
    if match_day:
        cond = [placed.auction_id_64 == labels.auction_id_64,
                placed.transaction_dt == labels.transaction_dt_kv]
        joined = placed.join(labels, cond, "left").drop(labels.auction_id_64)
    else:
        joined = placed.join(labels, "auction_id_64", "left")
    return (joined.groupBy(*FACT_GROUP_KEYS)
            .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
            .withColumn("load_dt", F.lit(load_dt)))


def standardise_codes(fact: DataFrame) -> DataFrame:
    """Upper-case page, host and agency codes in place; add upper-cased start and end city codes.

    Rows are not regrouped, so two rows may now share every key.
    """
    return (fact.withColumns({"page_cd": F.upper("page_cd"), "host_cd": F.upper("host_cd"),
                              "pcc": F.upper("pcc")})
            .withColumn("segment_start_city_cd", F.upper("kv_ecy_start_city_value"))
            .withColumn("segment_end_city_cd", F.upper("kv_aac_end_city_value")))


class DuplicateKeyError(ValueError):
    """A lookup that must be unique has a key twice."""


def require_unique(df: DataFrame, keys: list[str], what: str) -> None:
    """Raise :class:`DuplicateKeyError` when ``keys`` repeat in ``df`` (fetches at most one key)."""
    dup = df.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"{what} has a key twice: {dup[0].asDict()}")


def map_action_codes(fact: DataFrame, page_map: DataFrame, check_unique: bool = True) -> DataFrame:
    """Action code from the page map as stored; unmapped pages get 'OTH', a null page stays null."""
    if check_unique:
        require_unique(page_map, ["page_cd"], "page map")
    m = page_map.select(F.col("page_cd").alias("_map_page"), F.col("action_cd").alias("_map_action"))
    joined = fact.join(m, fact.page_cd == m._map_page, "left")
    action = F.when(F.col("page_cd").isNull(), F.lit(None).cast("string")) \
        .otherwise(F.coalesce(F.col("_map_action"), F.lit("OTH")))
    return joined.withColumn("action_cd", action).drop("_map_page", "_map_action")


def coded_fact(std_rows: DataFrame, kv_rows: DataFrame, placements: DataFrame,
               page_map: DataFrame, load_dt: dt.date) -> DataFrame:
    """The publishable fact in table column order: aggregate, standardise, action-code."""
    fact = transaction_fact(auction_totals(std_rows), auction_labels(kv_rows), placements, load_dt)
    return map_action_codes(standardise_codes(fact), page_map).select(*FACT_COLUMNS)


def overlong_city_codes(fact: DataFrame, max_len: int = 3) -> DataFrame:
    """Distinct (start, end) city pairs where either value is longer than ``max_len``."""
    s, e = F.col("kv_ecy_start_city_value"), F.col("kv_aac_end_city_value")
    return (fact.filter((F.length(s) > max_len) | (F.length(e) > max_len))
            .select("kv_ecy_start_city_value", "kv_aac_end_city_value").distinct())


def unknown_placements(std_rows: DataFrame, placements: DataFrame) -> DataFrame:
    """Feed tag ids that are not placements, with the impressions the inner join drops."""
    per_tag = std_rows.groupBy("tag_id").agg(F.sum("is_imp").alias("impressions"))
    known = placements.select(F.col("placement_id").alias("tag_id"))
    return per_tag.join(known, per_tag.tag_id.eqNullSafe(known.tag_id), "left_anti")


def new_unmapped_pages(coded: DataFrame, staged_day: dt.date | None,
                       published: DataFrame | None = None) -> DataFrame:
    """'OTH' pages of the staged day that the published fact did not already have as 'OTH'.

    ``published`` defaults to the rows of ``coded`` before the staged day;
    evaluate this before the staged day replaces anything in the target. With
    ``staged_day=None`` every row of ``coded`` counts as staged.
    """
    unmapped = coded.filter((F.col("action_cd") == "OTH") & F.col("page_cd").isNotNull())
    if published is None:
        # One pass over the fact: was the page unmapped on the day, and was it before?
        on_day = F.col("transaction_dt") == F.lit(staged_day)
        return (unmapped.filter(F.col("transaction_dt") <= F.lit(staged_day)).groupBy("page_cd")
                .agg(F.every(on_day).alias("new")).filter("new").select("page_cd"))
    if staged_day is not None:
        unmapped = unmapped.filter(F.col("transaction_dt") == F.lit(staged_day))
    known = published.filter((F.col("action_cd") == "OTH") & F.col("page_cd").isNotNull())
    return unmapped.select("page_cd").distinct().join(known.select("page_cd").distinct(), "page_cd", "left_anti")
