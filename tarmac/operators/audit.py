"""Audit and data-quality checks of the transaction load and the extracts.

Checks return rows: either figures (daily totals, duplicate counts) or
findings ``(check, severity, subject, detail)``. Gates are evaluated by the
jobs, which stop on findings of severity 'error'.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.fact import CODED_FACT_KEYS
from tarmac.session import cut_lineage
from tarmac.sources.landing import report_totals

FINDING_SCHEMA = "check string, severity string, subject string, detail string"


def findings(df: DataFrame, check: str, severity, subject, detail) -> DataFrame:
    """Shape any rows into findings; ``subject``/``detail`` (and, if need be, ``severity``) are column expressions."""
    return df.select(F.lit(check).alias("check"), F.lit(severity).cast("string").alias("severity"),
                     subject.cast("string").alias("subject"), detail.cast("string").alias("detail"))


def daily_totals(fact: DataFrame) -> DataFrame:
    """Row count and impression sum per day."""
    return fact.groupBy("transaction_dt").agg(F.count(F.lit(1)).alias("row_count"),
                                              F.sum("impressions").alias("impressions"))


def duplicate_groups(fact: DataFrame, keys: list[str] = CODED_FACT_KEYS) -> DataFrame:
    """One row: the number of key groups (nulls equal) occurring more than once."""
    counts = fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.count_if(F.col("n") > 1).alias("duplicate_groups"))


def daily_duplicates(fact: DataFrame, keys: list[str] = CODED_FACT_KEYS) -> DataFrame:
    """Per day, the key groups occurring more than once and all their rows (not only the surplus)."""
    counts = fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return counts.groupBy("transaction_dt").agg(F.count(F.lit(1)).alias("duplicate_groups"),
                                                F.sum("n").alias("duplicated_rows"))


def duplicate_rows(fact: DataFrame, keys: list[str] = CODED_FACT_KEYS) -> DataFrame:
    """Per day, all rows (not only the surplus) of key groups occurring more than once."""
    return daily_duplicates(fact, keys).select("transaction_dt", "duplicated_rows")


def control_totals(landing: DataFrame, members: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Audit seed rows per member and day; a missing, empty or header-only report counts as 0, 0."""
    grid = members.select("member_id").distinct().withColumn(
        "transaction_dt", F.explode(F.sequence(F.lit(start), F.lit(end))))
    lines = report_totals(landing)
    exists = lines.select("member_id", F.col("report_dt").alias("transaction_dt")).distinct() \
        .withColumn("has_report", F.lit(True))
    values = (lines.filter(F.col("day") == F.col("report_dt"))
              .groupBy("member_id", F.col("report_dt").alias("transaction_dt"))
              .agg(F.sum("imps").alias("imps"), F.sum("clicks").alias("clicks")))
    return (grid.join(exists, ["member_id", "transaction_dt"], "left")
            .join(values, ["member_id", "transaction_dt"], "left")
            .select("member_id", "transaction_dt",
                    F.coalesce("imps", F.lit(0)).cast("bigint").alias("imps"),
                    F.coalesce("clicks", F.lit(0)).cast("bigint").alias("clicks"),
                    F.coalesce("has_report", F.lit(False)).alias("has_report")))


AUDIT_COLUMNS = ["dataset_name", "table_name", "transaction_dt", "apn_impression_count",
                 "stage_impression_count", "target_impression_count", "stage_rows_loaded_count",
                 "target_rows_loaded_count", "rows_removed_count", "rows_duplicated_count",
                 "row_count_diff_stg_to_tgt", "load_ts"]
AUDIT_SCHEMA = ("dataset_name string, table_name string, transaction_dt date, "
                "apn_impression_count bigint, stage_impression_count bigint, "
                "target_impression_count bigint, stage_rows_loaded_count bigint, "
                "target_rows_loaded_count bigint, rows_removed_count bigint, "
                "rows_duplicated_count bigint, row_count_diff_stg_to_tgt bigint, load_ts timestamp")


def load_audit(control: DataFrame, stage: DataFrame, target: DataFrame, removed: DataFrame,
               run_ts: dt.datetime, dataset: str = "ads",
               table: str = "adserver_transaction") -> DataFrame:
    """One reconciled audit row per staged day.

    ``control`` holds per-member control totals (summed per day), ``target``
    the fact after the load and ``removed`` the output of
    :func:`tarmac.operators.dml.removed_row_counts`. The duplicate figure is 0
    when the stage has no duplicate group, else the day's duplicated rows, or
    the global group count for a day without any.
    """
    days = F.broadcast(stage.select("transaction_dt").distinct())
    apn = control.groupBy("transaction_dt").agg(F.sum("imps").alias("apn_impression_count"))
    st = daily_totals(stage).select("transaction_dt", F.col("row_count").alias("stage_rows_loaded_count"),
                                    F.col("impressions").alias("stage_impression_count"))
    tg = (daily_totals(target.join(days, "transaction_dt", "left_semi"))
          .select("transaction_dt", F.col("row_count").alias("target_rows_loaded_count"),
                  F.col("impressions").alias("target_impression_count")))
    # One row per day, kept: both figures come from one pass over the staged rows.
    duplicates = cut_lineage(daily_duplicates(stage))
    groups = duplicates.agg(F.coalesce(F.sum("duplicate_groups"), F.lit(0))).scalar()
    dup_rows = duplicates.select("transaction_dt", "duplicated_rows")
    dup = F.when(groups == 0, F.lit(0)).when(F.coalesce("duplicated_rows", F.lit(0)) > 0,
                                                   F.col("duplicated_rows")).otherwise(groups)
    out = (days.join(apn, "transaction_dt", "left").join(st, "transaction_dt", "left")
           .join(tg, "transaction_dt", "left").join(removed, "transaction_dt", "left")
           .join(dup_rows, "transaction_dt", "left"))
    return out.select(
        F.lit(dataset).alias("dataset_name"), F.lit(table).alias("table_name"), "transaction_dt",
        F.col("apn_impression_count").cast("bigint").alias("apn_impression_count"),
        F.coalesce("stage_impression_count", F.lit(0)).cast("bigint").alias("stage_impression_count"),
        F.coalesce("target_impression_count", F.lit(0)).cast("bigint").alias("target_impression_count"),
        F.coalesce("stage_rows_loaded_count", F.lit(0)).cast("bigint").alias("stage_rows_loaded_count"),
        F.coalesce("target_rows_loaded_count", F.lit(0)).cast("bigint").alias("target_rows_loaded_count"),
        F.col("rows_removed_count").cast("bigint").alias("rows_removed_count"),
        dup.cast("bigint").alias("rows_duplicated_count"),
        (F.coalesce("stage_rows_loaded_count", F.lit(0))
         - F.coalesce("target_rows_loaded_count", F.lit(0))).cast("bigint")
        .alias("row_count_diff_stg_to_tgt"),
        F.lit(run_ts).cast("timestamp").alias("load_ts"))


def reconciliation_report(audit: DataFrame, day: dt.date, offsets=(0, 1, 7)) -> DataFrame:
    """Control minus loaded impressions for ``day`` and earlier offsets, from the latest audit rows.

    A day with no audit row counts as (0, 0) with ``has_audit`` false. The
    status of every row is SUCCESS only when the day itself reconciles.
    """
    spark = audit.sparkSession
    frame = spark.createDataFrame([(o,) for o in offsets], "offset_days int") \
        .withColumn("report_dt", F.date_sub(F.lit(day), F.col("offset_days")))
    wanted = audit.join(frame.select(F.col("report_dt").alias("transaction_dt")),
                        "transaction_dt", "left_semi")
    latest = wanted.groupBy("transaction_dt").agg(
        F.max_by(F.struct("apn_impression_count", "target_impression_count"), "load_ts").alias("a"))
    rep = (frame.join(latest, frame.report_dt == latest.transaction_dt, "left")
           .select("report_dt", "offset_days",
                   F.coalesce("a.apn_impression_count", F.lit(0)).cast("bigint").alias("apn_impressions"),
                   F.coalesce("a.target_impression_count", F.lit(0)).cast("bigint")
                   .alias("loaded_impressions"),
                   F.col("transaction_dt").isNotNull().alias("has_audit")))
    rep = rep.withColumn("imps_diff", F.col("apn_impressions") - F.col("loaded_impressions"))
    day_ok = rep.filter(F.col("offset_days") == 0).select(F.max(F.col("imps_diff") == 0)).scalar()
    return (rep.select("report_dt", "offset_days", "apn_impressions", "loaded_impressions", "imps_diff",
                    "has_audit", F.when(day_ok, F.lit("SUCCESS")).otherwise(F.lit("WARNING"))
                    .alias("status")))


def check_not_empty(df: DataFrame, check: str, predicate=None) -> DataFrame:
    """One row ``(check, row_count, passed)``: passes when some row satisfies ``predicate``."""
    cond = F.lit(True) if predicate is None else predicate
    return df.agg(F.count_if(cond).cast("bigint").alias("row_count")).select(
        F.lit(check).alias("check"), "row_count", (F.col("row_count") > 0).alias("passed"))


def check_freshness(df: DataFrame, ts_col: str, days: int, as_of: dt.date) -> DataFrame:
    """One row: the newest UTC date of ``ts_col`` and 'OK' when some date is after ``as_of - days``."""
    d = F.to_date(F.col(ts_col))
    limit = F.date_sub(F.lit(as_of), days)
    return df.agg(F.max(d).alias("newest_load_dt"), F.count_if(d > limit).alias("_fresh")).select(
        "newest_load_dt", F.when(F.col("_fresh") > 0, F.lit("OK")).otherwise(F.lit("WARNING"))
        .alias("status"))


def check_partition_ready(df: DataFrame, table_name: str, ts_col: str,
                          start: dt.date, end: dt.date) -> DataFrame:
    """Per day: whether any row of the day, and any row of its hour 23, has arrived."""
    spark = df.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("shop_dt"))
    seen = (df.filter((F.col(ts_col) >= F.lit(start).cast("timestamp"))
                      & (F.col(ts_col) < F.date_add(F.lit(end), 1).cast("timestamp")))
            .groupBy(F.to_date(ts_col).alias("shop_dt"))
            .agg(F.lit(True).alias("day_ready"), F.max(F.hour(ts_col) == 23).alias("hour23_ready")))
    return (days.join(seen, "shop_dt", "left")
            .select(F.lit(table_name).alias("table_name"), "shop_dt",
                    F.coalesce("day_ready", F.lit(False)).alias("day_ready"),
                    F.coalesce("hour23_ready", F.lit(False)).alias("hour23_ready")))
