"""Row-level changes expressed as joins, plus the writes that make them durable.

Parquet tables have no UPDATE, DELETE or MERGE, so each change is a join:
``update_from`` is a left join with a match marker, ``replace_days`` is an
anti-join plus union, and on disk a day replacement is a dynamic partition
overwrite of the fact partitioned by ``transaction_dt`` (only staged days are
rewritten; other days are not touched). Tables that a job reads and rewrites
(ledgers, dimension histories) are written to a new version folder and then
switched, because overwriting a path while reading it loses the data.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.fact import FACT_COLUMNS


def update_from(target: DataFrame, source: DataFrame, keys: list[str],
                sets: dict[str, str]) -> DataFrame:
    """``UPDATE target SET col = source.expr FROM source WHERE keys match``.

    ``sets`` maps target columns to source columns. The source must have at
    most one row per key (as in SQL, where several matches are ambiguous).
    """
    src = source.select(*keys, *[F.col(v).alias(f"_new_{k}") for k, v in sets.items()]) \
        .withColumn("_matched", F.lit(True))
    joined = target.join(src, keys, "left")
    for col in sets:
        joined = joined.withColumn(col, F.when(F.col("_matched"), F.col(f"_new_{col}"))
                                   .otherwise(F.col(col)))
    return joined.select(*target.columns)


def staged_days(staged: DataFrame, day_col: str = "transaction_dt") -> DataFrame:
    """Distinct days present in a staged load."""
    return staged.select(day_col).distinct()


def displaced_rows(target: DataFrame, staged: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Target rows of the staged days, as history rows (``original_load_dt``, ``load_ts``).

    The few days are broadcast, so that the target's rows stay where they are.
    """
    return (target.join(F.broadcast(staged_days(staged)), "transaction_dt", "left_semi")
            .withColumnRenamed("load_dt", "original_load_dt")
            .withColumn("load_ts", F.lit(run_ts).cast("timestamp")))


def replace_days(target: DataFrame, staged: DataFrame) -> DataFrame:
    """Target without the staged days, plus the staged rows: loading a day twice changes nothing."""
    kept = target.join(staged_days(staged), "transaction_dt", "left_anti")
    return kept.unionByName(staged.select(*target.columns))


def removed_row_counts(history: DataFrame, staged: DataFrame) -> DataFrame:
    """Per staged day, the size of the latest displacement batch; null when never displaced."""
    batches = history.groupBy("transaction_dt", "load_ts").agg(F.count(F.lit(1)).alias("n"))
    latest = batches.groupBy("transaction_dt").agg(
        F.max_by("n", "load_ts").alias("rows_removed_count"))
    return staged_days(staged).join(latest, "transaction_dt", "left")


def latest_per_key(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Distinct rows at the greatest ``order_col`` per key; ties are kept.

    Written as an aggregate plus a join rather than a window, so a hot key is
    reduced map-side instead of being sorted in one task.
    """
    top = df.groupBy(*keys).agg(F.max(order_col).alias("_top"))
    cond = [df[k].eqNullSafe(top[k]) for k in keys] + [df[order_col] == top["_top"]]
    return df.join(top, cond, "left_semi").distinct()


def purge_expired(df: DataFrame, col: str, as_of: dt.date, months: int | None = None,
                  days: int | None = None) -> DataFrame:
    """Retention: keep rows whose ``col`` is null or not older than the window before ``as_of``."""
    if months is not None:
        limit = F.add_months(F.lit(as_of), -months)
    else:
        limit = F.date_sub(F.lit(as_of), days or 0)
    return df.filter(F.col(col).isNull() | (F.col(col) >= limit.cast("timestamp")))


# ---------------------------------------------------------------------------
# Durable writes

def write_fact_days(staged: DataFrame, path: str) -> None:
    """Replace exactly the staged days of the fact at ``path`` (dynamic partition overwrite)."""
    (staged.select(*FACT_COLUMNS).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("transaction_dt").parquet(path))


def has_batch(spark: SparkSession, path: str, batch: str) -> bool:
    """Whether a run has already written its rows to a permanent table."""
    return not read_or_empty(spark, path, "batch string").where(F.col("batch") == batch).isEmpty()


def write_batch(df: DataFrame, path: str, batch: str) -> None:
    """Add a run's rows to a permanent table so that repeating the run replaces them.

    Rows go to the partition ``batch=<batch>`` with dynamic overwrite: a run
    retried after a failure rewrites its own partition instead of appending
    its rows a second time; other runs' partitions are not touched.
    """
    (df.withColumn("batch", F.lit(batch)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))


def read_or_empty(spark: SparkSession, path: str, schema: str, source: str = "parquet") -> DataFrame:
    """Read a table, or an empty frame of ``schema`` when it does not exist yet."""
    try:
        return spark.read.schema(schema).format(source).load(path)
    except Exception as err:  # the first run has no table yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def write_version(df: DataFrame, table_root: str, version: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write a new version of a rewritten table and list it as complete.

    Every write goes to a folder of its own (the version plus a unique
    suffix), so a table is never overwritten while a plan still reads it, and
    the previous version stays the current one until the new one is listed: a
    failure at any point never leaves the table empty.
    """
    spark = df.sparkSession
    folder = f"v={version}-{uuid.uuid4().hex[:8]}"
    path = f"{table_root}/{folder}"
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    number = max((n for n, _ in versions(spark, table_root)), default=0) + 1
    spark.createDataFrame([(f"{number} {folder}",)], "version string").coalesce(1) \
        .write.mode("append").text(f"{table_root}/_VERSIONS")
    return path


def versions(spark: SparkSession, table_root: str) -> list[tuple[int, str]]:
    """Number and folder of every completed version; the list is only ever appended to."""
    lines = read_or_empty(spark, f"{table_root}/_VERSIONS", "value string", "text")
    return [(int(r.value.split(" ", 1)[0]), r.value.split(" ", 1)[1]) for r in lines.collect()]


def read_current_version(spark: SparkSession, table_root: str, schema: str) -> DataFrame:
    """Read the newest complete version, or an empty frame before the first write."""
    complete = versions(spark, table_root)
    if not complete:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table_root}/{max(complete)[1]}")
