"""Feed deliveries loaded incrementally: every closed day once, late files reload their day.

After each micro-batch the stream knows every manifest seen so far. Days
touched by the batch (new or re-sent deliveries) and days held back earlier
become pending; the newest day of each member is held back while it may still
be filling, and the rest are loaded together with the transaction job, which
replaces whole days and so makes a reload of a day idempotent.

Every event day that a load touches is rebuilt from all current deliveries, so
late rows never replace the rest of their day, and the order of arrival and
restarts do not change the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.dml import read_or_empty
from tarmac.operators.fact import FACT_COLUMNS
from tarmac.plans import transactions as tx
from tarmac.session import ensure_utc, new_work_dir
from tarmac.sources import landing as landing_src
from tarmac.sources.tables import Tables
from tarmac.streaming.landing import landing_stream, record_batch, run_available

HELD_SCHEMA = "member_id bigint, transaction_dt date"


def feed_batch_processor(t: Tables, warehouse: tx.Warehouse, state_root: str, null_policy: str = "reject"):
    """The ``foreachBatch`` step of the feed stream."""
    spark = t.spark

    def process(batch: DataFrame, epoch_id: int) -> None:
        seen = record_batch(batch, epoch_id, state_root)
        touched = landing_src.manifests(batch).select("member_id", "transaction_dt").distinct()
        # A folder for each batch: a repeated batch reads what the one before it left.
        held = read_or_empty(spark, f"{state_root}/held_back/{epoch_id - 1}", HELD_SCHEMA)
        pending = touched.unionByName(held).distinct()
        newest = (landing_src.manifests(seen).groupBy("member_id")
                  .agg(F.max("transaction_dt").alias("_newest")))
        flagged = pending.join(newest, "member_id").withColumn(
            "_hold", F.col("transaction_dt") >= F.col("_newest"))
        rows = flagged.collect()  # one row per member and pending day: a short control list
        load_days = sorted({r.transaction_dt for r in rows if not r._hold})
        keep = [(r.member_id, r.transaction_dt) for r in rows if r._hold]
        if load_days:
            tx.run_transaction_load(t.with_table("landing_files", seen), warehouse, day=load_days,
                                    null_policy=null_policy, run_id=f"stream-{epoch_id:09d}")
        spark.createDataFrame(keep, HELD_SCHEMA).write.mode("overwrite").parquet(f"{state_root}/held_back/{epoch_id}")

    return process


def ingest_feed_deliveries(t: Tables, landing_folder: str, out_root: str, null_policy: str = "reject",
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the feed stream over everything available; return the published fact."""
    wh = tx.Warehouse(f"{out_root}/warehouse")
    state = f"{out_root}/stream_state"
    run_available(landing_stream(t.spark, landing_folder, max_files_per_trigger=max_files_per_trigger),
                  feed_batch_processor(t, wh, state, null_policy), f"{out_root}/checkpoint")
    return read_or_empty(t.spark, wh.fact, tx.FACT_SCHEMA).select(*FACT_COLUMNS)


def stream_feed_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Incremental feed load over the landed listing; the fact after every closed day is loaded.

    The landed feeds carry nulls in required columns; this run logs them as
    findings (``null_policy="report"``) so that the loads are published.
    """
    ensure_utc(spark)
    return ingest_feed_deliveries(Tables(spark, root), root, new_work_dir(spark, "feed-stream"),
                                  null_policy="report")

