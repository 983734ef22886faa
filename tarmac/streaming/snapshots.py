"""Dimension snapshots processed as they land, in stamp order, resuming after a restart.

Each micro-batch adds the objects it saw to the stream's inventory; when a
new archive becomes ready (archive and '.tag' seen, latest stamp of its
date), the dimension load runs over every ready archive seen so far, which
applies them in stamp order and writes each history as a new version. A
restart replays nothing that was processed: the inventory and the processed
ledger live beside the checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import delivery
from tarmac.operators.dml import read_current_version, read_or_empty
from tarmac.plans import dimensions
from tarmac.session import ensure_utc, new_work_dir
from tarmac.sources.tables import Tables
from tarmac.streaming.landing import landing_stream, record_batch, run_available

PROCESSED_SCHEMA = "reference_file_name string"
CAMPAIGN_SCHEMA = ("campaign_id bigint, campaign_name string, insertion_order_cd string, status string, "
                   "start_dt date, end_dt date, effective_ts timestamp, discontinue_ts timestamp")


def snapshot_batch_processor(t: Tables, out_root: str, state_root: str, as_of):
    """The ``foreachBatch`` step of the snapshot stream."""
    spark = t.spark
    processed_path = f"{state_root}/processed"

    def process(batch: DataFrame, epoch_id: int) -> None:
        seen = record_batch(batch, epoch_id, state_root)
        done = read_or_empty(spark, processed_path, PROCESSED_SCHEMA)
        pending = delivery.next_pending_snapshot(
            delivery.register_snapshots(seen), delivery.pair_markers(seen), done)
        if pending.limit(1).count() == 0:
            return
        view = t.with_table("landing_files", seen)
        dimensions.run_dimension_load(view, out_root, as_of, version=f"{epoch_id:08d}")
        ready = (delivery.register_snapshots(seen).filter(F.col("duplicate_reference_ind") == "N")
                 .join(delivery.pair_markers(seen).filter(F.col("status") == "ready")
                       .select(F.col("bundle_name").alias("reference_file_name")), "reference_file_name",
                       "left_semi")
                 .join(done, "reference_file_name", "left_anti").select("reference_file_name"))
        ready.write.mode("append").parquet(processed_path)

    return process


def ingest_reference_snapshots(t: Tables, landing_folder: str, out_root: str, as_of) -> DataFrame:
    """Run the snapshot stream over everything available; return the campaign history."""
    run_available(landing_stream(t.spark, landing_folder),
                  snapshot_batch_processor(t, out_root, f"{out_root}/stream_state", as_of),
                  f"{out_root}/checkpoint")
    return read_current_version(t.spark, f"{out_root}/campaign", CAMPAIGN_SCHEMA)


def stream_reference_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot stream over the landed listing; the campaign history after every ready archive."""
    ensure_utc(spark)
    return ingest_reference_snapshots(Tables(spark, root), root, new_work_dir(spark, "snapshot-stream"),
                                      dt.date(2026, 2, 12))
