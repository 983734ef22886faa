"""Opt-in bundles applied as they land, each ready bundle once.

A bundle is ready when both its zip and its '.done' marker have been seen, in any
order and in any batches. Each micro-batch runs the opt-in load over what has landed so
far: the load's ledger keeps a bundle from being applied twice, and its rules are ranked
by name, so neither a restart nor the order of landing changes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.plans import optins as opt
from tarmac.session import ensure_utc, new_work_dir
from tarmac.sources.tables import Tables
from tarmac.streaming.landing import landing_stream, record_batch, run_available


def ingest_optin_bundles(t: Tables, landing_folder: str, out_root: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the opt-in stream over everything available; return the extract of the final state."""

    def process(batch: DataFrame, epoch_id: int) -> None:
        seen = record_batch(batch, epoch_id, f"{out_root}/stream_state")
        opt.run_optin_load(t.with_table("landing_files", seen), out_root)

    run_available(landing_stream(t.spark, landing_folder, max_files_per_trigger=max_files_per_trigger),
                  process, f"{out_root}/checkpoint")
    return opt.current_extract(t.spark, out_root)


def stream_optin_bundles(spark: SparkSession, root: str) -> DataFrame:
    """Opt-in stream over the landed listing; the extract after every ready bundle is applied."""
    ensure_utc(spark)
    return ingest_optin_bundles(Tables(spark, root), root, new_work_dir(spark, "optin-stream"))
