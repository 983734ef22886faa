"""Common parts of the landing-driven streams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tarmac.sources.tables import SCHEMAS


def landing_stream(spark: SparkSession, folder: str, table: str = "landing_files",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing listing of ``folder`` as a stream of object rows."""
    reader = (spark.readStream.schema(SCHEMAS["landing_files"])
              .option("pathGlobFilter", f"{table}*.parquet"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def record_batch(batch: DataFrame, epoch_id: int, state_root: str) -> DataFrame:
    """Add a micro-batch's objects to the stream's inventory; return every object seen so far.

    Each epoch writes its own folder with overwrite, so a replayed epoch
    after a restart replaces its earlier attempt instead of duplicating it.
    """
    batch.write.mode("overwrite").parquet(f"{state_root}/inventory/epoch={epoch_id}")
    return batch.sparkSession.read.schema(SCHEMAS["landing_files"]).parquet(f"{state_root}/inventory")


def run_available(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
