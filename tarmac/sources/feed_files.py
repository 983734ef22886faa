"""Staging of a day's delivered feed files, with a receipt for every file that was listed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.functions.names import KV_FEED, STANDARD_FEED
from tarmac.operators import delivery
from tarmac.session import cut_lineage
from tarmac.sources import landing as landing_src
from tarmac.sources.files import read_avro_feed
from tarmac.sources.tables import KV_FEED_COLUMNS, KV_FEED_SCHEMA, STD_FEED_COLUMNS, STD_FEED_SCHEMA

FEED_SCHEMAS = {STANDARD_FEED: (STD_FEED_SCHEMA, STD_FEED_COLUMNS), KV_FEED: (KV_FEED_SCHEMA, KV_FEED_COLUMNS)}


def listed_feed_files(landing: DataFrame, day: dt.date) -> DataFrame:
    """``member_id, feed, file_path, landed`` of each file that the day's current manifests list."""
    manifests = delivery.current_manifests(landing_src.manifests(landing, with_content=True)).where(
        F.col("transaction_dt") == F.lit(day))
    files = landing_src.expand_manifests(manifests.select("member_id", "feed", "content")).select("member_id", "feed", "file_path")
    landed = landing.select(F.col("object_name").alias("file_path"), F.lit(True).alias("landed"))
    return files.distinct().join(landed, "file_path", "left").na.fill(False, ["landed"])


def stage_feed_files(landing: DataFrame, day: dt.date, store: str, staging: str) -> DataFrame:
    """Stage the day's landed Avro files and return ``member_id, feed, file_path, status, row_count, null_count``.

    ``store`` is the folder that the listed paths start from. The rows of each feed go to
    ``<staging>/<feed>/day=<day>`` with the path they were delivered under; loading the day
    again replaces them. Rows with nulls in required columns are staged and counted. A
    listed file that never landed is 'missing'; one without rows is 'loaded' with none.
    """
    spark = landing.sparkSession
    listed = cut_lineage(listed_feed_files(landing, day))
    receipts = []
    for feed, (schema, required) in FEED_SCHEMAS.items():
        mine = listed.where(F.col("feed") == feed)
        # A day's paths: at most some files for each of its hours and members.
        paths = [row[0] for row in mine.where("landed").select("file_path").collect()]
        target = f"{staging}/{feed}/day={day}"
        if paths:
            rows = read_avro_feed(spark, [f"{store}/{path}" for path in paths], StructType(schema.fields[:-1]))
            # The name that the file was listed under, whatever the store puts before it.
            name = F.regexp_extract("file_name", r"(feeds/.*?\.avro)", 1)
        else:
            rows, name = spark.createDataFrame([], schema), F.col("file_name")
        rows.withColumn("file_name", name).write.mode("overwrite").parquet(target)
        nulls = sum((F.col(column).isNull().cast("long") for column in required), F.lit(0))
        counts = (spark.read.schema(schema).parquet(target).groupBy(F.col("file_name").alias("file_path"))
                  .agg(F.count("*").alias("row_count"), F.sum(nulls).alias("null_count")))
        receipts.append(mine.join(counts, "file_path", "left").na.fill(0, ["row_count", "null_count"]))
    return receipts[0].unionByName(receipts[1]).select(
        "member_id", "feed", "file_path", F.when(F.col("landed"), F.lit("loaded")).otherwise(F.lit("missing")).alias("status"),
        "row_count", "null_count")
