"""The landing folder as tables: object inventory, manifests and their file lists.

A landing listing has one row per object (``object_name, size_bytes,
updated_ts, content``). On a live bucket the same rows come from
:func:`list_landing_folder`, which lists files with Spark's ``binaryFile``
source and so scales to millions of objects across executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.names import base_name, manifest_parts, REPORT_NAME, strict_date

MANIFEST_BODY_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("files", T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))),
])


def list_landing_folder(spark: SparkSession, root: str) -> DataFrame:
    """List every file under ``root`` as a landing-listing table.

    Only metadata is read (``binaryFile`` without its ``content`` column is a
    listing); manifest and report bodies are small text files read as text.
    ``binaryFile`` yields no row for a 0-byte file, so the marker files that
    are empty come from the file index's own listing (``inputFiles``) with
    size 0.
    """
    root = root.rstrip("/")
    prefix = r"^.*?" + root.split("://")[-1] + "/"
    source = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    listing = source.select("path", "length", "modificationTime")
    objects = listing.select(F.regexp_replace("path", prefix, "").alias("object_name"),
                             F.col("length").alias("size_bytes"),
                             F.col("modificationTime").alias("updated_ts"))
    indexed = spark.createDataFrame([(p,) for p in source.inputFiles()], "path string").select(
        F.regexp_replace("path", prefix, "").alias("object_name"))
    empty = (indexed.join(objects.select("object_name"), "object_name", "left_anti")
             .select("object_name", F.lit(0).cast("bigint").alias("size_bytes"),
                     F.lit(None).cast("timestamp").alias("updated_ts")))
    bodies = (spark.read.option("wholetext", "true").option("recursiveFileLookup", "true")
              .text([f"{root}/manifests", f"{root}/reports"])
              .select(F.regexp_replace(F.input_file_name(), prefix, "").alias("object_name"),
                      F.col("value").alias("content")))
    return objects.unionByName(empty).join(bodies, "object_name", "left")


def landing_inventory(landing: DataFrame) -> DataFrame:
    """Every landed object with folder, base name, extension and marker/empty flags."""
    name = F.col("object_name")
    base = base_name(name)
    return landing.select(
        "object_name",
        F.when(F.instr(name, "/") > 0, F.substring_index(name, "/", 1)).otherwise(F.lit(""))
        .alias("folder"),
        base.alias("base_name"),
        F.when(F.instr(base, ".") > 0, F.lower(F.substring_index(base, ".", -1)))
        .otherwise(F.lit("")).alias("extension"),
        (name.endswith(".done") | name.endswith(".tag")).alias("is_marker"),
        (F.col("size_bytes") == 0).alias("is_empty"),
        "size_bytes", "updated_ts")


def manifest_calendar(landing: DataFrame) -> DataFrame:
    """Parse every object under ``manifests/``; unparseable names get ``parsed = false``."""
    p = manifest_parts(F.col("object_name"))
    return (landing.filter(F.col("object_name").startswith("manifests/"))
            .select("object_name", p["feed"].alias("feed"), p["member_id"].alias("member_id"),
                    p["transaction_dt"].alias("transaction_dt"),
                    p["transaction_hour"].alias("transaction_hour"),
                    p["stamp_ts"].alias("stamp_ts"), p["parsed"].alias("parsed")))


def manifests(landing: DataFrame, with_content: bool = False) -> DataFrame:
    """Parsed feed manifests only (names that parse), with the raw hour and stamp text."""
    p = manifest_parts(F.col("object_name"))
    cols = [F.col("object_name"), p["feed"].alias("feed"), p["member_id"].alias("member_id"),
            p["transaction_dt"].alias("transaction_dt"),
            p["transaction_hour"].alias("transaction_hour"), p["stamp_ts"].alias("stamp_ts"),
            p["hour_txt"].alias("hour_txt"), p["stamp_txt"].alias("stamp_txt"),
            p["member_txt"].alias("member_txt")]
    if with_content:
        cols.append(F.col("content"))
    return (landing.filter(F.col("object_name").startswith("manifests/"))
            .filter(p["parsed"]).select(*cols))


def expand_manifests(manifest_rows: DataFrame) -> DataFrame:
    """One row per listed data file: ``path`` without its leading '/', '/', ``files[].name``.

    A body that is not JSON or lists no files gives no rows; a path listed twice
    gives two rows. Expects ``content`` plus any manifest columns to carry along.
    """
    body = F.from_json(F.col("content"), MANIFEST_BODY_SCHEMA)
    keep = [c for c in manifest_rows.columns if c != "content"]
    return (manifest_rows.select(*keep, body.alias("body"))
            .select(*keep, F.col("body.path").alias("path"),
                    F.explode(F.col("body.files")).alias("file"))
            .select(*keep, F.concat(F.regexp_replace("path", r"^/", ""), F.lit("/"),
                                    F.col("file.name")).alias("file_path"))
            .filter(F.col("file_path").isNotNull()))


def report_totals(landing: DataFrame) -> DataFrame:
    """Lines of the daily control-total reports: member, report day and ``day,imps,clicks`` rows.

    Parsing is done with built-in CSV expressions on each report body, so the
    reports of all members and days are read in one distributed pass.
    """
    name = F.col("object_name")
    reports = landing.filter(name.rlike(REPORT_NAME)).select(
        F.regexp_extract(name, REPORT_NAME, 1).cast("bigint").alias("member_id"),
        strict_date(F.regexp_extract(name, REPORT_NAME, 2)).alias("report_dt"),
        F.col("content"))
    lines = reports.select("member_id", "report_dt", F.explode_outer(
        F.split(F.coalesce(F.col("content"), F.lit("")), r"\r?\n")).alias("line"))
    fields = F.split(F.trim(F.col("line")), ",")
    return (lines.select("member_id", "report_dt",
                         F.try_to_date(F.trim(F.get(fields, 0))).alias("day"),
                         F.trim(F.get(fields, 1)).try_cast("bigint").alias("imps"),
                         F.trim(F.get(fields, 2)).try_cast("bigint").alias("clicks")))
