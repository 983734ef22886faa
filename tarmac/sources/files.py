"""Readers for delivered files: Avro feed files, delimited text and lookup CSVs.

The feed files are read with their declared schema. Every declared column is
required, but Spark readers make every field nullable (and a field missing
from a file reads as null), so :func:`required_nulls` checks explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The short name needs the Avro module on the classpath; the class name also
# works when the module is bundled but not registered.
AVRO_FORMATS = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")


def read_avro_feed(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    """Read an explicit list of Avro feed files under a declared schema, with ``file_name``.

    Only the declared columns are read (column pruning), and each row carries
    the file it came from, as the delivery checks need.
    """
    last = None
    for fmt in AVRO_FORMATS:
        try:
            df = spark.read.format(fmt).schema(schema).load(paths)
            return df.withColumn("file_name", F.input_file_name())
        except Exception as err:  # the short name is not registered in every deployment
            last = err
    raise last


def read_avro(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read self-describing Avro files (logical types honoured by the reader)."""
    last = None
    for fmt in AVRO_FORMATS:
        try:
            return spark.read.format(fmt).load(paths)
        except Exception as err:
            last = err
    raise last


def required_nulls(df: DataFrame, required: list[str]) -> DataFrame:
    """One row per required column holding nulls, with the count (one scan, partial aggregation)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
    return (counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in required]))
        .alias("s")).select("s.*").filter(F.col("null_count") > 0))


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = ",") -> DataFrame:
    """Read delimited text with one header row under a declared schema; malformed rows fail the read."""
    return (spark.read.schema(schema).option("sep", sep).option("header", True)
            .option("mode", "FAILFAST").csv(path))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a small lookup CSV with detected column types."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def binary_files(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    """Files of ``folder`` matching ``glob`` with their bytes (``path``, ``content``) for unpacking."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true").load(folder).select("path", "content"))
