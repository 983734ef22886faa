"""Connected components of a link table, by alternating star contractions in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import new_work_dir, stored


def _contracted(links: DataFrame) -> DataFrame:
    """Point every node's larger neighbours at its smallest neighbour, then do the same with the smaller ones."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    large = (links.join(least.withColumnRenamed("a", "b"), "b", "left")
             .select("a", F.coalesce("least", "b").alias("b")))
    least = large.groupBy("a").agg(F.min("b").alias("least"))
    return (large.join(least, "a")
            .select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
            .distinct())


def _are_stars(links: DataFrame) -> bool:
    """Whether every node that points at another one has no further link."""
    ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("points")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("points")))).alias("end"))
    return (ends.groupBy("end.node").agg(F.sum("end.points").alias("points"), F.count("*").alias("n"))
            .where("points > 0 and n > 1").isEmpty())


def stars(links: DataFrame) -> DataFrame:
    """``(a, b)`` for every node a of the links ``(a, b)`` but the least of its component, which is b.

    Each round works on the link table as a whole and writes it to the shared folder as
    Parquet, so that a few links take a few tasks; the number of rounds grows with the
    logarithm of the longest chain.
    """
    spark, folder, done = links.sparkSession, new_work_dir(links.sparkSession, "components"), 0
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), f"{folder}/0")
    while not _are_stars(links):
        links = stored(_contracted(links), f"{folder}/{done + 1}")
        # Nothing reads the round before any more; an empty table takes its place.
        spark.range(0).write.mode("overwrite").parquet(f"{folder}/{done}")
        done += 1
    return links


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``; a component is named by its least node."""
    links = stars(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
