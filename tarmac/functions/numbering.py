"""Dense numbering of ordered rows within large groups, without one task per group.

``row_number()`` over a window needs a whole group in one task. Files can be
arbitrarily large, so lines are numbered with a two-level prefix sum instead:
rows are cut into fixed-size blocks of their order column, kept rows are
counted per block (a small aggregate), the counts are summed cumulatively per
group (one row per block), and only the rows of one block are ranked
together. Every step is bounded by the block size, not by the group size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dense_rank_within(df: DataFrame, groups: list[str], order_col: str, keep: Column,
                      out_col: str, block: int = 65536) -> DataFrame:
    """Number the rows satisfying ``keep`` by ``order_col`` within ``groups`` as 1, 2, 3, ...

    ``order_col`` must be an integer column unique within a group (a line
    number). Rows not kept are dropped.
    """
    kept = df.filter(keep).withColumn("_block", F.floor(F.col(order_col) / F.lit(block)))
    per_block = kept.groupBy(*groups, "_block").agg(F.count(F.lit(1)).alias("_n"))
    w_blocks = Window.partitionBy(*groups).orderBy("_block")
    offsets = per_block.withColumn(
        "_before", F.sum("_n").over(w_blocks.rowsBetween(Window.unboundedPreceding, -1))) \
        .select(*groups, "_block", F.coalesce("_before", F.lit(0)).alias("_before"))
    w_rows = Window.partitionBy(*groups, "_block").orderBy(order_col)
    return (kept.withColumn("_in_block", F.row_number().over(w_rows))
            .join(offsets, [*groups, "_block"])
            .withColumn(out_col, (F.col("_before") + F.col("_in_block")).cast("bigint"))
            .drop("_block", "_in_block", "_before"))
