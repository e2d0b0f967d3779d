"""Ordinal positions within very large groups, without putting a group in one task.

A plain ``row_number() OVER (PARTITION BY file ORDER BY line)`` sends a whole file to one
task. Here rows are cut into fixed-size blocks of the ordering column; each block is
numbered by a bounded window, and block offsets come from a prefix sum over the (small)
per-block counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import broadcast_if_small

DEFAULT_BLOCK = 1 << 20


def number_within(df: DataFrame, group_cols: list[str], order_col: str, keep: Column,
                  name: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``name``: 1-based position among rows where ``keep`` holds, per group, by ``order_col``.

    ``order_col`` must be an integer that is unique within a group. Rows where ``keep`` is
    false get NULL.
    """
    d = (df.withColumn("_keep", F.when(keep, 1).otherwise(0))
           .withColumn("_blk", F.floor(F.col(order_col) / F.lit(block))))
    in_block = Window.partitionBy(*group_cols, "_blk").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, 0)
    d = d.withColumn("_in", F.sum("_keep").over(in_block))
    per_block = d.groupBy(*group_cols, "_blk").agg(F.sum("_keep").alias("_bk"))
    before = Window.partitionBy(*group_cols).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(*group_cols, "_blk",
                               F.coalesce(F.sum("_bk").over(before), F.lit(0)).alias("_off"))
    out = d.join(broadcast_if_small(offsets), [*group_cols, "_blk"])
    pos = F.when(F.col("_keep") == 1, (F.col("_off") + F.col("_in")).cast("long"))
    return out.withColumn(name, pos).drop("_keep", "_blk", "_in", "_off")
