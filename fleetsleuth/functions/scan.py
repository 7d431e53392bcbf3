"""Ordered scans that stay parallel when one group is very large.

A window partitioned by a group key sends the whole group to one task.  For
evidence where one report or one export can hold a large share of all rows,
these helpers cut each group into blocks of consecutive positions: a window
runs inside each block, and a small per-block table carries values across
block boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 1 << 20


def fill_forward(
    df: DataFrame,
    partition_by: list[str],
    position: str,
    value: Column,
    out_col: str,
    strict: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``out_col``: the last non-null ``value`` at an earlier position of the same group.

    With ``strict`` only rows at a smaller ``position`` count (rows sharing a
    position never see each other); otherwise the row itself counts too.
    ``position`` must be an integral column.
    """
    blk = "_fill_blk"
    val = "_fill_val"
    d = df.withColumn(val, value).withColumn(blk, F.floor(F.col(position) / block_rows))
    key = [*partition_by, blk]
    frame_end = -1 if strict else 0
    inside = Window.partitionBy(*key).orderBy(position).rangeBetween(Window.unboundedPreceding, frame_end)
    d = d.withColumn("_fill_local", F.last(val, ignorenulls=True).over(inside))

    has = F.col(val).isNotNull()
    blocks = d.groupBy(*key).agg(F.max_by(F.when(has, F.col(val)), F.when(has, F.col(position))).alias("_fill_last"))
    earlier = Window.partitionBy(*partition_by).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_fill_carry", F.last("_fill_last", ignorenulls=True).over(earlier)).drop("_fill_last")

    return (
        d.join(blocks, key)
        .withColumn(out_col, F.coalesce("_fill_local", "_fill_carry"))
        .drop(blk, val, "_fill_local", "_fill_carry")
    )
