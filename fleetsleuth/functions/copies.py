"""Collapse repeated rows before a shuffle and restore them afterwards.

Evidence often holds the same row many times (an export loaded twice, a file
re-uploaded).  Jobs that order or compare rows first collapse identical rows
into one row with a count -- Spark's partial aggregation does that on the map
side, so even one value repeated across a third of the table costs one row per
task -- and expand the count again at the end.

Where few rows repeat, collapsing all of them would hold nearly the whole table
in the aggregation's memory and shuffle it once more.  ``collapse_frequent``
collapses only in groups that are too large for one task, found by counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNT_COL = "_copies"
CHUNK_ROWS = 1 << 20
MOST_ROWS = 1 << 19  # a task holds so many rows of one group in memory


def collapse_copies(df: DataFrame, count_col: str = COUNT_COL) -> DataFrame:
    """One row per distinct row (nulls compare equal), with the number of copies."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))


def collapse_frequent(df: DataFrame, key: list[str], count_col: str = COUNT_COL, most: int = MOST_ROWS) -> DataFrame:
    """The rows with a count each; where more than ``most`` rows share a key, copies among them are collapsed.

    Copies must agree in ``key``.  Rows of smaller groups count 1, copies or not.
    Rows are counted by key first, so choose a key that many rows share: one for
    each row would fill the memory of tasks with counts.
    """
    mark = F.xxhash64(*key)  # different keys with one hash are only collapsed without need
    frequent = F.broadcast(df.groupBy(mark.alias("_mark")).agg(F.count("*").alias("_rows")).filter(F.col("_rows") > most).select("_mark"))
    marked = df.withColumn("_mark", mark)
    single = marked.join(frequent, "_mark", "left_anti").select(*df.columns, F.lit(1).cast("bigint").alias(count_col))
    return single.unionByName(collapse_copies(marked.join(frequent, "_mark", "left_semi").select(*df.columns), count_col))


def expand_copies(
    df: DataFrame,
    count_col: str = COUNT_COL,
    ordinal_col: str | None = None,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Turn each row into ``count_col`` copies and drop the count.

    With ``ordinal_col`` every copy also gets its 0-based copy number.  The
    numbers are made ``chunk_rows`` at a time, so a very large count never
    becomes one long array.
    """
    n, chunk = F.col(count_col), F.lit(chunk_rows).cast("long")
    ordinal = ordinal_col or "_copy_no"
    chunks = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk))))
    out = chunks.withColumn(
        ordinal, F.explode(F.sequence(F.col("_chunk") * chunk, F.least(n, (F.col("_chunk") + 1) * chunk) - 1))
    ).drop("_chunk", count_col)
    return out if ordinal_col else out.drop(ordinal)
