"""Timeline rows whose time doesn't fit their place in the export.

An export lists rows in time order, so most rows of a file form an orderly
choice: one whose times never decrease.  A row that belongs to none of the
longest such choices is out of place.  Comparing a row only with the one before
it would blame the honest rows after a planted future date instead.

Rows that follow each other in the file and, without a row between, in time as
well belong to the same choices.  Spark joins them to runs first, block by
block.  What one task then gets of a file is a row of numbers for each run,
which is a few for every misplaced row.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetsleuth.operators.timeline import add_row_index
from fleetsleuth.session import checkpoint

BLOCK_ROWS = 1 << 20
_HOUR = 3_600_000_000
_EPOCH = "1970-01-01 00:00:00"


def _largest_until(ranks: list[int], sizes: list[int]) -> np.ndarray:
    """For each run, the rows in the largest choice that ends with it; ranks must rise along a choice."""
    ends, totals, found = [], [], []  # the lowest last rank for each total worth keeping
    for rank, size in zip(ranks, sizes):
        i = j = bisect_left(ends, rank)
        total = size + (totals[i - 1] if i else 0)
        while j < len(totals) and totals[j] <= total:
            j += 1
        ends[i:j], totals[i:j] = [rank], [total]
        found.append(total)
    return np.array(found)


def _misplaced_runs(runs: pd.DataFrame) -> pd.DataFrame:
    """The runs of one file that no longest orderly choice has, with the times around them."""
    runs = runs.sort_values("run").reset_index(drop=True)
    ranks, sizes = runs["rank"].tolist(), runs["rows"].tolist()
    before = _largest_until(ranks, sizes)
    after = _largest_until([-r for r in reversed(ranks)], sizes[::-1])[::-1]
    fits = before + after - runs["rows"] == before.max()
    runs["prev"] = runs["last"].where(fits).ffill().astype("Int64")
    runs["next"] = runs["first"].where(fits).bfill().astype("Int64")
    return runs.loc[~fits, ["src_file", "run", "prev", "next"]]


def forged_event_times(rows: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Timed rows out of place in their file, with the time of the nearest fitting row before and after.

    Rows without a time play no part, copies of a row count once, and equal
    times are in order.  Times around a row are null where no row fits.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), F.col("event_ts"))
    timed = rows.filter("event_ts IS NOT NULL").select("host", "src_file", "src_line", "event_ts", "filename").dropDuplicates(["src_file", "src_line"])
    timed = checkpoint(timed)
    placed = add_row_index(timed.select("src_file", "src_line", micros.alias("at")), ("src_file",), (), "src_line", "place")
    ranked = add_row_index(placed, ("src_file",), (), "at", "rank", block_lines=_HOUR)

    inside = Window.partitionBy("src_file", "block").orderBy("place")
    follows = F.col("rank") == F.lag("rank").over(inside) + 1
    blocks = ranked.withColumn("block", F.floor(F.col("place") / block_rows)).withColumn("start", F.when(~F.coalesce(follows, F.lit(False)), F.col("place")))
    lines = checkpoint(blocks.select("src_file", "src_line", "at", "rank", F.max("start").over(inside).alias("run")))
    runs = lines.groupBy("src_file", "run").agg(F.min("rank").alias("rank"), F.count("*").alias("rows"), F.min("at").alias("first"), F.max("at").alias("last"))
    misplaced = runs.groupBy("src_file").applyInPandas(_misplaced_runs, "src_file string, run bigint, prev bigint, next bigint")

    def moment(name: str):
        return F.timestamp_add("MICROSECOND", F.col(name), F.lit(_EPOCH).cast("timestamp_ntz"))

    flagged = lines.join(misplaced, ["src_file", "run"]).select("src_file", "src_line", moment("prev").alias("prev_ts"), moment("next").alias("next_ts"))
    return timed.join(flagged, ["src_file", "src_line"]).select("host", "src_file", "src_line", "event_ts", "filename", "prev_ts", "next_ts")
