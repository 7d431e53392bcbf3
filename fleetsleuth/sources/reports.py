"""Saved memory-analysis reports: whole report text in, numbered lines out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetsleuth.sources.files import host_of_file


def report_lines(reports: DataFrame, keep: tuple[str, ...] = ("report_id", "host", "plugin", "path"), after: tuple[str, str] | None = None) -> DataFrame:
    """One row per line of every report body, numbered from 0 within the report.

    Lines are split at LF and one CR directly before an LF is removed.  A
    final line terminator adds no line, so an empty or null body gives no
    rows; empty lines inside a body are kept, as are leading and trailing
    spaces.  ``keep`` names the report columns carried onto each line.

    ``after`` = (first, run) starts a report below its first line that contains
    ``first`` and the unbroken run of lines with ``run`` that follows; later
    such lines stay, and a report without one gives no rows.
    """
    parts = F.split(F.col("body"), "\n", -1)
    # The line count is computed once per report, before the explode, so that
    # no per-line expression refers back to the whole body.
    sized = reports.filter(F.col("body").isNotNull() & (F.col("body") != "")).select(
        *keep, F.size(parts).alias("_n"), parts.alias("_parts")
    )
    start = F.lit(0)
    if after:
        found = lambda lines, test: F.array_position(F.transform(lines, test), True)
        sized = sized.withColumn("_mark", found("_parts", lambda p: p.contains(after[0]))).filter("_mark > 0")
        rest = F.slice("_parts", F.col("_mark").cast("int") + 1, F.greatest(F.col("_n"), F.lit(1)))
        sized = sized.withColumn("_run", found(rest, lambda p: ~p.contains(after[1]))).filter("_run > 0")
        sized = sized.withColumn("_start", (F.col("_mark") + F.col("_run") - 1).cast("int"))
        sized = sized.withColumn("_parts", F.slice("_parts", F.col("_start") + 1, F.col("_n")))
        start = F.col("_start")
    exploded = sized.select(*keep, "_n", start.alias("_start"), F.posexplode("_parts").alias("_at", "_part"))
    exploded = exploded.withColumn("_pos", F.col("_start") + F.col("_at"))
    last = F.col("_pos") == F.col("_n") - 1
    return exploded.filter(~(last & (F.col("_part") == ""))).select(
        *keep,
        F.col("_pos").cast("int").alias("line_no"),
        F.when(last, F.col("_part")).otherwise(F.regexp_replace("_part", r"\r\z", "")).alias("line"),
    )


def read_report_files(spark: SparkSession, path: str) -> DataFrame:
    """Read saved report files laid out as ``.../host=<h>/plugin=<p>/<capture>.txt``.

    Each file becomes one report row (``report_id`` is a 64-bit hash of its
    path); ``host`` and ``plugin`` come from the folder names.  Pass the
    result to ``report_lines``.
    """
    files = spark.read.text(path, wholetext=True)
    return files.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("report_id"),
        F.col("host").cast("string").alias("host"),
        F.col("plugin").cast("string").alias("plugin"),
        F.col("_metadata.file_path").alias("path"),
        F.col("value").alias("body"),
    )


def read_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered lines of all saved report files below ``folder``: report_id, host, plugin, line_no, line.

    Files are named ``host=<h>/plugin=<p>/<report_id>.txt``; a file not named
    by a number gets a hash of its path.  Lines are those of ``report_lines``.
    Spark may read a large file in several splits.  Lines are numbered within
    their split first, and a small table of line counts then adds those of
    earlier splits, so no task holds a whole file.
    """
    text = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder)
    split = text.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("start"),
        F.coalesce(F.regexp_extract("_metadata.file_name", r"^([0-9]+)\.txt\z", 1).try_cast("bigint"), F.xxhash64("_metadata.file_path")).alias("report_id"),
        host_of_file().alias("host"),
        F.regexp_extract("_metadata.file_path", "/plugin=([^/]+)/", 1).alias("plugin"),
        F.monotonically_increasing_id().alias("at"),  # counts a split's lines in their order
        F.col("value").alias("line"),
    )
    counts = split.groupBy("file", "size", "start").agg(
        F.min("at").alias("first"), F.count("*").alias("n"), F.sum(F.octet_length("line") + 1).alias("bytes")
    )
    whole = Window.partitionBy("file")
    before = F.coalesce(F.sum("n").over(whole.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # A file without a final line feed has one byte less than its lines; its last line may end in a CR.
    unfinished = F.sum("bytes").over(whole) - F.col("size") == 1
    offsets = counts.select("file", "start", (before - F.col("first")).alias("shift"), F.when(unfinished, F.sum("n").over(whole) - 1).alias("open_line"))
    number = F.col("at") + F.col("shift")
    line = F.when(F.coalesce(number == F.col("open_line"), F.lit(False)), F.col("line")).otherwise(F.regexp_replace("line", r"\r\z", ""))
    return split.join(offsets, ["file", "start"]).select("report_id", "host", "plugin", number.cast("int").alias("line_no"), line.alias("line"))
