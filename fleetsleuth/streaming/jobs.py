"""Structured Streaming jobs: evidence tables arriving as files in a landing folder.

Every job reads new Parquet files of one evidence table from a folder as a
stream, keeps its progress in a checkpoint folder, and writes to a stored
table with exactly-once semantics, so a stopped job resumes where it left
off without losing or repeating rows:

* row-wise jobs (filters, normalisation, stream-static joins) append to a
  Parquet file sink, whose commit log is part of the checkpoint;
* hourly counts keep their few sums in the checkpoint's state store and upsert
  each micro-batch's changed keys into a bucketed table;
* distinct records are combined with the rows of such a table, which is all the
  state they need.

A batch whose id is already recorded in the table is skipped on replay.  No
watermark is set: records count however late they arrive.  A micro-batch takes
files up to a total size, not one by one, as each has a cost of its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsleuth.operators import eventlogs as E
from fleetsleuth.operators import prefetch as PF
from fleetsleuth.operators.timeline import filter_suspicious_executables, normalize_timeline
from fleetsleuth.schemas import TIMELINE_RAW_COLUMNS
from fleetsleuth.sinks.tables import merge_batch, read_buckets, upsert_batch
from fleetsleuth.sources import eventlogs as S


BATCH_BYTES = 16 << 30


def table_stream(spark: SparkSession, folder: str, table: str, max_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream the Parquet files of ``table`` (``<table>.parquet`` or ``<table>*.parquet``) landing in ``folder``.

    A micro-batch takes files of ``max_bytes`` in all, and at least one.
    """
    # A table is a file or a folder of part files; the pattern names either.
    pattern = f"{folder.rstrip('/')}/{table}*.parquet"
    schema = spark.read.parquet(pattern).schema
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes)
        .parquet(pattern)
    )


def run_available(query_builder) -> None:
    """Run a stream over everything available now, then stop."""
    q = query_builder.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def append_stream(df: DataFrame, output: str, checkpoint: str) -> None:
    """Append a row-wise stream to a Parquet table with exactly-once file commits."""
    run_available(
        df.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint).outputMode("append")
    )


def upsert_stream(df: DataFrame, table: str, keys: list[str], checkpoint: str) -> None:
    """Run an aggregating stream in update mode, upserting each batch's keys into a versioned table."""

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch.sparkSession, table, batch, keys, batch_id)

    run_available(
        df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).outputMode("update")
    )


def merge_stream(
    df: DataFrame, table: str, keys: list[str], checkpoint: str,
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Run a row-wise stream, combining each batch with the rows of a versioned table.

    ``combine`` turns rows into one for each of ``keys``.  It is applied to a
    batch and then to its result together with the stored rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch.sparkSession, table, combine(batch), keys, batch_id, lambda old, new: combine(old.unionByName(new)))

    run_available(df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


def read_upserted(spark: SparkSession, table: str, schema: str) -> DataFrame:
    return read_buckets(spark, table, schema)


def timeline_stream(spark: SparkSession, folder: str) -> DataFrame:
    raw = table_stream(spark, folder, "timeline_rows")
    return raw.select("host", "src_file", "src_line", *[F.col(c).cast("string") for c in TIMELINE_RAW_COLUMNS])


def suspicious_executables_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Untrusted executables among arriving timeline rows."""
    return filter_suspicious_executables(normalize_timeline(timeline_stream(spark, folder)))


def timeline_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Arriving timeline rows, normalised."""
    return normalize_timeline(timeline_stream(spark, folder))


def prefetch_alert_stream(spark: SparkSession, folder: str, baseline_lines: DataFrame) -> DataFrame:
    """Arriving prefetch files of known programs whose name the (static) baseline lacks."""
    seen = PF.observed_prefetch(table_stream(spark, folder, "prefetch_seen"))
    baseline = PF.parse_baseline(baseline_lines)
    return PF.find_suspicious_prefetch(seen, baseline).select("host", "path", "pf_name", "exe_name")


def fixed_records_stream(spark: SparkSession, folder: str) -> DataFrame:
    return S.read_fixed_event_logs(table_stream(spark, folder, "log_exports"))


def hourly_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed-layout records per log name and hour, over all exports arrived so far."""
    return E.hourly_counts(fixed_records_stream(spark, folder))


def event_copies_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Every copy of an event record in arriving exports, for ``combine_copies``."""
    return E.event_copies(fixed_records_stream(spark, folder))
