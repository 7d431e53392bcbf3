"""Streaming jobs run over the evidence folder: each run processes everything that
has arrived, is then started again on the same checkpoint (as after a stop),
and returns the stored result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetsleuth.operators.eventlogs import combine_copies
from fleetsleuth.session import new_output_dir, read_table
from fleetsleuth.streaming import jobs as J

COUNTS_SCHEMA = "LogName string, hour_start timestamp_ntz, n_events bigint"
DISTINCT_SCHEMA = (
    "host string, LogName string, RecordId string, n_copies bigint, export_id bigint, "
    "Id string, TimeCreated string, Message string"
)


def _append_twice(spark: SparkSession, build, name: str) -> DataFrame:
    out, ckpt = new_output_dir(spark, name), new_output_dir(spark, f"{name}-checkpoint")
    for _ in range(2):
        J.append_stream(build(), out, ckpt)
    return spark.read.parquet(out)


def _upsert_twice(spark: SparkSession, build, keys: list[str], schema: str, name: str) -> DataFrame:
    table, ckpt = new_output_dir(spark, name), new_output_dir(spark, f"{name}-checkpoint")
    for _ in range(2):
        J.upsert_stream(build(), table, keys, ckpt)
    return J.read_upserted(spark, table, schema)


def stream_suspicious_executables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Untrusted executables flagged as timeline rows arrive."""
    return _append_twice(spark, lambda: J.suspicious_executables_stream(spark, data_dir), "suspicious-stream")


def stream_timeline_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving timeline rows normalised into a stored table."""
    return _append_twice(spark, lambda: J.timeline_ingest_stream(spark, data_dir), "timeline-ingest")


def stream_prefetch_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unknown-hash prefetch files of known programs flagged as collections arrive."""
    baseline = read_table(spark, data_dir, "prefetch_known")
    return _append_twice(spark, lambda: J.prefetch_alert_stream(spark, data_dir, baseline), "prefetch-alerts")


def stream_event_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-layout event records per log name and hour, counted as exports arrive."""
    return _upsert_twice(
        spark, lambda: J.hourly_counts_stream(spark, data_dir), ["LogName", "hour_start"], COUNTS_SCHEMA, "hourly-counts"
    )


def stream_distinct_event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event records deduplicated across overlapping exports as they arrive."""
    table, ckpt = new_output_dir(spark, "distinct-records"), new_output_dir(spark, "distinct-records-checkpoint")
    for _ in range(2):
        J.merge_stream(J.event_copies_stream(spark, data_dir), table, ["host", "LogName", "RecordId"], ckpt, combine_copies)
    return J.read_upserted(spark, table, DISTINCT_SCHEMA)
