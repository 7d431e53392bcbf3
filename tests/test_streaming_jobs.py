"""Streaming jobs end with the same rows as their batch counterparts, across restarts."""

from __future__ import annotations

import os
import tempfile

from fleetsleuth.operators import eventlogs as E
from fleetsleuth.plans import eventlogs as logs
from fleetsleuth.plans import prefetch as pf
from fleetsleuth.plans import streams
from fleetsleuth.plans import timeline as tl
from fleetsleuth.session import read_table
from fleetsleuth.sources import eventlogs as S
from fleetsleuth.streaming import jobs as J
from helpers import spark_rows


def _same(a, b):
    cols = b.columns
    assert sorted(spark_rows(a, cols), key=repr) == sorted(spark_rows(b, cols), key=repr)


def test_stream_suspicious_executables(spark, mid_dir):
    _same(streams.stream_suspicious_executables(spark, mid_dir), tl.suspicious_executables(spark, mid_dir))


def test_stream_timeline_ingest(spark, odd_dir):
    _same(streams.stream_timeline_ingest(spark, odd_dir), tl.normalize_timeline(spark, odd_dir))


def test_stream_prefetch_alerts(spark, odd_dir):
    _same(streams.stream_prefetch_alerts(spark, odd_dir), pf.find_suspicious_prefetch(spark, odd_dir))


def test_stream_distinct_event_records(spark, odd_dir):
    _same(streams.stream_distinct_event_records(spark, odd_dir), logs.distinct_event_records(spark, odd_dir))


def test_stream_event_counts_hourly(spark, mid_dir):
    batch = E.hourly_counts(S.read_fixed_event_logs(read_table(spark, mid_dir, "log_exports")))
    _same(streams.stream_event_counts_hourly(spark, mid_dir), batch)


def test_counts_survive_arrivals_and_restarts(spark, mid_dir):
    """Exports arrive in two files; the job is stopped between them and rerun at the end."""
    import pyarrow.parquet as pq

    landing = tempfile.mkdtemp(prefix="landing-")
    exports = read_table(spark, mid_dir, "log_exports")
    whole = pq.read_table(os.path.join(mid_dir, "log_exports.parquet"))
    half = whole.num_rows // 2
    table = os.path.join(tempfile.mkdtemp(prefix="counts-"), "t")
    ckpt = os.path.join(tempfile.mkdtemp(prefix="ckpt-"), "c")

    pq.write_table(whole.slice(0, half), os.path.join(landing, "log_exports_1.parquet"))
    J.upsert_stream(J.hourly_counts_stream(spark, landing), table, ["LogName", "hour_start"], ckpt)
    pq.write_table(whole.slice(half), os.path.join(landing, "log_exports_2.parquet"))
    for _ in range(2):
        J.upsert_stream(J.hourly_counts_stream(spark, landing), table, ["LogName", "hour_start"], ckpt)

    got = J.read_upserted(spark, table, streams.COUNTS_SCHEMA)
    _same(got, E.hourly_counts(S.read_fixed_event_logs(exports)))


def _landing(spark, exports: range, folder: str | None = None) -> str:
    """A folder in which made-up exports with the same ten records arrive as one file each."""
    import datetime as dt

    folder = folder or tempfile.mkdtemp(prefix="landing-")
    for i in exports:
        row = {"LogName": "System", "TimeCreated": "2024-01-01 10:00:00", "Message": f"from export {i}"}
        lines = [S.FIXED_HEADER, *(",".join(f'"{(row | {"RecordId": str(k)}).get(c, "")}"' for c in S.FIXED_LOG_COLUMNS) for k in range(10))]
        export = [(i, "h", f"/{i}.csv", dt.datetime(2024, 1, 1 + i), "\n".join(lines))]
        rows = spark.createDataFrame(export, "export_id long, host string, path string, exported_ts timestamp_ntz, body string")
        rows.write.parquet(f"{folder}/log_exports_{i}.parquet")
    return folder


def _batches(checkpoint: str) -> int:
    return len([f for f in os.listdir(f"{checkpoint}/commits") if f.isdigit()])


def test_counts_take_many_small_files_in_one_batch(spark, tmp_path):
    table, ckpt = str(tmp_path / "t"), str(tmp_path / "c")
    J.upsert_stream(J.hourly_counts_stream(spark, _landing(spark, range(5))), table, ["LogName", "hour_start"], ckpt)
    assert _batches(ckpt) == 1
    assert [r.n_events for r in J.read_upserted(spark, table, streams.COUNTS_SCHEMA).collect()] == [50]


def test_distinct_records_combine_with_stored_ones(spark, tmp_path):
    """Later batches add copies to stored records; the newest export's copy is kept, whatever arrives first."""
    table, ckpt, folder = str(tmp_path / "t"), str(tmp_path / "c"), None
    for arriving in (range(2, 5), range(0, 2), range(5, 6)):
        folder = _landing(spark, arriving, folder)
        J.merge_stream(J.event_copies_stream(spark, folder), table, ["host", "LogName", "RecordId"], ckpt, E.combine_copies)
        got = J.read_upserted(spark, table, streams.DISTINCT_SCHEMA).collect()
        newest = max(4, *arriving)
        assert {(r.RecordId, r.n_copies, r.Message) for r in got} == {(str(k), 5 + (newest == 5) if arriving[0] != 2 else 3, f"from export {newest}") for k in range(10)}
    assert _batches(ckpt) == 3
    assert not os.path.exists(f"{ckpt}/state")


def test_timeline_ingest_takes_many_small_files_in_one_batch(spark, small_dir, tmp_path):
    folder, table, ckpt = (str(tmp_path / name) for name in ("landing", "t", "c"))
    read_table(spark, small_dir, "timeline_rows").repartition(6).write.parquet(f"{folder}/timeline_rows.parquet")
    J.append_stream(J.timeline_ingest_stream(spark, folder), table, ckpt)
    assert _batches(ckpt) == 1
    _same(spark.read.parquet(table), tl.normalize_timeline(spark, small_dir))
