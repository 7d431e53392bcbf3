"""Jobs that compare or merge the evidence of the whole fleet, against SQL and plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from fleetsleuth.operators.eventlogs import record_gaps
from fleetsleuth.operators.findings import case_timeline, program_prevalence
from fleetsleuth.operators.integrity import minority_versions
from fleetsleuth.plans import eventlogs, findings, timeline
from fleetsleuth.plans.timeline_sql import TIMELINE_PROGRAM_NOTES_SQL
from helpers import assert_same_rows, duck

FOLDERS = pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])


@FOLDERS
def test_timeline_program_notes(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(timeline.timeline_program_notes(spark, data_dir), duck(data_dir), TIMELINE_PROGRAM_NOTES_SQL)


def test_a_version_needs_more_than_half_of_the_hosts(spark):
    rows = [("a", "/x", "1"), ("b", "/x", "1"), ("c", "/x", "2"), ("d", "/x", None), ("a", "/y", "1"), ("b", "/y", "2")]
    out = minority_versions(spark.createDataFrame(rows, "host string, path string, sha256 string")).collect()
    assert [tuple(r) for r in out] == [("c", "/x", "2", "1", 1, 3)]


@pytest.mark.parametrize("block_numbers", [1, 4, 1 << 20])
def test_record_gaps_do_not_depend_on_blocks(spark, block_numbers):
    numbers = ["1", "2", "2", "5", "007", "8", "30", "x", None, "99999999999999999999"]
    rows = [("h", "System", n, f"2024-01-01 00:00:{i:02}") for i, n in enumerate(numbers)] + [("h", None, "50", None), ("g", "System", "50", None)]
    out = record_gaps(spark.createDataFrame(rows, "host string, LogName string, RecordId string, TimeCreated string"), block_numbers)
    at = lambda s: dt.datetime(2024, 1, 1, 0, 0, s)
    assert sorted(tuple(r)[2:] for r in out.collect()) == [(2, 5, 2, at(2), at(3)), (5, 7, 1, at(3), at(4)), (8, 30, 21, at(5), at(6))]


@FOLDERS
def test_event_log_gaps(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    present = defaultdict(set)
    for r in eventlogs.read_fixed_event_logs(spark, data_dir).select("host", "LogName", "RecordId").collect():
        if r.LogName is not None and r.RecordId and r.RecordId.isascii() and r.RecordId.isdigit() and int(r.RecordId) < 2**63:
            present[r.host, r.LogName].add(int(r.RecordId))
    want = {(*k, a, b, b - a - 1) for k, ids in present.items() for a, b in zip(sorted(ids), sorted(ids)[1:]) if b - a > 1}
    got = [tuple(r)[:5] for r in eventlogs.event_log_gaps(spark, data_dir).collect()]
    assert len(got) == len(want) and set(got) == want


def test_program_prevalence_counts_hosts_once(spark):
    frame = lambda *rows: spark.createDataFrame(rows, "host string, program string")
    sightings = {"timeline": frame(("a", "Cmd.exe"), ("a", "cmd.EXE"), ("b", "x.dll"), ("b", None)), "memory": frame(("a", "cmd.exe"), ("c", "cmd.exe"), ("c", "odd.exe"))}
    out = program_prevalence(sightings, spark.createDataFrame([("CMD.EXE",)], "exe_name string")).collect()
    assert sorted(tuple(r) for r in out) == [("CMD.EXE", 2, 1, 2, True), ("ODD.EXE", 1, 0, 1, False)]


def test_case_timeline_drops_copies_and_rows_without_a_time(spark):
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([("h", t, None, "x"), ("h", t, None, "x"), ("h", None, "k", "x")], "host string, ts timestamp_ntz, kind string, detail string")
    out = case_timeline({"mft": [df], "prefetch": [df, df]}).collect()
    assert sorted(tuple(r) for r in out) == [("h", t, "mft", None, "x"), ("h", t, "prefetch", None, "x")]


@FOLDERS
def test_fleet_jobs_over_all_evidence(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = findings.case_timeline(spark, data_dir).collect()
    assert len(rows) == len(set(rows)) and {r.source for r in rows} == {"mft", "eventlog", "prefetch", "process"}
    programs = findings.fleet_program_prevalence(spark, data_dir).collect()
    assert len(programs) == len({p.program for p in programs}) > 0
    assert all(max(p.n_timeline, p.n_prefetch, p.n_memory) <= p.n_hosts <= p.n_timeline + p.n_prefetch + p.n_memory for p in programs)
