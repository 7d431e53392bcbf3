"""Jobs that follow up on findings, against plain searches over the rows they start from."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from collections import defaultdict

from fleetsleuth.operators import investigation as V
from fleetsleuth.operators.integrity import rate_changes
from fleetsleuth.plans import eventlogs, findings, investigation, memory, prefetch, timeline


def test_context_of_findings(spark, odd_dir):
    flagged = {(r.host, r.path) for r in prefetch.find_suspicious_prefetch(spark, odd_dir).collect()}
    runs = {(r.host, r.path, r.modified_ts.replace(tzinfo=None)) for r in spark.read.parquet(f"{odd_dir}/prefetch_seen.parquet").collect() if (r.host, r.path) in flagged}
    events = {tuple(r[c] for c in ("host", "ts", "source", "kind", "detail")) for r in findings.case_timeline(spark, odd_dir).collect()}
    near = {(*run, *event[1:]) for run in runs for event in events if event[0] == run[0] and abs(event[1] - run[2]) <= dt.timedelta(minutes=5)}
    got = [tuple(r) for r in investigation.finding_context(spark, odd_dir).collect()]
    assert len(near) > len(runs) and sorted(got, key=repr) == sorted(near, key=repr)


def test_both_ends_of_the_context_count(spark):
    at = dt.datetime(1960, 1, 1, 0, 5)
    moments = [at + dt.timedelta(seconds=s) for s in (-300.5, -300, 0, 300, 300.5)]
    events = spark.createDataFrame([("h", m) for m in moments] + [("other", at)], "host string, ts timestamp_ntz")
    found = V.events_near(spark.createDataFrame([("h", at)], "host string, at timestamp_ntz"), events, "at")
    assert sorted(r.ts for r in found.collect()) == moments[1:4]


def test_spread_of_programs(spark, odd_dir):
    known = {r.exe_name for r in prefetch.known_executables(spark, odd_dir).collect()}
    seen = [(r.filename, r.host, r.event_ts, "mft") for r in timeline.normalize_timeline(spark, odd_dir).collect()]
    seen += [(os.path.basename(r.path.replace("\\", "/")), r.host, r.modified_ts.replace(tzinfo=None), "prefetch") for r in spark.read.parquet(f"{odd_dir}/prefetch_seen.parquet").collect()]
    first = {}
    for name, host, ts, source in seen:
        program = name and (re.sub(r"-[A-Z0-9]+\.pf\Z", "", name) if source == "prefetch" else name).upper()
        if ts and program and program.endswith(".EXE") and program not in known and ts != dt.datetime(1601, 1, 1):
            first[program, host] = min(first.get((program, host), (dt.datetime.max, "")), (ts, source))
    got = {(r.program, r.host): (r.first_ts, r.source) for r in investigation.program_spread(spark, odd_dir).collect()}
    assert first.keys() <= got.keys()  # processes in memory add to these
    assert all(got[k] <= v and (got[k] == v or got[k][1] == "process") for k, v in first.items())
    hosts = defaultdict(list)
    for r in investigation.program_spread(spark, odd_dir).collect():
        hosts[r.program].append((r.host_no, r.first_ts, r.host))
    for rows in hosts.values():
        assert [r[0] for r in sorted(rows)] == list(range(1, len(rows) + 1)) and sorted(rows) == sorted(rows, key=lambda r: r[1:])


def test_dossiers(spark, odd_dir):
    reports = {r.report_id: (r.host, r.captured_ts) for r in spark.read.parquet(f"{odd_dir}/memory_reports.parquet").collect()}
    capture = defaultdict(lambda: defaultdict(lambda: (set(), set(), set(), set())))
    names, parents = defaultdict(set), defaultdict(set)
    for r in memory.report_body_after_dashes(spark, odd_dir).collect():
        t = r.line.split()
        if r.plugin == "psscan" and len(t) >= 8:
            names[reports[r.report_id], t[2]].add(t[1])
            parents[reports[r.report_id], t[2]].add(t[3])
        if r.plugin == "privs" and len(t) >= 5 and "Enabled" in t[4].split(",") and t[3] != "SeUndockPrivilege":
            capture[reports[r.report_id]][t[0]][1].add(t[3])
    for r in memory.read_memory_reports(spark, odd_dir).collect():
        if r.plugin == "getsids" and (m := re.search(r"\((\d+)\): (S(?:-\d+)+)", r.line)):
            capture[reports[r.report_id]][m[1]][2].add(m[2])
    for r in memory.command_history(spark, odd_dir).collect():
        capture[reports[r.report_id]][str(r.console_pid)][3].add(r.command)
    got = investigation.process_dossiers(spark, odd_dir).collect()
    assert len(got) == memory.find_hidden_processes(spark, odd_dir).count() > 0
    for r in got:
        place, pid = reports[r.report_id], str(r.pid)
        found = capture[place][pid]
        assert r.parents == sorted({n for p in parents[place, pid] for n in names[place, p]})
        assert (r.privileges, r.sids, r.commands) == tuple(map(sorted, found[1:]))


def test_accounts_of_identifiers(spark, odd_dir):
    named = defaultdict(set)
    for r in memory.read_memory_reports(spark, odd_dir).collect():
        if r.plugin == "getsids" and (m := re.search(r"(S-\d+(?:-\d+)+) \((.*)\)", r.line)):
            named[m[1]].add(m[2])
    for r in eventlogs.union_event_logs(spark, odd_dir).select("Message").collect():
        lines = [line.strip() for line in (r.Message or "").split("\n")]
        for a, b in zip(lines, lines[1:]):
            if (m := re.fullmatch(r"SID:\s+(S-\d+(?:-\d+)+)", a)) and (n := re.fullmatch(r"Name:\s+(.+)", b)):
                named[m[1]].add(n[1])
    hosts = defaultdict(set)
    for r in memory.unresolved_sids(spark, odd_dir).collect():
        hosts[r.sid].add(r.host)
    got = sorted(map(tuple, investigation.unresolved_sid_accounts(spark, odd_dir).collect()))
    assert got == sorted((sid, sorted(named[sid]), len(h)) for sid, h in hosts.items())
    assert any(r[1] for r in got)


def test_encrypted_file_is_suspicious(spark):
    # Made-up files of one host; the noise stands for an encrypted one.
    noise = bytes(range(256)) * 4
    versions = {"/a": (b"key = 1\n", noise), "/b": (b"key = 1\n", b"key = 2\n"), "/c": (noise, noise[1:]), "/d": (b"", b"\xff"), "/e": (b"same", b"same"), "/f": (b"x", None)}
    rows = [("h", day, "/", path, False, 1, content) for path, both in versions.items() for day, content in zip(("2024-01-01", "2024-02-01"), both)]
    files = spark.createDataFrame(rows, "host string, snapshot_date string, root string, path string, is_dir boolean, depth int, content binary").withColumn("length", V.F.length("content"))
    entropy = lambda data: abs(sum(p * math.log2(p) for p in (data.count(b) / len(data) for b in set(data))))
    got = {r.path: (round(r.old_entropy, 9), round(r.new_entropy, 9), r.suspicious) for r in rate_changes(files).collect()}
    assert got == {p: (*(round(entropy(v), 9) for v in versions[p]), p in "/a/d") for p in ("/a", "/b", "/c", "/d")}
