"""Event-log jobs against a reference built in plain Python from the raw bodies."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from fleetsleuth.operators.eventlogs import unusual_sequences
from fleetsleuth.plans import eventlogs as job
from fleetsleuth.schemas import FIXED_LOG_COLUMNS, VIEWER_LOG_COLUMNS
from helpers import _norm, spark_rows

FIXED_HEADER = ",".join(f'"{c}"' for c in FIXED_LOG_COLUMNS)


def parse(text: str) -> list[list[str]]:
    """Character-level CSV reader: records end at LF or CR LF outside quotes."""
    records, fields, cur, i, n = [], [], [], 0, len(text)
    quoted = False
    while i < n:
        ch = text[i]
        if quoted:
            if ch == '"':
                if i + 1 < n and text[i + 1] == '"':
                    cur.append('"')
                    i += 2
                    continue
                quoted = False
            else:
                cur.append(ch)
            i += 1
            continue
        if ch == '"':
            quoted = True
        elif ch == ",":
            fields.append("".join(cur))
            cur = []
        elif ch == "\n" or (ch == "\r" and i + 1 < n and text[i + 1] == "\n"):
            fields.append("".join(cur))
            records.append(fields)
            fields, cur = [], []
            if ch == "\r":
                i += 1
        else:
            cur.append(ch)
        i += 1
    if cur or fields:
        fields.append("".join(cur))
        records.append(fields)
    return records


def _exports(data_dir):
    return pq.read_table(os.path.join(data_dir, "log_exports.parquet")).to_pylist()


def _first_line(body):
    line = body.split("\n", 1)[0]
    return line[:-1] if line.endswith("\r") else line


def expected_fixed(data_dir):
    out = []
    for e in _exports(data_dir):
        body = e["body"]
        if not body or _first_line(body) != FIXED_HEADER:
            continue
        for no, rec in enumerate(parse(body)[1:], start=1):
            if len(rec) == 27:
                out.append({"export_id": e["export_id"], "host": e["host"], "path": e["path"], "record_no": no,
                            "exported_ts": e["exported_ts"],
                            **{c: (v if v != "" else None) for c, v in zip(FIXED_LOG_COLUMNS, rec)}})
    return out


def _int(v):
    if v is None:
        return None
    s = v[1:] if v[:1] in "+-" else v
    if not s.isdigit() or not s.isascii():
        return None
    x = int(v)
    return x if -(2**31) <= x < 2**31 else None


def expected_viewer(data_dir, short_only=False):
    out = []
    for e in _exports(data_dir):
        body = e["body"]
        if not body or _first_line(body) == FIXED_HEADER:
            continue
        names = [c.replace(" ", "_") for c in _first_line(body).split(",")]
        if short_only and "Message" in names:
            continue
        if "Message" not in names:
            names.append("Message")
        for no, rec in enumerate(parse(body)[1:], start=1):
            if len(rec) != len(names):
                continue
            row = {}
            for c, v in zip(names, rec):
                row.setdefault(c, v if v != "" else None)
            vals = {c: row.get(c) for c in VIEWER_LOG_COLUMNS}
            vals["Event_ID"] = _int(vals["Event_ID"])
            out.append({"export_id": e["export_id"], "host": e["host"], "path": e["path"], "record_no": no, **vals})
    return out


def _cmp(df, rows, columns):
    got = Counter(spark_rows(df, columns))
    want = Counter(tuple(_norm(r.get(c)) for c in columns) for r in rows)
    assert got == want, (len(got), len(want), list((want - got).items())[:2], list((got - want).items())[:2])


FIXED_COLS = ["export_id", "host", "path", "record_no", *FIXED_LOG_COLUMNS]
VIEWER_COLS = ["export_id", "host", "path", "record_no", *VIEWER_LOG_COLUMNS]


@pytest.fixture(params=["mid_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_parse_handles_quotes_and_line_ends():
    # made-up export text for the test
    text = 'a,b\r\n"x, ""y""\r\nz",\n1,2'
    assert parse(text) == [["a", "b"], ['x, "y"\r\nz', ""], ["1", "2"]]


def test_read_fixed_event_logs(spark, data_dir):
    _cmp(job.read_fixed_event_logs(spark, data_dir), expected_fixed(data_dir), FIXED_COLS)


def test_read_inferred_event_logs(spark, data_dir):
    _cmp(job.read_inferred_event_logs(spark, data_dir), expected_viewer(data_dir), VIEWER_COLS)


def test_read_short_header_logs(spark, data_dir):
    _cmp(job.read_short_header_logs(spark, data_dir), expected_viewer(data_dir, True), VIEWER_COLS)


def test_union_tag_and_counts(spark, data_dir):
    fixed, viewer = expected_fixed(data_dir), expected_viewer(data_dir)
    union = job.tag_project(spark, data_dir)
    assert union.count() == len(fixed) + len(viewer)
    assert {r.Project for r in union.select("Project").distinct().collect()} == {"case-01"}
    want = Counter(r.get("LogName") for r in fixed) + Counter({None: len(viewer)})
    got = {r.LogName: r.n_events for r in job.events_per_log(spark, data_dir).collect()}
    assert got == dict(want)


def test_consolidations_store_all_rows(spark, data_dir):
    _cmp(job.fixed_log_consolidation(spark, data_dir), expected_fixed(data_dir), FIXED_COLS)
    _cmp(job.viewer_log_consolidation(spark, data_dir), expected_viewer(data_dir), VIEWER_COLS)


def test_drop_benign_events(spark, data_dir):
    benign = {(r["LogName"], r["Id"]) for r in pq.read_table(os.path.join(data_dir, "benign_events.parquet")).to_pylist()}
    kept = [r for r in expected_fixed(data_dir) if (r["LogName"], r["Id"]) not in benign]
    _cmp(job.drop_benign_events(spark, data_dir), kept, FIXED_COLS)


def expected_distinct(data_dir):
    groups = {}
    for r in expected_fixed(data_dir):
        if r["LogName"] is None or r["RecordId"] is None:
            continue
        groups.setdefault((r["host"], r["LogName"], r["RecordId"]), []).append(r)
    out = []
    for (h, log, rid), rs in groups.items():
        best = max(rs, key=lambda r: (r["exported_ts"], r["export_id"], -r["record_no"]))
        out.append({"host": h, "LogName": log, "RecordId": rid, "n_copies": len(rs), "export_id": best["export_id"],
                    "Id": best["Id"], "TimeCreated": best["TimeCreated"], "Message": best["Message"]})
    return out


def test_distinct_event_records(spark, data_dir):
    cols = ["host", "LogName", "RecordId", "n_copies", "export_id", "Id", "TimeCreated", "Message"]
    _cmp(job.distinct_event_records(spark, data_dir), expected_distinct(data_dir), cols)


def _event_time(text):
    import datetime as dt
    import re

    if text is None:
        return None
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) (AM|PM)", text)
    try:
        if m:
            h = int(m.group(4))
            if not 1 <= h <= 12:
                return None
            h = (h % 12) + (12 if m.group(7) == "PM" else 0)
            return dt.datetime(int(m.group(3)), int(m.group(1)), int(m.group(2)), h, int(m.group(5)), int(m.group(6)))
        m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})", text)
        if m:
            return dt.datetime(*map(int, m.groups()))
    except ValueError:
        return None
    return None


def test_logon_bursts(spark, data_dir):
    import math

    hourly = Counter()
    for r in expected_distinct(data_dir):
        t = _event_time(r["TimeCreated"])
        if r["Id"] == "4624" and t is not None:
            hourly[(r["host"], t.replace(minute=0, second=0))] += 1

    def lower_median(vals):
        vals = sorted(vals)
        return vals[max(math.ceil(0.5 * len(vals)) - 1, 0)]

    want = set()
    for host in {h for h, _ in hourly}:
        counts = [n for (h, _), n in hourly.items() if h == host]
        med = lower_median(counts)
        mad = lower_median([abs(n - med) for n in counts])
        for (h, hour), n in hourly.items():
            if h == host and n > med + 5 * max(mad, 1):
                want.add((h, hour, n))
    got = {(r.host, r.hour_start, r.n_logons) for r in job.logon_bursts(spark, data_dir).collect()}
    assert got == want


def test_unusual_sequences(spark):
    # Made-up logs in which 1, 2, 3 follow each other, but for one stretch in reverse.
    order = lambda host, n: (3 - n % 3) if host == 7 and 100 <= n < 150 else n % 3 + 1
    rows = [(f"h{host}", "System", str(n), str(order(host, n))) for host in range(30) for n in range(200)] + [("h1", "System", "x", "9"), ("h1", "System", "500", None)]
    records = spark.createDataFrame(rows, "host string, LogName string, RecordId string, Id string")
    found = unusual_sequences(records).collect()
    assert [(r.host, r.first_id, r.last_id, r.n_steps) for r in found] == [("h7", 100, 148, 49)]
    assert found[0].rarest in ("1 > 3", "2 > 1", "3 > 2")
    assert unusual_sequences(records.limit(0)).count() == 0
