"""Readers of evidence files: pipe-delimited timelines and saved memory reports."""

from __future__ import annotations

import os
import tempfile

from fleetsleuth.schemas import TIMELINE_RAW_COLUMNS
from fleetsleuth.sources.reports import read_report_files, report_lines
from fleetsleuth.sources.timeline import read_timeline_csv


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_timeline_csv_numbers_lines_across_splits_and_binds_by_name(spark):
    base = tempfile.mkdtemp(prefix="mft-")
    header = "|".join(TIMELINE_RAW_COLUMNS)
    # made-up export lines for the test
    rows = [f"2024-01-{d:02d}|10:00:00|UTC|B|FILE|NTFS|File Create|u|SI|C:\\x{d}.exe|x{d}.exe|{d}" for d in range(1, 29)]
    _write(os.path.join(base, "host=h1", "a.csv"), header + "\n" + "\n".join(rows) + "\n")
    reordered = ["Filename", "Date"] + [c for c in TIMELINE_RAW_COLUMNS if c not in ("Filename", "Date")]
    lines_b = []
    for d in range(1, 6):
        vals = dict(zip(TIMELINE_RAW_COLUMNS, rows[d - 1].split("|")))
        lines_b.append("|".join(vals[c] for c in reordered))
    _write(os.path.join(base, "host=h2", "b.csv"), "|".join(reordered) + "\r\n" + "\r\n".join(lines_b))

    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        df = read_timeline_csv(spark, [os.path.join(base, "host=h1"), os.path.join(base, "host=h2")]).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    a = sorted((r.src_line, r.Date, r.Filename, r.Inode) for r in df if r.host == "h1")
    assert a == [(d, f"2024-01-{d:02d}", f"x{d}.exe", str(d)) for d in range(1, 29)]
    b = sorted((r.src_line, r.Date, r.Filename) for r in df if r.host == "h2")
    assert b == [(d, f"2024-01-{d:02d}", f"x{d}.exe") for d in range(1, 6)]


def test_report_files_read_as_numbered_lines(spark):
    base = tempfile.mkdtemp(prefix="reports-")
    # made-up report text for the test
    _write(os.path.join(base, "host=h1", "plugin=psxview", "c1.txt"), "Banner\r\nOffset Name\r\n------\r\n0x1 a.exe 4 False\r\n")
    _write(os.path.join(base, "host=h2", "plugin=getsids", "c1.txt"), "x (4): S-1-5-18\n\nlast")
    lines = report_lines(read_report_files(spark, base)).collect()
    got = sorted((r.host, r.plugin, r.line_no, r.line) for r in lines)
    assert got == [
        ("h1", "psxview", 0, "Banner"), ("h1", "psxview", 1, "Offset Name"), ("h1", "psxview", 2, "------"),
        ("h1", "psxview", 3, "0x1 a.exe 4 False"),
        ("h2", "getsids", 0, "x (4): S-1-5-18"), ("h2", "getsids", 1, ""), ("h2", "getsids", 2, "last"),
    ]


def test_timeline_fields_may_hold_pipes_quotes_and_line_breaks(spark):
    base = tempfile.mkdtemp(prefix="mft-")
    # made-up export lines for the test
    _write(os.path.join(base, "host=h 1", "x", "a+b.csv"), 'Date|Time|Desc|User\n2024-01-01|10:00:00|"a|""b""\r\nc"|\n| 1|\\|"u"\n')
    rows = sorted(read_timeline_csv(spark, base).collect(), key=lambda r: r.src_line)
    assert [(r.host, r.src_file, r.src_line) for r in rows] == [("h 1", "/x/a+b.csv", 1), ("h 1", "/x/a+b.csv", 2)]
    assert [(r.Date, r.Time, r.Desc, r.User, r.MACB) for r in rows] == [("2024-01-01", "10:00:00", 'a|"b"\r\nc', None, None), (None, " 1", "\\", "u", None)]


def test_timeline_exports_are_read_once_each_by_its_own_header(spark):
    base = tempfile.mkdtemp(prefix="mft-")
    # made-up exports for the test: repeated and unknown names, blank lines, records of other lengths, no records at all
    exports = {
        "host=a/x": "Date|Time|User\n1|2|3\n\n|| \n4|5|6|7\n8\n", "host=a/empty": "", "host=a/header": "Date|Time\n",
        "host=b/x": "\n\nUser|user|Date\n1|2|3\n", "host=b/y": "Date||Date\n1|2|3\n", "host=c/x": "Date|Time|User\nDate|Time|User\n1||\n",
    }
    for name, text in exports.items():
        _write(os.path.join(base, name), text)
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(batch)
    spark.conf.set(batch, "2")
    try:
        df = read_timeline_csv(spark, base)
        rows = sorted((r.host, r.src_file, r.src_line, r.Date, r.Time, r.User) for r in df.collect())
    finally:
        spark.conf.set(batch, old)
    assert rows == [
        ("a", "/x", 1, "1", "2", "3"), ("a", "/x", 2, None, None, " "), ("a", "/x", 3, "4", "5", "6"), ("a", "/x", 4, "8", None, None),
        ("b", "/x", 1, "3", None, "1"), ("b", "/y", 1, "1", None, None), ("c", "/x", 1, "Date", "Time", "User"), ("c", "/x", 2, "1", None, None),
    ]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan csv") == 1 and "Exchange" not in plan


def test_an_empty_log_folder_gives_an_empty_table(spark):
    from fleetsleuth.plans.eventlogs import consolidate_log_folder

    benign = spark.createDataFrame([], "LogName string, Id string")
    logs = consolidate_log_folder(spark, tempfile.mkdtemp(prefix="logs-"), benign)
    assert logs.count() == 0 and {"export_id", "host", "Message", "Event_ID", "Project"} <= set(logs.columns)
