"""Report files are numbered alike however Spark splits them, and process lines keep names with spaces."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetsleuth.plans.memory import discover_processes
from fleetsleuth.sources.reports import read_report_lines, report_lines

# Made-up report texts.
VIEW = (
    "Report\nOffset(P) Name PID pslist psscan thrdproc pspcid csrss session deskthrd\n------ ------ -----\n------\n"
    "0x1 my  own tool 7.exe   12 True False True True True False True  \n0x2 a.exe 13 True True True True True True True\n"
    "0x3 broken 14 True\n-------\n\n"
)
LIST = "x\r\nheader\r\n--------\r\n0x1 a b 1 2 3 4 2024-01-02 03:04:05 UTC+0000\r\n0x2 c 5 6 7 8 2024-01-02 03:04:05 UTC+0000   2024-13-02 03:04:05 UTC+0000\r"
BODIES = {1: ("psxview", VIEW), 2: ("pslist", LIST), 3: ("psscan", ""), 4: ("psscan", "\n"), 5: ("getsids", "é\n" * 3000 + "last\r"), 6: ("psscan", "a\n\r\n")}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    root = tmp_path_factory.mktemp("reports")
    for number, (plugin, body) in BODIES.items():
        place = root / "host=w 1" / f"plugin={plugin}"
        place.mkdir(parents=True, exist_ok=True)
        (place / f"{number}.txt").write_bytes(body.encode())
    return str(root)


@pytest.mark.parametrize("split_bytes", [64, 1000, 128 << 20])
def test_numbers_do_not_depend_on_splits(spark, folder, split_bytes):
    rows = [(i, "w 1", plugin, body) for i, (plugin, body) in BODIES.items()]
    whole = report_lines(spark.createDataFrame(rows, "report_id long, host string, plugin string, body string"), keep=("report_id", "host", "plugin"))
    settings = {"spark.sql.files.maxPartitionBytes": split_bytes, "spark.sql.files.openCostInBytes": 0}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        lines = read_report_lines(spark, folder)
        assert sorted(map(tuple, lines.collect())) == sorted(map(tuple, whole.collect()))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_named_and_typed_columns(spark, folder):
    start = dt.datetime(2024, 1, 2, 3, 4, 5)
    assert sorted(tuple(r)[1:] for r in discover_processes(spark, folder).collect()) == [
        (1, "psxview", 4, "0x1", "my  own tool 7.exe", 12, None, None, None, ["psscan", "session"]),
        (1, "psxview", 5, "0x2", "a.exe", 13, None, None, None, []),
        (2, "pslist", 3, "0x1", "a b", 1, 2, start, None, None),
        (2, "pslist", 4, "0x2", "c", 5, 6, start, None, None),
    ]
