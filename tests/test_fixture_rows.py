"""Small hand-built rows with known answers for the timeline, watchlist and prefetch rules."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetsleuth.operators import prefetch as PF
from fleetsleuth.operators import timeline as T
from fleetsleuth.operators.lookalike import find_lookalikes, name_variants
from fleetsleuth.schemas import TIMELINE_RAW_SCHEMA

# Made-up timeline export rows for the test (Date|Time|...|Desc|Filename|Inode).
EXPORT = r"""2016-12-02|23:59:59|UTC|B|FILE|NTFS|File Create|sys|SI|C:\Windows\System32\cmd.exe|cmd.exe|007
2016-12-03|00:00:00|UTC|B|FILE|NTFS|File Create|u1|SI|C:\Users\u1\drop.exe|drop.exe|11
2016-12-03|06:30:00|UTC|B|FILE|NTFS|File Create|u1|FN2|C:\Users\u1\drop.exe|drop.exe|11
12/3/2016|12:00:00|UTC|M|FILE|NTFS|File Modified|u1|SI|C:\Program Files\App\app.exe|app.exe|12
2016-12-04|00:00:00|UTC|C|FILE|NTFS|MFT Entry|u2|SI|C:\Temp\SVCH0ST.EXE|SVCH0ST.EXE|13
12-4-2016|12:00:00|UTC|M|FILE|NTFS|File Modified|u2|SI|C:\Temp\run.bat|run.bat|14
2016-12-04|12:00:01|UTC|A|FILE|NTFS|File Accessed|u2|SI|C:\Temp\hook.dll|hook.dll|15
2016-12-05|00:00:00|UTC|B|FILE|NTFS|File Create|u2|SI|C:\Temp\notanexe|notanexe|16
2016-12-01|08:00:00|UTC|MACB|FILE|NTFS|File Create|u2||C:\Temp\old.exe|old.exe|17
junk|junk|UTC|M|FILE|NTFS|File Modified|u2|SI||orphan.exe|18"""

# Made-up known-good baseline for the test.
BASELINE = [
    "known-good prefetch names",
    r"CMD.EXE-11111111.pf  C:\Windows\System32\cmd.exe",
    r"CMD.EXE-22222222.pf  C:\Windows\SysWOW64\cmd.exe",
    "win7 SVCHOST.EXE-33333333.pf",
    "MY_APP.EXE-44444444.pf",
]


@pytest.fixture(scope="module")
def rows(spark):
    data = []
    for i, line in enumerate(EXPORT.splitlines(), start=1):
        fields = [v if v != "" else "" for v in line.split("|")]
        data.append(("h1", "f1", i, *fields))
    raw = spark.createDataFrame(data, TIMELINE_RAW_SCHEMA)
    return T.add_row_index(T.normalize_timeline(raw)).cache()


def idx(df):
    return sorted(r.row_index for r in df.select("row_index").collect())


def test_unparseable_timestamps(rows):
    assert idx(rows.filter("event_ts IS NULL")) == [9]
    assert idx(rows) == list(range(10))


@pytest.mark.parametrize("closed,want", [("both", [1, 2, 3, 4]), ("left", [1, 2, 3]), ("neither", [2, 3]), ("right", [2, 3, 4])])
def test_index_range(rows, closed, want):
    assert idx(T.filter_index_range(rows, 1, 4, closed)) == want


def test_index_range_open_bounds(rows):
    assert idx(T.filter_index_range(rows, None, 2)) == [0, 1, 2]
    assert idx(T.filter_index_range(rows, 8)) == [8, 9]


def test_time_ranges(rows):
    assert idx(T.filter_time_range(rows, "2016-12-03", "2016-12-04", "00:00:00", "12:00:00")) == [1, 2, 3, 4, 5]
    assert idx(T.filter_time_range(rows, "2016-12-03", "2016-12-04")) == [1, 2, 3, 4]
    assert idx(T.filter_time_range(rows, "2016-12-03", "2016-12-04", whole_end_day=True)) == [1, 2, 3, 4, 5, 6]
    assert idx(T.filter_time_range(rows, end_date="2016-12-02")) == [8]
    with pytest.raises(ValueError):
        T.filter_time_range(rows, start_time="06:00:00")


def test_watchlist(spark, rows):
    from fleetsleuth.sources.timeline import read_watchlist

    lines = spark.createDataFrame([(1, "DROP\\.exe"), (2, ""), (3, "  Program Files\r")], "line_no int, line string")
    terms = read_watchlist(spark, lines)
    assert sorted(r.term for r in terms.collect()) == ["DROP\\.exe", "Program Files"]
    assert idx(T.filter_watchlist(rows, terms)) == [1, 2, 3]
    assert idx(T.filter_watchlist(rows, [])) == list(range(10))
    assert idx(T.filter_watchlist(rows, ["c:\\temp\\run"], literal=True)) == [5]


def test_simple_filters(rows):
    assert idx(T.filter_creation_events(rows)) == [0, 1, 2, 4, 7, 8]
    assert idx(T.filter_core_extensions(rows)) == [0, 1, 2, 3, 4, 6, 8, 9]
    assert idx(T.filter_default(rows)) == [3, 4, 5]
    assert idx(T.filter_suspicious_executables(rows)) == [1, 2, 4, 8, 9]
    assert idx(T.filter_suspicious_executables(rows, ("description",))) == [1, 2, 4, 8]
    assert idx(T.find_timestomp_candidates(rows)) == [1]
    assert idx(T.find_timestomp_candidates(rows, born="contains")) == [1, 8]


def test_trust_is_a_substring_test(spark):
    # made-up descriptions for the test
    df = spark.createDataFrame(
        [("C:\\Temp\\system32\\x.exe",), ("C:\\Temp\\x.exe ",), ("C:\\Temp\\x_exe",), ("C:\\a\\SYSTEM32\\b.EXE",), ("system32x.exe",)],
        "description string",
    ).withColumn("filename", F.lit(None).cast("string"))
    kept = [r.description for r in T.filter_suspicious_executables(df).collect()]
    assert kept == ["system32x.exe"]


def test_filters_commute_and_are_idempotent(rows):
    a = T.filter_default(T.filter_creation_events(rows))
    b = T.filter_creation_events(T.filter_default(T.filter_creation_events(rows)))
    assert idx(a) == idx(b)


def test_triage_combines_with_and(rows):
    out = T.triage_timeline(rows.drop("row_index"), default=False, suspicious=True, creation=True)
    assert idx(out) == [1, 2, 4, 8]


@pytest.fixture(scope="module")
def baseline(spark):
    lines = spark.createDataFrame([(i, line) for i, line in enumerate(BASELINE, start=1)], "line_no int, line string")
    return PF.parse_baseline(lines).cache()


def test_baseline_and_variants(baseline):
    assert baseline.count() == 4
    assert sorted(r.exe_name for r in PF.known_executables(baseline).collect()) == ["CMD.EXE", "MY_APP.EXE", "SVCHOST.EXE"]
    assert name_variants(PF.known_executables(baseline)).count() == 28


@pytest.mark.parametrize("match", ["exact", "contains"])
def test_prefetch_matching(spark, baseline, match):
    names = ["CMD.EXE-11111111.pf", "CMD.EXE-DEADBEEF.pf", "XCMD.EXE-55555555.pf", "MY_APP.EXE-44444444.pf", "OTHER.EXE-66666666.pf"]
    seen = PF.observed_prefetch(
        spark.createDataFrame([("h1", f"C:\\Windows\\Prefetch\\{n}") for n in names], "host string, path string")
    )
    matched = {r.pf_name for r in PF.match_known_prefetch(seen, PF.known_executables(baseline), match).collect()}
    flagged = {r.pf_name for r in PF.find_suspicious_prefetch(seen, baseline, match).collect()}
    if match == "exact":
        assert matched == {names[0], names[1], names[3]}
        assert flagged == {names[1]}
    else:
        assert matched == {names[0], names[1], names[2], names[3]}
        assert flagged == {names[1], names[2]}


def test_lookalike_on_fixture(rows, baseline):
    out = find_lookalikes(rows, PF.known_executables(baseline), "filename").collect()
    assert [(r.row_index, r.imitated, r.pos) for r in out] == [(4, "SVCHOST.EXE", 5)]
