"""Rules that are easy to break: watchlist terms, record ends, CSV headers, body cuts and uneven evidence."""

from __future__ import annotations


import pytest

from fleetsleuth.functions.csvtext import csv_records
from fleetsleuth.functions.text import to_int
from fleetsleuth.operators.findings import robust_scores
from fleetsleuth.operators.memory import report_body_after_dashes
from fleetsleuth.operators.timeline import filter_watchlist
from fleetsleuth.plans import memory, streams
from fleetsleuth.session import new_output_dir, read_table


def _hits(spark, values, terms):
    df = spark.createDataFrame([(v,) for v in values], "name string")
    return [r.name for r in filter_watchlist(df, terms, cols=("name",)).orderBy("name").collect()]


def test_references_stay_within_their_term(spark):
    assert _hits(spark, ["xyxy", "aazz", "xyaa"], [r"(aa)zz", r"(xy)\1"]) == ["aazz", "xyxy"]


def test_invalid_terms_are_refused_even_if_they_fit_together(spark):
    with pytest.raises(ValueError, match="regular expression"):
        _hits(spark, ["ab"], ["(ab", "zz)"])


def test_escaped_spaces_match_white_space(spark):
    assert _hits(spark, ["a\tb", "a b", "a\\ b", "ab"], [r"a\ b"]) == ["a\tb", "a b"]


def test_long_watchlists_are_allowed(spark):
    assert _hits(spark, ["term9999x", "none"], [f"term{i}x" for i in range(12_000)]) == ["term9999x"]


def test_a_lone_cr_does_not_end_a_record():
    assert csv_records('a,b\rc\r\n"x\r\ny",z\n') == [["a", "b\rc"], ["x\r\ny", "z"]]


def test_integers_end_at_the_last_digit(spark):
    df = spark.createDataFrame([("12",), ("12\n",), ("-3",), ("",)], "v string").select(to_int("v").alias("n"))
    assert [r.n for r in df.collect()] == [12, None, -3, None]


def test_report_bodies_start_below_the_first_rule(spark):
    # Made-up reports.
    bodies = ["top\n------ -----\n-----\r\na\n\n------\nb\r\n", "no rule\nx", "------\n-----", "------\nlast", None]
    reports = spark.createDataFrame([(i, "h", "p", "f", b) for i, b in enumerate(bodies)], "report_id long, host string, plugin string, path string, body string")
    got = [(r.report_id, r.line_no, r.line) for r in report_body_after_dashes(reports).orderBy("report_id", "line_no").collect()]
    assert got == [(0, 3, "a"), (0, 4, ""), (0, 5, "------"), (0, 6, "b"), (3, 1, "last")]
    assert "Exchange" not in report_body_after_dashes(reports)._jdf.queryExecution().executedPlan().toString()


def test_missing_evidence_is_not_odd(spark):
    # Made-up activity: most hosts have one kind of evidence only, and one host is busy.
    rows = [(f"h{i}", 100.0 + i if i % 3 else None, 10.0 + i % 4 if i % 5 == 0 else None) for i in range(40)]
    df = spark.createDataFrame([*rows, ("busy", 90_000.0, None)], "host string, a double, b double")
    assert [r.host for r in robust_scores(df, ["a", "b"]).collect() if r.is_outlier] == ["busy"]


def test_streams_read_tables_stored_as_folders(spark, small_dir):
    folder = new_output_dir(spark, "parts")
    for name in ("timeline_rows", "log_exports", "prefetch_seen", "prefetch_known"):
        read_table(spark, small_dir, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for job in (
        streams.stream_suspicious_executables,
        streams.stream_timeline_ingest,
        streams.stream_prefetch_alerts,
        streams.stream_event_counts_hourly,
        streams.stream_distinct_event_records,
    ):
        assert job(spark, folder).count() == job(spark, small_dir).count() > 0


def test_hidden_process_prefetch(spark, mid_dir):
    rows = memory.hidden_process_prefetch(spark, mid_dir).collect()
    assert rows and len({(r.report_id, r.line_no, r.pf_name) for r in rows}) == len(rows)
    seen = {(r.host, r.path.replace("/", "\\").split("\\")[-1]) for r in read_table(spark, mid_dir, "prefetch_seen").collect()}
    for r in rows:
        assert (r.host, r.pf_name) in seen
        assert r.pf_name.upper() == f"{r.name}-{r.pf_hash}.pf".upper()


def test_command_watchlist_hits(spark, mid_dir):
    hits = memory.command_watchlist_hits(spark, mid_dir)
    history = memory.command_history(spark, mid_dir)
    assert hits.columns == history.columns
    assert 0 < hits.count() < history.count()
    assert hits.exceptAll(history).count() == 0
