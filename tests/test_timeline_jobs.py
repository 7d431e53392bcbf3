"""Timeline jobs agree with their reference SQL on the evidence tables."""

from __future__ import annotations

import pytest

from fleetsleuth.plans import timeline as plans
from fleetsleuth.plans import timeline_sql as sql
from helpers import assert_same_rows, duck

CASES = [
    ("read_timeline", sql.READ_TIMELINE_SQL),
    ("normalize_timeline", sql.NORMALIZE_TIMELINE_SQL),
    ("timeline_row_index", sql.TIMELINE_ROW_INDEX_SQL),
    ("filter_index_range", sql.FILTER_INDEX_RANGE_SQL),
    ("filter_time_range", sql.FILTER_TIME_RANGE_SQL),
    ("read_watchlist", sql.READ_WATCHLIST_SQL),
    ("filter_watchlist", sql.FILTER_WATCHLIST_SQL),
    ("filter_creation_events", sql.FILTER_CREATION_EVENTS_SQL),
    ("filter_core_extensions", sql.FILTER_CORE_EXTENSIONS_SQL),
    ("filter_default_extensions", sql.FILTER_DEFAULT_EXTENSIONS_SQL),
    ("suspicious_executables", sql.SUSPICIOUS_EXECUTABLES_SQL),
    ("timestomp_candidates", sql.TIMESTOMP_CANDIDATES_SQL),
    ("untrusted_executables_window", sql.UNTRUSTED_EXECUTABLES_WINDOW_SQL),
    ("out_of_order_events", sql.OUT_OF_ORDER_EVENTS_SQL),
    ("timeline_triage", sql.TIMELINE_TRIAGE_SQL),
    ("timeline_triage_cli", sql.TIMELINE_TRIAGE_CLI_SQL),
    ("write_csv_export", sql.WRITE_CSV_EXPORT_SQL),
]


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, request, folder, name, query):
    data_dir = request.getfixturevalue(folder)
    df = getattr(plans, name)(spark, data_dir)
    assert_same_rows(df, duck(data_dir), query)


def test_row_index_is_dense_per_host(spark, odd_dir):
    from pyspark.sql import functions as F

    df = plans.timeline_row_index(spark, odd_dir)
    stats = df.groupBy("host").agg(
        F.count("*").alias("n"), F.min("row_index").alias("lo"), F.max("row_index").alias("hi"),
        F.countDistinct("row_index").alias("d"),
    ).collect()
    for r in stats:
        assert r.lo == 0 and r.hi == r.n - 1 and r.d == r.n


def test_row_index_does_not_depend_on_blocks(spark, odd_dir):
    from fleetsleuth.operators.timeline import add_row_index

    rows = plans.normalize_timeline(spark, odd_dir)
    a = add_row_index(rows, block_lines=7)
    b = add_row_index(rows.repartition(13))
    key = ["host", "src_file", "src_line", "row_index"]
    assert sorted(a.select(*key).collect()) == sorted(b.select(*key).collect())


def test_out_of_order_blocks_carry_previous_time(spark, odd_dir):
    from fleetsleuth.operators.timeline import out_of_order_events

    rows = plans.normalize_timeline(spark, odd_dir)
    small_blocks = out_of_order_events(rows, block_lines=5)
    assert_same_rows(small_blocks, duck(odd_dir), sql.OUT_OF_ORDER_EVENTS_SQL)


def test_approx_distinct_filenames_within_error(spark, mid_dir):
    df = plans.approx_distinct_filenames(spark, mid_dir)
    con = duck(mid_dir)
    exact = dict(con.sql("SELECT host, count(DISTINCT \"Filename\") FROM timeline_rows GROUP BY host").fetchall())
    got = {r.host: r.approx_distinct for r in df.collect()}
    assert set(got) == set(exact)
    for h, n in exact.items():
        assert abs(got[h] - n) <= 0.05 * n


def test_sequence_archive_round_trip(spark, small_dir):
    import json

    df = plans.timeline_sequence_archive(spark, small_dir)
    rows = plans.timeline_triage_result(spark, small_dir)
    assert df.count() == rows.count()
    first = json.loads(df.first().value)
    assert "host" in first and "row_index" in first
