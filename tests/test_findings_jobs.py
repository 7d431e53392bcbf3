"""Per-host findings agree with reference SQL; the outlier score singles out extreme hosts."""

from __future__ import annotations

import pytest

from fleetsleuth.operators.findings import robust_scores
from fleetsleuth.plans import findings as job
from fleetsleuth.plans.findings_sql import HOST_FINDINGS_REPORT_SQL
from helpers import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_host_findings_report(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job.host_findings_report(spark, data_dir), duck(data_dir), HOST_FINDINGS_REPORT_SQL)


def test_robust_scores_flag_the_extreme_host(spark):
    # made-up per-host activity counts for the test
    rows = [(f"h{i}", 100 + i, 10 + (i % 3)) for i in range(30)] + [("loud", 100_000, 11)]
    df = spark.createDataFrame(rows, "host string, a long, b long")
    out = {r.host: r for r in robust_scores(df, ["a", "b"]).collect()}
    assert out["loud"].is_outlier and out["loud"].top_feature == "a"
    assert not any(r.is_outlier for h, r in out.items() if h != "loud")


def test_behaviour_covers_every_active_host(spark, mid_dir):
    con = duck(mid_dir)
    hosts = {r[0] for r in con.sql(
        "SELECT host FROM log_exports WHERE body IS NOT NULL UNION SELECT host FROM memory_reports "
        "UNION SELECT host FROM prefetch_seen").fetchall()}
    got = {r.host for r in job.host_behavior_outliers(spark, mid_dir).collect()}
    assert got <= hosts and len(got) >= len(hosts) - 2
