"""Per-host roll-ups across assessments, and a fleet-relative outlier score.

Both work on small per-host tables built by partial aggregation from the
evidence, so only one row per host and assessment is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def host_findings(hosts: DataFrame, assessments: dict[str, DataFrame], snapshot_date: str) -> DataFrame:
    """One row per host with ``struct<n_findings>`` per assessment, null when the host has none.

    ``assessments`` maps a name to that assessment's finding rows (with a
    ``host`` column).  Counts are combined per host on the map side and
    stacked into one table before a single grouping.
    """
    counts = [
        rows.groupBy("host").agg(F.count(F.lit(1)).alias("n")).withColumn("kind", F.lit(name))
        for name, rows in assessments.items()
    ]
    known = hosts.select("host", F.lit(None).cast("long").alias("n"), F.lit(None).cast("string").alias("kind"))
    stacked = reduce(lambda a, b: a.unionByName(b), counts, known)
    aggs = []
    for name in assessments:
        n = F.max(F.when(F.col("kind") == name, F.col("n")))
        aggs.append(n.alias(f"_{name}"))
    per_host = stacked.groupBy("host").agg(*aggs)
    return per_host.select(
        "host",
        F.to_date(F.lit(snapshot_date)).alias("snapshot_date"),
        *[
            F.when(F.col(f"_{name}").isNotNull(), F.struct(F.col(f"_{name}").alias("n_findings"))).alias(name)
            for name in assessments
        ],
    )


def robust_scores(features: DataFrame, names: list[str], threshold: float = 3.5) -> DataFrame:
    """Robust z-scores of per-host features against the fleet, and an outlier flag.

    Each feature is taken as ``log1p`` of its value; its fleet median and
    median absolute deviation (MAD) come from two small aggregations whose
    few numbers are used as literals.  ``score`` is the largest absolute
    z-score, ``top_feature`` the feature that gives it, and ``is_outlier``
    marks scores above ``threshold``.  A feature whose MAD is zero scores
    by its distance from the median in units of 1.  A null feature neither
    scores nor counts towards the fleet's figures.
    """
    logged = features.select("host", *[F.log1p(F.col(n)).alias(n) for n in names])
    med = logged.agg(*[F.percentile_approx(n, 0.5, 10_000).alias(n) for n in names]).first()
    mad = logged.agg(
        *[F.percentile_approx(F.abs(F.col(n) - F.lit(med[n] or 0.0)), 0.5, 10_000).alias(n) for n in names]
    ).first()

    def z(n: str) -> Column:
        scale = 1.4826 * (mad[n] or 0.0)
        return (F.col(n) - F.lit(med[n] or 0.0)) / F.lit(scale if scale > 0 else 1.0)

    zs = logged.select("host", *[F.abs(z(n)).alias(n) for n in names])
    best = F.greatest(*[F.struct(F.col(n).alias("z"), F.lit(n).alias("feature")) for n in names])
    scored = zs.select("host", best.alias("_b"))
    return features.join(scored, "host").select(
        *features.columns,
        F.round(F.col("_b.z"), 4).alias("score"),
        F.col("_b.feature").alias("top_feature"),
        F.coalesce(F.col("_b.z") > threshold, F.lit(False)).alias("is_outlier"),
    )


def program_prevalence(sightings: dict[str, DataFrame], known: DataFrame) -> DataFrame:
    """On how many hosts each program is seen, over all sources and in each of them.

    ``sightings`` maps a source's name to rows of (host, program); names that
    do not end in ``.exe`` are left out and the rest compare in upper case.
    Sightings are reduced to one row per program and host before hosts are
    counted, so a program that runs everywhere makes no large group.
    """
    rows = reduce(
        lambda a, b: a.unionByName(b),
        [df.select("host", "program", F.lit(source).alias("source")) for source, df in sightings.items()],
    ).filter(F.col("program").rlike(r"(?i)\.exe\z"))
    seen_in = [F.max(F.when(F.col("source") == s, 1).otherwise(0)).alias(f"n_{s}") for s in sightings]
    per_host = rows.groupBy(F.upper("program").alias("program"), "host").agg(*seen_in)
    counts = per_host.groupBy("program").agg(F.count("*").alias("n_hosts"), *[F.sum(f"n_{s}").alias(f"n_{s}") for s in sightings])
    listed = known.select(F.col("exe_name").alias("program"), F.lit(True).alias("_known")).distinct()
    return counts.join(listed, "program", "left").withColumn("known", F.coalesce("_known", F.lit(False))).drop("_known")


def case_timeline(evidence: dict[str, list[DataFrame]]) -> DataFrame:
    """Distinct (host, ts, source, kind, detail) of all evidence that has a time.

    ``evidence`` maps a source's name to frames of (host, ts, kind, detail).
    """
    rows = [df.select("host", "ts", F.lit(source).alias("source"), "kind", "detail") for source, dfs in evidence.items() for df in dfs]
    return reduce(lambda a, b: a.unionByName(b), rows).filter(F.col("ts").isNotNull()).distinct()
