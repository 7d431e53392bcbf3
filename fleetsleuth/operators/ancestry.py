"""Process ancestry: depth and root ancestor of every scanned process.

Parent links are followed by pointer jumping: every round, each process
replaces its ancestor pointer with its ancestor's pointer and adds up the
distance, so chains of length L resolve in about log2(L) joins.  Processes
on a parent cycle, or below one, never reach a root and get null results.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsleuth.session import checkpoint


def parent_links(procs: DataFrame) -> DataFrame:
    """Each process with ``parent``: the least other line of its report whose pid is its ppid.

    Candidates are reduced to the two least lines per (report, pid) first,
    so many processes sharing a pid never pair up with each other.
    """
    first = procs.groupBy("report_id", "pid").agg(F.min("line_no").alias("_l1"))
    second = (
        procs.join(first, ["report_id", "pid"])
        .groupBy("report_id", "pid", "_l1")
        .agg(F.min(F.when(F.col("line_no") > F.col("_l1"), F.col("line_no"))).alias("_l2"))
        .select(F.col("report_id").alias("_r"), F.col("pid").alias("_ppid"), "_l1", "_l2")
    )
    linked = procs.join(
        second, (procs.report_id == second._r) & (procs.ppid == second._ppid), "left"
    )
    parent = F.when(F.col("_l1") != F.col("line_no"), F.col("_l1")).otherwise(F.col("_l2"))
    return linked.withColumn("parent", parent).drop("_r", "_ppid", "_l1", "_l2")


def process_ancestry(procs: DataFrame) -> DataFrame:
    """Add ``depth`` and ``root_pid`` to each process row.

    ``procs`` has ``report_id``, ``line_no``, ``pid`` (non-null) and ``ppid``.
    A process without a parent has depth 0 and is its own root.
    """
    linked = checkpoint(parent_links(procs))
    largest = linked.groupBy("report_id").count().agg(F.max("count")).first()[0] or 1
    rounds = max(1, math.ceil(math.log2(largest)) + 1)

    state = linked.select(
        "report_id", "line_no", F.col("parent").alias("anc"),
        F.when(F.col("parent").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("dist"),
    )
    for _ in range(rounds):
        t = state.select(
            F.col("report_id").alias("_r"), F.col("line_no").alias("_l"),
            F.col("anc").alias("_anc"), F.col("dist").alias("_dist"),
        )
        jumped = state.join(t, (state.report_id == t._r) & (state.anc == t._l), "left")
        moves = F.col("_anc").isNotNull()
        state = checkpoint(
            jumped.select(
                "report_id",
                "line_no",
                F.when(moves, F.col("_anc")).otherwise(F.col("anc")).alias("anc"),
                F.when(moves, F.col("dist") + F.col("_dist")).otherwise(F.col("dist")).alias("dist"),
                moves.alias("moved"),
            )
        )
        if state.filter("moved").isEmpty():
            break

    roots = linked.select(
        F.col("report_id").alias("_r"), F.col("line_no").alias("_l"),
        F.col("parent").alias("_root_parent"), F.col("pid").alias("_root_pid"),
    )
    final = state.join(roots, (state.report_id == roots._r) & (state.anc == roots._l), "left")
    at_root = F.col("anc").isNull()
    reached = F.col("_l").isNotNull() & F.col("_root_parent").isNull()
    final = final.select(
        "report_id",
        "line_no",
        F.when(at_root, F.lit(0)).when(reached, F.col("dist")).cast("int").alias("depth"),
        F.col("_root_pid").alias("_rp"),
        at_root.alias("_self"),
        reached.alias("_reached"),
    )
    out = linked.join(final, ["report_id", "line_no"])
    return out.withColumn(
        "root_pid",
        F.when(F.col("_self"), F.col("pid")).when(F.col("_reached"), F.col("_rp")).cast("int"),
    ).drop("_rp", "_self", "_reached", "parent")
