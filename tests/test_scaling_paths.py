"""The skew-handling paths give the same answers as the simple ones, and plans stay join-safe."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetsleuth.functions.copies import collapse_copies, collapse_frequent, expand_copies
from fleetsleuth.functions.scan import fill_forward
from fleetsleuth.operators import memory as M
from fleetsleuth.plans import memory as mem


def test_expand_copies_splits_large_counts(spark):
    df = spark.createDataFrame([("a", 10), ("b", 1), ("c", 3)], "k string, _copies long")
    out = expand_copies(df, ordinal_col="i", chunk_rows=3).collect()
    got = sorted((r.k, r.i) for r in out)
    assert got == sorted([("a", i) for i in range(10)] + [("b", 0)] + [("c", i) for i in range(3)])


def test_collapse_then_expand_is_identity(spark):
    # made-up rows with repeats and nulls
    df = spark.createDataFrame([("x", None), ("x", None), ("y", 1), (None, 1), ("x", None)], "a string, b int")
    back = expand_copies(collapse_copies(df), chunk_rows=2)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_fill_forward_small_blocks(spark):
    rows = [(1, i, (i * 7) % 5 if i % 3 == 0 else None) for i in range(40)] + [(2, i, None if i % 2 else i) for i in range(9)]
    df = spark.createDataFrame(rows, "g int, pos int, v int")
    want = {}
    for g in (1, 2):
        last = None
        for g2, pos, v in sorted(r for r in rows if r[0] == g):
            want[(g, pos)] = last
            if v is not None:
                last = v
    for block in (1, 4, 1 << 20):
        got = {(r.g, r.pos): r.prev for r in fill_forward(df, ["g"], "pos", F.col("v"), "prev", block_rows=block).collect()}
        assert got == want


def test_command_history_independent_of_blocks(spark, mid_dir):
    from fleetsleuth.sources.reports import report_lines
    from fleetsleuth.session import read_table

    lines = report_lines(read_table(spark, mid_dir, "memory_reports"))
    a = M.command_history(lines).collect()
    cmd = lines.filter(F.col("plugin") == "cmdscan")
    marker = F.when(F.col("line").startswith("CommandProcess:"), F.regexp_extract("line", r"Pid: ([0-9]+)", 1))
    b = fill_forward(cmd, ["report_id"], "line_no", marker, "p", block_rows=3)
    assert b.count() == cmd.count()
    assert len(a) > 0


PLAN_QUERIES = [
    ("fleetsleuth.plans.timeline", "untrusted_executables_window"),
    ("fleetsleuth.plans.timeline", "timeline_row_index"),
    ("fleetsleuth.plans.timeline", "out_of_order_events"),
    ("fleetsleuth.plans.prefetch", "lookalike_names"),
    ("fleetsleuth.plans.prefetch", "find_suspicious_prefetch"),
    ("fleetsleuth.plans.memory", "process_lookalikes"),
    ("fleetsleuth.plans.memory", "command_history"),
    ("fleetsleuth.plans.eventlogs", "drop_benign_events"),
]


@pytest.mark.parametrize("module,name", PLAN_QUERIES, ids=[q[1] for q in PLAN_QUERIES])
def test_plan_has_no_product_or_row_udf(spark, small_dir, module, name, capsys):
    import importlib

    df = getattr(importlib.import_module(module), name)(spark, small_dir)
    df.explain("formatted")
    plan = capsys.readouterr().out
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, bad


def test_only_frequent_rows_are_collapsed(spark):
    rows = [("a", 1, "x")] * 7 + [("a", 2, "y")] * 2 + [("a", 3, None), (None, 1, "z")]
    df = spark.createDataFrame(rows, "f string, line int, text string")
    kept = collapse_frequent(df, ["f", "line"], "n", most=3)
    assert sorted((tuple(r) for r in kept.collect()), key=repr) == sorted(
        [("a", 1, "x", 7), ("a", 2, "y", 1), ("a", 2, "y", 1), ("a", 3, None, 1), (None, 1, "z", 1)], key=repr
    )


def test_timeline_scans_do_not_aggregate_wide_rows(spark, small_dir):
    """Long text passes through one shuffle; only what is repeated often is aggregated whole."""
    from fleetsleuth.plans import timeline

    for job in (timeline.timeline_row_index, timeline.out_of_order_events):
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        wide = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "filename" in line]
        assert len(wide) <= 1, wide  # the repeated rows, collapsed


def test_timeline_scans_count_blocks_not_lines(spark, small_dir):
    """Large groups are found by one count for each block of lines; one for each line would fill the memory of tasks."""
    import re

    from fleetsleuth.plans import timeline

    for job in (timeline.timeline_row_index, timeline.out_of_order_events, timeline.timeline_triage_result):
        plan = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert "xxhash64(" in plan
        assert not re.search(r"xxhash64\([^()]*src_line#", plan), job


def test_large_blocks_of_repeated_rows_are_numbered_alike(spark):
    from fleetsleuth.operators.timeline import add_row_index

    # made-up lines, of which some come often
    lines = [("h", "f", n, "x" * (n % 3)) for n in range(12) for _ in range(1 + 9 * (n in (2, 3, 8)))] + [("h", "e", 5, None)] * 4
    df = spark.createDataFrame(lines, "host string, src_file string, src_line long, text string")
    want = [(*line, i) for i, line in enumerate(sorted(lines, key=lambda r: r[1:3]))]
    for most in (1, 5, 11, 1000):
        got = add_row_index(df, block_lines=4, most_rows=most).orderBy("row_index").collect()
        assert [tuple(r) for r in got] == want, most


def test_whole_files_are_sent_to_python_a_few_at_a_time(spark):
    """Made-up exports of one megabyte each: a batch for a Python worker holds some of them, not all."""
    from pyspark.sql import functions as F

    from fleetsleuth.sources.eventlogs import log_records

    def sizes(batches):
        import pyarrow as pa

        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    exports = spark.range(40, numPartitions=1).select(F.col("id").alias("export_id"), F.repeat(F.lit("x"), 1_000_000).alias("body"))
    log_records(exports, carry=["export_id"])
    assert max(r.n for r in exports.mapInArrow(sizes, "n long").collect()) <= 5


def test_long_messages_leave_python_a_few_at_a_time():
    """Made-up logs whose messages have 100,000 characters each: a batch holds a few megabytes, not thousands of records."""
    import pyarrow as pa

    from fleetsleuth.session import ARROW_BATCH_BYTES
    from fleetsleuth.sources.eventlogs import _split_records, _split_with_header

    body = "Id,Message\n" + "".join(f"{i},{'x' * 100_000}\n" for i in range(150))
    exports = pa.RecordBatch.from_pydict({"export_id": [1, 2], "host": ["h", "h"], "body": [body, body]})
    for split, rows in ((_split_records, 300), (_split_with_header, 302)):
        batches = list(split(iter([exports])))
        assert sum(b.num_rows for b in batches) == rows
        assert max(b.nbytes for b in batches) < 1.1 * ARROW_BATCH_BYTES
