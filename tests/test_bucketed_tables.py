"""Updates of a stored table leave the files of untouched buckets alone."""

from __future__ import annotations

import datetime as dt
from fleetsleuth.sinks import tables as T

SCHEMA = "k long, v string"


def rows(spark, table):
    return {r.k: r.v for r in T.read_buckets(spark, table, SCHEMA).collect()}


def test_upsert_writes_touched_buckets_only(spark, tmp_path):
    table = str(tmp_path / "table")
    assert rows(spark, table) == {}
    T.upsert_batch(spark, table, spark.createDataFrame([(i, "old") for i in range(500)], SCHEMA), ["k"], 0)
    before = T.bucket_folders(spark, table)
    change = spark.createDataFrame([(3, "new"), (4, "new"), (1000, "new")], SCHEMA)
    T.upsert_batch(spark, table, change, ["k"], 1)
    expected = {i: "old" for i in range(500)} | {3: "new", 4: "new", 1000: "new"}
    assert rows(spark, table) == expected
    after = T.bucket_folders(spark, table)
    assert {b for b in after if after[b] != before.get(b)} == set(T.touched_buckets(change, "k"))
    T.upsert_batch(spark, table, spark.createDataFrame([(3, "replayed")], SCHEMA), ["k"], 1)
    assert rows(spark, table) == expected and T.bucket_folders(spark, table) == after
