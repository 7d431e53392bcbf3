"""Comparison helpers: a Spark result against DuckDB reference SQL, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def spark_rows(df, columns=None) -> list[tuple]:
    columns = columns or df.columns
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql: str, columns) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for rec in rel.fetchall():
        d = dict(zip(names, rec))
        out.append(tuple(_norm(d[c]) for c in columns))
    return out


def assert_same_rows(df, con, sql: str, columns=None, ordered: bool = False):
    columns = columns or df.columns
    got = spark_rows(df, columns)
    want = duck_rows(con, sql, columns)
    if ordered:
        assert got == want
        return
    g, w = Counter(got), Counter(want)
    missing = w - g
    extra = g - w
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(want)} expected; "
        f"missing {list(missing.items())[:3]}; extra {list(extra.items())[:3]}"
    )
