"""File-integrity jobs agree with reference SQL, Python digests and the quantile bound."""

from __future__ import annotations

import math

import pytest
from fleetsleuth.plans import integrity_sql as sql


def _fnv1(data: bytes) -> int:
    h = 2166136261
    for b in data:
        h = (h * 16777619) % (1 << 32)
        h ^= b
    return h


def test_fnv1_known_values(spark):
    from pyspark.sql import functions as F

    from fleetsleuth.operators.integrity import fnv1_32

    df = spark.createDataFrame([(b"",), (b"a",), (b"abc",), (None,), (bytes(range(256)),)], "content binary")
    got = [r[0] for r in df.select(fnv1_32(F.col("content"))).collect()]
    assert got == [2166136261, 84696446, 1134309195, None, _fnv1(bytes(range(256)))]
