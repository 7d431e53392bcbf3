"""Whitened vectors equal those of a plain eigendecomposition over the same integers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from fleetsleuth.llm import whitening as W

SCHEMA = "vec_id long, embedding array<float>, id string, component int"


@pytest.mark.parametrize("spectrum", [[9, 5, 4, 1, 0.1], [3, 3, 3, 3, 3], [1e6, 1, 1e-3, 1e-3, 0], [2, 2, 1, 1, 1, 1, 1, 0, 0], list(np.linspace(1, 2, 64)), [7]])
def test_directions_of_known_matrices(spectrum):
    d = len(spectrum)
    basis, _ = np.linalg.qr(np.random.default_rng(d).standard_normal((d, d)))
    matrix = basis @ np.diag(spectrum) @ basis.T
    matrix = (matrix + matrix.T) / 2
    expected = [v for v in sorted(spectrum, reverse=True)[:4] if v > 0]
    values, vectors = W.principal_directions(matrix)
    assert np.allclose(values, expected, rtol=1e-8, atol=1e-12 * max(spectrum))
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * max(spectrum))
    assert np.allclose(vectors.T @ vectors, np.eye(len(expected)), atol=1e-12)
    for bound in (0.5, 1.0001, 2.5, 6, 1e5):
        assert W.values_above(matrix, bound) == sum(v > bound for v in spectrum)


def check(rows, found):
    kept = [(i, [math.floor(256 * float(np.float32(c))) for c in v]) for i, v in rows]
    fit = np.array(sorted({tuple(x) for _, x in kept}), dtype=object)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.astype(float).T, bias=True))
    total, components = values.sum(), min(4, int((values > 1e-9 * values[-1]).sum()))
    got = {}
    for r in found:
        got.setdefault((r.id, r.deviation), {})[r.component] = r.whitened
        assert r.n == n and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[-r.component] / total, rel=1e-9)
    assert len(found) == components * len(kept)
    expected = {(i, sum(int(n * a - s) ** 2 for a, s in zip(x, sums))): x for i, x in kept}
    assert got.keys() == expected.keys()
    for c in range(1, components + 1):
        plain = np.array([(np.array(x, dtype=float) - (sums / n).astype(float)) @ vectors[:, -c] / values[-c] ** 0.5 for x in expected.values()])
        ours = np.array([got[key][c] for key in expected])
        assert min(np.abs(plain - ours).max(), np.abs(plain + ours).max()) < 1e-8


@pytest.mark.parametrize("dimensions", [2, 3, 12])
def test_equals_plain_decomposition(spark, dimensions):
    rng = np.random.default_rng(dimensions)
    rows = [(i, (rng.standard_normal(dimensions) * np.arange(1, dimensions + 1) - 3).tolist()) for i in range(200)]
    rows += [(i + 200, rows[i % 5][1]) for i in range(100)]
    odd = [(900, None), (901, []), (902, [1.0]), (903, [None] * dimensions), (904, [math.inf] * dimensions), (905, [math.nan] * dimensions)]
    table = spark.createDataFrame([(*r, "x", 3) for r in rows + odd], SCHEMA)
    check(rows, W.whiten(table).collect())


def test_whole_table(spark, odd_dir):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()]
    usable = [(i, v) for i, v in rows if v and all(c is not None and math.isfinite(c) for c in v)]
    check(usable, W.whitened_embeddings(spark, odd_dir).withColumnRenamed("vec_id", "id").collect())


def test_nothing_to_whiten(spark):
    table = spark.createDataFrame([(1, [0.5, 1.0], "x", 3), (2, [0.5, 1.0], "x", 3), (3, None, "x", 3)], SCHEMA)
    for rows in (table, table.filter("vec_id = 3"), table.limit(0)):
        found = W.whiten(rows)
        assert found.columns == ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
        assert found.count() == 0


def test_large_entries_stay_exact(spark):
    big = [(1, [5e5, 1e5]), (2, [-5e5, 3e5]), (3, [4e5, 0.0])]
    check(big, W.whiten(spark.createDataFrame([(*r, "x", 3) for r in big], SCHEMA)).collect())
