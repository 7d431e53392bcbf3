"""Whitening of embeddings along the directions in which they vary most.

The directions are eigenvectors of the covariance of all different vectors.
They are found by contour integration: an eigenvalue interval gets a circle in
the complex plane around it, and solving shifted systems at a few points of
the circle, summed up with quadrature weights, projects any block of vectors
onto the eigenvectors of the interval.  A Rayleigh-Ritz step then reads them
off.  How many eigenvalues an interval holds is known beforehand from the
signs in factored shifted matrices (their inertia), so none can be missed.

Spark counts and sums over all vectors, in integers and so without rounding;
only a matrix of dimensions by dimensions comes to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsleuth.llm.vectors import LARGEST, as_lists, map_integers, usual_length
from fleetsleuth.session import new_output_dir, read_table

COMPONENTS = 4
CONTOUR_POINTS = 12
_MOST = 1 << 62  # partial sums are handed on before they reach this


class Moments(NamedTuple):
    """Number of vectors, their sums by dimension, and their covariance times n², all exact."""

    n: int
    sums: list[int]
    scatter: np.ndarray

    @property
    def covariance(self) -> np.ndarray:
        return (self.scatter / self.n**2).astype(float)


def values_above(matrix: np.ndarray, bound: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``bound``.

    By Sylvester's law that is the number of positive pivots of the shifted
    matrix; pivots are chosen by Bunch and Parlett's rule, one or two rows at a time.
    """
    a = matrix - bound * np.eye(len(matrix))
    positive = 0
    while len(a):
        size = np.abs(a)
        i = int(np.argmax(size.diagonal()))
        r, s = np.unravel_index(int(np.argmax(size - np.diag(size.diagonal()))), a.shape)
        if size[i, i] >= 0.64 * size[r, s]:
            if a[i, i] == 0:
                return positive
            rows, positive = [i], positive + int(a[i, i] > 0)
        else:  # such a pair has one positive and one negative eigenvalue
            rows, positive = [r, s], positive + 1
        rest = np.delete(np.arange(len(a)), rows)
        side = a[np.ix_(rest, rows)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(a[np.ix_(rows, rows)], side.T)
    return positive


def _edge(matrix: np.ndarray, count: int, low: float, high: float) -> tuple[float, float]:
    """Two close bounds, the first with at least ``count`` eigenvalues above it, the second with fewer."""
    while high - low > 0.01 * high:
        middle = (low + high) / 2
        low, high = (middle, high) if values_above(matrix, middle) >= count else (low, middle)
    return low, high


def values_in_interval(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between two bounds, largest first, and their unit eigenvectors as columns."""
    d = len(matrix)
    places, weights = np.polynomial.legendre.leggauss(CONTOUR_POINTS)
    turns = np.exp(0.5j * np.pi * (1 - places))
    centre, radius = (low + high) / 2, (high - low) / 2
    width = min(d, 2 * count + 4)
    while True:
        block = np.random.default_rng(width).standard_normal((d, width))
        error = np.inf
        while True:
            # Points below the real axis add the conjugate, so the upper half and real parts do.
            block = sum(w * np.real(radius * t * np.linalg.solve((centre + radius * t) * np.eye(d) - matrix, block)) for w, t in zip(weights, turns))
            basis, _ = np.linalg.qr(block)
            values, mix = np.linalg.eigh(basis.T @ matrix @ basis)
            block, inside = basis @ mix, (values > low) & (values < high)
            before, error = error, np.abs(matrix @ block[:, inside] - block[:, inside] * values[inside]).max(initial=0.0)
            if error >= before / 2:  # down to rounding
                break
        if inside.sum() == count:
            return values[inside][::-1], block[:, inside][:, ::-1]
        if width == d:
            raise ArithmeticError(f"found {inside.sum()} of {count} eigenvalues")
        width = min(d, 2 * width)


def principal_directions(matrix: np.ndarray, count: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance matrix and their unit eigenvectors as columns.

    At most ``count``; directions without spread, up to rounding, are left out.
    """
    top = float(np.abs(matrix).sum(axis=1).max(initial=0.0)) * 1.01
    floor = top * len(matrix) * 1e-14
    count = min(count, values_above(matrix, floor)) if top > 0 else 0
    if not count:
        return np.zeros(0), np.zeros((len(matrix), 0))
    _, high = _edge(matrix, 1, floor, top)
    low, _ = _edge(matrix, count, floor, high)
    values, vectors = values_in_interval(matrix, low, high * 1.01, values_above(matrix, low))
    return values[:count], vectors[:, :count]


def different_vectors(rows: DataFrame, dimensions: int) -> DataFrame:
    """(x): every integer vector once, stored as a table, since it is read twice."""

    def integers(batches: Iterator) -> Iterator[pa.RecordBatch]:
        for _, x in batches:
            yield pa.RecordBatch.from_arrays([as_lists(x, pa.int32())], names=["x"])

    path = new_output_dir(rows.sparkSession, "different-vectors")
    map_integers(rows, dimensions, integers, "x array<int>").distinct().write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _matrices(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[np.ndarray]:
    for batch in batches:
        yield batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions).astype(np.int64)


def moments(different: DataFrame, dimensions: int) -> Moments:
    """Exact moments of the vectors; a task hands on one row of sums for each dimension."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts():
            total, n, held = np.zeros((dimensions, dimensions + 1), dtype=np.int64), 0, 0
            for whole in _matrices(batches, dimensions):
                largest = max(1, int(np.abs(whole).max(initial=0)))
                step = max(1, _MOST // 2 // largest**2)
                for x in (whole[i : i + step] for i in range(0, len(whole), step)):
                    if held + len(x) * largest**2 > _MOST:
                        yield total, n
                        total, n, held = np.zeros_like(total), 0, 0
                    held += len(x) * largest**2
                    n += len(x)
                    exact_floats = len(x) * largest**2 < 1 << 53  # then the fast product has no rounding
                    total[:, :-1] += (x.astype(float).T @ x.astype(float)).astype(np.int64) if exact_floats else x.T @ x
                    total[:, -1] += x.sum(axis=0)
            yield total, n

        for total, n in parts():
            columns = [pa.array(np.arange(dimensions, dtype=np.int32)), pa.array([n] * dimensions, type=pa.int64()), as_lists(total, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["i", "n", "sums"])

    parts = different.mapInArrow(sums, "i int, n bigint, sums array<bigint>")
    exact = [F.sum(F.col("sums")[j].cast("decimal(38,0)")) for j in range(dimensions + 1)]
    rows = sorted(parts.groupBy("i").agg(F.sum("n").alias("n"), F.array(*exact).alias("sums")).collect())
    n = rows[0].n if rows else 0
    table = np.array([[int(v) for v in r.sums] for r in rows], dtype=object).reshape(-1, dimensions + 1)
    return Moments(n, table[:, -1].tolist(), n * table[:, :-1] - np.outer(table[:, -1], table[:, -1]))


def identity_error(different: DataFrame, mean: np.ndarray, weights: np.ndarray, n: int) -> float:
    """How far the covariance of the whitened vectors is from the identity, in its worst entry."""
    dimensions, count = weights.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, count + 1))
        for x in _matrices(batches, dimensions):
            white = (x - mean) @ weights
            total += white.T @ np.column_stack([white, np.ones(len(white))])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(count, dtype=np.int32)), as_lists(total, pa.float64())], names=["i", "sums"])

    parts = different.mapInArrow(sums, "i int, sums array<double>")
    rows = sorted(parts.groupBy("i").agg(F.array(*[F.sum(F.col("sums")[j]) for j in range(count + 1)]).alias("sums")).collect())
    total = np.array([r.sums for r in rows]) / n
    return float(np.abs(total[:, :-1] - np.outer(total[:, -1], total[:, -1]) - np.eye(count)).max())


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error): each usable vector along each component.

    Vectors that are null, hold null, NaN or infinite entries, or differ in
    length from most others are left out.  An entry c counts as the integer
    floor(256 c).  The ``n`` different vectors set mean and components;
    repeated rows don't weigh more, but each gets its rows.  ``deviation`` is
    the sum of (n x - sum)² over the dimensions, null beyond 64 bits.
    Components are numbered from 1 by falling variance, whose share of the
    whole is ``explained``.  Fewer are given when the vectors vary in fewer
    directions, so equal vectors, or none, give no rows.
    """
    dimensions = usual_length(vectors, vector_col)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    different = different_vectors(rows, dimensions) if dimensions else None
    found = moments(different, dimensions) if dimensions else None
    if not found or not found.n:
        return rows.sparkSession.createDataFrame([], schema)
    covariance = found.covariance
    values, directions = principal_directions(covariance, components)
    if not len(values):
        return rows.sparkSession.createDataFrame([], schema)
    n, sums = found.n, found.sums
    mean, weights, explained = np.array([s / n for s in sums]), directions / np.sqrt(values), values / covariance.trace()
    error = identity_error(different, mean, weights, n)
    high, low = (np.array(part, dtype=np.int64) for part in zip(*(divmod(s, LARGEST) for s in sums)))
    square = sum(s * s for s in sums)

    def project(batches: Iterator) -> Iterator[pa.RecordBatch]:
        count = len(values)
        for ids, x in batches:
            own, cross_high, cross_low = (x * x).sum(axis=1).tolist(), (x @ high).tolist(), (x @ low).tolist()
            deviation = [n * n * a - 2 * n * (b * LARGEST + c) + square for a, b, c in zip(own, cross_high, cross_low)]
            each = np.repeat(np.arange(len(x)), count)
            columns = [
                ids.take(pa.array(each)),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), n)),
                pa.array([v if v < 1 << 63 else None for v in deviation], type=pa.int64()).take(pa.array(each)),
                pa.array(((x - mean) @ weights).ravel()),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(each), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return map_integers(rows, dimensions, project, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along the four directions in which they vary most, each scaled to unit variance."""
    return whiten(read_table(spark, data_dir, "embeddings")).withColumnRenamed("id", "vec_id")
