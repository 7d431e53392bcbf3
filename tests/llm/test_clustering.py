"""Clusters equal a plain k-means that compares every vector with every centroid."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from fleetsleuth.llm import clustering as C

SCHEMA = "vec_id long, embedding array<float>, id string, cluster int"


def plain_clusters(rows, clusters, rounds, dimensions):
    kept = []
    for vec_id, vector in rows:
        if vector and len(vector) == dimensions and all(c is not None and math.isfinite(c) for c in vector):
            kept.append((vec_id, [math.floor(256 * float(np.float32(c))) for c in vector]))
    kept.sort(key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())
    centroids = [x for _, x in kept[:clusters]]

    def nearest(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, x in kept:
            members.setdefault(nearest(x)[1], []).append(x)
        for i, xs in members.items():
            centroids[i] = [sum(column) // len(xs) for column in zip(*xs)]
    found = [(vec_id, *nearest(x)[::-1]) for vec_id, x in kept]
    inertia = {i: sum(d for _, c, d in found if c == i) for i in range(len(centroids))}
    digest = lambda c: hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()
    return sorted((v, c, d, inertia[c], sum(inertia.values()), digest(centroids[c])) for v, c, d in found)


@pytest.mark.parametrize("dimensions, clusters", [(3, 7), (64, 40), (1, 4), (5, 500)])
def test_equals_plain_search(spark, dimensions, clusters):
    rng = random.Random(dimensions)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, rng.gauss(0, 1)]) for _ in range(dimensions)]) for i in range(300)]
    rows += [(i + 300, rows[i % 7][1]) for i in range(40)]  # equal vectors, so equally near centroids too
    rows += [(900, None), (901, []), (902, [1.0] * (dimensions + 1)), (903, [None] * dimensions), (904, [math.inf] * dimensions), (905, [math.nan] * dimensions)]
    table = spark.createDataFrame([(*r, "x", 3) for r in rows], SCHEMA)
    found = C.cluster_vectors(table, clusters=clusters, rounds=3, dimensions=dimensions)
    assert sorted(map(tuple, found.collect())) == plain_clusters(rows, clusters, 3, dimensions)


def test_whole_table(spark, odd_dir):
    found = C.embedding_clusters(spark, odd_dir)
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()]
    assert sorted(map(tuple, found.collect())) == plain_clusters(rows, C.CLUSTERS, C.ROUNDS, C.DIMENSIONS)


def test_repeated_rows_and_empty_table(spark):
    table = spark.createDataFrame([(1, [0.5, 1.0], "x", 3), (1, [0.5, 1.0], "x", 3), (None, [3.0, 1e30], "x", 3)], SCHEMA)
    found = C.cluster_vectors(table, clusters=2, dimensions=2).collect()
    # Both copies leave the first cluster, which they share with the far vector, for the second.
    assert sorted((r.id or 0, r.cluster, r.distance) for r in found) == [(0, 0, 0), (1, 1, 0), (1, 1, 0)]
    empty = C.cluster_vectors(table.limit(0))
    assert empty.columns == ["id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert empty.count() == 0
