"""Exact k-means over integer vectors, with an equal-average equal-variance search for the nearest centroid.

Two vectors of d components are at least as far apart as their sums and their
deviations (distances from their own mean) demand:

    distance² >= (sum - sum')² / d + (deviation - deviation')²

Centroids lie in order of their sums.  The search starts at a vector's own sum
and goes outward on both sides.  The first term alone ends a side, both
together pass over a centroid, and only what is left is compared component by
component.  Distances and centroids are integers, so ties are real ties and
reruns give the same clusters.

Each round is one pass over the vectors.  Tasks hand on a sum for each cluster,
and only the centroids themselves come to the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsleuth.llm.vectors import as_lists, map_integers
from fleetsleuth.session import checkpoint, read_table

CLUSTERS = 40
ROUNDS = 5
DIMENSIONS = 64
SEED = 2
_SLACK = 1e-12  # rounding can't make a bound pass over a nearer centroid


class CentroidSearch:
    """Finds the nearest of a few centroids, of equally near ones that of the smallest number."""

    def __init__(self, centroids: np.ndarray):
        self.dimensions = centroids.shape[1]
        self.order = np.argsort(centroids.sum(axis=1), kind="stable")
        self.centroids = centroids[self.order]
        self.sums, self.deviations, self.norms = self._features(self.centroids)

    def _features(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sums = x.sum(axis=1)
        spread = x - (sums / self.dimensions)[:, None]
        return sums, np.sqrt((spread**2).sum(axis=1)), np.sqrt((x.astype(float) ** 2).sum(axis=1))

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid and squared distance to it, for each row of ``x``."""
        sums, deviations, norms = self._features(x)
        best = np.full(len(x), np.iinfo(np.int64).max)
        number = np.full(len(x), len(self.order))
        start = np.searchsorted(self.sums, sums)
        sides = [(start, 1, np.arange(len(x))), (start - 1, -1, np.arange(len(x)))]
        while sides:
            following = []
            for place, step, rows in sides:
                inside = (place >= 0) & (place < len(self.order))
                place, rows = place[inside], rows[inside]
                by_sum = (sums[rows] - self.sums[place]).astype(float) ** 2 / self.dimensions * (1 - _SLACK)
                open_ = by_sum <= best[rows]
                place, rows, by_sum = place[open_], rows[open_], by_sum[open_]
                if not len(rows):
                    continue
                apart = np.abs(deviations[rows] - self.deviations[place]) - _SLACK * (norms[rows] + self.norms[place])
                near = by_sum + np.maximum(apart, 0) ** 2 * (1 - _SLACK) <= best[rows]
                tried, at = rows[near], place[near]
                distance = ((x[tried] - self.centroids[at]) ** 2).sum(axis=1)
                better = (distance < best[tried]) | ((distance == best[tried]) & (self.order[at] < number[tried]))
                best[tried[better]], number[tried[better]] = distance[better], self.order[at[better]]
                following.append((place + step, step, rows))
            sides = following
        return number, best


def first_centroids(vectors: DataFrame, clusters: int, dimensions: int, seed: int = SEED) -> np.ndarray:
    """The vectors whose ids have the smallest SHA-256 together with the seed, in that order."""
    schema = f"id {vectors.schema[0].dataType.simpleString()}, x array<bigint>"

    def rows(batches: Iterator) -> Iterator[pa.RecordBatch]:
        for ids, x in batches:
            yield pa.RecordBatch.from_arrays([ids, as_lists(x, pa.int64())], names=["id", "x"])

    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    some = map_integers(vectors, dimensions, rows, schema).orderBy(hashed.asc_nulls_last(), "x").limit(clusters).collect()
    return np.array([r.x for r in some], dtype=np.int64).reshape(-1, dimensions)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floored mean of the vectors nearest to it; one without vectors stays."""
    search, (clusters, dimensions) = CentroidSearch(centroids), centroids.shape

    def sums(batches: Iterator) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((clusters, dimensions), dtype=np.int64), np.zeros(clusters, dtype=np.int64)
        for _, x in batches:
            number, _ = search.nearest(x)
            np.add.at(total, number, x)
            n += np.bincount(number, minlength=clusters)
        columns = [pa.array(np.arange(clusters, dtype=np.int32)), pa.array(n), as_lists(total, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["cluster", "n", "total"]).filter(pa.array(n > 0))

    parts = map_integers(vectors, dimensions, sums, "cluster int, n bigint, total array<bigint>")
    exact = [F.sum(F.col("total")[i].cast("decimal(38,0)")) for i in range(dimensions)]
    moved = centroids.copy()
    for row in parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*exact).alias("total")).collect():
        moved[row.cluster] = [int(t) // row.n for t in row.total]
    return moved


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    dimensions: int = DIMENSIONS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """(id, cluster, distance, cluster_inertia, inertia, centroid_sha256) of every usable vector.

    Usable are vectors of ``dimensions`` components, none null, NaN or
    infinite; others are left out.  Each component c counts as the integer
    floor(256 c).  With fewer vectors than clusters each starts one.  Repeated
    rows each count and each get their row.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    centroids = first_centroids(rows, clusters, dimensions)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(rows, centroids)
    search = CentroidSearch(centroids)

    def assign(batches: Iterator) -> Iterator[pa.RecordBatch]:
        for ids, x in batches:
            number, distance = search.nearest(x)
            yield pa.RecordBatch.from_arrays([ids, pa.array(number.astype(np.int32)), pa.array(distance)], names=["id", "cluster", "distance"])

    id_type = rows.schema["id"].dataType.simpleString()
    assigned = checkpoint(map_integers(rows, dimensions, assign, f"id {id_type}, cluster int, distance bigint"))
    inertia = {r.cluster: int(r.total) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    digest = lambda c: hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()
    about = [(c, total, sum(inertia.values()), digest(centroids[c])) for c, total in inertia.items()]
    described = spark.createDataFrame(about, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(described), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty clusters of all embeddings, with how tight each is."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings")).withColumnRenamed("id", "vec_id")
