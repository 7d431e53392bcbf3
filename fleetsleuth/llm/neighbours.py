"""Approximate nearest neighbours by a permutation index.

Vectors that lie close see the same reference vectors, the pivots, in much the
same order.  The index stores each vector's nearest pivots in order.  A shard
of the index posts its vectors in one inverted list per pivot, with the
pivot's place in their order.  A query adds up its lists into the footrule
distance (the sum of differences in place), and the share of the shard that
comes first by it is ranked by true distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetsleuth.session import checkpoint, read_table

PIVOTS = 256
ORDERED_PIVOTS = 64
RERANKED_SHARE = 0.2
RERANKED_LEAST = 200
SHARD_VECTORS = 20_000
BLOCK_QUERIES = 10_000


def usable_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, vector): rows with an id whose vector is finite, not zero and of the usual length.

    The usual length is the most frequent one, of equally frequent ones the
    smallest.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.filter(F.col("id").isNotNull() & sound & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.filter(F.size("vector") == (usual.length if usual else 0))


def choose_pivots(vectors: DataFrame, n: int = PIVOTS) -> np.ndarray:
    """At most ``n`` different vectors, out of the 4 n whose hashed ids are smallest."""
    some = vectors.orderBy(F.xxhash64("id"), "id").limit(4 * n).collect()
    return np.array(list(dict.fromkeys(tuple(r.vector) for r in some))[:n])


def index_vectors(vectors: DataFrame, pivots: np.ndarray, ordered: int = ORDERED_PIVOTS) -> DataFrame:
    """(id, vector, nearest): each vector with the numbers of its nearest pivots, nearest first."""

    def nearest(batches):
        for batch in batches:
            x = np.stack(batch["vector"]) if len(batch) else np.zeros((0, pivots.shape[1]))
            batch["nearest"] = list(np.argsort((pivots**2).sum(axis=1) - 2 * x @ pivots.T, axis=1, kind="stable")[:, :ordered].astype(np.int32))
            yield batch

    id_type = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInPandas(nearest, f"id {id_type}, vector array<double>, nearest array<int>")


def _search_shard(queries: pd.DataFrame, shard: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k nearest vectors of a shard for each query, by true distance among the first by footrule."""
    found = {"query_id": [], "id": [], "score": []}
    if len(queries) and len(shard):
        ids, vectors, orders = shard["id"].to_numpy(), np.stack(shard["vector"]), np.stack(shard["nearest"])
        depth = orders.shape[1]
        by_pivot = np.argsort(orders, axis=None, kind="stable")
        ends = np.searchsorted(orders.ravel()[by_pivot], np.arange(orders.max() + 2))
        members, places = by_pivot // depth, by_pivot % depth
        wanted = min(len(ids), max(RERANKED_LEAST, int(np.ceil(RERANKED_SHARE * len(ids)))) + 1)
        for query_id, vector, order in zip(queries["id"], queries["vector"], queries["nearest"]):
            # A pivot that only one of two orders holds counts as next after the
            # last, so each pivot in both brings the distance down from that of strangers.
            lists = [(j, slice(ends[p], ends[p + 1])) for j, p in enumerate(order) if p + 1 < len(ends)]
            gain = np.concatenate([2 * depth - j - places[s] - np.abs(places[s] - j) for j, s in lists])
            closeness = np.bincount(np.concatenate([members[s] for _, s in lists]), weights=gain, minlength=len(ids))
            first = np.flatnonzero(closeness >= np.partition(closeness, -wanted)[-wanted])
            first = first[ids[first] != query_id]
            distance = np.sqrt(((vectors[first] - vector) ** 2).sum(axis=1))
            best = np.lexsort((ids[first], distance))[:k]
            found["query_id"] += [query_id] * len(best)
            found["id"] += ids[first[best]].tolist()
            found["score"] += distance[best].tolist()
    return pd.DataFrame(found)


def nearest_neighbours(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, id, score): the k nearest vectors found for each query, nearest first.

    ``queries`` are rows of an index with the same pivots; a vector with the
    query's id is not a neighbour.  Ties go to the smaller id.  Queries and
    index meet in blocks of bounded size, and only k rows leave each.
    """
    shards = max(1, -(-index.count() // SHARD_VECTORS))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    asked = queries.withColumn("block", own(blocks)).withColumn("shard", every(shards))
    stored = index.withColumn("shard", own(shards)).withColumn("block", every(blocks))
    id_type = index.schema["id"].dataType.simpleString()
    found = (
        asked.groupBy("shard", "block")
        .cogroup(stored.groupBy("shard", "block"))
        .applyInPandas(lambda q, s: _search_shard(q, s, k), f"query_id {id_type}, id {id_type}, score double")
    )
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other embeddings for every hundredth one, as a regular check of the collection."""
    vectors = usable_vectors(read_table(spark, data_dir, "embeddings"))
    index = checkpoint(index_vectors(vectors, choose_pivots(vectors)))
    found = nearest_neighbours(index, index.filter(F.col("id") % 100 == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
