"""Exact Jaccard join of documents on word shingles, with a token-group matrix.

Equal shingle sets are one node.  To find which others can be similar at all,
a set is cut into so many parts, by hash, that two sets above the threshold
must have several equal parts.  Most sets share hardly any part with others and
drop out.  The rest is tied together by its rarest shared parts to families,
and only families are compared.  There the sets lie in groups of similar ones.  A
matrix has the union of tokens of each group; a set's overlap with the union
bounds its similarity to every member, and only groups whose bound reaches the
threshold are opened.  Large families are compared block by block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetsleuth.llm.arrowtext import gram_hashes, map_texts, mixed, text_slices, word_hashes
from fleetsleuth.llm.components import connected_components
from fleetsleuth.session import checkpoint, read_table

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 80
BLOCK_SETS = 2000
GROUP_SETS = 32
MATRIX_TOKENS = 4096


def _shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each document of a slice, and their number."""
    words, bounds = word_hashes(data, offsets, fold_case=True)
    grams = gram_hashes(words, n)
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        sets.append(np.unique(grams[a : b - n + 1]) if b - a >= n else gram_hashes(words[a:b], b - a) if b > a else grams[:0])
    return np.concatenate(sets), np.array([len(s) for s in sets])


def _size_levels(largest: int, percent: int) -> np.ndarray:
    """Ends of size classes such that sets more than one class apart can't reach the threshold."""
    ends = [1]
    while ends[-1] <= largest:
        ends.append(ends[-1] * 100 // percent + 1)
    return np.array(ends)


def _part_hashes(values: np.ndarray, sizes: np.ndarray, level: np.ndarray, ends: np.ndarray, percent: int) -> tuple[np.ndarray, ...]:
    """Hashes of the parts of every set in the given size class, their number, and how many a similar set shares.

    Two sets of x and y tokens at the threshold t differ in at most
    (x + y)(1 - t)/(1 + t) tokens, so all but as many parts are equal.  There
    are a fifth more parts than that.  Sets so small that only equal ones are
    similar have none.
    """
    top = ends[np.clip(level + 1, 0, len(ends) - 1)] - 1
    differ = (top + top * 100 // percent) * (100 - percent) // (100 + percent)
    parts = np.where((sizes > 0) & (level >= 0) & (differ > 0), differ + differ // 5 + 1, 0)
    first = np.cumsum(parts) - parts
    doc = np.repeat(np.arange(len(sizes)), sizes)
    used = parts[doc] > 0
    values, doc = values[used], doc[used]
    cell = first[doc] + (values % parts[doc].astype(np.uint64)).astype(np.int64)
    bits = mixed(values)
    halves = (bits & np.uint64(0xFFFFFFFF), bits >> np.uint64(32))  # their sums stay exact as floats
    low, high = (np.bincount(cell, weights=h.astype(float), minlength=parts.sum()).astype(np.uint64) for h in halves)
    owner = np.repeat(np.arange(len(sizes)), parts)
    label = mixed((level[owner] * 2**32 + np.arange(len(owner)) - first[owner]).astype(np.uint64))
    return mixed(low + mixed(high + label)), parts, np.where(parts > 0, parts - differ, 0)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(values.view(np.int64)))


def _sketched(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """(id, size, a, b, ...): size and 128-bit identity of a document's shingle set, and its parts.

    ``own_parts`` and ``own_least`` are the part hashes for its own size class
    and the number that a similar set shares; ``lower_...`` those for the class
    below, where it meets smaller sets.
    """

    def make(texts: pa.Array) -> list[pa.Array]:
        columns = []
        for _, _, data, offsets in text_slices(texts):
            values, sizes = _shingle_sets(data, offsets, n)
            ends = np.concatenate([[0], np.cumsum(sizes)])
            total = lambda x: np.diff(np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(x, dtype=np.uint64)])[ends])
            identity = [mixed(total(mixed(values ^ np.uint64(key)))).view(np.int64) for key in (0, 0x5BD1E995)]
            classes = _size_levels(int(sizes.max()), percent)
            own = np.searchsorted(classes, sizes, side="right") - 1
            parts = []
            for level in (own, own - 1):
                hashes, number, least = _part_hashes(values, sizes, level, classes, percent)
                parts += [_lists(hashes, number), pa.array(least)]
            columns.append([pa.array(sizes), *map(pa.array, identity), *parts])
        types = [pa.int64()] * 3 + [pa.list_(pa.int64()), pa.int64()] * 2
        return [pa.chunked_array(list(c), type=t).combine_chunks() for c, t in zip(zip(*columns) if columns else [()] * 7, types)]

    added = "size long, a long, b long, own_parts array<long>, own_least long, lower_parts array<long>, lower_least long"
    return map_texts(docs, make, added, "id", "text")


def _family_links(sets: DataFrame) -> DataFrame:
    """(id, low): links that tie together all sets which can be similar.

    In each size class, similar sets have at least ``least`` parts in common.
    A set that shares fewer with all others together is out.  Of its shared
    parts, all but ``least`` - 1, the rarest first, are enough to meet every
    similar set.
    """
    kinds = F.inline(F.array(*[F.struct(F.lit(i).alias("kind"), F.col(f"{k}_least").alias("least"), F.col(f"{k}_parts").alias("parts")) for i, k in enumerate(("own", "lower"))]))
    parts = sets.select("id", kinds).select("id", "kind", "least", F.explode("parts").alias("part"))
    shared = parts.withColumn("holders", F.count("*").over(Window.partitionBy("part"))).filter("holders > 1")
    of_set = Window.partitionBy("id", "kind")
    shared = shared.withColumn("spare", F.count("*").over(of_set) - F.col("least")).filter("spare >= 0")
    rarest = shared.withColumn("nth", F.row_number().over(of_set.orderBy("holders", "part"))).filter("nth <= spare + 1")
    rarest = checkpoint(rarest.select("id", "part"))
    return rarest.join(rarest.groupBy("part").agg(F.min("id").alias("low")), "part").select("id", "low")


def _shingled(docs: DataFrame, n: int) -> DataFrame:
    """(id, tokens): the distinct shingle hashes of each document."""

    def make(texts: pa.Array) -> list[pa.Array]:
        found = [_lists(*_shingle_sets(data, offsets, n)) for _, _, data, offsets in text_slices(texts)]
        return [pa.chunked_array(found, type=pa.list_(pa.int64())).combine_chunks()]

    return map_texts(docs, make, "tokens array<long>", "id", "text")


def similar_pairs(asked: np.ndarray, members: np.ndarray, doc: np.ndarray, token: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which of the ``asked`` sets reach the threshold with which of the ``members`` (a boolean matrix).

    The sets are given as pairs of ``doc`` and ``token`` numbers, by token;
    tokens that only one set has may be left out.
    """
    groups = [members[i : i + GROUP_SETS] for i in range(0, len(members), GROUP_SETS)]
    least = np.array([sizes[g].min() for g in groups])
    firsts = np.arange(0, len(members), GROUP_SETS)
    ends = np.searchsorted(token, np.arange(0, (token[-1] + 1 if len(token) else 0) + MATRIX_TOKENS, MATRIX_TOKENS))

    def matrices():
        for a, b in zip(ends[:-1], ends[1:]):
            present = np.zeros((len(sizes), MATRIX_TOKENS), dtype=np.float32)
            present[doc[a:b], token[a:b] % MATRIX_TOKENS] = 1
            yield present[asked], present[members]

    overlap = np.zeros((len(asked), len(groups)), dtype=np.float32)
    for query, member in matrices():
        overlap += query @ np.maximum.reduceat(member, firsts, axis=0).T
    opened = overlap * 100 >= percent * np.maximum(sizes[asked][:, None], least)

    shared = np.zeros((len(asked), len(members)), dtype=np.float32)
    for query, member in matrices():
        for g in np.flatnonzero(opened.any(axis=0)):
            rows, own = np.flatnonzero(opened[:, g]), slice(firsts[g], firsts[g] + GROUP_SETS)
            shared[rows, own] += query[rows] @ member[own].T
    shared = shared.astype(np.int64)
    return 100 * shared >= percent * (sizes[asked][:, None] + sizes[members] - shared)


def _link_block(table: pa.Table, percent: int) -> pa.Table:
    """Ties each set of a pair of blocks to the smallest id that links between the blocks lead to."""
    ids = table.column("id").combine_chunks()
    tokens = table.column("tokens").combine_chunks()
    block = table.column("block").to_numpy()
    sizes = tokens.value_lengths().to_numpy().astype(np.int64)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    _, token, count = np.unique(tokens.flatten().to_numpy(), return_inverse=True, return_counts=True)
    common = count[token] > 1
    doc, token = doc[common], (np.cumsum(count > 1) - 1)[token[common]]
    order = np.argsort(token, kind="stable")

    # Sets with the same smallest tokens are likely similar, so they share a group.
    starts = np.cumsum(sizes) - sizes
    by_likeness = np.argsort(tokens.flatten().to_numpy()[starts], kind="stable")
    asked, members = by_likeness[block[by_likeness] == block.min()], by_likeness[block[by_likeness] == block.max()]
    linked = similar_pairs(asked, members, doc[order], token[order], sizes, percent)

    rank = np.argsort(np.argsort(ids.to_numpy(zero_copy_only=False), kind="stable"))
    root, before = rank.copy(), None
    while before is None or (root != before).any():
        before = root.copy()
        for some, others, links in ((asked, members, linked), (members, asked, linked.T)):
            root[some] = np.minimum(root[some], np.where(links, root[others], len(rank)).min(axis=1))
    to = np.argsort(rank)[root]
    moved = np.flatnonzero(root != rank)
    return pa.table({"id": ids.take(pa.array(moved)), "root": ids.take(pa.array(to[moved]))})


def similar_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = THRESHOLD_PERCENT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, n_shingles, component_id) for every document.

    Documents link when their sets of distinct shingles, with A-Z in lower
    case, have a Jaccard similarity of ``percent`` / 100 or more.  A component
    is named by its smallest id.  A text with fewer words than a shingle is one
    shingle.  Texts without words link with nothing, nor do documents without
    an id, whose component is null.  Rows that share an id are one node.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType
    # The part hashes take as much room as the texts, so they are made when needed, not stored.
    sketched = _sketched(texts, shingle_words, percent)
    sizes = checkpoint(sketched.select("id", "size", "a", "b"))
    sets = sizes.filter("size > 0 AND id IS NOT NULL")
    copies = sets.groupBy("a", "b").agg(F.min("id").alias("first_id"))
    families = connected_components(_family_links(sketched.filter("size > 0").join(copies, ["a", "b"]).filter("id = first_id")))
    families = families.unionByName(families.select(F.col("root").alias("id"), "root").distinct())
    blocks = families.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    families = families.join(blocks, "root").withColumnRenamed("root", "family")

    tokens = _shingled(texts.join(families.select("id"), "id", "left_semi"), shingle_words).join(families, "id")
    tokens = tokens.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    tokens = tokens.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tokens = tokens.select("family", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "id", "block", "tokens")
    ties = T.StructType([T.StructField("id", id_type), T.StructField("root", id_type)])
    links = tokens.groupBy("family", "i", "j").applyInArrow(lambda table: _link_block(table, percent), ties)

    same = sets.join(copies, ["a", "b"]).filter("id > first_id").select("id", F.col("first_id").alias("root"))
    components = connected_components(links.unionByName(same))
    out = sizes.select("id", F.col("size").alias("n_shingles")).join(components, "id", "left")
    return out.select(F.col("id").alias(id_col), "n_shingles", F.coalesce("root", "id").alias("component_id"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all documents: those that share nine tenths of their three-word shingles."""
    return similar_documents(read_table(spark, data_dir, "documents"), shingle_words=3, percent=90)
