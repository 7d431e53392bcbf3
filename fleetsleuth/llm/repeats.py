"""Remove passages that repeat an earlier document, by seed and extend.

Among the words of every window, the run of ten with the smallest hash is its
anchor (winnowing).  Equal windows have equal anchors, so documents that share
a passage meet on its anchors.  The windows around an anchor follow each other
and form a stretch.  Where two stretches on an anchor are equal, all of their
windows match.  Where they differ, the match is extended from the anchor to
both sides, window by window.  Windows that touch make up the longest repeat.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetsleuth.llm.arrowtext import gram_hashes, map_texts, mixed, send_small_batches, small_batches, text_slices, word_hashes
from fleetsleuth.llm.storage import stored
from fleetsleuth.session import read_table

WINDOW_WORDS = 50
SEED_WORDS = 10
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _anchors(seeds: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` seeds, the place of its smallest; of equal ones the first."""
    best = np.arange(len(seeds))
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        a, b = best[:-step], best[step:]
        best = np.where(seeds[b] < seeds[a], b, a)
        covered += step
    return best


def _stretches(data: np.ndarray, offsets: np.ndarray, window: int, seed: int) -> dict[str, np.ndarray]:
    """Stretches of windows with one anchor: document, first window, number of windows, anchor hash, content hash."""
    words, bounds = word_hashes(data, offsets)
    seeds, windows = gram_hashes(words, seed), gram_hashes(words, window)
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(windows)]
    inside = np.flatnonzero(np.arange(len(windows)) + window <= bounds[doc + 1]) if len(windows) else np.zeros(0, dtype=np.int64)
    if not len(inside):
        return {k: np.zeros(0, dtype=np.int64) for k in ("doc", "start", "n", "anchor", "content")}
    anchor = _anchors(seeds, window - seed + 1)[inside]
    # An anchor lies in one document, so a new anchor also marks a new document.
    heads = np.flatnonzero(np.diff(anchor, prepend=-1))
    n = np.diff(heads, append=len(inside))
    first, last = windows[inside[heads]], windows[inside[heads + n - 1]]
    content = mixed(first * np.uint64(3) + mixed(last + n.astype(np.uint64)))
    start = inside[heads]
    return {"doc": doc[start], "start": start - bounds[doc[start]], "n": n, "anchor": seeds[anchor[heads]].view(np.int64), "content": content.view(np.int64)}


def passage_stretches(docs: DataFrame, window: int = WINDOW_WORDS, seed: int = SEED_WORDS) -> DataFrame:
    """(id, version, start, n, anchor, content) for every stretch of the documents (id, version, text)."""
    id_type = docs.schema["id"].dataType
    schema = T.StructType([T.StructField("id", id_type), *T.StructType.fromDDL("version long, start int, n int, anchor long, content long")])

    def stretch(batches):
        for batch in small_batches(batches):
            for first, _, data, offsets in text_slices(batch.column(2)):
                s = _stretches(data, offsets, window, seed)
                rows = pa.array(s["doc"] + first)
                places = [pa.array(s[k].astype(np.int32)) for k in ("start", "n")]
                hashes = [pa.array(s[k]) for k in ("anchor", "content")]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), *places, *hashes], names=schema.names)

    send_small_batches(docs.sparkSession)
    return docs.select("id", "version", "text").mapInArrow(stretch, schema)


def _window_hashes(docs: DataFrame, window: int) -> DataFrame:
    """(id, anchor, content, nth, hash) for each window of the stretches listed with the documents."""
    id_type = docs.schema["id"].dataType
    schema = T.StructType([T.StructField("id", id_type), *T.StructType.fromDDL("anchor long, content long, nth int, hash long")])

    def hashes(batches):
        for batch in small_batches(batches):
            wanted = batch.column(2)
            for first, end, data, offsets in text_slices(batch.column(1)):
                words, bounds = word_hashes(data, offsets)
                windows = gram_hashes(words, window)
                lists = wanted.slice(first, end - first)
                items = lists.flatten()
                doc = np.repeat(np.arange(end - first), lists.value_lengths().to_numpy())
                start, n = (items.field(k).to_numpy().astype(np.int64) for k in ("start", "n"))
                nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                item = np.repeat(np.arange(len(n)), n)
                found = windows[bounds[doc[item]] + start[item] + nth].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(doc[item] + first)),
                        *(items.field(k).take(pa.array(item)) for k in ("anchor", "content")),
                        pa.array(nth.astype(np.int32)),
                        pa.array(found),
                    ],
                    names=schema.names,
                )

    send_small_batches(docs.sparkSession)
    return docs.select("id", "text", "wanted").mapInArrow(hashes, schema)


def repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, seed: int = SEED_WORDS) -> DataFrame:
    """(id, version, repeats): for each document with windows that start in an earlier one too, where they are.

    Takes (id, version, text).  ``repeats`` lists (start, n): n windows in a
    row from word ``start`` on.  An earlier document is one with a smaller id.
    """
    stretches = passage_stretches(docs.filter("id IS NOT NULL"), window, seed)
    # Most anchors are in one document only; their stretches go before anything is stored.
    met = stored(stretches.groupBy("anchor").agg(F.min("id").alias("a"), F.max("id").alias("b")).filter("a < b").select("anchor"))
    stretches = stored(stretches.join(met, "anchor", "left_semi"))
    distinct = stretches.groupBy("anchor", "content").agg(
        F.min(F.struct("id", "version", "start", "n")).alias("first"), F.max("id").alias("last_id")
    )
    distinct = stored(distinct)
    # Only where an anchor has different stretches can an equal window hide in unequal ones.
    varied = distinct.groupBy("anchor").agg(F.min("content").alias("a"), F.max("content").alias("b")).filter("a <> b").select("anchor")
    varied = stored(varied)
    wanted = distinct.join(varied, "anchor", "left_semi").select("anchor", "content", "first.*")
    wanted = wanted.groupBy("id", "version").agg(F.collect_list(F.struct("start", "n", "anchor", "content")).alias("wanted"))
    windows = stored(_window_hashes(docs.join(wanted, ["id", "version"]), window))
    earliest = windows.groupBy("anchor", "hash").agg(F.min("id").alias("earliest"), F.max("id").alias("latest")).filter("earliest < latest")
    extended = windows.join(earliest.drop("latest"), ["anchor", "hash"]).filter("id > earliest")
    extended = extended.groupBy("anchor", "content").agg(F.collect_set("nth").alias("places"))

    matches = distinct.join(extended, ["anchor", "content"], "left").filter("last_id > first.id OR places IS NOT NULL")
    matches = stored(matches.select("anchor", "content", F.col("first.id").alias("first_id"), "places"))
    whole = F.array(F.struct("start", "n"))
    single = F.transform("places", lambda p: F.struct((F.col("start") + p).alias("start"), F.lit(1).alias("n")))
    repeats = F.when(F.col("id") > F.col("first_id"), whole).otherwise(single)
    hits = stretches.join(matches, ["anchor", "content"]).select("id", "version", repeats.alias("repeats")).filter("repeats IS NOT NULL")
    return hits.groupBy("id", "version").agg(F.flatten(F.collect_list("repeats")).alias("repeats"))


def without_repeats(docs: DataFrame, window: int = WINDOW_WORDS, seed: int = SEED_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, kept, n_words, n_removed): every text's words outside repeated passages, joined by spaces.

    A word goes if a window of ``window`` consecutive words covers it that also
    starts in a document with a smaller id.  Windows are judged on the texts as
    given.  Documents without an id keep all words and are nobody's earlier
    document; rows that share an id count as one document.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.coalesce(text_col, F.lit("")).alias("text"))
    marked = rows.join(repeated_passages(rows, window, seed), ["id", "version"], "left")
    marked = marked.select(F.col("id").alias(id_col), F.struct("text", "repeats").alias("text"))

    def keep(column: pa.Array) -> list[pa.Array]:
        kept, n_words, n_removed = [], [], []
        for text, repeats in zip(column.field("text"), column.field("repeats")):
            words, removed = _WORD.findall(text.as_py()), 0
            n_words.append(len(words))
            if repeats.is_valid:
                covered = np.zeros(len(words) + 1, dtype=np.int64)
                for r in repeats.as_py():
                    covered[r["start"]] += 1
                    covered[r["start"] + r["n"] - 1 + window] -= 1
                left = np.flatnonzero(np.cumsum(covered[:-1]) == 0)
                removed, words = len(words) - len(left), [words[i] for i in left]
            n_removed.append(removed)
            kept.append(" ".join(words))
        return [pa.array(kept, type=pa.string()), pa.array(n_words, type=pa.int64()), pa.array(n_removed, type=pa.int64())]

    return map_texts(marked, keep, "kept string, n_words long, n_removed long", id_col, "text")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat a passage of 50 words from an earlier one, and a digest of the rest."""
    cleaned = without_repeats(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
