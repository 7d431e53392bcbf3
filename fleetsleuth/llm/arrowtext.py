"""Numpy helpers over Arrow text columns: word hashes and n-gram hashes of many documents at once.

Words are maximal runs of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.  A hash has 64 bits and depends on nothing
but the bytes hashed, so hashes of different tasks and runs can be joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 1_000_000
BATCH_DOCUMENTS = 500
BATCH_BYTES = 4_000_000
_rng = np.random.default_rng(20240229)
_BYTE_CODE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_WORD_BYTE = np.ones(256, dtype=bool)
_WORD_BYTE[[0x20, *range(0x09, 0x0E)]] = False
_BYTE_CODE[~_WORD_BYTE] = 0
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of documents of about SLICE_BYTES bytes.

    Yields (first document, end, bytes, offset of each document in them); a
    document that is longer is a slice of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Position of the first byte of every word; no word spans two documents."""
    inside = _WORD_BYTE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][np.diff(offsets) > 0]
    begins[heads] = inside[heads]
    return np.flatnonzero(begins)


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and for each document the number of its first word (plus the total).

    ``fold_case`` treats the letters A-Z as a-z.
    """
    starts = word_starts(data, offsets)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), bounds
    spans = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
    powers = np.full(int(spans.max()) + 1, _BASE)
    powers[0] = 1
    powers = np.cumprod(powers)
    codes = _BYTE_CODE[_LOWER[data[starts[0] :]] if fold_case else data[starts[0] :]]
    codes *= powers[place]
    return mixed(np.add.reduceat(codes, starts - starts[0])), bounds


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words from each word on; positions with fewer words left are cut off."""
    size = len(words) - n + 1
    if size <= 0:
        return np.zeros(0, dtype=np.uint64)
    out, done, part, length = np.zeros(size, dtype=np.uint64), 0, words, 1
    while done < n:  # joins hashes of 1, 2, 4, ... words, as n is made up of them
        if n & length:
            out = out * np.uint64(pow(int(_BASE), length, 2**64)) + part[done : done + size]
            done += length
        if done < n:
            part = part[:-length] * np.uint64(pow(int(_BASE), length, 2**64)) + part[length:]
            length *= 2
    return mixed(out)


def send_small_batches(spark: SparkSession) -> None:
    """Let Spark send Python workers at most BATCH_DOCUMENTS rows or about BATCH_BYTES bytes at a time; its defaults take much memory on both sides when texts are long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_DOCUMENTS)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut larger batches to pieces, so that a worker holds the results of few documents at once."""
    for batch in batches:
        for first in range(0, len(batch), BATCH_DOCUMENTS):
            yield batch.slice(first, BATCH_DOCUMENTS)
        pa.default_memory_pool().release_unused()


def map_texts(
    docs: DataFrame,
    make: Callable[[pa.Array], list[pa.Array]],
    added: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: its id and the columns ``added`` (DDL) that ``make`` derives from the texts."""
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), *T.StructType.fromDDL(added)])
    names = schema.names
    send_small_batches(docs.sparkSession)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(rows):
            yield pa.RecordBatch.from_arrays([batch.column(0), *make(batch.column(1))], names=names)

    return docs.select(F.col(id_col), F.col(text_col).alias("text")).mapInArrow(batches, schema)
