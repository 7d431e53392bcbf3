"""Embeddings as integer matrices inside Arrow tasks, for results that must be exact."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256
LARGEST = 1 << 27


def integer_matrix(column: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold a finite vector of that length, and those vectors as integers floor(256 c).

    Integers stop at 2^27 on either side, so that squared distances fit 64 bits.
    """
    kept = np.asarray(pc.list_value_length(column).fill_null(-1)) == dimensions
    entries = column.filter(pa.array(kept)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    matrix = entries.reshape(-1, dimensions)
    finite = np.isfinite(matrix).all(axis=1)
    kept[np.flatnonzero(kept)[~finite]] = False
    return kept, np.floor(np.clip(SCALE * matrix[finite], -LARGEST, LARGEST)).astype(np.int64)


def map_integers(
    vectors: DataFrame,
    dimensions: int,
    make: Callable[[Iterator[tuple[pa.Array, np.ndarray]]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``make`` over the batches (ids, integer matrix) of the usable rows of (id, vector)."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def usable():
            for batch in rows:
                kept, x = integer_matrix(batch.column(1), dimensions)
                yield batch.column(0).filter(pa.array(kept)), x

        return make(usable())

    return vectors.mapInArrow(batches, schema)


def as_lists(x: np.ndarray, item: pa.DataType) -> pa.Array:
    """The rows of a matrix as an Arrow list column."""
    ends = np.arange(0, x.size + 1, x.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(x.ravel(), type=item))


def usual_length(vectors: DataFrame, vector_col: str) -> int:
    """The most frequent length of the non-null vectors, of equally frequent ones the smallest; 0 without any."""
    lengths = vectors.filter(F.col(vector_col).isNotNull()).groupBy(F.size(vector_col).alias("length")).count()
    usual = lengths.filter("length > 0").orderBy(F.desc("count"), "length").first()
    return usual.length if usual else 0
