"""Document quality by regularised quadratic discriminant analysis.

Each text becomes a short vector of transformed statistics.  Both classes get
a normal distribution whose covariance is shrunk towards a multiple of the
identity.  The score of a text compares the two log densities, each taken from
the Mahalanobis distance by the class's Cholesky factor.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsleuth.llm.arrowtext import map_texts, send_small_batches, text_slices, word_hashes, word_starts
from fleetsleuth.session import checkpoint, read_table

FEATURES = (
    "log words", "bytes per word", "letters", "capitals", "digits", "symbols", "full stops and commas",
    "marks after marks", "words without letters", "repeated neighbours", "repeated pairs", "log line length",
)
SHRINKAGE = 0.05

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_LETTER = _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_STOP = np.isin(_BYTES, [ord("."), ord(",")])
_SYMBOL = ~(_LETTER | _DIGIT | _SPACE | _STOP)


def _features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of FEATURES per document of a slice."""

    def total(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return (sums[offsets[1:]] - sums[offsets[:-1]]).astype(float)

    hashes, bounds = word_hashes(data, offsets)
    n_words = np.diff(bounds).astype(float)
    doc_of_word = np.repeat(np.arange(len(n_words)), np.diff(bounds))
    per_doc = lambda flags, docs: np.bincount(docs[flags], minlength=len(n_words)).astype(float)
    size = np.maximum(np.diff(offsets), 1).astype(float)
    letters, marks = _LETTER[data], _SYMBOL[data]
    doubled = marks.copy()
    doubled[:1] = False
    doubled[1:] &= marks[:-1]

    starts = word_starts(data, offsets)
    with_letter = np.add.reduceat(letters, starts, dtype=np.int64) > 0 if len(starts) else np.zeros(0, dtype=bool)
    same_doc = doc_of_word[1:] == doc_of_word[:-1]
    neighbours = same_doc & (hashes[1:] == hashes[:-1])
    pairs = (hashes[:-1] * np.uint64(3) + hashes[1:]) * np.uint64(0x9E3779B97F4A7C15) + doc_of_word[:-1].astype(np.uint64)
    pairs, pair_docs = pairs[same_doc], doc_of_word[:-1][same_doc]
    first = np.unique(pairs, return_index=True)[1]
    repeated = np.ones(len(pairs), dtype=bool)
    repeated[first] = False

    some = np.maximum(n_words, 1)
    share = lambda counts, of: np.log(counts / of + 0.002)
    return np.column_stack(
        [
            np.log1p(n_words),
            np.log((size + 1) / some),
            total(letters) / size,
            share(total(_UPPER[data]), size),
            share(total(_DIGIT[data]), size),
            share(total(marks), size),
            share(total(_STOP[data]), size),
            share(total(doubled), size),
            share(per_doc(~with_letter, doc_of_word), some),
            share(per_doc(neighbours, doc_of_word[:-1]), some),
            share(per_doc(repeated, pair_docs), some),
            np.log(size / (total(data == 10) + 1)),
        ]
    )


def text_features(texts: pa.Array) -> np.ndarray:
    """FEATURES of every text of a column, one row each; a null text has those of an empty one."""
    parts = [_features(data, offsets) for _, _, data, offsets in text_slices(texts)]
    return np.concatenate(parts) if parts else np.zeros((0, len(FEATURES)))


def document_features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, features array<double>) for every document."""

    def make(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(list(text_features(texts)), type=pa.list_(pa.float64()))]

    return map_texts(docs, make, "features array<double>", id_col, text_col)


@dataclass(frozen=True)
class QualityModel:
    """Per class: log prior, mean, and inverse Cholesky factor and log determinant of the covariance."""

    log_priors: np.ndarray
    means: np.ndarray
    inverse_factors: np.ndarray
    log_determinants: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        logs = []
        for prior, mean, inverse, log_det in zip(self.log_priors, self.means, self.inverse_factors, self.log_determinants):
            distance = (((features - mean) @ inverse.T) ** 2).sum(axis=1)
            logs.append(prior - 0.5 * (distance + log_det))
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def fit_quality(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> QualityModel:
    """Fit on all rows of (features, label); rows whose label is not 0 or 1 are left out.

    Each task sums up its rows, so one small row per task and class is merged.
    A class without rows takes the distribution of all rows, which leaves the
    decision to the priors; without any rows every text scores 0.5 or more.
    """
    k = len(FEATURES)

    def sums(batches):
        total = np.zeros((2, 1 + k + k * k))
        for batch in batches:
            labels = batch.column(1).to_numpy(zero_copy_only=False)
            rows = batch.column(0).flatten().to_numpy().reshape(-1, k)
            for label in (0, 1):
                x = rows[labels == label]
                total[label] += np.concatenate([[len(x)], x.sum(axis=0), (x.T @ x).ravel()])
        places = np.tile(np.arange(total.shape[1]), 2)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat([0, 1], total.shape[1])), pa.array(places), pa.array(total.ravel())], names=["label", "place", "value"]
        )

    rows = labelled.filter(F.col("label").isin(0, 1)).select("features", F.col("label").cast("int").alias("label"))
    merged = np.zeros((2, 1 + k + k * k))
    for row in rows.mapInArrow(sums, "label long, place long, value double").groupBy("label", "place").agg(F.sum("value").alias("value")).collect():
        merged[row.label, row.place] = row.value

    pooled, priors, means, inverses, log_dets = merged.sum(axis=0), [], [], [], []
    for own in merged:
        s = own if own[0] else pooled
        n = max(s[0], 1)
        mean = s[1 : k + 1] / n
        cov = s[k + 1 :].reshape(k, k) / n - np.outer(mean, mean)
        cov = (1 - shrinkage) * cov + shrinkage * max(np.trace(cov) / k, 1e-3) * np.eye(k)
        factor = np.linalg.cholesky(cov)
        priors.append(np.log((own[0] + 1) / (pooled[0] + 2)))
        means.append(mean)
        inverses.append(np.linalg.inv(factor))
        log_dets.append(2 * np.log(np.diag(factor)).sum())
    return QualityModel(np.array(priors), np.array(means), np.array(inverses), np.array(log_dets))


def score_quality(features: DataFrame, model: QualityModel, id_col: str = "doc_id") -> DataFrame:
    """(id, score) from the rows of ``document_features``."""

    def make(rows: pa.Array) -> list[pa.Array]:
        return [pa.array(model.score(rows.flatten().to_numpy().reshape(-1, len(FEATURES))))]

    return map_texts(features, make, "score double", id_col, "features")


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text scores the threshold or more."""
    send_small_batches(docs.sparkSession)

    @F.arrow_udf("boolean")
    def good(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(text_features(texts)) >= threshold)

    return docs.filter(good(F.col(text_col)))


def held_out(fold: int = 1, folds: int = 3, id_col: str = "doc_id") -> F.Column:
    """Whether a document is kept from the fit to measure it: by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, label) of the labelled documents that a fit may use."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return labels.select("doc_id", F.col("quality").alias("label"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a third of the labelled ones is held out of the fit to measure it by."""
    features = checkpoint(document_features(read_table(spark, data_dir, "documents")))
    model = fit_quality(features.join(quality_labels(spark, data_dir), "doc_id"))
    return score_quality(features, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
