"""Language identification by unigram piece probabilities, summed over all segmentations.

The pieces come from a fixed public vocabulary.  Each language has its own
probability for every piece.  A word can be cut into pieces in many ways; its
probability in a language is the sum over all of them, which a forward pass
over the word's letters computes.  A text's log probability is that of its
words added up.  Languages written without spaces have very long words; their
pass keeps only the latest sums, and rescales them so that none vanishes.
"""

from __future__ import annotations

import functools
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetsleuth.llm.arrowtext import map_texts, mixed
from fleetsleuth.session import read_table

PIECE_FILE = "piece_bpe_32k.model"
UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 2000
SHORT_LETTERS = 32
SAMPLE_PARTS = 1024
BLOCK_LETTERS = 1024
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MARK = "▁"  # begins the pieces that begin a word


@functools.cache
def _letter_table() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def _hash_codes(codes: np.ndarray) -> np.uint64:
    h = np.uint64(0)
    with np.errstate(over="ignore"):
        for c in codes:
            h = h * _BASE + np.uint64(c)
    return h


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities: ``keys`` are sorted piece hashes, ``probs`` has a row per key and a column per language."""

    languages: list[str]
    keys: np.ndarray
    probs: np.ndarray
    longest: int
    unseen: np.ndarray

    @functools.cached_property
    def _maybe(self) -> np.ndarray:
        table = np.zeros(1 << 22, dtype=bool)
        table[mixed(self.keys) >> np.uint64(42)] = True
        return table

    def _lookup(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows that hold a known piece, and the number of that piece."""
        rows = np.flatnonzero(self._maybe[mixed(hashes) >> np.uint64(42)])
        at = np.minimum(np.searchsorted(self.keys, hashes[rows]), len(self.keys) - 1)
        known = self.keys[at] == hashes[rows]
        return rows[known], at[known]

    def word_log_probs(self, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log probability of each word in each language.

        ``words`` is a matrix of code points, a word to a row, padded to the
        same width.  Any single letter outside the vocabulary counts as a rare
        piece, so that every word has a segmentation.
        """
        width = words.shape[1]
        forward = np.zeros((width + 1, len(words), len(self.languages)))
        forward[0] = 1
        for start in range(width):
            alive = np.flatnonzero(lengths > start)
            hashes = np.zeros(len(alive), dtype=np.uint64)
            for size in range(1, min(self.longest, width - start) + 1):
                inside = lengths[alive] >= start + size
                alive, hashes = alive[inside], hashes[inside]
                if not len(alive):
                    break
                hashes = hashes * _BASE + words[alive, start + size - 1]
                rows, pieces = self._lookup(hashes)
                forward[start + size, alive[rows]] += forward[start, alive[rows]] * self.probs[pieces]
                if size == 1:
                    rest = np.ones(len(alive), dtype=bool)
                    rest[rows] = False
                    forward[start + 1, alive[rest]] += forward[start, alive[rest]] * self.unseen
        return np.log(forward[lengths, np.arange(len(words))])

    def long_word_log_probs(self, word: np.ndarray) -> np.ndarray:
        """Log probability in each language of one word of any length, given as code points."""
        # sums[i] belongs to the cut ``longest`` letters before the block's i-th; the latest one is always scaled to 1.
        sums = np.zeros((self.longest + BLOCK_LETTERS, len(self.languages)))
        sums[self.longest - 1] = 1
        total = np.zeros(len(self.languages))
        for begin in range(0, len(word), BLOCK_LETTERS):
            end = min(begin + BLOCK_LETTERS, len(word))
            before = max(begin - self.longest + 1, 0)
            codes = word[before:end].astype(np.uint64)
            probs = np.zeros((end - begin, self.longest, len(self.languages)))
            probs[:, -1] = self.unseen
            hashes = np.zeros(len(codes), dtype=np.uint64)
            for size in range(1, min(self.longest, len(codes)) + 1):
                hashes = hashes[: len(codes) - size + 1] * _BASE + codes[size - 1 :]
                rows, pieces = self._lookup(hashes)
                last = rows + before + size - 1 - begin
                probs[last[last >= 0], self.longest - size] = self.probs[pieces[last >= 0]]
            steps = np.empty((end - begin, len(self.languages)))
            for i, of_letter in enumerate(probs):
                recent = sums[i : i + self.longest]
                steps[i] = (recent * of_letter).sum(axis=0)
                recent /= steps[i]
                sums[i + self.longest] = 1
            total += np.log(steps).sum(axis=0)
            sums[: self.longest] = sums[end - begin : end - begin + self.longest].copy()
        return total

    def text_log_probs(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of each text in each language, and its number of words."""
        lowered = [t.lower() for t in texts]
        codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        offsets = np.concatenate([[0], np.cumsum([len(t) for t in lowered])]).astype(np.int64)
        inside = np.append(_letter_table()[codes], False)
        edge = np.zeros(len(inside), dtype=bool)
        edge[offsets] = True
        begins = np.flatnonzero(inside & (np.concatenate([[True], ~inside[:-1]]) | edge))
        ends = np.flatnonzero(~inside | edge)
        ends = ends[np.searchsorted(ends, begins, side="right")] if len(begins) else begins
        sizes = ends - begins
        owner = np.searchsorted(offsets, begins, side="right") - 1
        counts = np.bincount(owner, minlength=len(texts))
        out = np.zeros((len(texts), len(self.languages)))
        short = sizes <= SHORT_LETTERS
        for i in np.flatnonzero(~short):
            out[owner[i]] += self.long_word_log_probs(np.concatenate([[ord(_MARK)], codes[begins[i] : ends[i]]]))
        starts, sizes, owner = begins[short], sizes[short], owner[short]
        if not len(starts):
            return out, counts

        # Words repeat, so each distinct one is scored once.
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        powers = np.cumprod(np.full(SHORT_LETTERS, _BASE))
        keys = np.add.reduceat((codes[np.repeat(starts, sizes) + place] + np.uint64(1)) * powers[place], np.cumsum(sizes) - sizes)
        _, first, which = np.unique(keys, return_index=True, return_inverse=True)
        scores = np.zeros((len(first), len(self.languages)))
        for low, high in ((0, 6), (6, 12), (12, 20), (20, SHORT_LETTERS)):
            group = np.flatnonzero((sizes[first] > low) & (sizes[first] <= high))
            for some in np.array_split(group, len(group) // 50_000 + 1):
                reach = np.minimum(starts[first[some], None] + np.arange(high), len(codes) - 1)
                words = np.column_stack([np.full(len(some), ord(_MARK), dtype=np.uint64), codes[reach]])
                if len(some):
                    scores[some] = self.word_log_probs(words, sizes[first[some]] + 1)
        for k in range(len(self.languages)):
            out[:, k] += np.bincount(owner, weights=scores[which, k], minlength=len(texts))
        return out, counts

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Likeliest language of each text and its posterior probability; ``und`` and 0 without letters."""
        logs, counts = self.text_log_probs(texts)
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        best = logs.argmax(axis=1)
        score = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
        return [self.languages[b] if n else UNDETERMINED for b, n in zip(best, counts)], np.where(counts > 0, score, 0.0)


def _piece_file(tokenizer_dir: str | None) -> bytes:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_FILE), "rb") as f:
        return f.read()


@functools.lru_cache(maxsize=2)
def _segmenter(piece_file: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=piece_file)


def fit_languages(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    per_language: int = SAMPLE_PER_LANGUAGE,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Learn piece probabilities from at most ``per_language`` labelled documents of each language.

    The sample takes the documents whose hashed ids are smallest.  Pieces are
    counted as the vocabulary's own tokenizer cuts the texts, and smoothed.
    Rows without an id or language are left out.  The smallest hashes are taken
    within parts of a language first, so that a common language is no single task.
    """
    piece_file = _piece_file(tokenizer_dir)
    labelled = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang")).dropna().distinct()
    sample = labelled.withColumn("hash", F.xxhash64("id")).withColumn("part", F.pmod("hash", F.lit(SAMPLE_PARTS)))
    for group in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*group).orderBy("hash", "id")
        sample = sample.withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= per_language)
    sample = sample.select("id").distinct()
    texts = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()

    def count(batches):
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), dtype=object)
            ids = _segmenter(piece_file).encode([t.lower() for t in batch.column(1).to_pylist()], num_threads=1)
            for lang in set(langs):
                found = np.bincount(np.concatenate([np.array(i, dtype=np.int64) for i, own in zip(ids, langs) if own == lang]))
                pieces = np.flatnonzero(found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(pieces), type=pa.string()), pa.array(pieces), pa.array(found[pieces])], names=["lang", "piece", "n"]
                )

    counts = texts.join(sample, "id", "left_semi").select("lang", "text").mapInArrow(count, "lang string, piece long, n long")
    rows = counts.groupBy("lang", "piece").agg(F.sum("n").alias("n")).collect()

    languages = sorted({r.lang for r in rows})
    segmenter = _segmenter(piece_file)
    number: dict[str, int] = {}
    of_piece = np.full(segmenter.get_piece_size(), -1)
    for i in range(segmenter.get_piece_size()):
        piece = segmenter.id_to_piece(i).lower()
        if piece.replace(_MARK, "", 1).isalpha() and _MARK not in piece[1:] or piece == _MARK:
            of_piece[i] = number.setdefault(piece, len(number))
    n = np.full((len(number), len(languages)), 0.1)
    for r in rows:
        if of_piece[r.piece] >= 0:
            n[of_piece[r.piece], languages.index(r.lang)] += r.n
    total = n.sum(axis=0)
    keys = np.array([_hash_codes(np.frombuffer(p.encode("utf-32-le"), dtype=np.uint32)) for p in number], dtype=np.uint64)
    order_of = np.argsort(keys)
    return LanguageModel(languages, keys[order_of], (n / total)[order_of], max(map(len, number)), 0.1 / total)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score) for every text; ``und`` with score 0 for a text without letters."""

    def make(texts: pa.Array) -> list[pa.Array]:
        langs, scores = model.predict([t or "" for t in texts.to_pylist()])
        return [pa.array(langs, type=pa.string()), pa.array(scores, type=pa.float64())]

    return map_texts(docs, make, "lang_pred string, score double", id_col, text_col)


def held_out(id_col: str = "doc_id") -> F.Column:
    """Whether a document is kept from the fit to measure it: a fifth, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document; a fifth of them is held out of the fit to measure it by."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_languages(docs.filter(~held_out()))
    found = identify_languages(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
