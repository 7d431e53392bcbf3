"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

Byte-pair encoding gives every byte string exactly one token sequence, so
every prefix of a string has exactly one valid last token.  The encoder fills
a table with that token for each prefix and reads the encoding off it from the
end.  An append extends the table, and an edit keeps the part before it; both
give exactly what encoding the new string from scratch would.
"""

from __future__ import annotations

import base64
import functools
import itertools
import os
import struct

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsleuth.llm.arrowtext import map_texts
from fleetsleuth.session import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PIECES = 150_000
SHARED_BYTES = 48
_NEVER = 1 << 62


def forget_older(table: dict) -> None:
    """Drop the older half of a table that has grown too large."""
    if len(table) > CACHED_PIECES:
        for key in list(itertools.islice(table, len(table) // 2)):
            del table[key]


class BytePairEncoder:
    """Encodes texts by a table of token ranks, each match of the split pattern on its own."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.longest = max(map(len, ranks), default=1)
        self.pattern = regex.compile(pattern)
        self._edges: dict[bytes, tuple[list, list] | None] = {}
        self._fits: dict[tuple[bytes, bytes], bool] = {}
        self._last: dict[bytes, bytes] = {}
        self._pieces = _PieceCache(self)

    def edges(self, token: bytes) -> tuple[list, list] | None:
        """What stood at the left and at the right end of a token while merges built it.

        Each is a list of (part, rank of the merge that used it up).  None for
        a token that no sequence of merges builds.
        """
        if token not in self._edges:
            rank, found = self.ranks[token], None
            if len(token) == 1:
                found = [(token, _NEVER)], [(token, _NEVER)]
            for cut in range(1, len(token)):
                a, b = token[:cut], token[cut:]
                if self.ranks.get(a, rank) < rank and self.ranks.get(b, rank) < rank and self.edges(a) and self.edges(b) and not self._merges_across(a, b, rank):
                    found = (
                        [*self.edges(a)[0][:-1], (a, rank), (token, _NEVER)],
                        [*self.edges(b)[1][:-1], (b, rank), (token, _NEVER)],
                    )
                    break
            self._edges[token] = found
        return self._edges[token]

    def _merges_across(self, a: bytes, b: bytes, before: int) -> bool:
        """Whether a merge of rank under ``before`` joins bytes of ``a`` to bytes of ``b``.

        A merge happens if both parts still stand when its rank comes up; of
        equal ranks the leftmost goes first.
        """
        for x, x_used in self.edges(a)[1]:
            for y, y_used in self.edges(b)[0]:
                rank = self.ranks.get(x + y)
                if rank is not None and rank < before and rank < x_used and rank <= y_used:
                    return True
        return False

    def adjacent(self, a: bytes, b: bytes) -> bool:
        """Whether an encoding can hold token ``a`` right before token ``b``; an empty ``a`` stands for the start."""
        fits = self.edges(b) is not None and not (a and self._merges_across(a, b, _NEVER))
        self._fits[a, b] = fits
        return fits

    def prefix_tokens(self, data: bytes, known: list[bytes] | None = None) -> list[bytes]:
        """The last token of every prefix of ``data``, by prefix length (the empty prefix has none).

        ``known`` is the table of a string that ``data`` starts with: that of
        the string appended to, or the part of a table before an edit.
        """
        table = list(known) if known else [b""]
        ranks, known_fits = self.ranks, self._fits
        for end in range(len(table), len(data) + 1):
            # Only one token fits, so the order of trying is free; most are short.
            for start in range(end - 1, max(0, end - self.longest) - 1, -1):
                token = data[start:end]
                if token in ranks:
                    fits = known_fits.get((table[start], token))
                    if fits is None:
                        fits = self.adjacent(table[start], token)
                    if fits:
                        table.append(token)
                        break
        return table

    def last_token(self, data: bytes) -> bytes:
        """The last token of a short string.

        All strings share one table of prefixes.  It is filled on demand, as
        words begin alike and most of their prefixes are never asked for.
        """
        ranks, last, known_fits = self.ranks, self._last, self._fits
        for start in range(max(0, len(data) - self.longest), len(data)):
            token = data[start:]
            if token in ranks:
                before = data[:start]
                before = before and (last.get(before) or self.last_token(before))
                fits = known_fits.get((before, token))
                if fits or (fits is None and self.adjacent(before, token)):
                    last[data] = token
                    return token
        raise ValueError("the ranks lack a single byte")

    def encode_piece(self, data: bytes) -> list[int]:
        """Token ids of one match of the split pattern; a whole token stands for itself."""
        ranks = self.ranks
        if data in ranks:
            return [ranks[data]]
        ids = []
        if len(data) <= SHARED_BYTES:
            last = self._last
            while data:
                token = last.get(data) or self.last_token(data)
                ids.append(ranks[token])
                data = data[: -len(token)]
        else:
            table, end = self.prefix_tokens(data), len(data)
            while end:
                ids.append(ranks[table[end]])
                end -= len(table[end])
        ids.reverse()
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self._pieces.__getitem__, self.pattern.findall(text)))

    @functools.cached_property
    def tokens(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self.ranks.items()}

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


class _PieceCache(dict):
    """Encodings of pieces met lately."""

    def __init__(self, encoder: BytePairEncoder):
        self.encoder = encoder

    def __missing__(self, piece: str) -> bytes:
        encoder = self.encoder
        for table in (self, encoder._last, encoder._fits):
            forget_older(table)
        ids = encoder.encode_piece(piece.encode())
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= 64:
            self[piece] = packed
        return packed


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Token ranks from the content of a rank file: a base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}


@functools.lru_cache(maxsize=2)
def _encoder(rank_file: bytes) -> BytePairEncoder:
    return BytePairEncoder(read_ranks(rank_file))


def _rank_bytes(tokenizer_dir: str | None) -> bytes:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: (id, ids), packed as little-endian unsigned 32-bit integers.

    An empty or null text has no ids.  The driver reads the rank file (under
    1 MB) from ``tokenizer_dir``, by default $TOKENIZER_DIR, and sends it along.
    """
    ranks = _rank_bytes(tokenizer_dir)

    def make(texts: pa.Array) -> list[pa.Array]:
        encode = _encoder(ranks).encode
        return [pa.array([encode(t.as_py() or "") for t in texts], type=pa.binary())]

    return map_texts(docs, make, "ids binary", id_col, text_col)


def decode_documents(encoded: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The inverse of ``encode_documents``: (id, ids, content), the UTF-8 bytes of each text.  Null ids give no bytes."""
    ranks = _rank_bytes(tokenizer_dir)

    def make(ids: pa.Array) -> list[pa.Array]:
        decode = _encoder(ranks).decode
        return [ids, pa.array([decode(i.as_py() or b"") for i in ids], type=pa.binary())]

    return map_texts(encoded, make, "ids binary, content binary", id_col, ids_col)


def token_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document its number of tokens, the SHA-256 of its ids and of the text decoded from them, and the ids."""
    ranks = _rank_bytes(tokenizer_dir)

    def make(texts: pa.Array) -> list[pa.Array]:  # one worker does both, which halves the memory
        encoder = _encoder(ranks)
        ids = [encoder.encode(t.as_py() or "") for t in texts]
        return [pa.array(ids, type=pa.binary()), pa.array(map(encoder.decode, ids), type=pa.binary())]

    decoded = map_texts(docs, make, "ids binary, content binary")
    return decoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("content", 256).alias("decoded_sha256"),
        "ids",
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, to see token counts and that the round trip loses nothing."""
    return token_digests(read_table(spark, data_dir, "documents")).drop("ids")
