"""Byte-pair encoding agrees with the tiktoken library, and survives appends, edits and the way back."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import tiktoken

from fleetsleuth.llm import bytepair as B


@pytest.fixture(scope="module")
def encoder():
    return B.BytePairEncoder(B.read_ranks(B._rank_bytes(None)))


@pytest.fixture(scope="module")
def library(encoder):
    return tiktoken.Encoding("test", pat_str=B.SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})


def test_random_texts(encoder, library):
    rng = random.Random(5)
    tokens = list(encoder.ranks)
    for _ in range(20_000):
        text = "".join(rng.choice("abcdeé中\n\t 'sre🙂$-= aaA3\x1c\x85​") for _ in range(rng.randint(0, 30)))
        text += b"".join(rng.choices(tokens, k=3)).decode("utf-8", "ignore")
        ids = encoder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert encoder.decode(ids).decode() == text


def test_append_and_edit_continue_the_table(encoder):
    data = "unbelievable".encode()
    table = encoder.prefix_tokens(data)
    assert encoder.prefix_tokens(data + b"ness", table) == encoder.prefix_tokens(data + b"ness")
    edited = data[:6] + b"xx" + data[8:]
    assert encoder.prefix_tokens(edited, table[:7]) == encoder.prefix_tokens(edited)


def test_digests(make_docs, library):
    text = "Hello  world,\nwie geht's?"
    row = B.token_digests(make_docs([(1, text), (2, None)])).orderBy("doc_id").collect()
    ids = np.array(library.encode_ordinary(text), dtype="<u4").tobytes()
    assert (row[0].n_tokens, row[0].ids_sha256) == (len(ids) // 4, hashlib.sha256(ids).hexdigest())
    assert row[0].decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    decoded = B.decode_documents(B.encode_documents(make_docs([(1, text), (2, None)]))).orderBy("doc_id").collect()
    assert [bytes(r.content) for r in decoded] == [text.encode(), b""]
    assert (row[1].n_tokens, row[1].ids_sha256) == (0, hashlib.sha256(b"").hexdigest())
