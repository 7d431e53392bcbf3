"""Helpers for the corpus tests."""

from __future__ import annotations

import re

import pytest

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="session")
def words():
    return _WORD.findall


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents (doc_id, text, source, lang) with columns whose names operators use inside too."""

    def make(rows):
        rows = [(*r, *[None] * (4 - len(r)), "x", 7, "y") for r in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, id string, size int, words string")

    return make


#: Made up for the tests: missing, empty, blank and odd texts, a very long one, and a repeated row.
ODD_TEXTS = [None, "", " \n\t ", "one", "é x \x85 🙂", "\n\nline\n\n", "a b c d e f g " * 30_000, "x" * 200_000]


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    rows = [(i, t, "s%d" % (i % 3) if i % 4 else None, "en" if i % 2 else None) for i, t in enumerate(ODD_TEXTS)]
    return make_docs([*rows, rows[3], rows[6], (None, "text without an id", None, None)])
