"""Search for very many literal terms at once with an Aho-Corasick automaton.

A pattern that lists all terms is tried term by term at every position.  The
automaton reads each text once, however many terms there are, and finds terms
that overlap or contain each other.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_ASCII_LOWER = {c: c + 32 for c in range(65, 91)}
_automata: dict[int, object] = {}  # of this Python worker; Spark reuses workers for many tasks


def ascii_lower(text: str) -> str:
    """The text with A-Z as a-z and all else unchanged."""
    return text.lower() if text.isascii() else text.translate(_ASCII_LOWER)


def _automaton(terms):
    import ahocorasick

    if terms.id not in _automata:
        _automata.clear()
        automaton = ahocorasick.Automaton()
        for term in terms.value:
            automaton.add_word(term, term)
        automaton.make_automaton()
        _automata[terms.id] = automaton
    return _automata[terms.id]


def matched_terms(spark: SparkSession, terms: list[str]) -> Callable[[Column], Column]:
    """A column function: the distinct terms, in lower case, that a text contains anywhere.

    ASCII case is ignored and every other character matches itself.  A null
    text contains none, and an empty term is in every text.
    """
    lowered = {ascii_lower(t) for t in terms}
    always = sorted(lowered & {""})
    sent = _Terms(spark, sorted(lowered - {""}))

    @F.pandas_udf("array<string>")
    def found(texts: pd.Series) -> pd.Series:
        automaton = _automaton(sent)
        search = automaton.iter if len(automaton) else lambda text: ()
        return texts.map(lambda text: [] if text is None else always + sorted({term for _, term in search(ascii_lower(text))}))

    return found


class _Terms:
    """A list of terms that Spark sends to each executor once, with a number to know it by."""

    def __init__(self, spark: SparkSession, terms: list[str]):
        self._sent = spark.sparkContext.broadcast(terms)
        self.id = self._sent._jbroadcast.id()

    @property
    def value(self) -> list[str]:
        return self._sent.value
