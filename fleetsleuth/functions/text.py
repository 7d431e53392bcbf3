"""String column helpers that keep the exact, ASCII-only rules of the jobs.

Spark's ``trim`` strips spaces only and ``lower``/``upper`` fold all of
Unicode, so the jobs use these regular-expression based helpers where a rule
speaks of ASCII white space or ASCII case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, LF, vertical tab, form feed, CR.
ASCII_WS_CLASS = r"[ \t\n\x0B\f\r]"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ascii_ws(c: str | Column) -> Column:
    """Remove leading and trailing ASCII white space."""
    return F.regexp_replace(col_(c), rf"^{ASCII_WS_CLASS}+|{ASCII_WS_CLASS}+\z", "")


def tokens(c: str | Column) -> Column:
    """Maximal runs of non-white-space characters, in order; no empty tokens."""
    return F.regexp_extract_all(col_(c), F.lit(r"[^ \t\n\x0B\f\r]+"), 0)


def token(tok: str | Column, position: int) -> Column:
    """1-based token, or null when the array is shorter."""
    return F.try_element_at(col_(tok), F.lit(position))


def to_int(c: str | Column) -> Column:
    """Base-10 integer text as int; anything else (or an overflow) is null."""
    c = col_(c)
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("int"))


def matches_any(pattern: str, *cols: str | Column) -> Column:
    """True when any column contains a match of ``pattern``; nulls never match.

    A null in one column never hides a match in another.
    """
    out = None
    for c in cols:
        term = F.coalesce(col_(c).rlike(pattern), F.lit(False))
        out = term if out is None else (out | term)
    return out


def java_literal(text: str) -> str:
    """Quote ``text`` so a Java regular expression matches it literally."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"
