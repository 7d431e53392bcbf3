"""Small column helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often lambdas within use it."""
    return F.get(F.transform(F.array(value), body), 0)


def words(text) -> Column:
    """A text's words, runs of anything but ASCII white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")
