"""Attach analyst notes (descriptions of programs, libraries or pool tags) to findings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def note_key(name: Column, kind: str) -> Column:
    """The lookup key of a note name: pool tags drop trailing spaces, names of
    programs and libraries compare in lower case."""
    if kind == "pooltag":
        return F.regexp_replace(name, " +\\z", "")
    return F.lower(name)


def add_descriptions(df: DataFrame, notes: DataFrame, key: str, kind: str | tuple[str, ...], note_col: str = "note") -> DataFrame:
    """Left-join the note of ``kind`` (or of several kinds, such as programs and libraries) whose key equals ``df[key]``; rows without one keep a null note.

    Notes that collapse to the same key keep the one of the smallest name, so
    no input row is repeated.  The notes table is a small reference table;
    the adaptive planner broadcasts it when its measured size allows.
    """
    kinds = (kind,) if isinstance(kind, str) else kind
    keyed = notes.filter(F.col("kind").isin(*kinds)).groupBy(note_key(F.col("name"), kinds[0]).alias("_key")).agg(
        F.min_by("note", "name").alias(note_col)
    )
    probe = df[key] if kinds[0] == "pooltag" else F.lower(df[key])
    return df.join(keyed, probe == keyed["_key"], "left").drop("_key")
