"""Lookalike names: one character substituted in a known program name (svch0st.exe).

Instead of comparing every observed name with every known name, both sides
are turned into masked keys -- the name with one position cut out, plus the
length and the position -- and joined on equality.  Two different names of
equal length share a key exactly when they differ in that one position.
Observed names are reduced to distinct values of a known length first, so
the per-position expansion runs over a small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _masked(df: DataFrame, name: str) -> DataFrame:
    """One row per position of ``name``: ``pos`` (1-based) and ``_mask`` (name without that character)."""
    return df.withColumn("pos", F.explode(F.sequence(F.lit(1), F.col("_len")))).withColumn(
        "_mask",
        F.concat(
            F.expr(f"substring({name}, 1, pos - 1)"),
            F.expr(f"substring({name}, pos + 1)"),
        ),
    ).withColumn("pos", F.col("pos").cast("int"))


def lookalike_pairs(names: DataFrame, known: DataFrame) -> DataFrame:
    """(``_u``, ``imitated``, ``pos``) for distinct upper-cased names ``_u``.

    A name equal to a known name yields nothing; otherwise it pairs with each
    known name of the same length that differs in exactly one position, where
    the observed character is an ASCII letter or digit.
    """
    k = known.select(F.col("exe_name").alias("imitated")).filter(F.length("imitated") > 0).distinct()
    k = k.withColumn("_len", F.length("imitated"))
    lengths = k.select("_len").distinct()

    u = (
        names.join(k.select(F.col("imitated").alias("_u")), "_u", "left_anti")
        .withColumn("_len", F.length("_u"))
        .join(lengths, "_len", "left_semi")
    )
    observed = _masked(u, "_u").filter(F.expr("substring(_u, pos, 1)").rlike("^[0-9A-Za-z]$"))
    known_masks = _masked(k, "imitated")
    return observed.join(known_masks, ["_len", "pos", "_mask"]).select("_u", "imitated", "pos")


def find_lookalikes(df: DataFrame, known: DataFrame, col: str) -> DataFrame:
    """Rows of ``df`` whose ``col``, in Unicode upper case, imitates a known name.

    One output row per input row and imitated name, with ``imitated`` and
    ``pos``; repeated input rows give repeated output rows.
    """
    keyed = df.filter(F.col(col).isNotNull()).withColumn("_u", F.upper(F.col(col)))
    pairs = lookalike_pairs(keyed.select("_u").distinct(), known)
    return keyed.join(pairs, "_u").drop("_u")


def _escape_non_alnum(c):
    """Precede every character that is not an ASCII letter or digit with a backslash."""
    return F.regexp_replace(c, "([^0-9A-Za-z])", r"\\$1")


def name_variants(known: DataFrame) -> DataFrame:
    """One pattern per known name and position matching any single-character substitution.

    The character at ``pos`` becomes ``[0-9a-zA-Z]`` and every other character
    that is not an ASCII letter or digit is escaped with a backslash.
    """
    k = known.select("exe_name").filter(F.length("exe_name") > 0).withColumn("_len", F.length("exe_name"))
    rows = k.withColumn("pos", F.explode(F.sequence(F.lit(1), F.col("_len"))))
    return rows.select(
        "exe_name",
        F.col("pos").cast("int").alias("pos"),
        F.concat(
            _escape_non_alnum(F.expr("substring(exe_name, 1, pos - 1)")),
            F.lit("[0-9a-zA-Z]"),
            _escape_non_alnum(F.expr("substring(exe_name, pos + 1)")),
        ).alias("pattern"),
    )
