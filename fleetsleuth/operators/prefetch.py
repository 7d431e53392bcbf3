"""Prefetch checks: did a known program run under a prefetch name the baseline lacks?

Observed files are matched to the known-good baseline with equality joins on
derived keys (program name, full prefetch name), so the checks run as hash
joins across all hosts; the baseline side is small and is broadcast by the
adaptive planner when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsleuth.functions.text import java_literal

# A prefetch file name in a baseline line: program name, '-', path hash, '.pf'.
PF_NAME = r"[A-Z0-9][A-Z0-9_.~-]*-[A-Z0-9]+\.pf"
_EXE_OF_PF = r"^(.*)-[A-Z0-9]+\.pf\z"


def parse_baseline(lines: DataFrame) -> DataFrame:
    """Distinct (pf_name, exe_name) from free-text baseline lines.

    ``pf_name`` is the leftmost, longest case-sensitive match on the line;
    lines without one are dropped.  ``exe_name`` is the text before the last
    '-' of ``pf_name``.
    """
    pf = F.regexp_extract(F.col("line"), PF_NAME, 0)
    return (
        lines.select(pf.alias("pf_name"))
        .filter(F.col("pf_name") != "")
        .distinct()
        .withColumn("exe_name", F.regexp_extract("pf_name", r"^(.*)-[^-]*\z", 1))
    )


def known_executables(baseline: DataFrame) -> DataFrame:
    """Distinct program names covered by the baseline."""
    return baseline.select("exe_name").distinct()


def observed_prefetch(seen: DataFrame) -> DataFrame:
    """Add ``pf_name`` (base name of ``path``) and ``exe_name`` (null unless it ends in -HASH.pf)."""
    pf = F.regexp_extract(F.col("path"), r"([^\\/]*)\z", 1)
    return seen.withColumn("pf_name", pf).withColumn(
        "exe_name", F.when(F.col("pf_name").rlike(_EXE_OF_PF), F.regexp_extract("pf_name", _EXE_OF_PF, 1))
    )


def match_known_prefetch(files: DataFrame, known: DataFrame, match: str = "exact") -> DataFrame:
    """Observed files whose program is in the baseline.

    ``exact`` compares ``exe_name`` for equality (a semi join).  ``contains``
    keeps files whose path contains a known program name anywhere, as a plain
    substring.  The baseline is kept by hand and does not grow with the fleet,
    so its names are compiled into one pattern.
    """
    if match == "exact":
        return files.join(known.select("exe_name").distinct(), "exe_name", "left_semi")
    if match == "contains":
        names = [r.exe_name for r in known.select("exe_name").distinct().collect()]
        if not names:
            return files.limit(0)
        pattern = "|".join(java_literal(n) for n in sorted(names))
        return files.filter(F.coalesce(F.col("path").rlike(pattern), F.lit(False)))
    raise ValueError(f"match must be 'exact' or 'contains', not {match!r}")


def find_suspicious_prefetch(files: DataFrame, baseline: DataFrame, match: str = "exact") -> DataFrame:
    """Files of known programs whose full prefetch name is not in the baseline."""
    matched = match_known_prefetch(files, known_executables(baseline), match)
    return matched.join(baseline.select("pf_name").distinct(), "pf_name", "left_anti")


def label_prefetch(files: DataFrame, baseline: DataFrame) -> DataFrame:
    """Add ``status``: ``known`` for a prefetch name in the baseline, else ``suspicious`` for a known program, else ``unlisted``."""
    known = known_executables(baseline).withColumn("_known", F.lit(True))
    names = baseline.select("pf_name").distinct().withColumn("_listed", F.lit(True))
    status = F.when(F.col("_listed"), "known").when(F.col("_known"), "suspicious").otherwise("unlisted")
    return (
        files.join(known, "exe_name", "left")
        .join(names, "pf_name", "left")
        .withColumn("status", status)
        .drop("_known", "_listed")
    )


def flag_prefetch(files: DataFrame, baseline: DataFrame) -> DataFrame:
    """Add ``flagged``: the program is known and the exact prefetch name is not."""
    return label_prefetch(files, baseline).withColumn("flagged", F.col("status") == "suspicious").drop("status")


def summarize_prefetch(flagged: DataFrame) -> DataFrame:
    """Per host, sorted distinct prefetch names and the flagged ones.

    Lists hold distinct file names of one host's prefetch folder, which the
    operating system keeps to a bounded number of entries.
    """
    return flagged.groupBy("host").agg(
        F.array_sort(F.collect_set("pf_name")).alias("all_files"),
        F.array_sort(F.collect_set(F.when(F.col("flagged"), F.col("pf_name")))).alias("flagged_files"),
    )
