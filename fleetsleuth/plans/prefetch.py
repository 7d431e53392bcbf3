"""Prefetch jobs over ``prefetch_seen`` and the ``prefetch_known`` baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsleuth.operators import prefetch as PF
from fleetsleuth.operators.lookalike import find_lookalikes, name_variants as _name_variants
from fleetsleuth.operators.timeline import normalize_timeline
from fleetsleuth.session import checkpoint, new_output_dir, read_table
from fleetsleuth.sinks.files import read_text_lines, write_text
from fleetsleuth.sources.files import list_files
from fleetsleuth.sources.timeline import read_timeline


def _baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return PF.parse_baseline(read_table(spark, data_dir, "prefetch_known"))


def _seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return PF.observed_prefetch(read_table(spark, data_dir, "prefetch_seen"))


def read_prefetch_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known-good prefetch names and their program names."""
    return _baseline(spark, data_dir)


def known_executables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Program names covered by the baseline."""
    return PF.known_executables(_baseline(spark, data_dir))


def match_known_prefetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed prefetch files of known programs."""
    known = PF.known_executables(_baseline(spark, data_dir))
    return PF.match_known_prefetch(_seen(spark, data_dir), known).select("host", "path", "pf_name", "exe_name")


def find_suspicious_prefetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefetch files of known programs with a name the baseline lacks."""
    return PF.find_suspicious_prefetch(_seen(spark, data_dir), _baseline(spark, data_dir)).select(
        "host", "path", "pf_name", "exe_name"
    )


def prefetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host, all and flagged prefetch names; the flagged names are also written as text."""
    flagged = checkpoint(PF.flag_prefetch(_seen(spark, data_dir), _baseline(spark, data_dir)))
    summary = PF.summarize_prefetch(flagged)
    out = new_output_dir(spark, "flagged-prefetch")
    write_text(flagged.filter("flagged").select("pf_name").distinct(), out, "pf_name")
    return summary


def check_prefetch_folders(roots: DataFrame, baseline: DataFrame, out: str) -> DataFrame:
    """Compare every file in the hosts' prefetch folders with the baseline; the suspicious names are written to ``out`` as text.

    ``roots`` has ``host`` and ``location``, the host's prefetch folder.
    """
    files = checkpoint(PF.label_prefetch(PF.observed_prefetch(list_files(roots)), baseline).select("host", "pf_name", "exe_name", "status"))
    write_text(files.filter("status = 'suspicious'").select("pf_name").distinct(), out, "pf_name")
    return files


def write_text_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged prefetch names written one per line and read back."""
    flagged = find_suspicious_prefetch(spark, data_dir)
    out = new_output_dir(spark, "findings-text")
    write_text(flagged, out, "pf_name")
    return read_text_lines(spark, out)


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """One single-substitution pattern per known program name and position."""
    return _name_variants(PF.known_executables(_baseline(spark, data_dir)))


def _timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_timeline(read_timeline(spark, f"{data_dir.rstrip('/')}/timeline_rows.parquet"))


def lookalike_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timeline file names one substitution away from a known program name."""
    known = PF.known_executables(_baseline(spark, data_dir))
    return find_lookalikes(_timeline(spark, data_dir), known, "filename").select(
        "host", "src_file", "src_line", "filename", "imitated", "pos"
    )


def approx_distinct_prefetch_hashes(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct prefetch names (path hashes) per program across the fleet."""
    seen = _seen(spark, data_dir).filter(F.col("exe_name").isNotNull())
    return seen.groupBy("exe_name").agg(F.approx_count_distinct("pf_name", rsd).alias("approx_names"))


def suspicious_prefetch_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timeline rows on the same host naming the program of each flagged prefetch file."""
    flagged = find_suspicious_prefetch(spark, data_dir).select("host", "pf_name", "exe_name").distinct()
    rows = _timeline(spark, data_dir).filter(F.col("filename").isNotNull())
    rows = rows.withColumn("exe_name", F.upper("filename"))
    return flagged.join(rows, ["host", "exe_name"]).select(
        "host", "pf_name", "exe_name", "src_file", "src_line", "description", "event_ts"
    )


def lookalike_prefetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed prefetch files whose program name is one substitution away from a known program.

    Catches binaries named like ``SVCH0ST.EXE`` that the hash check cannot,
    because their program name is not in the baseline at all.
    """
    seen = _seen(spark, data_dir).filter(F.col("exe_name").isNotNull())
    known = PF.known_executables(_baseline(spark, data_dir))
    return find_lookalikes(seen, known, "exe_name").select("host", "path", "pf_name", "exe_name", "imitated", "pos")
