"""Timeline jobs over a folder of evidence tables.

Each job takes the Spark session and the folder that holds the evidence
tables (``timeline_rows.parquet``, ``watch_terms.parquet`` ...) and returns a
DataFrame.  Jobs that export results write them below the session's shared
folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetsleuth.operators import timeline as T
from fleetsleuth.operators.forgery import forged_event_times as _forged_event_times
from fleetsleuth.operators.lookup import add_descriptions
from fleetsleuth.session import checkpoint, new_output_dir, read_table
from fleetsleuth.sinks.files import read_sequence_file, write_csv, write_sequence_file
from fleetsleuth.sources.timeline import read_timeline as _read_timeline
from fleetsleuth.sources.timeline import read_timeline_csv
from fleetsleuth.sources.timeline import read_watchlist as _read_watchlist


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_timeline(spark, f"{data_dir.rstrip('/')}/timeline_rows.parquet")


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.normalize_timeline(_raw(spark, data_dir))


def _terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_watchlist(spark, read_table(spark, data_dir, "watch_terms"))


def read_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw timeline rows with host and source position, all text."""
    return _raw(spark, data_dir)


def normalize_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed timeline rows with one zone-less event timestamp."""
    return _rows(spark, data_dir)


def ingest_timeline_exports(spark: SparkSession, folder: str) -> DataFrame:
    """All pipe-delimited timeline exports below a folder as one typed, stored table, numbered by record in each file."""
    path = new_output_dir(spark, "timeline")
    T.normalize_timeline(read_timeline_csv(spark, folder)).withColumnRenamed("src_line", "record_no").write.parquet(path)
    return spark.read.parquet(path)


def timeline_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timeline rows numbered per host in source-file and line order."""
    return T.add_row_index(_rows(spark, data_dir))


def filter_index_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at per-host positions 1000 to 20000, both included."""
    return T.filter_index_range(T.add_row_index(_rows(spark, data_dir)), 1000, 20000, "both")


def filter_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows from 2024-02-01 06:00:00 to 2024-02-15 18:30:00."""
    return T.filter_time_range(
        _rows(spark, data_dir), "2024-02-01", "2024-02-15", "06:00:00", "18:30:00"
    )


def read_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analyst watchlist as clean, distinct terms."""
    return _terms(spark, data_dir)


def filter_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose file name or description matches a watchlist term."""
    return T.filter_watchlist(_rows(spark, data_dir), _terms(spark, data_dir))


def filter_creation_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation and table-entry events."""
    return T.filter_creation_events(_rows(spark, data_dir))


def filter_core_extensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows naming exe, dll, rar, sys or jar files."""
    return T.filter_core_extensions(_rows(spark, data_dir))


def filter_default_extensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default triage filter."""
    return T.filter_default(_rows(spark, data_dir))


def suspicious_executables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Executables outside Program Files and System32."""
    return T.filter_suspicious_executables(_rows(spark, data_dir))


def timestomp_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Birth events of untrusted executables outside FN2 records."""
    return T.find_timestomp_candidates(_rows(spark, data_dir), born="exact")


def untrusted_executables_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host, untrusted executables seen from 2024-01-05 to 2024-01-20."""
    return T.untrusted_executables_window(_rows(spark, data_dir), "2024-01-05", "2024-01-20")


def approx_distinct_filenames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct file names per host."""
    return T.approx_distinct_filenames(_rows(spark, data_dir))


def out_of_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows timed earlier than the previous timed row of their export."""
    return T.out_of_order_events(_rows(spark, data_dir))


def forged_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose own time doesn't fit their place in the export, such as planted future or backdated times."""
    return _forged_event_times(_rows(spark, data_dir))


def timeline_triage_result(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """The triage rows under the shipped settings: row index and default filter on."""
    return T.triage_timeline(_rows(spark, data_dir), **settings)


def run_timeline_triage(spark: SparkSession, data_dir: str, csv_dir: str, archive_dir: str, **settings) -> DataFrame:
    """Settings-driven triage: number rows, filter, export CSV and archive SequenceFiles.

    Both outputs refuse to overwrite existing folders.  The triage rows are
    checkpointed once so that both exports see the same rows.
    """
    result = checkpoint(timeline_triage_result(spark, data_dir, **settings))
    write_csv(result, csv_dir)
    write_sequence_file(result, archive_dir, key="host")
    return result


def timeline_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipped settings, exported as CSV and archived; returns the triage rows."""
    return run_timeline_triage(
        spark,
        data_dir,
        new_output_dir(spark, "timeline-triage-csv"),
        new_output_dir(spark, "timeline-triage-archive"),
    )


def timeline_triage_cli(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watchlist and creation events from 2024-02-10 to 2024-02-13, written as one CSV."""
    rows = _rows(spark, data_dir)
    kept = T.filter_watchlist(
        rows.filter(
            T.time_range_condition("2024-02-10", "2024-02-13")
        ),
        _terms(spark, data_dir),
    )
    kept = checkpoint(T.filter_creation_events(kept))
    out = new_output_dir(spark, "timeline-triage-cli")
    write_csv(kept, out, single_file=True)
    return kept


def write_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triage rows written as CSV with a header, read back with their schema."""
    from fleetsleuth.sinks.files import read_csv

    rows = timeline_triage_result(spark, data_dir)
    out = new_output_dir(spark, "triage-csv")
    write_csv(rows, out)
    return read_csv(spark, out, rows.schema)


def timeline_sequence_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triage rows archived as compressed SequenceFiles keyed by host, read back as pairs."""
    rows = timeline_triage_result(spark, data_dir)
    out = new_output_dir(spark, "triage-archive")
    write_sequence_file(rows, out, key="host")
    return read_sequence_file(spark, out)


def timeline_program_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every timeline row with the analysts' description of the program or library that it names."""
    return add_descriptions(_rows(spark, data_dir), read_table(spark, data_dir, "name_notes"), "filename", ("exe", "dll"))
