"""Event-log jobs over exported log files (``log_exports``) and the analysts' allowlist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetsleuth.operators import eventlogs as E
from fleetsleuth.session import checkpoint, new_output_dir, read_table
from fleetsleuth.sources import eventlogs as S

PROJECT = "case-01"


def _exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_exports")


def _fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.read_fixed_event_logs(_exports(spark, data_dir)).drop("exported_ts")


def _viewer(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.read_viewer_event_logs(_exports(spark, data_dir)).drop("exported_ts")


def read_fixed_event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-layout exports as 27 text columns, malformed records dropped."""
    return _fixed(spark, data_dir)


def read_inferred_event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-viewer exports of any column order, headers repaired, read by column name."""
    return _viewer(spark, data_dir)


def read_short_header_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-viewer exports whose header omits the message column, with it named Message."""
    return S.read_viewer_event_logs(_exports(spark, data_dir), only_short_headers=True).drop("exported_ts")


def union_event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All exported logs of every layout stacked by column name."""
    return E.union_event_logs(_fixed(spark, data_dir), _viewer(spark, data_dir))


def tag_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every consolidated record labelled with the case it belongs to."""
    return E.tag_project(union_event_logs(spark, data_dir), PROJECT)


def _store(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = new_output_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def fixed_log_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """All fixed-layout exports of all hosts as one labelled, stored table."""
    return _store(spark, E.tag_project(_fixed(spark, data_dir), PROJECT), "fixed-logs")


def viewer_log_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """All event-viewer exports of all layouts as one labelled, stored table."""
    return _store(spark, E.tag_project(_viewer(spark, data_dir), PROJECT), "viewer-logs")


def consolidate_log_folder(spark: SparkSession, folder: str, benign: DataFrame, project: str = PROJECT) -> DataFrame:
    """All exported logs below a folder, of any layout, as one labelled, stored table without harmless records."""
    exports = S.read_log_files(spark, folder)
    logs = E.union_event_logs(S.read_fixed_event_logs(exports), S.read_viewer_event_logs(exports)).drop("path", "exported_ts")
    return _store(spark, E.tag_project(E.drop_benign_events(logs, benign).select(*logs.columns), project), "consolidated-logs")


def events_per_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidated records per log name."""
    return E.count_by_log(union_event_logs(spark, data_dir))


def drop_benign_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-layout records without those the allowlist marks harmless."""
    return E.drop_benign_events(_fixed(spark, data_dir), read_table(spark, data_dir, "benign_events"))


def distinct_event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per host, log and record number across overlapping exports."""
    return E.distinct_event_records(S.read_fixed_event_logs(_exports(spark, data_dir)))


def viewer_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct event-viewer header layouts (repaired column lists) and how many exports use each."""
    return S.viewer_layouts(_exports(spark, data_dir))


def logon_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which a host logged far more sign-ins (event 4624) than its usual hourly rate."""
    records = S.read_fixed_event_logs(_exports(spark, data_dir))
    return E.logon_bursts(E.distinct_event_records(records))


def unusual_event_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of a host's log whose order of events departs from what the fleet's logs usually show."""
    return E.unusual_sequences(distinct_event_records(spark, data_dir))


def event_log_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of record numbers missing from a host's logs: a sign of cleared, doctored or damaged logs."""
    return E.record_gaps(_fixed(spark, data_dir))


def store_typed_logs(exports: DataFrame, path: str) -> DataFrame:
    """Store the records of exports with any header as one table at ``path``, each column in the type that all its values fit.

    Returns the columns: name, type, and how many files and records have a value.
    """
    spark = exports.sparkSession
    records = _store(spark, S.read_any_event_logs(exports), "log-cells")
    columns = checkpoint(E.column_types(records))
    types = {r.name: r.type for r in columns.select("name", "type").collect()}  # as few as the headers have names
    E.typed_columns(records, types).write.mode("errorifexists").parquet(path)
    return columns


def typed_log_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """All exported logs, whatever their columns, as one stored table with types found from all the data."""
    return store_typed_logs(_exports(spark, data_dir), new_output_dir(spark, "typed-logs"))
