"""Jobs that follow up on findings with the evidence of the whole fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsleuth.functions.patterns import ENDS_WITH_EXE
from fleetsleuth.functions.text import tokens
from fleetsleuth.operators import investigation as V
from fleetsleuth.operators import memory as M
from fleetsleuth.operators import prefetch as PF
from fleetsleuth.operators.indicators import sweep_indicators
from fleetsleuth.plans import eventlogs, findings, memory, prefetch, timeline
from fleetsleuth.session import read_table
from fleetsleuth.sources.reports import report_lines


def indicator_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event messages and console commands that mention any untrusted executable seen on the fleet's disks."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    names = timeline.suspicious_executables(spark, data_dir).filter(F.col("filename").rlike(ENDS_WITH_EXE))
    messages = eventlogs.union_event_logs(spark, data_dir).select("host", F.lit("eventlog").alias("source"), F.col("Message").alias("text"))
    commands = memory.command_history(spark, data_dir).select("host", F.lit("command").alias("source"), F.col("command").alias("text"))
    return sweep_indicators(messages.unionByName(commands), names.select(F.translate("filename", upper, upper.lower())))


def finding_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything that happened on a host within five minutes of the last run of a program with an unknown hash."""
    flagged = PF.find_suspicious_prefetch(
        PF.observed_prefetch(read_table(spark, data_dir, "prefetch_seen")), PF.parse_baseline(read_table(spark, data_dir, "prefetch_known"))
    ).select("host", "path", F.col("modified_ts").cast("timestamp_ntz").alias("run_ts"))
    near = V.events_near(flagged, findings.case_timeline(spark, data_dir), "run_ts")
    return near.select("host", "path", "run_ts", "ts", "source", "kind", "detail")


def process_dossiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hidden process with its parents, enabled privileges, account identifiers and console commands."""
    reports = read_table(spark, data_dir, "memory_reports")
    captured = reports.select("report_id", F.col("captured_ts").cast("timestamp_ntz").alias("captured_ts"))
    lines = report_lines(reports)
    process = M.process_struct(tokens("line"))
    hidden = M.find_hidden_processes(lines).join(captured, "report_id").select("host", "captured_ts", "report_id", "line_no", process.alias("p"))
    hidden = hidden.select("host", "captured_ts", "report_id", "line_no", "p.name", "p.pid").filter("pid IS NOT NULL")
    return V.process_dossiers(hidden, V.process_facts(captured, lines, M.report_body_after_dashes(reports)))


def program_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each program that the baseline lacks reached each host, and where it appeared first."""
    scanned = M.scanned_processes(M.report_body_after_dashes(read_table(spark, data_dir, "memory_reports")))
    seen = PF.observed_prefetch(read_table(spark, data_dir, "prefetch_seen"))
    sightings = {
        "mft": timeline.normalize_timeline(spark, data_dir).select("host", F.col("filename").alias("program"), F.col("event_ts").alias("ts")),
        "prefetch": seen.select("host", F.col("exe_name").alias("program"), F.col("modified_ts").cast("timestamp_ntz").alias("ts")),
        "process": scanned.select("host", F.col("name").alias("program"), F.col("created_ts").alias("ts")),
    }
    return V.program_spread(sightings, prefetch.known_executables(spark, data_dir))


def unresolved_sid_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts behind security identifiers that a memory report left without a name."""
    lines = report_lines(read_table(spark, data_dir, "memory_reports"))
    names = V.account_names(lines, eventlogs.union_event_logs(spark, data_dir).select("Message"))
    return V.resolve_accounts(M.unresolved_sids(lines), names)
