"""Fleet-wide jobs that combine every assessment: the per-host findings record and
host behaviour outliers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsleuth.operators import findings as FD
from fleetsleuth.operators import integrity as I
from fleetsleuth.operators import memory as M
from fleetsleuth.operators import prefetch as PF
from fleetsleuth.operators.eventlogs import parse_event_time
from fleetsleuth.operators.timeline import filter_suspicious_executables, normalize_timeline
from fleetsleuth.plans import eventlogs as logs
from fleetsleuth.session import checkpoint, new_output_dir, read_table
from fleetsleuth.sinks.files import write_dated_snapshot
from fleetsleuth.sources.eventlogs import read_fixed_event_logs, read_viewer_event_logs
from fleetsleuth.sources.reports import report_lines
from fleetsleuth.sources.timeline import read_timeline

REPORT_DATE = "2024-04-01"

BEHAVIOUR_FEATURES = [
    "n_log_records", "n_event_ids", "n_logons", "n_processes", "n_hidden", "n_exited",
    "n_prefetch_files", "n_flagged_prefetch",
]


def host_findings_result(spark: SparkSession, data_dir: str, snapshot_date: str = REPORT_DATE) -> DataFrame:
    timeline = normalize_timeline(read_timeline(spark, f"{data_dir.rstrip('/')}/timeline_rows.parquet"))
    seen = read_table(spark, data_dir, "prefetch_seen")
    reports = read_table(spark, data_dir, "memory_reports")
    disk = read_table(spark, data_dir, "disk_files")
    baseline = PF.parse_baseline(read_table(spark, data_dir, "prefetch_known"))
    hosts = reduce(
        lambda a, b: a.unionByName(b),
        [t.select("host") for t in (timeline, seen, reports, disk)],
    ).distinct()
    assessments = {
        "mft": filter_suspicious_executables(timeline).select("host"),
        "prefetch": PF.find_suspicious_prefetch(PF.observed_prefetch(seen), baseline).select("host"),
        "memory": M.find_hidden_processes(report_lines(reports)).select("host"),
        "integrity": I.diff_manifests(I.sha256_manifest(disk)).filter(F.col("status") != "unchanged").select("host"),
    }
    return FD.host_findings(hosts, assessments, snapshot_date)


def host_findings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per host with a nullable finding count per assessment, stored as dated JSON."""
    stored = checkpoint(host_findings_result(spark, data_dir))
    write_dated_snapshot(stored, new_output_dir(spark, "host-findings"))
    return stored


def behaviour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-host activity from event logs, memory captures and prefetch folders.

    Records repeated by overlapping exports count once, and processes are
    averaged over a host's captures.  A host without one kind of evidence has
    nulls there, not zeros.
    """
    union = logs.union_event_logs(spark, data_dir)
    event_id = F.coalesce(F.col("Id"), F.col("Event_ID").cast("string"))
    record = F.xxhash64(*[c for c in union.columns if c not in ("export_id", "path", "exported_ts", "record_no")])
    log_f = union.select("host", event_id.alias("event_id"), record.alias("record")).distinct().groupBy("host").agg(
        F.count("*").alias("n_log_records"),
        F.countDistinct("event_id").alias("n_event_ids"),
        F.count_if(F.col("event_id") == "4624").alias("n_logons"),
    )
    reports = read_table(spark, data_dir, "memory_reports")
    captures = F.countDistinct("report_id")
    mem_f = M.scanned_processes(M.report_body_after_dashes(reports)).groupBy("host").agg(
        (F.count("*") / captures).alias("n_processes"),
        (F.count_if(F.col("exited_ts").isNotNull()) / captures).alias("n_exited"),
    )
    viewed = report_lines(reports).filter(F.col("plugin") == "psxview")
    hidden_f = viewed.groupBy("host").agg((F.count_if(F.col("line").contains("False")) / captures).alias("n_hidden"))
    seen = PF.observed_prefetch(read_table(spark, data_dir, "prefetch_seen"))
    flagged = PF.flag_prefetch(seen, PF.parse_baseline(read_table(spark, data_dir, "prefetch_known")))
    pf_f = flagged.groupBy("host").agg(
        F.countDistinct("pf_name").alias("n_prefetch_files"),
        F.countDistinct(F.when(F.col("flagged"), F.col("pf_name"))).alias("n_flagged_prefetch"),
    )
    out = reduce(lambda a, b: a.join(b, "host", "full"), (log_f, mem_f, hidden_f, pf_f))
    return out.select("host", *[F.col(n).cast("double").alias(n) for n in BEHAVIOUR_FEATURES])


def host_behavior_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts whose activity departs from the fleet: robust z-scores of per-host activity counts."""
    return FD.robust_scores(checkpoint(behaviour_features(spark, data_dir)), BEHAVIOUR_FEATURES)


def fleet_program_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """On how many hosts each program appears in any evidence, so that rare ones stand out."""
    timeline = normalize_timeline(read_timeline(spark, f"{data_dir.rstrip('/')}/timeline_rows.parquet"))
    seen = PF.observed_prefetch(read_table(spark, data_dir, "prefetch_seen"))
    processes = M.process_names(M.report_body_after_dashes(read_table(spark, data_dir, "memory_reports")))
    sightings = {
        "timeline": timeline.select("host", F.col("filename").alias("program")),
        "prefetch": seen.select("host", F.col("exe_name").alias("program")),
        "memory": processes.select("host", F.col("name").alias("program")),
    }
    return FD.program_prevalence(sightings, PF.parse_baseline(read_table(spark, data_dir, "prefetch_known")))


def case_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """What happened when on each host: file-system, event-log, prefetch and process evidence in one table."""
    timeline = normalize_timeline(read_timeline(spark, f"{data_dir.rstrip('/')}/timeline_rows.parquet"))
    exports = read_table(spark, data_dir, "log_exports")
    fixed, viewer = read_fixed_event_logs(exports), read_viewer_event_logs(exports)
    processes = M.scanned_processes(M.report_body_after_dashes(read_table(spark, data_dir, "memory_reports")))
    times = F.explode(F.array(
        F.struct(F.col("created_ts").alias("ts"), F.lit("start").alias("kind")),
        F.struct(F.col("exited_ts").alias("ts"), F.lit("exit").alias("kind")),
    ))
    return FD.case_timeline({
        "mft": [timeline.select("host", F.col("event_ts").alias("ts"), F.col("entry_type").alias("kind"), F.col("description").alias("detail"))],
        "eventlog": [
            fixed.select("host", parse_event_time(F.col("TimeCreated")).alias("ts"), F.col("Id").alias("kind"), F.col("Message").alias("detail")),
            viewer.select(
                "host", parse_event_time(F.col("Date_and_Time")).alias("ts"),
                F.col("Event_ID").cast("string").alias("kind"), F.col("Message").alias("detail"),
            ),
        ],
        "prefetch": [read_table(spark, data_dir, "prefetch_seen").select(
            "host", F.col("modified_ts").cast("timestamp_ntz").alias("ts"), F.lit(None).cast("string").alias("kind"), F.col("path").alias("detail")
        )],
        "process": [processes.select("host", F.col("name").alias("detail"), times.alias("_t")).select("host", "_t.ts", "_t.kind", "detail")],
    })
