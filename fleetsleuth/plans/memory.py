"""Memory-analysis jobs over the saved report table (``memory_reports``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from fleetsleuth.functions.text import tokens
from fleetsleuth.operators import memory as M
from fleetsleuth.operators import prefetch as PF
from fleetsleuth.operators.ancestry import process_ancestry as _ancestry
from fleetsleuth.operators.lookalike import find_lookalikes
from fleetsleuth.operators.lookup import add_descriptions as add_notes
from fleetsleuth.operators.timeline import filter_watchlist as _filter_watchlist
from fleetsleuth.operators.timeline import normalize_timeline
from fleetsleuth.plans.prefetch import known_executables as _known_executables
from fleetsleuth.schemas import PROCESS_STRUCT
from fleetsleuth.session import checkpoint, new_output_dir, read_table
from fleetsleuth.sources.reports import read_report_lines, report_lines
from fleetsleuth.sources.timeline import read_timeline, read_watchlist


def _reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "memory_reports")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_lines(_reports(spark, data_dir))


def _body(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.report_body_after_dashes(_reports(spark, data_dir))


def read_memory_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report as numbered lines."""
    return _lines(spark, data_dir)


def drop_report_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines without the banner line."""
    return M.drop_report_header(_lines(spark, data_dir))


def report_body_after_dashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bodies after the first dashed rule."""
    return _body(spark, data_dir)


def report_body_after_asterisks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bodies after the first asterisk banner."""
    return M.report_body_after_asterisks(_reports(spark, data_dir))


def tokenize_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report line split into white-space-separated tokens."""
    return M.tokenize(_lines(spark, data_dir)).select("report_id", "line_no", "tokens")


def find_hidden_processes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process-view lines where some detection method missed the process."""
    return M.find_hidden_processes(_lines(spark, data_dir)).select("report_id", "host", "line_no", "line")


def processes_to_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host, offset, name and pid of every hidden process."""
    return M.audit_processes(M.find_hidden_processes(_lines(spark, data_dir)))


def pool_tag_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Big-pool allocations per host and tag, most frequent first."""
    return M.pool_tag_frequency(_body(spark, data_dir))


def exited_processes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scanned processes that have an exit time."""
    return M.exited_processes(_body(spark, data_dir))


def unresolved_sids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Security identifiers with no account name."""
    return M.unresolved_sids(_lines(spark, data_dir))


def enabled_privilege_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enabled privileges per process and capture, ignoring the undock privilege."""
    return M.enabled_privilege_counts(_body(spark, data_dir))


def command_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Console commands recorded in memory, with their console process."""
    return M.command_history(_lines(spark, data_dir))


def _notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "name_notes")


def add_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool-tag counts per host with the analysts' note for each tag, if any."""
    freq = M.pool_tag_frequency(_body(spark, data_dir))
    return add_notes(freq, _notes(spark, data_dir), "tag", "pooltag").select("host", "tag", "n", "note")


def fleet_pool_tag_top(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten most frequent big-pool tags of the fleet with their notes."""
    counts = M.pool_tags(_body(spark, data_dir)).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), "tag").limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), "tag")).cast("int"))
    return add_notes(ranked, _notes(spark, data_dir), "tag", "pooltag").select("rank", "tag", "n", "note")


def approx_pool_tag_heavy_hitters(spark: SparkSession, data_dir: str, share: float = 0.05) -> DataFrame:
    """Pool tags making up at least ``share`` of all big-pool allocations.

    Counts are exact: the per-tag counts are combined on the map side and the
    table of distinct tags is small, so no sketch is needed.
    """
    counts = M.pool_tags(_body(spark, data_dir)).groupBy("tag").agg(F.count(F.lit(1)).alias("est_count"))
    counts = checkpoint(counts)
    total = counts.agg(F.sum("est_count")).first()[0] or 0
    return counts.filter(F.col("est_count") >= share * total)


def memory_triage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One discovery record per capture: hidden processes, exited count and top pool tag.

    The records are stored as a Parquet table below the shared folder and
    read back.
    """
    reports = _reports(spark, data_dir)
    capture = ["host", "captured_ts"]
    lines = report_lines(reports, keep=("report_id", "host", "plugin", "path", "captured_ts"))
    body = M.report_body_after_dashes(reports, keep=("report_id", "host", "plugin", "path", "captured_ts"))

    captures = reports.select(*capture).distinct()
    hidden = M.audit_processes(M.find_hidden_processes(lines), by=tuple(capture)).withColumnRenamed(
        "processes", "hidden"
    )
    scanned = M.exited_processes(body).join(
        reports.select("report_id", "captured_ts"), "report_id"
    )
    exited = scanned.groupBy(*capture).agg(F.count(F.lit(1)).alias("n_exited"))
    top = M.top_pool_tag(M.pool_tags(body), capture)

    out = (
        captures.join(hidden, capture, "left")
        .join(exited, capture, "left")
        .join(top, capture, "left")
        .select(
            *capture,
            F.coalesce("hidden", F.array().cast(ArrayType(PROCESS_STRUCT))).alias("hidden"),
            F.coalesce("n_exited", F.lit(0).cast("long")).alias("n_exited"),
            "top_pool_tag",
        )
    )
    path = new_output_dir(spark, "memory-discovery")
    out.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def discover_processes(spark: SparkSession, folder: str) -> DataFrame:
    """The processes that all saved report files below a folder list, as one typed, stored table."""
    lines, path = new_output_dir(spark, "report-lines"), new_output_dir(spark, "processes")
    read_report_lines(spark, folder).filter(F.col("plugin").isin(*M.PROCESS_PLUGINS)).write.parquet(lines)
    M.process_table(M.body_with_header(spark.read.parquet(lines))).write.parquet(path)
    return spark.read.parquet(path)


def process_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth and root ancestor of each scanned process, following parent links per report."""
    procs = M.scanned_processes(_body(spark, data_dir)).filter(F.col("pid").isNotNull())
    return _ancestry(procs).select("host", "report_id", "line_no", "pid", "name", "depth", "root_pid")


def process_watchlist_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process names seen in memory that match the analyst watchlist."""
    names = M.process_names(_body(spark, data_dir))
    terms = read_watchlist(spark, read_table(spark, data_dir, "watch_terms"))
    return _filter_watchlist(names, terms, cols=("name",)).select("host", "report_id", "plugin", "line_no", "name")


def hidden_process_file_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timeline rows on the same host naming the file of each hidden process."""
    pairs = (
        M.find_hidden_processes(_lines(spark, data_dir))
        .select("host", M.process_struct(tokens("line"))["name"].alias("name"))
        .filter(F.col("name").isNotNull())
        .distinct()
        .withColumn("_key", F.lower("name"))
    )
    rows = normalize_timeline(read_timeline(spark, f"{data_dir.rstrip('/')}/timeline_rows.parquet"))
    rows = rows.filter(F.col("filename").isNotNull()).withColumn("_key", F.lower("filename"))
    return pairs.join(rows, ["host", "_key"]).select(
        "host", "name", "src_file", "src_line", "description", "event_ts"
    )


def process_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process names one character substitution away from a known program name."""
    names = M.process_names(_body(spark, data_dir))
    known = _known_executables(spark, data_dir)
    return find_lookalikes(names, known, "name").select(
        "host", "report_id", "plugin", "line_no", "name", "imitated", "pos"
    )


def hidden_process_prefetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefetch files of each hidden process's program on the same host, and whether the baseline lists them."""
    process = M.process_struct(tokens("line"))
    hidden = M.find_hidden_processes(_lines(spark, data_dir)).select("host", "report_id", "line_no", process.alias("p"))
    hidden = hidden.select("host", "report_id", "line_no", "p.name", "p.pid", F.upper("p.name").alias("program"))
    seen = PF.observed_prefetch(read_table(spark, data_dir, "prefetch_seen")).select("host", "pf_name", F.upper("exe_name").alias("program"))
    listed = PF.parse_baseline(read_table(spark, data_dir, "prefetch_known")).select("pf_name", F.lit(True).alias("listed")).distinct()
    found = hidden.join(seen.distinct(), ["host", "program"]).join(listed, "pf_name", "left")
    return found.select(
        "host", "report_id", "line_no", "name", "pid", "pf_name",
        F.regexp_extract("pf_name", r"-([^-]*)\.pf\z", 1).alias("pf_hash"),
        F.coalesce("listed", F.lit(False)).alias("known"),
    )


def command_watchlist_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Console commands found in memory that match the analysts' general or command watchlist."""
    lists = [read_table(spark, data_dir, name).select("line_no", "line") for name in ("watch_terms", "command_terms")]
    terms = read_watchlist(spark, lists[0].unionByName(lists[1]))
    return _filter_watchlist(command_history(spark, data_dir), terms, cols=("command",))
