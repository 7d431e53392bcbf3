"""Memory-report operators: strip preambles, tokenise lines, and analyse processes,
pool tags, privileges, security identifiers and console history.

A report's preamble is cut off while the report is still one row.  Which console
owns a command is a blocked scan keyed by ``report_id`` rather than a window over
whole reports, so a very large report is still processed by many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsleuth.functions.scan import fill_forward
from fleetsleuth.functions.text import to_int, token, tokens
from fleetsleuth.sources.reports import report_lines

PROCESS_PLUGINS = ("psxview", "pslist", "psscan")

_DATE_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"


def _dt_part(text: Column, i: int) -> Column:
    return F.regexp_extract(text, _DATE_TIME, i).try_cast("int")


def parse_datetime(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a zone-less timestamp; null when unreadable."""
    return F.when(
        text.rlike(_DATE_TIME),
        F.try_make_timestamp_ntz(
            _dt_part(text, 1), _dt_part(text, 2), _dt_part(text, 3),
            _dt_part(text, 4), _dt_part(text, 5), _dt_part(text, 6).cast("decimal(8,6)"),
        ),
    )


def drop_report_header(lines: DataFrame) -> DataFrame:
    """Drop each report's first (banner) line; line numbers are kept."""
    return lines.filter(F.col("line_no") > 0)


def report_body_after_dashes(reports: DataFrame, **kwargs) -> DataFrame:
    """Lines of the reports after the first dashed rule (six dashes, then runs of five)."""
    return report_lines(reports, after=("-" * 6, "-" * 5), **kwargs)


def report_body_after_asterisks(reports: DataFrame, **kwargs) -> DataFrame:
    """Lines of the reports after the first asterisk banner (twelve asterisks)."""
    return report_lines(reports, after=("*" * 12, "*" * 12), **kwargs)


def tokenize(lines: DataFrame) -> DataFrame:
    """Add ``tokens``: the white-space-separated fields of each line."""
    return lines.withColumn("tokens", tokens("line"))


def find_hidden_processes(lines: DataFrame) -> DataFrame:
    """Process-view lines where some detection method reported False (case-sensitive)."""
    return lines.filter((F.col("plugin") == "psxview") & F.col("line").contains("False"))


def process_struct(tok: Column) -> Column:
    return F.struct(
        to_int(token(tok, 3)).alias("pid"),
        token(tok, 2).alias("name"),
        token(tok, 1).alias("offset"),
    )


def audit_processes(hidden: DataFrame, by: tuple[str, ...] = ("host",)) -> DataFrame:
    """Per group, the (pid, name, offset) of every hidden-process line, sorted.

    The list holds only lines some method missed, so it stays small per host.
    """
    return (
        hidden.withColumn("_p", process_struct(tokens("line")))
        .groupBy(*by)
        .agg(F.sort_array(F.collect_list("_p")).alias("processes"))
    )


def pool_tags(body: DataFrame) -> DataFrame:
    """Big-pool body lines with their tag (second token); lines of fewer than two tokens dropped."""
    t = tokens("line")
    return body.filter((F.col("plugin") == "bigpools") & (F.size(t) >= 2)).withColumn("tag", token(t, 2))


def pool_tag_frequency(body: DataFrame, by: tuple[str, ...] = ("host",)) -> DataFrame:
    """Big-pool allocations per group and tag, most frequent first."""
    return (
        pool_tags(body)
        .groupBy(*by, "tag")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), *by, "tag")
    )


def scanned_processes(body: DataFrame) -> DataFrame:
    """Parsed ``psscan`` body lines with typed creation and exit times."""
    t = tokens("line")
    rows = body.filter((F.col("plugin") == "psscan") & (F.size(t) >= 8)).withColumn("_t", t)
    tok = F.col("_t")
    return rows.select(
        "host",
        "report_id",
        "line_no",
        token(tok, 1).alias("offset"),
        token(tok, 2).alias("name"),
        to_int(token(tok, 3)).alias("pid"),
        to_int(token(tok, 4)).alias("ppid"),
        parse_datetime(F.concat_ws(" ", token(tok, 6), token(tok, 7))).alias("created_ts"),
        parse_datetime(
            F.when(token(tok, 9).isNotNull() & token(tok, 10).isNotNull(), F.concat_ws(" ", token(tok, 9), token(tok, 10)))
        ).alias("exited_ts"),
    )


def exited_processes(body: DataFrame) -> DataFrame:
    """Scanned processes with an exit time."""
    return scanned_processes(body).filter(F.col("exited_ts").isNotNull())


_SID_AT_END = r"(S-[0-9]+(?:-[0-9]+)+)[ \t\n\x0B\f\r]*\z"


def unresolved_sids(lines: DataFrame) -> DataFrame:
    """``getsids`` lines ending in a bare security identifier (no account name after it).

    ``process`` is the text before the first `` (``; ``pid`` the digits
    between that and the next ``):``.
    """
    line = F.col("line")
    has_open = F.instr(line, " (") > 0
    after = F.expr("substr(line, instr(line, ' (') + 2)")
    pid_text = F.when(F.instr(after, "):") > 0, F.substring_index(after, "):", 1))
    return lines.filter((F.col("plugin") == "getsids") & line.rlike(_SID_AT_END)).select(
        "host",
        "report_id",
        "line_no",
        F.when(has_open, F.substring_index(line, " (", 1)).alias("process"),
        F.when(has_open, to_int(pid_text)).alias("pid"),
        F.regexp_extract(line, _SID_AT_END, 1).alias("sid"),
    )


def enabled_privilege_counts(body: DataFrame) -> DataFrame:
    """Enabled privileges per report and process, not counting SeUndockPrivilege."""
    t = tokens("line")
    rows = body.filter((F.col("plugin") == "privs") & (F.size(t) >= 5)).withColumn("_t", t)
    tok = F.col("_t")
    counts = F.array_contains(F.split(token(tok, 5), ",", -1), "Enabled") & (token(tok, 4) != "SeUndockPrivilege")
    return rows.groupBy(
        "host", "report_id", to_int(token(tok, 1)).alias("pid"), token(tok, 2).alias("process")
    ).agg(F.count_if(counts).alias("n_enabled"))


_CMD = r"^Cmd #([0-9]+) @ (?:0[xX])?[0-9a-fA-F]+: "


def command_history(lines: DataFrame) -> DataFrame:
    """Console commands of ``cmdscan`` reports with the console process that held them."""
    cmd = lines.filter(F.col("plugin") == "cmdscan")
    marker = F.when(
        F.col("line").startswith("CommandProcess:"),
        F.struct(to_int(F.regexp_extract("line", r"Pid: ([0-9]+)", 1)).alias("pid")),
    )
    cmd = fill_forward(cmd, ["report_id"], "line_no", marker, "_console", strict=True)
    return cmd.filter(F.col("line").rlike(_CMD)).select(
        "host",
        "report_id",
        "line_no",
        F.col("_console.pid").alias("console_pid"),
        F.regexp_extract("line", _CMD, 1).try_cast("int").alias("cmd_no"),
        F.expr("substr(line, instr(line, ': ') + 2)").alias("command"),
    )


def process_names(body: DataFrame, plugins=PROCESS_PLUGINS) -> DataFrame:
    """Body lines of the process plugins with the process name (second token)."""
    t = tokens("line")
    return body.filter(F.col("plugin").isin(*plugins) & (F.size(t) >= 2)).withColumn("name", token(t, 2))


def top_pool_tag(tags: DataFrame, by: list[str]) -> DataFrame:
    """The most frequent tag per group, ties to the smallest tag."""
    counts = tags.groupBy(*by, "tag").agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(*by).agg(
        F.min_by("tag", F.struct((-F.col("_n")).alias("n"), F.col("tag"))).alias("top_pool_tag")
    )


_TIME = r"\s+([0-9]{4}-[0-9]{2}-[0-9]{2})\s+([0-9]{2}:[0-9]{2}:[0-9]{2})\s+\S+"
# What follows offset and name on a line, up to its end.  A name may hold spaces and
# digits, so the fields behind it must fill the rest of the line.
_PROCESS_FIELDS = {
    "psxview": r"\s+([0-9]+)((?:\s+(?:True|False)){7})",
    "pslist": rf"\s+([0-9]+)\s+([0-9]+)\s+\S+\s+\S+{_TIME}(?:{_TIME})?",
    "psscan": rf"\s+([0-9]+)\s+([0-9]+)\s+\S+{_TIME}(?:{_TIME})?",
}
_PROCESS_LINES = {plugin: rf"^\s*(\S+)\s+(\S.*?){fields}\s*\z" for plugin, fields in _PROCESS_FIELDS.items()}


def body_with_header(lines: DataFrame) -> DataFrame:
    """Numbered report lines after the first dashed rule, each with ``header``, the line above that rule.

    Does for lines what ``report_body_after_dashes`` does for whole reports,
    so a report may be larger than the memory of a task.
    """
    rules = lines.filter(F.col("line").contains("-" * 6)).groupBy("report_id").agg(F.min("line_no").alias("rule"))
    ruled = lines.join(rules, "report_id")
    starts = ruled.groupBy("report_id").agg(
        F.min(F.when((F.col("line_no") > F.col("rule")) & ~F.col("line").contains("-" * 5), F.col("line_no"))).alias("start"),
        F.max(F.when(F.col("line_no") == F.col("rule") - 1, F.col("line"))).alias("header"),
    )
    return lines.join(starts, "report_id").filter("line_no >= start").drop("start")


def process_table(body: DataFrame) -> DataFrame:
    """Named and typed columns of the process lines of ``psxview``, ``pslist`` and ``psscan`` reports.

    ``name`` is all text between offset and process id.  ``missed_by`` lists
    the detection methods that a ``psxview`` line says False for, by their
    names in the report's header.  Columns that a report lacks are null, and
    lines of any other form are left out.
    """

    def field(group: int, *plugins: str) -> Column:
        return F.coalesce(*[F.when(F.col("plugin") == p, F.regexp_extract("line", _PROCESS_LINES[p], group)) for p in plugins])

    def time(group: int) -> Column:
        return parse_datetime(F.concat_ws(" ", field(group, "pslist", "psscan"), field(group + 1, "pslist", "psscan")))

    fits = reduce(lambda a, b: a | b, [(F.col("plugin") == p) & F.col("line").rlike(form) for p, form in _PROCESS_LINES.items()])
    methods, flags = F.reverse(tokens("header")), F.reverse(tokens(field(4, "psxview")))  # both end with the last method
    missed = F.reverse(F.filter(F.transform(flags, lambda f, i: F.when(f == "False", F.get(methods, i))), lambda m: m.isNotNull()))
    return body.filter(fits).select(
        "host", "report_id", "plugin", "line_no",
        field(1, *_PROCESS_LINES).alias("offset"),
        field(2, *_PROCESS_LINES).alias("name"),
        to_int(field(3, *_PROCESS_LINES)).alias("pid"),
        to_int(field(4, "pslist", "psscan")).alias("ppid"),
        time(5).alias("start_ts"),
        time(7).alias("exit_ts"),
        missed.alias("missed_by"),
    )
