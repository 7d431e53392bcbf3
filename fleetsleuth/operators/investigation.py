"""Operators that put a finding into context: what else is known of a process, program, account or moment."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetsleuth.functions.text import to_int, token, tokens
from fleetsleuth.operators import memory as M

SID = r"S-[0-9]+(?:-[0-9]+)+"
UNSET_TIME = "1601-01-01 00:00:00"


def _stack(tables: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), tables)


def process_facts(captured: DataFrame, lines: DataFrame, body: DataFrame) -> DataFrame:
    """(host, captured_ts, pid, kind, value): what the reports of a memory capture say about each process id.

    ``captured`` gives the capture time of each ``report_id``.  Kinds are
    ``parents``, ``privileges``, ``sids`` and ``commands``.
    """
    scanned = M.scanned_processes(body).join(captured, "report_id").select("host", "captured_ts", "pid", "ppid", "name")
    parents = scanned.select("host", "captured_ts", F.col("pid").alias("ppid"), F.col("name").alias("value"))
    parents = scanned.drop("name").distinct().join(parents.distinct(), ["host", "captured_ts", "ppid"])
    t = tokens("line")
    enabled = F.array_contains(F.split(token(t, 5), ",", -1), "Enabled") & (token(t, 4) != "SeUndockPrivilege")
    owner = rf"\(([0-9]+)\): ({SID})"
    named = {
        "privileges": body.filter((F.col("plugin") == "privs") & enabled).select("host", "report_id", to_int(token(t, 1)).alias("pid"), token(t, 4).alias("value")),
        "sids": lines.filter((F.col("plugin") == "getsids") & F.col("line").rlike(owner)).select(
            "host", "report_id", to_int(F.regexp_extract("line", owner, 1)).alias("pid"), F.regexp_extract("line", owner, 2).alias("value")
        ),
        "commands": M.command_history(lines).select("host", "report_id", F.col("console_pid").alias("pid"), F.col("command").alias("value")),
    }
    facts = [parents.select("host", "captured_ts", "pid", "value").withColumn("kind", F.lit("parents"))]
    facts += [df.join(captured, "report_id").drop("report_id").withColumn("kind", F.lit(kind)) for kind, df in named.items()]
    return _stack(facts).filter("pid IS NOT NULL AND value IS NOT NULL").distinct()


def process_dossiers(hidden: DataFrame, facts: DataFrame) -> DataFrame:
    """Each hidden process with sorted lists of the facts that its own capture has for its process id."""
    key, kinds = ["host", "captured_ts", "pid"], ("parents", "privileges", "sids", "commands")
    listed = facts.groupBy(*key).agg(*[F.sort_array(F.collect_list(F.when(F.col("kind") == k, F.col("value")))).alias(k) for k in kinds])
    found = hidden.join(listed, key, "left")
    return found.select(*hidden.columns, *[F.coalesce(k, F.array().cast("array<string>")).alias(k) for k in kinds])


def program_spread(sightings: dict[str, DataFrame], known: DataFrame) -> DataFrame:
    """(program, host, first_ts, source, host_no): when each unknown program first appeared on each host.

    ``sightings`` maps a source to (host, program, ts).  Names count in upper
    case and must end in .EXE; those in ``known`` (exe_name) are left out, as
    are times that are null or stand for an unset one.
    """
    seen = _stack([df.select("host", F.upper("program").alias("program"), "ts", F.lit(name).alias("source")) for name, df in sightings.items()])
    seen = seen.filter(F.col("program").endswith(".EXE") & (F.col("ts") != F.lit(UNSET_TIME).cast("timestamp_ntz")))
    first = seen.groupBy("program", "host").agg(F.min(F.struct("ts", "source")).alias("first"))
    unknown = first.join(known.select(F.col("exe_name").alias("program")), "program", "left_anti")
    order = Window.partitionBy("program").orderBy("first.ts", "host")  # one row for each host of the fleet
    return unknown.select("program", "host", F.col("first.ts").alias("first_ts"), F.col("first.source").alias("source"), F.row_number().over(order).cast("long").alias("host_no"))


def events_near(findings: DataFrame, events: DataFrame, at: str, minutes: int = 5) -> DataFrame:
    """Each finding with every event of its host at most ``minutes`` before or after the time ``at``.

    Events meet findings by host and stretch of time, so a busy host is spread
    over as many tasks as its evidence has stretches.
    """
    seconds = minutes * 60

    def stretch(ts: str) -> Column:
        return F.floor(F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(ts)) / seconds)

    around = F.explode(F.array(*[stretch(at) + i for i in (-1, 0, 1)])).alias("_stretch")
    near = findings.distinct().select("*", around).join(events.withColumn("_stretch", stretch("ts")), ["host", "_stretch"])
    reach = F.expr(f"INTERVAL {minutes} MINUTES")
    return near.filter(F.col("ts").between(F.col(at) - reach, F.col(at) + reach)).drop("_stretch").distinct()


def account_names(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """(sid, account): names that memory reports (``line``) and event messages (``Message``) give to security identifiers."""
    direct = rf"({SID}) \((.*)\)[^)]*\z"
    reported = lines.filter((F.col("plugin") == "getsids") & F.col("line").rlike(direct)).select(
        F.regexp_extract("line", direct, 1).alias("sid"), F.regexp_extract("line", direct, 2).alias("account")
    )
    space = r"[ \t\x0B\f\r]"
    pair = rf"(?:^|\n){space}*SID:{space}+({SID}){space}*\n{space}*Name:{space}+([^\n]*)"
    both = F.arrays_zip(*[F.regexp_extract_all("Message", F.lit(pair), F.lit(i)).alias(n) for i, n in ((1, "sid"), (2, "account"))])
    logged = messages.filter(F.col("Message").contains("SID:")).select(F.explode(both).alias("p")).select("p.sid", F.regexp_replace("p.account", rf"{space}+\z", "").alias("account"))
    return reported.unionByName(logged).filter("account <> ''").distinct()


def resolve_accounts(unresolved: DataFrame, names: DataFrame) -> DataFrame:
    """(sid, accounts, n_hosts): the known names of identifiers that reports left without one."""
    hosts = unresolved.groupBy("sid").agg(F.count_distinct("host").alias("n_hosts"))
    listed = names.groupBy("sid").agg(F.sort_array(F.collect_set("account")).alias("accounts"))
    return hosts.join(listed, "sid", "left").select("sid", F.coalesce("accounts", F.array().cast("array<string>")).alias("accounts"), "n_hosts")
