"""Event-log operators: consolidate layouts, label, count, filter and deduplicate records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetsleuth.session import checkpoint


def union_event_logs(*logs: DataFrame) -> DataFrame:
    """Stack logs of any layouts by column name, keeping every row.

    Columns missing from a layout are null; a name carrying different types
    in different inputs becomes a string column everywhere.
    """
    types: dict[str, set] = {}
    for df in logs:
        for f in df.schema.fields:
            types.setdefault(f.name, set()).add(f.dataType.simpleString())
    conflicting = {name for name, ts in types.items() if len(ts) > 1}

    def harmonise(df: DataFrame) -> DataFrame:
        return df.select(
            *[F.col(c).cast(T.StringType()).alias(c) if c in conflicting else F.col(c) for c in df.columns]
        )

    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), [harmonise(df) for df in logs]
    )


def tag_project(logs: DataFrame, project: str) -> DataFrame:
    """Add a constant ``Project`` label."""
    return logs.withColumn("Project", F.lit(project))


def count_by_log(logs: DataFrame, by: tuple[str, ...] = ("LogName",)) -> DataFrame:
    """Records per log name (nulls form one group)."""
    return logs.groupBy(*by).agg(F.count(F.lit(1)).alias("n_events"))


def drop_benign_events(logs: DataFrame, allowlist: DataFrame, keys: tuple[str, ...] = ("LogName", "Id")) -> DataFrame:
    """Remove records whose key columns equal some allowlist row exactly (a null equals nothing)."""
    return logs.join(allowlist.select(*keys).distinct(), list(keys), "left_anti")


def event_copies(records: DataFrame) -> DataFrame:
    """Records that have a log name and number, each as one copy for ``combine_copies``."""
    keyed = records.filter(F.col("LogName").isNotNull() & F.col("RecordId").isNotNull())
    return keyed.select(
        "host", "LogName", "RecordId", F.lit(1).cast("bigint").alias("n_copies"),
        "exported_ts", "export_id", "record_no", "Id", "TimeCreated", "Message",
    )


def combine_copies(copies: DataFrame) -> DataFrame:
    """One row per (host, LogName, RecordId), in the same columns, so that results can be combined again.

    The kept copy is the one from the export with the greatest
    ``exported_ts``, then the greatest ``export_id``, then the smallest
    ``record_no``.  Copies of one record are combined on the map side, so a
    record repeated across many exports never lands in one task.
    """
    order = F.struct(F.col("exported_ts"), F.col("export_id"), (-F.col("record_no")).alias("_r"))
    kept = F.struct("exported_ts", "export_id", "record_no", "Id", "TimeCreated", "Message")
    combined = copies.groupBy("host", "LogName", "RecordId").agg(F.sum("n_copies").alias("n_copies"), F.max_by(kept, order).alias("_k"))
    return combined.select("host", "LogName", "RecordId", "n_copies", "_k.*")


def distinct_event_records(records: DataFrame) -> DataFrame:
    """One row per (host, LogName, RecordId) with the number of copies; see ``combine_copies`` for the one kept."""
    return combine_copies(event_copies(records)).drop("exported_ts", "record_no")


_US_TIME = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) (0?[1-9]|1[0-2]):([0-9]{2}):([0-9]{2}) (?:AM|PM)\z"
_ISO_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}):([0-9]{2})\z"


def parse_event_time(text) -> F.Column:
    """``M/d/yyyy h:mm:ss AM|PM`` or ``yyyy-MM-dd HH:mm:ss`` as a zone-less timestamp, else null.

    Few expressions on purpose: the JVM does not compile very long generated methods.
    """
    minute = F.regexp_replace(F.regexp_replace(text, _US_TIME, "$3-$1-$2 $4:$5:00"), _ISO_TIME, "$1:00")
    seconds = F.regexp_extract(text, r":([0-9]{2})(?: [AP]M)?\z", 1).try_cast("int")
    noon = text.contains(" 12:")
    hours = F.when(text.endswith("AM") & noon, -12).when(text.endswith("PM") & ~noon, 12).otherwise(0)
    time = minute.try_cast("timestamp_ntz") + F.make_dt_interval(hours=hours, secs=seconds.cast("decimal(18,6)"))
    return F.when(text.rlike(f"{_US_TIME}|{_ISO_TIME}") & (seconds <= 60), time)


def column_types(records: DataFrame) -> DataFrame:
    """(name, type, n_files, n_values) of the columns of ``read_any_event_logs``.

    A column is a ``bigint`` if all its values are 64-bit numbers, a
    ``timestamp`` if all are times, else a ``string``.  That is decided by one
    aggregation over the values of all files, of which tasks combine their own
    part first, so it never depends on a sample or on the order of files.
    """
    value = F.col("value")
    number = value.rlike(r"^-?[0-9]+\z") & value.try_cast("bigint").isNotNull()
    time_like = F.octet_length(value).between(19, 22)  # no other length fits a time, and most values are no times
    # The cast stands only once: Spark would compute a repeated one ahead for every text, where each failure is slow.
    cells = records.select("export_id", F.explode("cells").alias("name", "value"))
    files = cells.groupBy("name", "export_id").agg(
        F.count("value").alias("n"),
        F.count_if(number).alias("numbers"),
        F.count_if(time_like & parse_event_time(value).isNotNull()).alias("times"),
    )
    total = files.groupBy("name").agg(*[F.sum(c).alias(c) for c in ("n", "numbers", "times")], F.count_if(F.col("n") > 0).alias("n_files"))
    kind = F.when(F.col("n") == 0, "string").when(F.col("numbers") == F.col("n"), "bigint").when(F.col("times") == F.col("n"), "timestamp")
    return total.select("name", F.coalesce(kind, F.lit("string")).alias("type"), "n_files", F.col("n").alias("n_values"))


def typed_columns(records: DataFrame, types: dict[str, str]) -> DataFrame:
    """The records with one column for each name, in its type.

    Names that differ only in case get a number from the second on, since
    Spark tells columns apart without regard to case.
    """
    typed = {"bigint": lambda v: v.cast("bigint"), "timestamp": parse_event_time, "string": lambda v: v}
    # Only cells with a value are searched.  With map_filter Spark also generates this projection as many short methods:
    # as one long method, it grows with the number of columns until the JVM no longer compiles it.
    filled = F.map_filter("cells", lambda _, value: value.isNotNull())
    used, columns = {"export_id", "host", "record_no"}, []
    for name, kind in sorted(types.items()):
        label, no = name, 2
        while label.lower() in used:
            label, no = f"{name}_{no}", no + 1
        used.add(label.lower())
        columns.append(typed[kind](F.try_element_at(filled, F.lit(name))).alias(label))
    return records.filter("record_no > 0").select("export_id", "host", "record_no", *columns)


def hourly_counts(records: DataFrame) -> DataFrame:
    """Records per log name and hour of creation; unreadable times and null log names are left out."""
    ts = parse_event_time(F.col("TimeCreated"))
    timed = records.withColumn("_ts", ts).filter(F.col("_ts").isNotNull() & F.col("LogName").isNotNull())
    ts = F.col("_ts")
    hour = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
    return timed.groupBy("LogName", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_events")
    )


def logon_bursts(distinct_records: DataFrame, event_id: str = "4624", factor: float = 5.0) -> DataFrame:
    """Hours in which a host logged far more logon events than it usually does.

    Input is deduplicated records (one per host, log and record number), so
    overlapping exports do not inflate counts.  Per host, the median and the
    median absolute deviation (MAD) of its hourly counts come from two
    per-host aggregations joined back; an hour is a burst when its count
    exceeds the median by more than ``factor`` times the MAD (at least 1).
    """
    logons = distinct_records.filter(F.col("Id") == event_id).withColumn("_ts", parse_event_time(F.col("TimeCreated")))
    ts = F.col("_ts")
    hour = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
    hourly = logons.filter(ts.isNotNull()).groupBy("host", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_logons")
    )
    med = hourly.groupBy("host").agg(F.percentile_approx("n_logons", 0.5, 10_000).alias("host_median"))
    with_med = hourly.join(med, "host")
    mad = with_med.groupBy("host").agg(
        F.percentile_approx(F.abs(F.col("n_logons") - F.col("host_median")), 0.5, 10_000).alias("host_mad")
    )
    scored = with_med.join(mad, "host")
    limit = F.col("host_median") + F.lit(factor) * F.greatest(F.col("host_mad"), F.lit(1))
    return scored.filter(F.col("n_logons") > limit).select("host", "hour_start", "n_logons", "host_median", "host_mad")


def unusual_sequences(distinct_records: DataFrame, stretch: int = 50, factor: float = 6.0) -> DataFrame:
    """Stretches of a host's log in which events follow each other in ways that the fleet's logs rarely show.

    A log is cut into stretches of ``stretch`` record numbers.  How often one
    event id follows another in that log, over all hosts, gives each step a
    surprise in bits.  A stretch is reported when its mean surprise exceeds the
    log's median over all stretches by more than ``factor`` times the median
    absolute deviation (at least 0.1 bits).  ``rarest`` is its most surprising
    step.  Stretches with fewer than ten steps are too short to judge.
    """
    number = F.when(F.col("RecordId").rlike(r"^[0-9]+\z"), F.col("RecordId").try_cast("bigint"))
    records = distinct_records.select("host", "LogName", number.alias("id"), F.col("Id").alias("event")).filter("id IS NOT NULL AND event IS NOT NULL")
    records = records.withColumn("stretch", F.expr(f"id div {stretch}"))
    inside = Window.partitionBy("host", "LogName", "stretch").orderBy("id")
    steps = checkpoint(records.withColumn("following", F.lead("event").over(inside)).filter("following IS NOT NULL"))
    pairs = steps.groupBy("LogName", "event", "following").agg(F.count("*").alias("n"))
    events = pairs.groupBy("LogName", "event").agg(F.sum("n").alias("all"))
    surprise = pairs.join(events, ["LogName", "event"]).select("LogName", "event", "following", F.log2(F.col("all") / F.col("n")).alias("bits"))
    step = F.concat_ws(" > ", "event", "following")
    judged = checkpoint(
        steps.join(surprise, ["LogName", "event", "following"])
        .groupBy("host", "LogName", "stretch")
        .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.count("*").alias("n_steps"), F.avg("bits").alias("surprise"), F.max_by(step, F.struct("bits", step)).alias("rarest"))
        .filter("n_steps >= 10")
    )
    usual = judged.groupBy("LogName").agg(F.percentile_approx("surprise", 0.5, 10_000).alias("usual"))
    away = judged.join(usual, "LogName")
    spread = away.groupBy("LogName").agg(F.percentile_approx(F.abs(F.col("surprise") - F.col("usual")), 0.5, 10_000).alias("spread"))
    limit = F.col("usual") + factor * F.greatest("spread", F.lit(0.1))
    return away.join(spread, "LogName").filter(F.col("surprise") > limit).select("host", "LogName", "first_id", "last_id", "n_steps", "surprise", "usual", "rarest")


def record_gaps(records: DataFrame, block_numbers: int = 1 << 20) -> DataFrame:
    """Runs of record numbers missing between two present ones of a host's log.

    Records without a log name or with a ``RecordId`` that is no 64-bit number
    are left out.  ``before_ts`` is the latest time of the record before the
    gap, ``after_ts`` the earliest of the one after it.  Numbers are compared
    in blocks of ``block_numbers``, so a log that holds most of all records is
    spread over many tasks; only the ends of blocks are compared across them.
    """
    number = F.when(F.col("RecordId").rlike(r"^[0-9]+\z"), F.col("RecordId").try_cast("bigint"))
    timed = records.select("host", "LogName", number.alias("id"), parse_event_time(F.col("TimeCreated")).alias("ts"))
    present = checkpoint(
        timed.filter(F.col("LogName").isNotNull() & F.col("id").isNotNull())
        .groupBy("host", "LogName", "id")
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    ).withColumn("block", F.expr(f"id div {block_numbers}"))

    def gaps(rows: DataFrame, following: Window, before: str, before_ts: str) -> DataFrame:
        found = rows.select(
            "host", "LogName", F.col(before).alias("before_id"), F.lead("id").over(following).alias("after_id"),
            F.col(before_ts).alias("before_ts"), F.lead("first_ts").over(following).alias("after_ts"),
        )
        return found.filter(F.col("after_id") - F.col("before_id") > 1)

    ends = present.groupBy("host", "LogName", "block").agg(
        F.min("id").alias("id"), F.min_by("first_ts", "id").alias("first_ts"),
        F.max("id").alias("last_id"), F.max_by("last_ts", "id").alias("last_ts"),
    )
    inside = gaps(present, Window.partitionBy("host", "LogName", "block").orderBy("id"), "id", "last_ts")
    between = gaps(ends, Window.partitionBy("host", "LogName").orderBy("block"), "last_id", "last_ts")
    missing = (F.col("after_id") - F.col("before_id") - 1).alias("n_missing")
    return inside.unionByName(between).select("host", "LogName", "before_id", "after_id", missing, "before_ts", "after_ts")
