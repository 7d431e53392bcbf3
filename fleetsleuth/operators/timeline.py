"""Timeline operators: normalisation, source-order numbering and triage filters.

All filters are row predicates built from Spark expressions, so they fuse into
one whole-stage-codegen span after the scan and also apply to streaming
DataFrames.  Only numbering rows in source order needs a shuffle; it is
written as a blocked scan so that no host, file or group of repeated rows is
ever processed by a single task.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetsleuth.functions import patterns as P
from fleetsleuth.functions.copies import MOST_ROWS, collapse_frequent, expand_copies
from fleetsleuth.functions.literals import matched_terms
from fleetsleuth.functions.text import java_literal, matches_any
from fleetsleuth.schemas import TIMELINE_RENAMES

# yyyy-MM-dd (two-digit month and day), M-d-yyyy or M/d/yyyy, then H:mm:ss with an
# optional fraction of one to six digits.
_EVENT_TIME = (
    r"^(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4})"
    r" [0-9]{1,2}:[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?\z"
)
BLOCK_LINES = 1 << 16  # a task holds the rows of one block in memory
_YEAR_LAST = r"^([0-9]{1,2})[-/]([0-9]{1,2})[-/]([0-9]{4}) "


def parse_event_ts(date: Column, time: Column) -> Column:
    """Zone-less timestamp from export Date and Time text; null when either is unreadable."""
    text = F.concat(date, F.lit(" "), time)
    return F.when(text.rlike(_EVENT_TIME), F.regexp_replace(text, _YEAR_LAST, "$3-$1-$2 ").try_cast("timestamp_ntz"))


def normalize_timeline(raw: DataFrame) -> DataFrame:
    """Typed timeline rows: one ``event_ts`` from Date and Time, other columns renamed.

    Values are read as stored (no trimming).  An unreadable or impossible
    date or time gives a null ``event_ts``; the row stays.  The zone column
    is carried, never applied.
    """
    return raw.select(
        "host",
        "src_file",
        "src_line",
        parse_event_ts(F.col("Date"), F.col("Time")).alias("event_ts"),
        *[F.col(src).alias(dst) for src, dst in TIMELINE_RENAMES.items()],
    )


def add_row_index(
    df: DataFrame,
    partition_by: tuple[str, ...] = ("host",),
    order_by: tuple[str, ...] = ("src_file",),
    position: str = "src_line",
    index_col: str = "row_index",
    block_lines: int = BLOCK_LINES,
    most_rows: int = MOST_ROWS,
) -> DataFrame:
    """Number rows from 0 within ``partition_by`` in (``order_by``, ``position``) order.

    Rows are cut into blocks of ``block_lines`` positions; a window numbers
    rows inside each block and a small table of block sizes, summed per
    partition key, gives each block its offset.  Where repeated rows give a
    block more than ``most_rows`` rows, they are collapsed first and take
    consecutive numbers when expanded again.  The result does not depend on
    how the input is split into files or tasks.
    """
    cols = df.columns
    block_key = [*partition_by, *order_by, "_blk"]
    placed = df.withColumn("_blk", F.floor(F.col(position) / block_lines))
    lines = collapse_frequent(placed, block_key, "_n", most_rows)

    inside = Window.partitionBy(*block_key).orderBy(position, *[c for c in cols if c not in block_key and c != position])
    lines = lines.withColumn(
        "_local",
        F.coalesce(F.sum("_n").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    # Counted from the key columns alone, so the wide rows are not read for it.
    blocks = placed.groupBy(*block_key).agg(F.count("*").alias("_bn"))
    before = Window.partitionBy(*partition_by).orderBy(*order_by, "_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_base", F.coalesce(F.sum("_bn").over(before), F.lit(0))).drop("_bn")

    numbered = lines.join(blocks, block_key)
    expanded = expand_copies(numbered, "_n", ordinal_col="_k")
    return expanded.select(
        *cols, (F.col("_base") + F.col("_local") + F.col("_k")).cast("long").alias(index_col)
    )


def filter_index_range(
    df: DataFrame,
    start: int | None = None,
    end: int | None = None,
    closed: str = "both",
    index_col: str = "row_index",
) -> DataFrame:
    """Keep rows whose index lies in the range.

    ``closed`` is ``both`` (default), ``left`` (end excluded), ``right``
    (start excluded) or ``neither``.  An omitted bound is open.
    """
    if closed not in ("both", "left", "right", "neither"):
        raise ValueError(f"closed must be both, left, right or neither, not {closed!r}")
    idx = F.col(index_col)
    cond = F.lit(True)
    if start is not None:
        cond = cond & ((idx >= start) if closed in ("both", "left") else (idx > start))
    if end is not None:
        cond = cond & ((idx <= end) if closed in ("both", "right") else (idx < end))
    return df.filter(cond)


def _ts_literal(date: str, time: str | None) -> Column:
    return F.lit(f"{date} {time or '00:00:00'}").cast("timestamp_ntz")


def time_range_condition(
    start_date: str | None = None,
    end_date: str | None = None,
    start_time: str | None = None,
    end_time: str | None = None,
    whole_end_day: bool = False,
    ts_col: str = "event_ts",
) -> Column:
    """Predicate for a closed or one-sided time range (see ``filter_time_range``)."""
    if start_time is not None and start_date is None:
        raise ValueError("a start time needs a start date")
    if end_time is not None and end_date is None:
        raise ValueError("an end time needs an end date")
    ts = F.col(ts_col)
    cond = ts.isNotNull()
    if start_date is not None:
        cond = cond & (ts >= _ts_literal(start_date, start_time))
    if end_date is not None:
        if whole_end_day and end_time is None:
            cond = cond & (ts < F.date_add(F.to_date(F.lit(end_date)), 1).cast("timestamp_ntz"))
        else:
            cond = cond & (ts <= _ts_literal(end_date, end_time))
    return cond


def filter_time_range(
    df: DataFrame,
    start_date: str | None = None,
    end_date: str | None = None,
    start_time: str | None = None,
    end_time: str | None = None,
    whole_end_day: bool = False,
) -> DataFrame:
    """Keep rows whose ``event_ts`` lies in a closed or one-sided range.

    A date without a time means 00:00:00 of that day, so an end date alone
    ends at the first instant of that day unless ``whole_end_day`` moves the
    end to just before the next midnight.  An absent bound is open; a time
    without its date raises ``ValueError``.  Null timestamps fail every bound.
    """
    return df.filter(time_range_condition(start_date, end_date, start_time, end_time, whole_end_day))


MOST_PATTERNS = 200

# A group that others can refer to, references, and the mode in which # starts a comment:
# terms with these need a pattern of their own.
_ALONE = re.compile(r"\\[1-9k]|\(\?<[A-Za-z]|\(\?[A-Za-z]*x")
_TERM_PART = re.compile(r"\\Q(.*?)(?:\\E|\Z)|\\.| ", re.DOTALL)


def _spaced(term: str) -> str:
    """The term with every space, escaped or quoted too, as one white-space character, and no quotes left."""

    def part(m: re.Match) -> str:
        if m[1] is not None:
            return "".join(r"\s" if c == " " else re.escape(c) for c in m[1])
        return r"\s" if m[0].endswith(" ") else m[0]

    return _TERM_PART.sub(part, term)


def watchlist_patterns(terms: list[str], literal: bool = False) -> list[str]:
    """Case-insensitive (ASCII) patterns that together match what any term matches.

    A space in a term, escaped or not, matches any one white-space character;
    with ``literal`` the terms match as plain substrings.  Each term is
    compiled alone first, so an invalid one raises ``ValueError``.  Terms
    that can stand side by side share one pattern.
    """
    if literal:
        parts, alone = [java_literal(t) for t in terms], []
    else:
        spaced = [_spaced(t) for t in terms]
        compiler = SparkSession.active()._jvm.java.util.regex.Pattern
        for term in spaced:
            try:
                compiler.compile(term)
            except Exception as e:
                raise ValueError(f"not a regular expression: {term!r}") from e
        alone = sorted({t for t in spaced if _ALONE.search(t)})
        parts = [t for t in spaced if not _ALONE.search(t)]
    shared = ["(?i)" + "|".join(f"(?:{p})" for p in sorted(set(parts)))] if parts else []
    return [*shared, *(f"(?i){t}" for t in alone)]


def filter_watchlist(
    df: DataFrame,
    terms: list[str] | DataFrame,
    cols: tuple[str, ...] = ("filename", "description"),
    literal: bool = False,
) -> DataFrame:
    """Keep rows where any of ``cols`` contains a match of any watchlist term.

    Terms are Java regular expressions (or plain text with ``literal``),
    matched anywhere in the value ignoring ASCII case.  A null never matches
    and never hides a match in another column.  An empty list keeps all rows.
    Analysts type regular expressions by hand, so their list does not grow with
    the evidence and is brought to the driver whole.  A long list of literal
    terms is searched for with one automaton instead of a pattern.
    """
    if isinstance(terms, DataFrame):
        terms = [r.term for r in terms.select("term").collect()]
    if literal and len(terms) > MOST_PATTERNS:
        found = matched_terms(df.sparkSession, terms)
        return df.filter(reduce(lambda a, b: a | b, [F.size(found(F.col(c))) > 0 for c in cols]))
    patterns = watchlist_patterns(list(terms), literal)
    if not patterns:
        return df
    return df.filter(reduce(lambda a, b: a | b, [matches_any(p, *cols) for p in patterns]))


def filter_creation_events(df: DataFrame) -> DataFrame:
    """Keep rows whose event type ends in 'create' or 'entry' (ASCII case ignored)."""
    return df.filter(F.coalesce(F.col("entry_type").rlike(P.CREATION_ENTRY_TYPE), F.lit(False)))


def filter_core_extensions(df: DataFrame, cols: tuple[str, ...] = ("filename", "description")) -> DataFrame:
    """Keep rows naming exe, dll, rar, sys or jar files in any of ``cols``."""
    return df.filter(matches_any(P.ends_with_extension(P.CORE_EXTENSIONS), *cols))


def default_filter_condition(extensions=P.DEFAULT_EXTENSIONS) -> Column:
    desc = F.col("description")
    interesting = desc.rlike(P.COMPILER_PATH) | desc.rlike(P.ends_with_extension(extensions))
    return F.coalesce(F.col("entry_type").isin(*P.DEFAULT_ENTRY_TYPES) & interesting, F.lit(False))


def filter_default(df: DataFrame, extensions=P.DEFAULT_EXTENSIONS) -> DataFrame:
    """Modification and MFT-entry events of interesting extensions or under compiler paths."""
    return df.filter(default_filter_condition(extensions))


def suspicious_condition(cols: tuple[str, ...] = ("filename", "description")) -> Column:
    """Some column ends in '.exe' and no column lies under Program Files or System32.

    Trust is a substring test: ``C:\\Temp\\system32\\x.exe`` counts as trusted.
    """
    trusted = None
    for c in cols:
        t = F.coalesce(F.col(c).rlike(P.ENDS_WITH_EXE) & F.col(c).rlike(P.TRUSTED_WORD), F.lit(False))
        trusted = t if trusted is None else (trusted | t)
    return matches_any(P.ENDS_WITH_EXE, *cols) & ~trusted


def filter_suspicious_executables(
    df: DataFrame, cols: tuple[str, ...] = ("filename", "description")
) -> DataFrame:
    """Keep .exe rows outside the trusted Program Files and System32 folders."""
    return df.filter(suspicious_condition(cols))


def timestomp_condition(born: str = "exact") -> Column:
    if born == "exact":
        is_birth = F.col("macb") == "B"
    elif born == "contains":
        is_birth = F.col("macb").contains("B")
    else:
        raise ValueError(f"born must be 'exact' or 'contains', not {born!r}")
    return (
        F.coalesce(is_birth, F.lit(False))
        & ~F.coalesce(F.col("short_desc") == "FN2", F.lit(False))
        & suspicious_condition(("description",))
    )


def find_timestomp_candidates(df: DataFrame, born: str = "exact") -> DataFrame:
    """Birth events of untrusted executables outside FN2 records; no times are compared."""
    return df.filter(timestomp_condition(born))


def triage_timeline(
    rows: DataFrame,
    *,
    index: bool = True,
    default: bool = True,
    suspicious: bool = False,
    timestomp: bool = False,
    creation: bool = False,
    core_extensions: bool = False,
    watchlist: list[str] | DataFrame | None = None,
    literal: bool = False,
    index_range: tuple[int | None, int | None] | None = None,
    closed: str = "both",
    time_range: dict | None = None,
    index_after_filters: bool = False,
) -> DataFrame:
    """Settings-driven triage over normalised rows.

    Every enabled filter is combined by AND.  The row index is assigned per
    host before filtering (``index_after_filters`` numbers the kept rows
    instead); an index range needs the index.
    """
    df = rows
    if index and not index_after_filters:
        df = add_row_index(df)
    cond = F.lit(True)
    if default:
        cond = cond & default_filter_condition()
    if suspicious:
        cond = cond & suspicious_condition()
    if timestomp:
        cond = cond & timestomp_condition()
    if creation:
        cond = cond & F.coalesce(F.col("entry_type").rlike(P.CREATION_ENTRY_TYPE), F.lit(False))
    if core_extensions:
        cond = cond & matches_any(P.ends_with_extension(P.CORE_EXTENSIONS), "filename", "description")
    if time_range:
        cond = cond & time_range_condition(**time_range)
    df = df.filter(cond)
    if watchlist is not None:
        df = filter_watchlist(df, watchlist, literal=literal)
    if index and index_after_filters:
        df = add_row_index(df)
    if index_range is not None:
        if not index:
            raise ValueError("an index range needs the row index")
        df = filter_index_range(df, index_range[0], index_range[1], closed)
    return df


def untrusted_executables_window(rows: DataFrame, start_date: str, end_date: str) -> DataFrame:
    """Per host and description: untrusted executables seen in the range, with first and last time."""
    kept = rows.filter(time_range_condition(start_date, end_date) & suspicious_condition())
    return kept.groupBy("host", "description").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )


def out_of_order_events(rows: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Rows whose time is earlier than the nearest earlier timed row of the same export.

    ``prev_ts`` is the ``event_ts`` of the nearest row with a smaller
    ``src_line`` and a non-null time in the same ``src_file``; a repeated row
    never precedes its own copy.  Works as a blocked scan: a window inside
    each block of lines, and the last time of earlier blocks carried in from
    a small per-block table.
    """
    cols = rows.columns
    block = F.floor(F.col("src_line") / block_lines).alias("_blk")
    key = ["src_file", "_blk"]
    lines = collapse_frequent(rows.select("*", block), key, "_n")
    inside = Window.partitionBy(*key).orderBy("src_line").rangeBetween(Window.unboundedPreceding, -1)
    lines = lines.withColumn("_local_prev", F.last("event_ts", ignorenulls=True).over(inside))

    timed = F.col("event_ts").isNotNull()
    blocks = rows.select("src_file", block, "src_line", "event_ts").groupBy(*key).agg(  # without the wide columns
        F.max_by(F.when(timed, F.col("event_ts")), F.when(timed, F.col("src_line"))).alias("_blk_last")
    )
    earlier = Window.partitionBy("src_file").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_carry", F.last("_blk_last", ignorenulls=True).over(earlier)).drop("_blk_last")

    flagged = (
        lines.join(blocks, key)
        .withColumn("prev_ts", F.coalesce("_local_prev", "_carry"))
        .filter(timed & F.col("prev_ts").isNotNull() & (F.col("event_ts") < F.col("prev_ts")))
    )
    return expand_copies(flagged.select(*cols, "prev_ts", "_n"), "_n")


def approx_distinct_filenames(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null file names per host (HyperLogLog++, relative error ``rsd``)."""
    return rows.groupBy("host").agg(F.approx_count_distinct("filename", rsd).alias("approx_distinct"))

