"""Reference SQL (DuckDB dialect) stating what the timeline jobs return.

Each constant is a complete query over the evidence tables registered as
views under their table names.  The tests run them in DuckDB and compare the
rows with the Spark jobs.  DuckDB's regular expressions are RE2, so the
ASCII-only case rule is written by folding ASCII letters with ``translate``.
"""

from __future__ import annotations

from fleetsleuth.functions.patterns import CORE_EXTENSIONS, DEFAULT_EXTENSIONS

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _fold(col: str) -> str:
    """ASCII-only lower case of a column."""
    return f"translate({col}, '{_UPPER}', '{_LOWER}')"


_DATE_ISO = "^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
_DATE_DASH = "^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$"
_DATE_SLASH = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
_TIME = "^([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])(\\.[0-9]{1,6})?$"

NORMALIZED_TIMELINE_SQL = f"""
SELECT host, src_file, src_line,
  CASE WHEN y IS NOT NULL AND regexp_matches("Time", '{_TIME}')
            AND CAST(regexp_extract("Time", '{_TIME}', 1) AS INT) <= 23
       THEN TRY_CAST(printf('%04d-%02d-%02d %s:%s:%s%s', y, m, d,
              lpad(regexp_extract("Time", '{_TIME}', 1), 2, '0'),
              regexp_extract("Time", '{_TIME}', 2),
              regexp_extract("Time", '{_TIME}', 3),
              regexp_extract("Time", '{_TIME}', 4)) AS TIMESTAMP)
  END AS event_ts,
  "Timezone" AS timezone, "MACB" AS macb, "Source" AS source, "SourceType" AS source_type,
  "Type" AS entry_type, "User" AS user_name, "Short" AS short_desc, "Desc" AS description,
  "Filename" AS filename, "Inode" AS inode
FROM (
  SELECT *,
    CASE WHEN regexp_matches("Date", '{_DATE_ISO}') THEN CAST(regexp_extract("Date", '{_DATE_ISO}', 1) AS INT)
         WHEN regexp_matches("Date", '{_DATE_DASH}') THEN CAST(regexp_extract("Date", '{_DATE_DASH}', 3) AS INT)
         WHEN regexp_matches("Date", '{_DATE_SLASH}') THEN CAST(regexp_extract("Date", '{_DATE_SLASH}', 3) AS INT) END AS y,
    CASE WHEN regexp_matches("Date", '{_DATE_ISO}') THEN CAST(regexp_extract("Date", '{_DATE_ISO}', 2) AS INT)
         WHEN regexp_matches("Date", '{_DATE_DASH}') THEN CAST(regexp_extract("Date", '{_DATE_DASH}', 1) AS INT)
         WHEN regexp_matches("Date", '{_DATE_SLASH}') THEN CAST(regexp_extract("Date", '{_DATE_SLASH}', 1) AS INT) END AS m,
    CASE WHEN regexp_matches("Date", '{_DATE_ISO}') THEN CAST(regexp_extract("Date", '{_DATE_ISO}', 3) AS INT)
         WHEN regexp_matches("Date", '{_DATE_DASH}') THEN CAST(regexp_extract("Date", '{_DATE_DASH}', 2) AS INT)
         WHEN regexp_matches("Date", '{_DATE_SLASH}') THEN CAST(regexp_extract("Date", '{_DATE_SLASH}', 2) AS INT) END AS d
  FROM timeline_rows
)
"""

_COLS = (
    "host, src_file, src_line, event_ts, timezone, macb, source, source_type, entry_type, "
    "user_name, short_desc, description, filename, inode"
)


def _with_rows(body: str) -> str:
    return f"WITH normalized AS ({NORMALIZED_TIMELINE_SQL})\n{body}"


def _ends_exe(col: str) -> str:
    return f"coalesce(regexp_matches({_fold(col)}, '\\.exe$'), false)"


def _trusted(col: str) -> str:
    return f"coalesce(regexp_matches({_fold(col)}, '(?s)^.+(program\\sfiles|system32).+\\.exe$'), false)"


_SUSPICIOUS = (
    f"(({_ends_exe('filename')} OR {_ends_exe('description')}) "
    f"AND NOT ({_trusted('filename')} OR {_trusted('description')}))"
)

_EXTS = "|".join(DEFAULT_EXTENSIONS)
_CORE = "|".join(CORE_EXTENSIONS)

READ_TIMELINE_SQL = (
    "SELECT host, src_file, src_line, \"Date\", \"Time\", \"Timezone\", \"MACB\", \"Source\", "
    "\"SourceType\", \"Type\", \"User\", \"Short\", \"Desc\", \"Filename\", \"Inode\" FROM timeline_rows"
)

NORMALIZE_TIMELINE_SQL = _with_rows(f"SELECT {_COLS} FROM normalized")

TIMELINE_ROW_INDEX_SQL = _with_rows(
    f"SELECT {_COLS}, row_number() OVER (PARTITION BY host ORDER BY src_file, src_line) - 1 AS row_index "
    "FROM normalized"
)

FILTER_INDEX_RANGE_SQL = _with_rows(
    f"SELECT * FROM (SELECT {_COLS}, row_number() OVER (PARTITION BY host ORDER BY src_file, src_line) - 1 "
    "AS row_index FROM normalized) WHERE row_index BETWEEN 1000 AND 20000"
)

FILTER_TIME_RANGE_SQL = _with_rows(
    f"SELECT {_COLS} FROM normalized WHERE event_ts >= TIMESTAMP '2024-02-01 06:00:00' "
    "AND event_ts <= TIMESTAMP '2024-02-15 18:30:00'"
)

READ_WATCHLIST_SQL = (
    "SELECT DISTINCT regexp_replace(line, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g') AS term "
    "FROM watch_terms WHERE regexp_replace(line, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g') <> ''"
)

FILTER_WATCHLIST_SQL = _with_rows(
    f"""SELECT {_COLS} FROM normalized
WHERE (SELECT count(*) FROM ({READ_WATCHLIST_SQL})) = 0
   OR EXISTS (SELECT 1 FROM ({READ_WATCHLIST_SQL}) w
              WHERE coalesce(regexp_matches({_fold('filename')}, {_fold("replace(w.term, ' ', '\\s')")}), false)
                 OR coalesce(regexp_matches({_fold('description')}, {_fold("replace(w.term, ' ', '\\s')")}), false))"""
)

FILTER_CREATION_EVENTS_SQL = _with_rows(
    f"SELECT {_COLS} FROM normalized WHERE coalesce(regexp_matches({_fold('entry_type')}, '(create|entry)$'), false)"
)

FILTER_CORE_EXTENSIONS_SQL = _with_rows(
    f"SELECT {_COLS} FROM normalized WHERE coalesce(regexp_matches({_fold('filename')}, '\\.({_CORE})$'), false) "
    f"OR coalesce(regexp_matches({_fold('description')}, '\\.({_CORE})$'), false)"
)

FILTER_DEFAULT_EXTENSIONS_SQL = _with_rows(
    f"SELECT {_COLS} FROM normalized WHERE entry_type IN ('File Modified', 'MFT Entry') AND "
    f"(contains({_fold('description')}, 'compiler') OR regexp_matches({_fold('description')}, '\\.({_EXTS})$'))"
)

SUSPICIOUS_EXECUTABLES_SQL = _with_rows(f"SELECT {_COLS} FROM normalized WHERE {_SUSPICIOUS}")

TIMESTOMP_CANDIDATES_SQL = _with_rows(
    f"SELECT {_COLS} FROM normalized WHERE macb = 'B' AND (short_desc IS NULL OR short_desc <> 'FN2') "
    f"AND {_ends_exe('description')} AND NOT {_trusted('description')}"
)

UNTRUSTED_EXECUTABLES_WINDOW_SQL = _with_rows(
    "SELECT host, description, count(*) AS n_rows, min(event_ts) AS first_ts, max(event_ts) AS last_ts "
    "FROM normalized WHERE event_ts >= TIMESTAMP '2024-01-05 00:00:00' AND event_ts <= TIMESTAMP '2024-01-20 00:00:00' "
    f"AND {_SUSPICIOUS} GROUP BY host, description"
)

_TRIAGE = (
    f"SELECT * FROM (SELECT {_COLS}, row_number() OVER (PARTITION BY host ORDER BY src_file, src_line) - 1 AS row_index "
    "FROM normalized) WHERE entry_type IN ('File Modified', 'MFT Entry') AND "
    f"(contains({_fold('description')}, 'compiler') OR regexp_matches({_fold('description')}, '\\.({_EXTS})$'))"
)

TIMELINE_TRIAGE_SQL = _with_rows(_TRIAGE)

WRITE_CSV_EXPORT_SQL = TIMELINE_TRIAGE_SQL

TIMELINE_TRIAGE_CLI_SQL = _with_rows(
    f"""SELECT {_COLS} FROM normalized
WHERE event_ts >= TIMESTAMP '2024-02-10 00:00:00' AND event_ts <= TIMESTAMP '2024-02-13 00:00:00'
  AND coalesce(regexp_matches({_fold('entry_type')}, '(create|entry)$'), false)
  AND ((SELECT count(*) FROM ({READ_WATCHLIST_SQL})) = 0
   OR EXISTS (SELECT 1 FROM ({READ_WATCHLIST_SQL}) w
              WHERE coalesce(regexp_matches({_fold('filename')}, {_fold("replace(w.term, ' ', '\\s')")}), false)
                 OR coalesce(regexp_matches({_fold('description')}, {_fold("replace(w.term, ' ', '\\s')")}), false)))"""
)

OUT_OF_ORDER_EVENTS_SQL = _with_rows(
    f"""SELECT * FROM (
  SELECT {_COLS}, last_value(event_ts IGNORE NULLS) OVER (
    PARTITION BY src_file ORDER BY src_line RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_ts
  FROM normalized)
WHERE event_ts IS NOT NULL AND prev_ts IS NOT NULL AND event_ts < prev_ts"""
)

TIMELINE_PROGRAM_NOTES_SQL = f"""SELECT t.*, n.note FROM ({NORMALIZE_TIMELINE_SQL}) t LEFT JOIN (
  SELECT lower(name) AS k, first(note ORDER BY name) AS note FROM name_notes WHERE kind IN ('exe', 'dll') GROUP BY 1
) n ON lower(t.filename) = n.k"""
