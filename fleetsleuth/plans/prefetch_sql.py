"""Reference SQL (DuckDB dialect) stating what the prefetch jobs return."""

from __future__ import annotations

from fleetsleuth.plans.timeline_sql import NORMALIZED_TIMELINE_SQL

_BASELINE = """SELECT DISTINCT pf_name, regexp_extract(pf_name, '^(.*)-[^-]*$', 1) AS exe_name FROM (
  SELECT regexp_extract(line, '[A-Z0-9][A-Z0-9_.~-]*-[A-Z0-9]+\\.pf', 0) AS pf_name FROM prefetch_known)
WHERE pf_name <> ''"""

_SEEN = """SELECT *, CASE WHEN regexp_matches(pf_name, '^(.*)-[A-Z0-9]+\\.pf$')
                  THEN regexp_extract(pf_name, '^(.*)-[A-Z0-9]+\\.pf$', 1) END AS exe_name
FROM (SELECT *, regexp_extract(path, '([^\\\\/]*)$', 1) AS pf_name FROM prefetch_seen)"""

_MATCHED = "SELECT host, path, pf_name, exe_name FROM seen WHERE exe_name IN (SELECT exe_name FROM baseline)"

_FLAGGED = f"SELECT * FROM ({_MATCHED}) WHERE pf_name NOT IN (SELECT pf_name FROM baseline)"


def _with(body: str) -> str:
    return f"WITH baseline AS ({_BASELINE}), seen AS ({_SEEN})\n{body}"


READ_PREFETCH_BASELINE_SQL = _BASELINE

KNOWN_EXECUTABLES_SQL = f"SELECT DISTINCT exe_name FROM ({_BASELINE})"

MATCH_KNOWN_PREFETCH_SQL = _with(_MATCHED)

FIND_SUSPICIOUS_PREFETCH_SQL = _with(_FLAGGED)

PREFETCH_AUDIT_SQL = _with(
    f"""SELECT s.host, list_sort(list(DISTINCT s.pf_name)) AS all_files,
  coalesce((SELECT list_sort(list(DISTINCT f.pf_name)) FROM ({_FLAGGED}) f WHERE f.host = s.host), []) AS flagged_files
FROM seen s GROUP BY s.host"""
)

WRITE_TEXT_FINDINGS_SQL = _with(f"SELECT pf_name AS line FROM ({_FLAGGED})")

NAME_VARIANTS_SQL = f"""SELECT exe_name, CAST(pos AS INT) AS pos,
  regexp_replace(substr(exe_name, 1, pos - 1), '([^0-9A-Za-z])', '\\\\\\1', 'g') || '[0-9a-zA-Z]' ||
  regexp_replace(substr(exe_name, pos + 1), '([^0-9A-Za-z])', '\\\\\\1', 'g') AS pattern
FROM (SELECT exe_name, unnest(generate_series(1, length(exe_name))) AS pos
      FROM (SELECT DISTINCT exe_name FROM ({_BASELINE})))"""

SUSPICIOUS_PREFETCH_ORIGINS_SQL = _with(
    f"""SELECT f.host, f.pf_name, f.exe_name, t.src_file, t.src_line, t.description, t.event_ts
FROM (SELECT DISTINCT host, pf_name, exe_name FROM ({_FLAGGED})) f
JOIN ({NORMALIZED_TIMELINE_SQL}) t ON t.host = f.host AND upper(t.filename) = f.exe_name"""
)
