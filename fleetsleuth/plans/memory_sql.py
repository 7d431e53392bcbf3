"""Reference SQL (DuckDB dialect) stating what the memory-report jobs return."""

from __future__ import annotations

_WS = "[^ \\t\\n\\x0B\\f\\r]+"

REPORT_LINES_SQL = """
SELECT report_id, host, plugin, path, captured_ts, line_no, line FROM (
  SELECT report_id, host, plugin, path, captured_ts, CAST(i - 1 AS INT) AS line_no, n,
         CASE WHEN i < n THEN regexp_replace(arr[i], '\\r$', '') ELSE arr[i] END AS line, arr[i] AS raw
  FROM (
    SELECT *, unnest(generate_series(1, n)) AS i FROM (
      SELECT report_id, host, plugin, path, captured_ts, string_split(body, chr(10)) AS arr,
             len(string_split(body, chr(10))) AS n
      FROM memory_reports WHERE body IS NOT NULL AND body <> ''))
) WHERE NOT (line_no = n - 1 AND raw = '')
"""


def _body(first: str, run: str) -> str:
    return f"""
SELECT l.* FROM lines l JOIN (
  SELECT x.report_id, min(x.line_no) AS b FROM lines x
  JOIN (SELECT report_id, min(line_no) AS m FROM lines WHERE contains(line, '{first}') GROUP BY report_id) mm
    ON x.report_id = mm.report_id
  WHERE x.line_no > mm.m AND NOT contains(x.line, '{run}')
  GROUP BY x.report_id
) bb ON l.report_id = bb.report_id WHERE l.line_no >= bb.b
"""


DASH_BODY = _body("-" * 6, "-" * 5)
ASTERISK_BODY = _body("*" * 12, "*" * 12)


def _with(*ctes: tuple[str, str], body: str) -> str:
    parts = [f"lines AS ({REPORT_LINES_SQL})"] + [f"{n} AS ({q})" for n, q in ctes]
    return "WITH " + ",\n".join(parts) + "\n" + body


_COLS = "report_id, host, plugin, path, line_no, line"

READ_MEMORY_REPORTS_SQL = _with(body=f"SELECT {_COLS} FROM lines")

DROP_REPORT_HEADER_SQL = _with(body=f"SELECT {_COLS} FROM lines WHERE line_no > 0")

REPORT_BODY_AFTER_DASHES_SQL = _with(("body", DASH_BODY), body=f"SELECT {_COLS} FROM body")

REPORT_BODY_AFTER_ASTERISKS_SQL = _with(("body", ASTERISK_BODY), body=f"SELECT {_COLS} FROM body")

TOKENIZE_REPORTS_SQL = _with(
    body=f"SELECT report_id, line_no, regexp_extract_all(line, '{_WS}') AS tokens FROM lines"
)

FIND_HIDDEN_PROCESSES_SQL = _with(
    body="SELECT report_id, host, line_no, line FROM lines WHERE plugin = 'psxview' AND contains(line, 'False')"
)

_TOK = f"regexp_extract_all(line, '{_WS}')"

PROCESSES_TO_AUDIT_SQL = _with(
    body=f"""SELECT host, list_sort(list(struct_pack(
    pid := CASE WHEN regexp_matches(t[3], '^[+-]?[0-9]+$') THEN TRY_CAST(t[3] AS INT) END,
    name := t[2], "offset" := t[1]))) AS processes
FROM (SELECT host, {_TOK} AS t FROM lines WHERE plugin = 'psxview' AND contains(line, 'False'))
GROUP BY host"""
)

_TAGS = f"SELECT host, report_id, captured_ts, {_TOK}[2] AS tag FROM body WHERE plugin = 'bigpools' AND len({_TOK}) >= 2"

POOL_TAG_FREQUENCY_SQL = _with(
    ("body", DASH_BODY), ("tags", _TAGS),
    body="SELECT host, tag, count(*) AS n FROM tags GROUP BY host, tag ORDER BY n DESC, host, tag",
)

_INT = "CASE WHEN regexp_matches({x}, '^[+-]?[0-9]+$') THEN TRY_CAST({x} AS INT) END"
_DT = (
    "CASE WHEN regexp_matches({x}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') "
    "THEN TRY_CAST({x} AS TIMESTAMP) END"
)

_SCANNED = f"""SELECT host, report_id, line_no, t[1] AS "offset", t[2] AS name,
  {_INT.format(x='t[3]')} AS pid, {_INT.format(x='t[4]')} AS ppid,
  {_DT.format(x="t[6] || ' ' || t[7]")} AS created_ts,
  {_DT.format(x="t[9] || ' ' || t[10]")} AS exited_ts
FROM (SELECT *, {_TOK} AS t FROM body WHERE plugin = 'psscan') WHERE len(t) >= 8"""

EXITED_PROCESSES_SQL = _with(
    ("body", DASH_BODY), ("scanned", _SCANNED), body="SELECT * FROM scanned WHERE exited_ts IS NOT NULL"
)

_SID = "(S-[0-9]+(?:-[0-9]+)+)[ \\t\\n\\x0B\\f\\r]*$"

UNRESOLVED_SIDS_SQL = _with(
    body=f"""SELECT host, report_id, line_no,
  CASE WHEN strpos(line, ' (') > 0 THEN substr(line, 1, strpos(line, ' (') - 1) END AS process,
  CASE WHEN strpos(line, ' (') > 0 AND strpos(substr(line, strpos(line, ' (') + 2), '):') > 0
       THEN {_INT.format(x="substr(substr(line, strpos(line, ' (') + 2), 1, strpos(substr(line, strpos(line, ' (') + 2), '):') - 1)")} END AS pid,
  regexp_extract(line, '{_SID}', 1) AS sid
FROM lines WHERE plugin = 'getsids' AND regexp_matches(line, '{_SID}')"""
)

ENABLED_PRIVILEGE_COUNTS_SQL = _with(
    ("body", DASH_BODY),
    body=f"""SELECT host, report_id, {_INT.format(x='t[1]')} AS pid, t[2] AS process,
  count(*) FILTER (WHERE list_contains(string_split(t[5], ','), 'Enabled') AND t[4] <> 'SeUndockPrivilege') AS n_enabled
FROM (SELECT *, {_TOK} AS t FROM body WHERE plugin = 'privs') WHERE len(t) >= 5
GROUP BY ALL""",
)

COMMAND_HISTORY_SQL = _with(
    body="""SELECT host, report_id, line_no, console_pid,
  CAST(regexp_extract(line, '^Cmd #([0-9]+) @ ', 1) AS INT) AS cmd_no,
  substr(line, strpos(line, ': ') + 2) AS command
FROM (
  SELECT *, (SELECT CASE WHEN regexp_matches(p.line, 'Pid: ([0-9]+)')
                      THEN TRY_CAST(regexp_extract(p.line, 'Pid: ([0-9]+)', 1) AS INT) END
             FROM lines p WHERE p.report_id = c.report_id AND p.line_no < c.line_no
               AND starts_with(p.line, 'CommandProcess:')
             ORDER BY p.line_no DESC LIMIT 1) AS console_pid
  FROM lines c WHERE plugin = 'cmdscan')
WHERE regexp_matches(line, '^Cmd #[0-9]+ @ (?:0[xX])?[0-9a-fA-F]+: ')"""
)

_NOTES = (
    "SELECT regexp_replace(name, ' +$', '') AS tag, arg_min(note, name) AS note "
    "FROM name_notes WHERE kind = 'pooltag' GROUP BY 1"
)

ADD_DESCRIPTIONS_SQL = _with(
    ("body", DASH_BODY), ("tags", _TAGS), ("notes", _NOTES),
    body="SELECT f.host, f.tag, f.n, notes.note FROM (SELECT host, tag, count(*) AS n FROM tags GROUP BY ALL) f "
    "LEFT JOIN notes ON f.tag = notes.tag",
)

FLEET_POOL_TAG_TOP_SQL = _with(
    ("body", DASH_BODY), ("tags", _TAGS), ("notes", _NOTES),
    body="""SELECT CAST(rank AS INT) AS rank, c.tag, c.n, notes.note FROM (
  SELECT tag, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, tag) AS rank FROM tags GROUP BY tag) c
LEFT JOIN notes ON c.tag = notes.tag WHERE rank <= 10""",
)

APPROX_POOL_TAG_HEAVY_HITTERS_SQL = _with(
    ("body", DASH_BODY), ("tags", _TAGS),
    body="SELECT tag, count(*) AS est_count FROM tags GROUP BY tag "
    "HAVING count(*) >= 0.05 * (SELECT count(*) FROM tags)",
)

MEMORY_TRIAGE_JOB_SQL = _with(
    ("body", DASH_BODY), ("tags", _TAGS), ("scanned", _SCANNED),
    body=f"""SELECT c.host, c.captured_ts,
  coalesce(h.hidden, []) AS hidden, coalesce(e.n_exited, 0) AS n_exited, t.top_pool_tag
FROM (SELECT DISTINCT host, captured_ts FROM memory_reports) c
LEFT JOIN (SELECT host, captured_ts, list_sort(list(struct_pack(
    pid := {_INT.format(x='t[3]')}, name := t[2], "offset" := t[1]))) AS hidden
  FROM (SELECT host, captured_ts, {_TOK} AS t FROM lines WHERE plugin = 'psxview' AND contains(line, 'False'))
  GROUP BY ALL) h ON c.host = h.host AND c.captured_ts = h.captured_ts
LEFT JOIN (SELECT s.host, r.captured_ts, count(*) AS n_exited FROM scanned s
  JOIN memory_reports r ON s.report_id = r.report_id WHERE s.exited_ts IS NOT NULL GROUP BY ALL) e
  ON c.host = e.host AND c.captured_ts = e.captured_ts
LEFT JOIN (SELECT host, captured_ts, arg_min(tag, struct_pack(a := -n, b := tag)) AS top_pool_tag FROM (
    SELECT host, captured_ts, tag, count(*) AS n FROM tags GROUP BY ALL) GROUP BY ALL) t
  ON c.host = t.host AND c.captured_ts = t.captured_ts""",
)
