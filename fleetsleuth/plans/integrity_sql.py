"""Reference SQL (DuckDB dialect) stating what the file-integrity jobs return."""

from __future__ import annotations

_COLLAPSED = """SELECT host, snapshot_date, path, root, is_dir, depth, length, content FROM (
  SELECT *, row_number() OVER (PARTITION BY host, snapshot_date, path ORDER BY depth, root) AS rn FROM disk_files)
WHERE rn = 1"""

_MANIFEST = f"""SELECT host, snapshot_date, path, upper(sha256(content)) AS sha256
FROM ({_COLLAPSED}) WHERE NOT is_dir"""

_DIFF = f"""WITH m AS ({_MANIFEST}),
b AS (SELECT host, min(snapshot_date) AS f, max(snapshot_date) AS l FROM m GROUP BY host),
o AS (SELECT m.host, m.path, m.sha256 FROM m JOIN b ON m.host = b.host AND m.snapshot_date = b.f),
n AS (SELECT m.host, m.path, m.sha256 FROM m JOIN b ON m.host = b.host AND m.snapshot_date = b.l)
SELECT coalesce(o.host, n.host) AS host, coalesce(o.path, n.path) AS path,
  o.sha256 AS old_sha256, n.sha256 AS new_sha256,
  CASE WHEN o.path IS NULL THEN 'added' WHEN n.path IS NULL THEN 'removed'
       WHEN o.sha256 IS NULL OR n.sha256 IS NULL OR o.sha256 <> n.sha256 THEN 'changed'
       ELSE 'unchanged' END AS status
FROM o FULL OUTER JOIN n ON o.host = n.host AND o.path = n.path"""

UNION_INVENTORIES_SQL = f"SELECT host, snapshot_date, path, root, is_dir, depth, length FROM ({_COLLAPSED})"

SHA256_MANIFEST_SQL = _MANIFEST

SORTED_MANIFEST_SQL = f"""SELECT host, path, sha256 FROM ({_MANIFEST}) m
WHERE snapshot_date = (SELECT max(snapshot_date) FROM disk_files d WHERE d.host = m.host)
ORDER BY host, path"""

DIFF_MANIFESTS_SQL = _DIFF

_PARENT = "CASE WHEN regexp_extract(path, '^(.*)/[^/]*$', 1) = '' THEN '/' ELSE regexp_extract(path, '^(.*)/[^/]*$', 1) END"

CHANGED_FILES_SQL = f"SELECT * FROM ({DIFF_MANIFESTS_SQL}) WHERE status <> 'unchanged'"

INTEGRITY_SUMMARY_SQL = f"""SELECT host,
  coalesce(list_sort(list(DISTINCT path) FILTER (WHERE status IN ('changed', 'added'))), []) AS changed_files,
  coalesce(list_sort(list(DISTINCT {_PARENT}) FILTER (WHERE status <> 'unchanged')), []) AS changed_dirs,
  coalesce(list_sort(list(DISTINCT path) FILTER (WHERE status = 'removed')), []) AS removed_files,
  CAST([] AS VARCHAR[]) AS suspicious_changes
FROM ({_DIFF}) GROUP BY host"""

INTEGRITY_CHECK_JOB_SQL = f"""SELECT s.*, l.snapshot_date FROM ({INTEGRITY_SUMMARY_SQL}) s
JOIN (SELECT host, max(snapshot_date) AS snapshot_date FROM disk_files GROUP BY host) l ON s.host = l.host"""

WRITE_DATED_SNAPSHOT_SQL = INTEGRITY_CHECK_JOB_SQL

CONFIG_INTEGRITY_CHECK_SQL = f"""WITH latest AS (
  SELECT c.host, c.path, upper(sha256(c.content)) AS actual FROM ({_COLLAPSED}) c
  WHERE NOT c.is_dir AND c.snapshot_date = (SELECT max(snapshot_date) FROM disk_files d WHERE d.host = c.host))
SELECT h.host, p.path, p.sha256 AS expected, latest.actual,
  coalesce(upper(latest.actual) = upper(p.sha256), false) AS matches
FROM (SELECT DISTINCT host FROM disk_files) h CROSS JOIN pinned_digests p
LEFT JOIN latest ON latest.host = h.host AND latest.path = p.path"""

CHANGED_DIRECTORY_ROLLUP_SQL = f"""WITH d AS ({_DIFF}), t AS (SELECT * FROM d WHERE status <> 'unchanged'),
a AS (
  SELECT host, status, '/' AS dir FROM t
  UNION ALL
  SELECT host, status, '/' || array_to_string(parts[2:k], '/') AS dir
  FROM (SELECT host, status, string_split(path, '/') AS parts FROM t) x,
       generate_series(2, len(parts) - 1) g(k))
SELECT host, dir, count(*) FILTER (WHERE status = 'added') AS n_added,
  count(*) FILTER (WHERE status = 'removed') AS n_removed,
  count(*) FILTER (WHERE status = 'changed') AS n_changed
FROM a GROUP BY host, dir"""

MANIFEST_MERGE_SQL = f"""WITH m AS ({_MANIFEST}),
last AS (SELECT host, max(snapshot_date) AS l FROM m GROUP BY host)
SELECT m.host, m.path, arg_max_null(m.sha256, m.snapshot_date) AS sha256,
  min(m.snapshot_date) AS first_seen, max(m.snapshot_date) AS last_seen,
  max(m.snapshot_date) < any_value(last.l) AS deleted
FROM m JOIN last ON m.host = last.host GROUP BY m.host, m.path"""

MINORITY_FILE_VERSIONS_SQL = f"""WITH m AS (
  SELECT host, path, sha256 FROM ({_MANIFEST}) f WHERE sha256 IS NOT NULL
  AND snapshot_date = (SELECT max(snapshot_date) FROM disk_files d WHERE d.host = f.host)),
v AS (SELECT path, sha256, count(*) AS n_same, sum(count(*)) OVER (PARTITION BY path) AS n_hosts FROM m GROUP BY path, sha256)
SELECT m.host, m.path, m.sha256, w.sha256 AS fleet_sha256, v.n_same, CAST(v.n_hosts AS BIGINT) AS n_hosts
FROM m JOIN v USING (path, sha256) JOIN v w ON w.path = m.path AND 2 * w.n_same > w.n_hosts AND w.sha256 <> m.sha256"""
