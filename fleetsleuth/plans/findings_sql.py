"""Reference SQL (DuckDB dialect) for the per-host findings record."""

from __future__ import annotations

from fleetsleuth.plans.integrity_sql import DIFF_MANIFESTS_SQL
from fleetsleuth.plans.memory_sql import FIND_HIDDEN_PROCESSES_SQL
from fleetsleuth.plans.prefetch_sql import FIND_SUSPICIOUS_PREFETCH_SQL
from fleetsleuth.plans.timeline_sql import SUSPICIOUS_EXECUTABLES_SQL

HOST_FINDINGS_REPORT_SQL = f"""
WITH hosts AS (
  SELECT host FROM timeline_rows UNION SELECT host FROM prefetch_seen
  UNION SELECT host FROM memory_reports UNION SELECT host FROM disk_files),
mft AS (SELECT host, count(*) AS n FROM ({SUSPICIOUS_EXECUTABLES_SQL}) GROUP BY host),
pf AS (SELECT host, count(*) AS n FROM ({FIND_SUSPICIOUS_PREFETCH_SQL}) GROUP BY host),
mem AS (SELECT host, count(*) AS n FROM ({FIND_HIDDEN_PROCESSES_SQL}) GROUP BY host),
integ AS (SELECT host, count(*) AS n FROM ({DIFF_MANIFESTS_SQL}) WHERE status <> 'unchanged' GROUP BY host)
SELECT h.host, DATE '2024-04-01' AS snapshot_date,
  CASE WHEN mft.n IS NULL THEN NULL ELSE struct_pack(n_findings := mft.n) END AS mft,
  CASE WHEN pf.n IS NULL THEN NULL ELSE struct_pack(n_findings := pf.n) END AS prefetch,
  CASE WHEN mem.n IS NULL THEN NULL ELSE struct_pack(n_findings := mem.n) END AS memory,
  CASE WHEN integ.n IS NULL THEN NULL ELSE struct_pack(n_findings := integ.n) END AS integrity
FROM hosts h LEFT JOIN mft ON mft.host = h.host LEFT JOIN pf ON pf.host = h.host
LEFT JOIN mem ON mem.host = h.host LEFT JOIN integ ON integ.host = h.host
"""
