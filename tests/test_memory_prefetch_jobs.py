"""Memory-report and prefetch jobs agree with reference SQL or a brute-force check."""

from __future__ import annotations

from collections import Counter

import pytest

from fleetsleuth.plans import memory as mem
from fleetsleuth.plans import memory_sql as msql
from fleetsleuth.plans import prefetch as pf
from fleetsleuth.plans import prefetch_sql as psql
from helpers import assert_same_rows, duck, duck_rows

MEMORY_CASES = [
    ("read_memory_reports", msql.READ_MEMORY_REPORTS_SQL),
    ("drop_report_header", msql.DROP_REPORT_HEADER_SQL),
    ("report_body_after_dashes", msql.REPORT_BODY_AFTER_DASHES_SQL),
    ("report_body_after_asterisks", msql.REPORT_BODY_AFTER_ASTERISKS_SQL),
    ("tokenize_reports", msql.TOKENIZE_REPORTS_SQL),
    ("find_hidden_processes", msql.FIND_HIDDEN_PROCESSES_SQL),
    ("processes_to_audit", msql.PROCESSES_TO_AUDIT_SQL),
    ("exited_processes", msql.EXITED_PROCESSES_SQL),
    ("unresolved_sids", msql.UNRESOLVED_SIDS_SQL),
    ("enabled_privilege_counts", msql.ENABLED_PRIVILEGE_COUNTS_SQL),
    ("command_history", msql.COMMAND_HISTORY_SQL),
    ("add_descriptions", msql.ADD_DESCRIPTIONS_SQL),
    ("fleet_pool_tag_top", msql.FLEET_POOL_TAG_TOP_SQL),
    ("approx_pool_tag_heavy_hitters", msql.APPROX_POOL_TAG_HEAVY_HITTERS_SQL),
    ("memory_triage_job", msql.MEMORY_TRIAGE_JOB_SQL),
]

PREFETCH_CASES = [
    ("read_prefetch_baseline", psql.READ_PREFETCH_BASELINE_SQL),
    ("known_executables", psql.KNOWN_EXECUTABLES_SQL),
    ("match_known_prefetch", psql.MATCH_KNOWN_PREFETCH_SQL),
    ("find_suspicious_prefetch", psql.FIND_SUSPICIOUS_PREFETCH_SQL),
    ("prefetch_audit", psql.PREFETCH_AUDIT_SQL),
    ("write_text_findings", psql.WRITE_TEXT_FINDINGS_SQL),
    ("name_variants", psql.NAME_VARIANTS_SQL),
    ("suspicious_prefetch_origins", psql.SUSPICIOUS_PREFETCH_ORIGINS_SQL),
]


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("name,query", MEMORY_CASES, ids=[c[0] for c in MEMORY_CASES])
def test_memory_matches_reference(spark, request, folder, name, query):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(mem, name)(spark, data_dir), duck(data_dir), query)


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_pool_tag_frequency_order(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(mem.pool_tag_frequency(spark, data_dir), duck(data_dir), msql.POOL_TAG_FREQUENCY_SQL, ordered=True)


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("name,query", PREFETCH_CASES, ids=[c[0] for c in PREFETCH_CASES])
def test_prefetch_matches_reference(spark, request, folder, name, query):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(pf, name)(spark, data_dir), duck(data_dir), query)


def _brute_lookalikes(name: str, known: list[str]):
    u = name.upper()
    if u in known:
        return []
    out = []
    for k in known:
        if len(k) != len(u):
            continue
        diff = [i for i in range(len(u)) if u[i] != k[i]]
        if len(diff) == 1 and u[diff[0]].isascii() and u[diff[0]].isalnum():
            out.append((k, diff[0] + 1))
    return out


def test_lookalike_names_equal_brute_force(spark, odd_dir):
    con = duck(odd_dir)
    known = [r[0] for r in con.sql(psql.KNOWN_EXECUTABLES_SQL).fetchall()]
    rows = con.sql('SELECT host, src_file, src_line, "Filename" FROM timeline_rows WHERE "Filename" IS NOT NULL').fetchall()
    want = Counter()
    for host, f, line, name in rows:
        for k, pos in _brute_lookalikes(name, known):
            want[(host, f, line, name, k, pos)] += 1
    got = Counter(tuple(r) for r in pf.lookalike_names(spark, odd_dir).collect())
    assert got == want and want


def test_process_lookalikes_equal_brute_force(spark, mid_dir):
    con = duck(mid_dir)
    known = [r[0] for r in con.sql(psql.KNOWN_EXECUTABLES_SQL).fetchall()]
    body = duck_rows(
        con,
        "WITH lines AS (" + msql.REPORT_LINES_SQL + "), body AS (" + msql.DASH_BODY + ") "
        "SELECT host, report_id, plugin, line_no, regexp_extract_all(line, '[^ \\t\\n\\x0B\\f\\r]+') AS t FROM body "
        "WHERE plugin IN ('psxview', 'pslist', 'psscan')",
        ["host", "report_id", "plugin", "line_no", "t"],
    )
    want = Counter()
    for host, rid, plugin, line_no, t in body:
        if len(t) < 2:
            continue
        for k, pos in _brute_lookalikes(t[1], known):
            want[(host, rid, plugin, line_no, t[1], k, pos)] += 1
    got = Counter(tuple(r) for r in mem.process_lookalikes(spark, mid_dir).collect())
    assert got == want and want


def _brute_ancestry(procs):
    by_report = {}
    for p in procs:
        by_report.setdefault(p["report_id"], []).append(p)
    out = {}
    for rid, ps in by_report.items():
        parent = {}
        for p in ps:
            cands = [q["line_no"] for q in ps if q["pid"] == p["ppid"] and q["line_no"] != p["line_no"]]
            parent[p["line_no"]] = min(cands) if cands else None
        pid_of = {p["line_no"]: p["pid"] for p in ps}
        for p in ps:
            seen, cur, depth = set(), p["line_no"], 0
            while parent[cur] is not None and cur not in seen:
                seen.add(cur)
                cur = parent[cur]
                depth += 1
            if parent[cur] is not None:
                out[(rid, p["line_no"])] = (None, None)
            else:
                out[(rid, p["line_no"])] = (depth, pid_of[cur])
    return out


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_process_ancestry_equals_walk(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    con = duck(data_dir)
    sql = (
        "WITH lines AS (" + msql.REPORT_LINES_SQL + "), body AS (" + msql.DASH_BODY + "), scanned AS ("
        + msql._SCANNED + ") SELECT report_id, line_no, pid, ppid FROM scanned WHERE pid IS NOT NULL"
    )
    rel = con.sql(sql)
    procs = [dict(zip(rel.columns, r)) for r in rel.fetchall()]
    want = _brute_ancestry(procs)
    got = {(r.report_id, r.line_no): (r.depth, r.root_pid) for r in mem.process_ancestry(spark, data_dir).collect()}
    assert got == want and want
    assert want


def test_approx_prefetch_hashes_within_error(spark, mid_dir):
    con = duck(mid_dir)
    exact = dict(
        con.sql("WITH seen AS (" + psql._SEEN + ") SELECT exe_name, count(DISTINCT pf_name) FROM seen "
                "WHERE exe_name IS NOT NULL GROUP BY 1").fetchall()
    )
    got = {r.exe_name: r.approx_names for r in pf.approx_distinct_prefetch_hashes(spark, mid_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_name_variants_match_their_lookalike(spark, mid_dir):
    import re

    rows = pf.name_variants(spark, mid_dir).filter("exe_name = 'SVCHOST.EXE'").collect()
    assert len(rows) == len("SVCHOST.EXE")
    pat = {r.pos: r.pattern for r in rows}
    assert pat[5] == r"SVCH[0-9a-zA-Z]ST\.EXE"
    assert re.fullmatch(pat[5], "SVCH0ST.EXE")


def test_lookalike_prefetch_equals_brute_force(spark, odd_dir):
    import re

    con = duck(odd_dir)
    known = [r[0] for r in con.sql(psql.KNOWN_EXECUTABLES_SQL).fetchall()]
    want = Counter()
    for host, path in con.sql("SELECT host, path FROM prefetch_seen").fetchall():
        pf_name = re.split(r"[\\/]", path)[-1]
        m = re.fullmatch(r"(.*)-[A-Z0-9]+\.pf", pf_name, re.S)
        if not m:
            continue
        for k, pos in _brute_lookalikes(m.group(1), known):
            want[(host, path, pf_name, m.group(1), k, pos)] += 1
    got = Counter(tuple(r) for r in pf.lookalike_prefetch(spark, odd_dir).collect())
    assert got == want and want
