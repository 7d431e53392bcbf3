"""Watchlist terms of every form, and sweeps for many literal terms, against plain searches."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from fleetsleuth.functions import literals
from fleetsleuth.operators.indicators import sweep_indicators
from fleetsleuth.operators.timeline import filter_watchlist
from fleetsleuth.plans import eventlogs, investigation, memory, timeline


def kept(spark, terms, values, **options):
    rows = spark.createDataFrame([(v, None) for v in values], "filename string, description string")
    return [r.filename for r in filter_watchlist(rows, terms, **options).collect()]


@pytest.mark.parametrize("terms, hits", [
    ([r"\Qa.b"], ["a.b tool", "xA.B\ttool"]),
    ([r"\Qa.b tool\E$"], ["a.b tool", "xA.B\ttool"]),
    ([r"\Qa.b\E|nothing", "other"], ["a.b tool", "xA.B\ttool", "another"]),
    (["(?x)a x b#note", "other"], ["another", "a x b"]),
    ([r"a\\Qb"], [r"a\Qb"]),
])
def test_quoted_and_commented_terms(spark, terms, hits):
    assert kept(spark, terms, ["a.b tool", "xA.B\ttool", "acb tool", "another", "a x b", r"a\Qb"]) == hits


def test_invalid_term_is_an_error(spark):
    with pytest.raises(ValueError):
        kept(spark, ["(open", "other"], ["x"])


def test_many_literal_terms(spark):
    rng = random.Random(3)
    word = lambda n: "".join(rng.choice("abcdeE. é\\") for _ in range(n))
    terms = list({word(rng.randint(4, 9)) for _ in range(100_000)})
    values = [word(rng.randint(0, 30)) for _ in range(300)] + [None, terms[0].upper(), "\n".join(terms[:50])]
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t)
    lowered = {lower(t) for t in terms}
    lengths = range(4, 10)
    plain = lambda v: sorted({lower(v)[i : i + n] for n in lengths for i in range(len(v) - n + 1)} & lowered)
    assert kept(spark, terms, values, literal=True) == [v for v in values if v is not None and plain(v)]
    found = spark.createDataFrame([(v,) for v in values], "v string").select("v", literals.matched_terms(spark, terms)("v").alias("t")).collect()
    assert all(r.t == ([] if r.v is None else plain(r.v)) for r in found)


@pytest.mark.parametrize("slice_terms", [2, 1000])
def test_sweep_in_slices(spark, slice_terms):
    texts = [("h1", "a", "run X.exe and x.exe.exe"), ("h1", "a", "x.exe"), ("h2", "b", "xxexe"), ("h2", "b", None)]
    terms = [("x.exe",), ("exe",), (".exe.",), ("absent",), ("x.exe",), (None,)]
    swept = sweep_indicators(spark.createDataFrame(texts, "host string, source string, text string"), spark.createDataFrame(terms, "t string"), slice_terms)
    assert sorted(map(tuple, swept.collect())) == [(".exe.", "h1", "a", 1), ("exe", "h1", "a", 2), ("exe", "h2", "b", 1), ("x.exe", "h1", "a", 2)]


def test_sweep_of_the_evidence(spark, odd_dir):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t)
    names = {lower(r.filename) for r in timeline.suspicious_executables(spark, odd_dir).collect() if r.filename and lower(r.filename).endswith(".exe")}
    texts = [(r.host, "eventlog", r.Message) for r in eventlogs.union_event_logs(spark, odd_dir).select("host", "Message").collect()]
    texts += [(r.host, "command", r.command) for r in memory.command_history(spark, odd_dir).collect()]
    plain = Counter((n, host, source) for host, source, text in texts if text for n in names if n in lower(text))
    assert plain
    assert sorted(map(tuple, investigation.indicator_sweep(spark, odd_dir).collect())) == sorted((*k, n) for k, n in plain.items())
