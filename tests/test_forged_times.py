"""Misplaced times equal those of a plain search for all longest orderly choices."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from fleetsleuth.operators.forgery import forged_event_times
from fleetsleuth.plans import timeline

DAY = dt.datetime(2024, 1, 1)


def plain_search(rows):
    files, found = defaultdict(dict), []
    for src_file, line, ts in rows:
        if ts is not None:
            files[src_file][line] = ts
    for src_file, lines in files.items():
        order = sorted(lines)
        times = [lines[n] for n in order]
        until, since = [1] * len(times), [1] * len(times)
        for i in range(len(times)):
            until[i] = 1 + max((until[j] for j in range(i) if times[j] <= times[i]), default=0)
        for i in reversed(range(len(times))):
            since[i] = 1 + max((since[j] for j in range(i + 1, len(times)) if times[j] >= times[i]), default=0)
        fits = [a + b - 1 == max(until) for a, b in zip(until, since)]
        for i, ok in enumerate(fits):
            if not ok:
                before = [t for t, f in zip(times[:i], fits) if f]
                after = [t for t, f in zip(times[i:], fits[i:]) if f]
                found.append((src_file, order[i], times[i], before[-1] if before else None, after[0] if after else None))
    return sorted(found, key=repr)


def search(df, **options):
    return sorted((tuple(r)[1:4] + tuple(r)[5:] for r in forged_event_times(df, **options).collect()), key=repr)


@pytest.mark.parametrize("block_rows", [5, 1 << 20])
def test_equals_plain_search(spark, block_rows):
    rng, rows = random.Random(block_rows), []
    for name in ("a", "b", "c"):
        for line in range(120):
            late = rng.choice([0, 0, 0, 0, 0, rng.randint(-60, 60), 3000, -150_000])
            rows.append((name, 3 * line, rng.choice([None] + [DAY + dt.timedelta(hours=line // 3 + late, microseconds=5)] * 9)))
    rows += [("d", i, DAY - dt.timedelta(days=i)) for i in range(5)] + [("e", 1, DAY), ("f", 1, None)] + rows[:40]
    df = spark.createDataFrame([("h", *r, "f.exe") for r in rows], "host string, src_file string, src_line long, event_ts timestamp_ntz, filename string")
    assert search(df, block_rows=block_rows) == plain_search(rows)
    assert search(df.limit(0)) == []


def test_planted_date_is_flagged_itself(spark):
    rows = [("h", "f", i, DAY + dt.timedelta(hours=i if i != 5 else 90_000), "x") for i in range(20)]
    df = spark.createDataFrame(rows, "host string, src_file string, src_line long, event_ts timestamp_ntz, filename string")
    assert [(r.src_line, r.prev_ts, r.next_ts) for r in forged_event_times(df).collect()] == [(5, rows[4][3], rows[6][3])]


def test_whole_table(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        rows = [(r.src_file, r.src_line, r.event_ts) for r in timeline.normalize_timeline(spark, folder).collect()]
        got = [tuple(r)[1:4] + tuple(r)[5:] for r in timeline.forged_event_times(spark, folder).collect()]
        assert sorted(got, key=repr) == plain_search(rows)
