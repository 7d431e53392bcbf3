"""Benchmark words equal those of a plain search for every window at every place."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from fleetsleuth.llm import decontamination as D

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return _WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, size=10):
    windows = {}
    for item, text in items:
        words = plain_words(text)
        for i in range(max(1, len(words) - size + 1) if words else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(item)
    lengths, found = {len(w) for w in windows}, []
    for doc, text in docs:
        words, hit, named = plain_words(text), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if (window := tuple(words[i : i + n])) in windows:
                    hit |= set(range(i, i + n))
                    named |= windows[window]
        found.append((doc, len(words), len(hit), sorted(str(i) for i in named if i is not None)))
    return sorted(found, key=repr)


def search(docs, items, **sizes):
    return sorted((tuple(r) for r in D.find_benchmark_words(docs, items, **sizes).collect()), key=repr)


@pytest.mark.parametrize("vocabulary, sizes", [("a b", {}), ("a B É é c2 _ d", {}), ("a b c d e f g h", {"window_words": 7, "shingle_words": 3}), ("a b c", {"window_words": 4})])
def test_equals_plain_search(spark, make_docs, vocabulary, sizes):
    rng = random.Random(len(vocabulary))
    text = lambda n: "".join(rng.choice(vocabulary.split()) + rng.choice([" ", "\n", ", ", "-"]) for _ in range(n))
    items = [(i, text(rng.choice([1, 3, 6, 9, 10, 12, 25]) if i % 3 else 14)) for i in range(12)] + [(20, None), (21, ""), (22, " ?! "), (None, text(11)), (3, text(12))]
    docs = [(i, text(rng.randint(0, 60)) + (rng.choice(items)[1] or "") + text(5)) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "..."), docs[3], (3, docs[4][1]), (None, docs[5][1])]
    table = spark.createDataFrame([(*r, "x") for r in items], "item_id long, text string, words string")
    assert search(make_docs(docs), table, **sizes) == plain_search(docs, items, sizes.get("window_words", 10))


def test_large_benchmarks_are_shuffled(spark, make_docs, monkeypatch):
    monkeypatch.setattr(D, "SENT_BYTES", 0)
    docs, items = [(1, "x a b c d e f g h i j k"), (2, "a b c")], [(7, "A b c d e f g h i j")]
    assert search(make_docs(docs), spark.createDataFrame(items, "item_id long, text string")) == plain_search(docs, items)


def test_odd_texts_and_empty_tables(spark, odd_docs):
    items = spark.createDataFrame([(1, "g a b c d e f g a b c"), (2, "one"), (3, "x" * 200_000)], "item_id long, text string")
    docs = [(r.doc_id, r.text) for r in odd_docs.collect()]
    assert search(odd_docs, items) == plain_search(docs, [tuple(r) for r in items.collect()])
    assert search(odd_docs, items.limit(0)) == plain_search(docs, [])
    assert search(odd_docs.limit(0), items) == []


def test_whole_tables(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        docs, items = ([tuple(r) for r in spark.read.parquet(f"{folder}/{t}.parquet").select(i, "text").collect()] for t, i in (("documents", "doc_id"), ("benchmark", "item_id")))
        digest = lambda names: hashlib.sha256(",".join(names).encode()).hexdigest()
        expected = [(d, n, hit, len(names), digest(names), hit > 0) for d, n, hit, names in plain_search(docs, items)]
        assert any(row[-1] for row in expected)
        assert sorted((tuple(r) for r in D.benchmark_contamination(spark, folder).collect()), key=repr) == sorted(expected, key=repr)
