"""Components of similar documents agree with comparing all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from fleetsleuth.llm import near_duplicates as N
from fleetsleuth.llm.components import connected_components


def _brute(texts, words, n, percent):
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for k, t in texts.items():
        w = words((t or "").translate(low))
        sets[k] = {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()
    root = {k: k for k in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                if sets[a] and sets[b] and root[b] < root[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a], changed = root[b], True
    return {k: (len(sets[k]), root[k]) for k in texts}


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80), (1, 50)])
def test_matches_all_pairs(make_docs, words, n, percent):
    rng = random.Random(n)
    vocabulary = [f"w{i}" for i in range(400)]
    texts, shared = {}, " ".join(rng.choices(vocabulary, k=60))
    for k in range(160):
        if k % 4 and texts:  # an edited copy, at times of an edited copy
            w = (texts[rng.choice(list(texts))] or "").split(" ")
            for _ in range(rng.randint(0, max(1, len(w) // 12))):
                w[rng.randrange(len(w))] = rng.choice(vocabulary)
            texts[k] = " ".join(w)
        else:
            texts[k] = " ".join(rng.choices(vocabulary, k=rng.choice([0, 1, 2, 8, 9, 10, 11, 12, 40, 150]))) + (" " + shared if k % 8 == 0 else "")
    texts[160], texts[161] = None, texts[3].upper()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in N.similar_documents(make_docs(list(texts.items())), n, percent).collect()}
    assert got == _brute(texts, words, n, percent)


def test_families_of_several_blocks(make_docs, monkeypatch):
    """A chain of copies, each alike only to its neighbours, is one component whatever the blocks."""
    monkeypatch.setattr(N, "BLOCK_SETS", 7)
    docs = make_docs([(k, " ".join(f"w{i}" for i in range(k * 4, k * 4 + 100))) for k in range(40)])
    assert {r.component_id for r in N.similar_documents(docs, 3, 90).collect()} == {0}


def test_pairs_of_sets():
    rng = np.random.default_rng(1)
    present = rng.random((90, 60)) < np.linspace(0.1, 0.97, 90)[:, None]
    token, doc = np.nonzero(present.T)
    sizes = present.sum(axis=1)
    shared = present.astype(int) @ present.T.astype(int)
    want = 100 * shared >= 80 * (sizes[:, None] + sizes - shared)
    got = N.similar_pairs(np.arange(50), np.arange(90), doc, token, sizes, 80)
    assert (got == want[:50]).all()


def test_components(spark):
    links = [(1, 2), (3, 2), (9, 8), (8, 7), (5, 5)] + [(i, i + 1) for i in range(20, 60)] + [(100, i) for i in range(101, 140)]
    got = {r.id: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {2: 1, 3: 1, 8: 7, 9: 7} | {i: 20 for i in range(21, 61)} | {i: 100 for i in range(101, 140)}
    assert got == want
