"""Removed passages agree with a plain search over all windows."""

from __future__ import annotations

import random

from fleetsleuth.llm import repeats


def test_matches_plain_search(make_docs, words):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(30)]
    passages = [rng.choices(vocabulary, k=n) for n in (12, 19, 20, 21, 45, 70)]
    texts = {}
    for k in range(60):
        w = []
        for _ in range(rng.randint(0, 4)):
            p = rng.choice(passages)
            a = rng.randint(0, 3)
            w += rng.choices(vocabulary, k=rng.randint(0, 15)) + p[a:]
        texts[k] = " ".join(w)
    texts[60], texts[61] = "same " * 80, "same " * 30
    got = {r.doc_id: (r.kept, r.n_words, r.n_removed) for r in repeats.without_repeats(make_docs(list(texts.items())), window=20, seed=4).collect()}
    seen = {}
    for k, t in texts.items():
        w = words(t)
        gone = set()
        for i in range(len(w) - 19):
            if seen.setdefault(tuple(w[i : i + 20]), k) < k:
                gone.update(range(i, i + 20))
        assert got[k] == (" ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone))
