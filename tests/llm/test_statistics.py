"""Held-out accuracy, recall, quotas and estimates against exact values."""

from __future__ import annotations

import math
import os
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetsleuth.llm import boilerplate, fingerprints, language, mixing, neighbours, quality
from fleetsleuth.session import read_table


def test_quality_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scores = quality.document_quality(spark, folder).filter("held_out")
    rows = scores.join(read_table(spark, folder, "labels"), "doc_id").select("predicted", "quality").collect()
    for label in (0, 1):
        assert np.mean([r.predicted == label for r in rows if r.quality == label]) > 0.97


def test_language_on_held_out_documents(spark, mid_dir):
    found = language.document_languages(spark, mid_dir).filter("held_out")
    rows = found.join(read_table(spark, mid_dir, "documents").select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97


def test_forward_pass_sums_all_segmentations():
    pieces = {"▁": 0.2, "▁a": 0.3, "a": 0.1, "b": 0.15, "ab": 0.25}
    keys = np.array([language._hash_codes(np.frombuffer(p.encode("utf-32-le"), dtype=np.uint32)) for p in pieces])
    order = np.argsort(keys)
    model = language.LanguageModel(["x"], keys[order], np.array(list(pieces.values()))[order, None], 2, np.array([1e-6]))
    logs, counts = model.text_log_probs(["ab, AB", "1 2"])
    # Cuts of the word: (start, a, b), (start a, b), (start, ab).
    one = 0.2 * 0.1 * 0.15 + 0.3 * 0.15 + 0.2 * 0.25
    assert counts.tolist() == [2, 0]
    assert logs[0, 0] == pytest.approx(2 * np.log(one))


def test_long_words_are_summed_whole():
    rng = random.Random(4)
    pieces = {"▁": 0.2, "▁a": 0.3, "a": 0.1, "b": 0.15, "ab": 0.25, "bab": 0.05}
    keys = np.array([language._hash_codes(np.frombuffer(p.encode("utf-32-le"), dtype=np.uint32)) for p in pieces])
    order = np.argsort(keys)
    probs = np.array([[p, p / 3] for p in pieces.values()])
    model = language.LanguageModel(["x", "y"], keys[order], probs[order], 3, np.array([1e-6, 1e-7]))
    for letters in (31, 32, 33, 100, 1023, 1024, 3000):
        word = "".join(rng.choice("ab" * 20 + "c") for _ in range(letters))
        marked, want = "▁" + word, []
        for k, unseen in enumerate((Fraction(1e-6), Fraction(1e-7))):
            sums = [Fraction(1)]
            for end in range(1, len(marked) + 1):
                known = [sums[end - n] * Fraction(float(probs[list(pieces).index(marked[end - n : end]), k])) for n in (1, 2, 3) if marked[max(end - n, 0) : end] in pieces and n <= end]
                alone = 0 if marked[end - 1] in pieces else sums[end - 1] * unseen
                sums.append(Fraction(sum(known) + alone))
            want.append(math.log(sums[-1].numerator) - math.log(sums[-1].denominator))
        assert model.text_log_probs([f"{word} 7", "-"])[0][0] == pytest.approx(want)


def test_language_sample_takes_the_smallest_hashes(make_docs, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE_PARTS", 4)
    docs = make_docs([(i % 90, "ab" if i % 90 < 60 else "cd", None, "en" if i % 3 else "de") for i in range(180)])
    all_of = language.fit_languages(docs)
    few = language.fit_languages(docs, per_language=5)
    assert all_of.languages == few.languages == ["de", "en"]
    assert (few.unseen > all_of.unseen).all()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_mixture_reaches_its_targets(spark, data_root, folder):
    rows = mixing.source_mixture(spark, os.path.join(data_root, folder)).toPandas()
    docs = read_table(spark, os.path.join(data_root, folder), "documents").select("doc_id", "source").toPandas()
    assert (rows.taken <= 3 * rows["size"]).all()
    by = rows.merge(docs, on="doc_id").groupby("source", dropna=False)
    assert (by.taken.sum() == np.floor(by.target.first())).all()
    assert by.target.first().sum() == pytest.approx(rows["size"].sum())


def test_targets_stop_at_the_limit(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 1)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    rest = 2011 - 30 - 3
    assert got == {"a": 30.0, None: 3.0, "b": pytest.approx(rest * 2 / 3), "c": pytest.approx(rest / 3)}


def test_shard_quotas_lose_no_block(spark):
    quotas = {"a": 1000, "b": 10, None: 333, "c": 0}
    rows = mixing.shard_quotas(spark.createDataFrame(list(quotas.items()), "source string, blocks long"), 4).collect()
    shards = np.array([np.diff(r.ends, prepend=0) for r in rows])
    assert {r.source: r.ends[-1] for r in rows} == quotas
    assert (shards >= 0).all() and np.ptp(shards.sum(axis=0)) <= 1


def test_drawn_documents(make_docs):
    docs = make_docs([(i, "w " * 10, "a" if i < 3 else "b") for i in range(100)])
    drawn = mixing.drawn_documents(mixing.mix_documents(docs, weights=(1,)))
    assert drawn.columns == docs.columns
    by = dict(drawn.groupBy("source").count().collect())
    assert by["a"] == 9 and 90 <= by["b"] <= 92


def test_nearest_neighbours_recall(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(1500, 24))
    x[700:720] = x[5]  # ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(9000, None), (9001, [0.0] * 24), (9002, [float("nan")] * 24), (9003, [None] * 24), (9004, [1.0])]
    vectors = neighbours.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    index = neighbours.index_vectors(vectors, neighbours.choose_pivots(vectors)).cache()
    found = neighbours.nearest_neighbours(index, index.filter("id % 50 = 5 OR id = 5")).toPandas()
    hits = total = 0
    for q, rows in found.groupby("query_id"):
        others = np.delete(np.arange(1500), q)
        d = np.sqrt(((x[others] - x[q]) ** 2).sum(axis=1))
        best = others[np.lexsort((others, d))[:10]]
        hits, total = hits + len(set(best) & set(rows.id)), total + 10
        if q == 5:
            assert rows.sort_values("rank").id.tolist() == list(range(700, 710))
    assert hits / total >= 0.9


def test_few_vectors(spark):
    vectors = neighbours.usable_vectors(spark.createDataFrame([(i, [1.0, float(i)]) for i in range(4)], "vec_id long, embedding array<double>"))
    index = neighbours.index_vectors(vectors, neighbours.choose_pivots(vectors))
    found = neighbours.nearest_neighbours(index, index.filter("id = 0")).orderBy("rank").collect()
    assert [(r.id, r.score) for r in found] == [(1, 1.0), (2, 2.0), (3, 3.0)]


def test_fingerprints(spark):
    rng = random.Random(1)
    w = [str(rng.randrange(10**6)) for _ in range(6000)]
    rows = [(" ".join(w[:4000]), " ".join(w[2000:])), ("a b", "a b"), ("", None), ("a b c", "")]
    a, b = fingerprints.sketch(F.col("a")), fingerprints.sketch(F.col("b"))
    df = spark.createDataFrame(rows, "a string, b string").select(a.alias("a"), b.alias("b"))
    a, b = F.col("a"), F.col("b")
    out = df.select(
        fingerprints.resemblance(a, b), fingerprints.containment(a, b), fingerprints.distinct_shingles(fingerprints.merged(a, b))
    ).collect()
    assert tuple(out[0]) == pytest.approx((1 / 3, 1 / 2, 6000), rel=0.25)
    assert [tuple(r) for r in out[1:]] == [(1.0, 1.0, 1.0), (1.0, 1.0, 0.0), (0.0, 0.0, 1.0)]
    merged = fingerprints.merged_all(df.limit(1).select(F.explode(F.array("a", "b")).alias("s")), F.lit("all"), F.col("s"))
    assert merged.select(fingerprints.distinct_shingles(F.col("sketch"))).first()[0] == pytest.approx(6000, rel=0.25)


def test_merging_a_large_group(spark):
    hashes = F.transform(F.sequence(F.lit(0), F.lit(19)), lambda i: F.xxhash64(F.col("id") % 5000, i))
    group = F.when(F.col("id") % 3 > 0, F.lit("large")).when(F.col("id") == 0, F.lit("small"))
    sketched = spark.range(20_000).select(group.alias("hash"), F.when(F.col("id") % 3 > 0, F.sort_array(hashes)).otherwise(F.array().cast("array<bigint>")).alias("rank"))
    merged = fingerprints.merged_all(sketched, F.col("hash"), F.col("rank"))
    rows = sketched.filter("hash = 'large'").select(F.explode("rank")).distinct().collect()
    assert {r.group: r.sketch for r in merged.collect()} == {"large": sorted(r[0] for r in rows)[:256], "small": [], None: []}
    # Only hashes that are among the smallest of a part, then of the group, are passed on.
    plan = merged._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("WindowGroupLimit") == 2


def test_boilerplate_stays_in_the_first_document(make_docs):
    rows = [(i, f"own {i}\n  shared \nrare\n\nlast {i}" if i < 9 else f"shared\nown {i}", f"site{i}") for i in range(12)]
    got = {r.doc.doc_id: (r.text, r.n_lines, r.n_removed) for r in boilerplate.remove_shared_lines(make_docs(rows)).collect()}
    assert got[0] == ("own 0\n  shared \nrare\n\nlast 0", 5, 0)
    assert got[4] == ("own 4\nrare\n\nlast 4", 5, 1)
    assert got[11] == ("own 11", 2, 1)
