"""Every stage that prepares training text copes with odd documents and keeps what it should."""

from __future__ import annotations

import pytest

import corpus_pipeline

DOCUMENT_STAGES = dict(corpus_pipeline.STAGES[:-1])


@pytest.fixture(scope="module")
def labels_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("labels")
    spark.range(8).selectExpr("id AS doc_id", "int(id % 2) AS quality").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.mark.parametrize("name", DOCUMENT_STAGES)
def test_stage_keeps_the_columns(spark, odd_docs, labels_dir, name):
    stage = DOCUMENT_STAGES[name]
    out = stage(spark, odd_docs, labels_dir)
    assert out.columns == odd_docs.columns
    assert set(out.select("doc_id").collect()) <= set(odd_docs.select("doc_id").collect())
    assert stage(spark, odd_docs.limit(0), labels_dir).count() == 0


def test_encoding_gives_a_row_for_each_document(spark, odd_docs, labels_dir):
    assert corpus_pipeline.encode_texts(spark, odd_docs, labels_dir).count() == odd_docs.count()


def test_near_copies_with_shared_ids(spark, make_docs, labels_dir):
    text = lambda k: " ".join(f"word{k}x{i}" for i in range(100))
    rows = [
        (1, text(1)), (2, text(1) + " end"),  # a near copy
        (3, text(3)), (3, text(3)),  # a repeated row
        (4, text(1)), (4, text(4)), (5, text(4)),  # one id with two texts, and a copy of the second
        (6, text(1)), (6, text(1)),  # a repeated row that is a copy as well
        (7, None), (7, None), (8, ""), (None, text(1)), (None, text(1)),
    ]
    out = corpus_pipeline.drop_near_copies(spark, make_docs(rows), labels_dir).collect()
    kept = sorted(((r.doc_id or 0, r.text or "") for r in out))
    assert kept == sorted([(0, text(1)), (0, text(1)), (1, text(1)), (3, text(3)), (4, text(1)), (4, text(4)), (7, ""), (8, "")])
