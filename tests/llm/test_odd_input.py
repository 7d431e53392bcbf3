"""Every operator gives a row for each odd document, and an empty result for an empty table."""

from __future__ import annotations

import pytest

from fleetsleuth.llm import boilerplate, bytepair, credentials, language, mixing, near_duplicates, quality, repeats


def _languages(docs):
    return language.identify_languages(docs, language.fit_languages(docs))


def _quality(docs):
    features = quality.document_features(docs)
    return quality.score_quality(features, quality.fit_quality(features.selectExpr("features", "int(doc_id % 2) AS label")))


OPERATORS = {
    "boilerplate": boilerplate.remove_shared_lines,
    "tokens": bytepair.token_digests,
    "secrets": credentials.find_secrets,
    "languages": _languages,
    "mixture": mixing.mix_documents,
    "near copies": near_duplicates.similar_documents,
    "quality": _quality,
    "repeats": repeats.without_repeats,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_documents(odd_docs, name):
    assert len(OPERATORS[name](odd_docs).collect()) == odd_docs.count()


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(odd_docs, name):
    out = OPERATORS[name](odd_docs.limit(0))
    assert out.columns == OPERATORS[name](odd_docs).columns
    assert out.count() == 0
