"""Ranked search against scores worked out for every document."""

from __future__ import annotations

import pytest

from avitrend.llm import search
from avitrend.session import materialize
from tests.llm import brute
from tests.llm.conftest import prose

QUERIES = [(1, prose(1, 12)), (2, "the OF and"), (3, None), (4, "!? ."), (5, "größer sylter DEICH é"), (6, "nowhere x"), (1, prose(5, 30))]


@pytest.mark.parametrize("slice_terms", [4_000_000, 300])
def test_best_documents(spark, documents, texts, monkeypatch, slice_terms):
    monkeypatch.setattr(search, "SLICE_TERMS", slice_terms)
    monkeypatch.setattr(search, "STRATA_AT_ONCE", 2)
    index = materialize(search.build_index(documents), "test-index")
    asked = spark.createDataFrame(QUERIES, "item_id long, text string")
    expected = brute.best_documents(list(enumerate(texts)), QUERIES)
    assert sorted(map(tuple, search.search(index, asked).collect())) == sorted(expected)
    monkeypatch.setattr(search, "QUERIES_AT_ONCE", 2)
    assert sorted(map(tuple, search.search(index, asked, 3).collect())) == sorted(r for r in expected if r[1] <= 3)


def test_rows_that_share_a_doc_id_are_ranked_apart(spark):
    rows = [(7, "owl"), (7, "owl"), (None, "owl"), (8, "owl owl"), (9, "a b"), (10, "c"), (11, "d"), (12, None)]
    index = materialize(search.build_index(spark.createDataFrame(rows, "doc_id long, text string")), "test-index")
    found = search.search(index, spark.createDataFrame([(1, "Owl")], "item_id long, text string")).orderBy("rank").collect()
    assert [r.doc_id for r in found] == [8, 7, 7, None] and [r.rank for r in found] == [1, 2, 3, 4]


def test_empty_tables(spark, documents, empty):
    asked = spark.createDataFrame(QUERIES, "item_id long, text string")
    assert search.search(materialize(search.build_index(empty), "test-index"), asked).count() == 0
    assert search.search(materialize(search.build_index(documents), "test-index"), asked.limit(0)).count() == 0
