"""The whole pipeline on documents whose columns are named like those that its stages use."""

from __future__ import annotations

import corpus_pipeline
from avitrend.llm.common import read_table
from tests.llm.conftest import prose

CLASHING = ["stats", "_words", "_lines", "_copy", "_rate", "_spans", "_place", "_version", "_doc", "_rest", "rate", "a.b"]


def test_pipeline_keeps_clashing_columns(spark, tmp_path):
    shared = prose(99, 40)
    rows = [(i, f"{prose(i % 50, 90)} {shared if i % 9 == 0 else prose(i % 50 + 70, 20)}" if i % 11 else None, i, *[f"{name} {i}" for name in CLASHING])
            for i in range(80)]
    columns = "doc_id long, text string, n_chars long, " + ", ".join(f"`{name}` string" for name in CLASHING)
    docs = spark.createDataFrame(rows, columns)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "cast(doc_id % 13 > 0 as int) quality", "cast(doc_id % 17 = 0 as int) toxic").write.parquet(f"{tmp_path}/labels.parquet")
    docs = read_table(spark, str(tmp_path), "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "n_chars", *CLASHING]
        found = docs.collect()
        assert found and all(row[name] == f"{name} {row.doc_id}" for row in found for name in CLASHING)
    assert len({r.text for r in found}) == len({r.doc_id for r in found})
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == {r.doc_id for r in found}
