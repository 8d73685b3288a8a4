"""The whole pipeline on a small extract, stage by stage."""

from __future__ import annotations

import os

import corpus_pipeline
from marketlake.llm.text import read_table, stored


def test_stages_narrow_the_documents_down(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = read_table(spark, folder, "documents")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        result = stored(stage(spark, docs, folder), "test-stage")
        assert 0 < result.count()
        if name != "token output":
            assert result.columns == columns
            assert result.distinct().exceptAll(docs.distinct()).count() == 0
        docs = result
    assert docs.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
