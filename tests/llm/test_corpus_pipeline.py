"""The stages of the corpus pipeline, each on what the one before it kept."""

from __future__ import annotations

import corpus_pipeline
from cohortlens.llm.stages import documents, stage


def test_stages_keep_the_columns_of_documents(spark, source_dir):
    docs = documents(spark, source_dir)
    columns, number = docs.dtypes, docs.count()
    for name, step in corpus_pipeline.STAGES:
        docs = stage(step(spark, docs, source_dir), name)
        assert docs.dtypes[:len(columns)] == columns
    assert 0 < docs.select("doc_id").distinct().count() <= number
    assert docs.columns[-2:] == ["shard", "slot"]
