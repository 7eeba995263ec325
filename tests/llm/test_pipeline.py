"""The whole pipeline over a small table."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_and_the_last_packs_what_is_left(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, small)
        assert left.columns == docs.columns, name
    assert 0 < left.count()
    packed = corpus_pipeline.run(spark, small)
    assert packed.select("doc_id").distinct().count() == left.select("doc_id").distinct().count()
