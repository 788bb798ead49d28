"""The corpus pipeline from raw documents to pieces."""

from __future__ import annotations

import corpus_pipeline


def test_pipeline_keeps_clean_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns, name
        assert docs.count() / 2 < kept.count() <= docs.count(), name
    pieces = corpus_pipeline.run(spark, sf0001)
    assert pieces.where("not lossless").count() == 0
    assert docs.count() / 3 < pieces.count() < docs.count()
