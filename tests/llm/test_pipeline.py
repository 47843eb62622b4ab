"""The corpus pipeline on the smallest tables."""

from __future__ import annotations

import corpus_pipeline


def test_pipeline_keeps_columns_and_adds_shards(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    result = corpus_pipeline.run(spark, sf0001)
    assert result.columns == [*docs.columns, "shard"]
    assert 0 < result.select("doc_id").distinct().count() < docs.count()
