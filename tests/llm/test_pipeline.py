"""The corpus pipeline's stages on a table with odd rows."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_the_columns_and_clean_documents(spark, odd, tmp_path):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    columns, counts = docs.columns, [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, odd).write.parquet(path := str(tmp_path / str(number)))
        docs = spark.read.parquet(path)
        counts.append(docs.count())
        if number < 4:
            assert docs.columns == columns
    assert counts[0] >= counts[1] > 0.9 * counts[0] and counts[2] == counts[1] > counts[3] > 0.5 * counts[0]
    assert docs.selectExpr("max(offset + length)").first()[0] <= 2048
