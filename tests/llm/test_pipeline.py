"""The corpus pipeline's stages on the smallest sample and on odd rows."""

from __future__ import annotations

import corpus_pipeline as pipeline
import pytest


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stages_follow_each_other(spark, data_root, scale):
    folder = str(data_root / scale)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    wanted, before = docs.columns, docs.count()
    for name, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == wanted, name
        assert 0 < docs.count() <= 2 * before, name
    pieces = pipeline.STAGES[-1][1](spark, docs, folder)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_stages_take_an_empty_table(spark, data_root):
    folder = str(data_root / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
