"""The pipeline's stages keep their columns and take effect."""

from __future__ import annotations

import os

import corpus_pipeline
from factorlab.workspace import written


def test_stages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES:
        last, docs = docs, written(stage(spark, docs, folder), "stage")
        counts.append(docs.count())
        if stage is not corpus_pipeline.STAGES[-1][1]:
            assert docs.columns == columns
            assert docs.select("doc_id").subtract(last.select("doc_id")).isEmpty()
    assert counts[0] > counts[1] > counts[2] >= counts[3] and counts[4] == counts[5]


def test_odd_and_empty_tables(spark, table, odd_rows):
    """Every stage takes odd rows and no rows; copies go even where they repeat an id."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    odd, none = table(odd_rows), table([])
    for name, stage in corpus_pipeline.STAGES:
        got = stage(spark, odd, folder)
        assert stage(spark, none, folder).count() == 0
        if name != "token shards":
            assert got.columns == odd.columns
        if name == "near duplicates":
            ids = [r.doc_id for r in got.collect()]
            assert ids.count(14) == 1 and ids.count(None) == 1 and {1, 2, 3, 4}.issubset(ids) and not {5, 6, 7} & set(ids)
        else:
            assert got.count() > 0
