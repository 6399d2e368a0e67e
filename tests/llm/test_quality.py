"""Quality scores: held-out accuracy, and the shapes of odd input."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from factorlab.llm.quality import document_quality, fit, learn_quality, quality_score


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = document_quality(spark, folder).filter("held_out").join(labels, "doc_id")
    right = scored.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("share"))
    assert all(row.share > 0.97 for row in right.collect())


def test_pairs_learn_what_single_tables_miss():
    values = np.random.default_rng(1).random((4000, 3))
    labels = ((values[:, 0] > 0.5) ^ (values[:, 1] > 0.5)).astype(float)
    model = fit(values, labels)
    assert (0, 1) in model.pairs
    assert ((model.score(values) > 0.5) == labels).mean() > 0.95


def test_odd_texts_get_a_score(spark, table, odd_rows):
    docs = table(odd_rows)
    labels = spark.createDataFrame([(4, 1), (5, 0), (6, 1), (None, 1), (8, None)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        scores = [r[0] for r in docs.select(quality_score(learn_quality(docs, known), F.col("text"))).collect()]
        assert len(scores) == len(odd_rows) and all(0 <= s <= 1 for s in scores)
