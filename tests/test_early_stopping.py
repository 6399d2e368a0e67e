"""Runs that watch held-out ratings return their best epoch, also after stops."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from factorlab.plans.train import TrainConfig, Watch, train


def vectors(factors):
    return sorted((r.kind, r.id, tuple(r.vec)) for r in factors.select("kind", "id", "vec").collect())


@pytest.fixture(scope="module")
def v(spark):
    return spark.range(400).select((F.col("id") % 40).alias("i"), (F.col("id") % 37).alias("j"), (F.col("id") % 5 + 1.0).alias("rating"))


def scripted(errors):
    """A watch that reads its errors from a list, whatever the factors are."""
    left = iter(errors)
    return Watch(lambda factors: next(left), patience=2)


def test_best_epoch_is_returned(spark, v):
    config = TrainConfig(blocks=2, epochs=6, step=0.01)
    result = train(spark, v, config, watch=scripted([3.0, None, 2.0, float("nan"), 2.0]))
    assert result.watched == [(1, 3.0), (2, None), (3, 2.0), (4, None), (5, 2.0)]
    assert vectors(result.factors) == vectors(train(spark, v, TrainConfig(blocks=2, epochs=3, step=0.01)).factors)


def test_no_error_at_all_keeps_the_last_epoch(spark, v):
    result = train(spark, v, TrainConfig(blocks=2, epochs=9, step=0.01), watch=scripted([None, None]))
    assert vectors(result.factors) == vectors(train(spark, v, TrainConfig(blocks=2, epochs=2, step=0.01)).factors)
