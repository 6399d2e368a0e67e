"""Predictions by grid block equal those by joins."""

from __future__ import annotations

import pytest

from factorlab.jobs.inputs import pairs
from factorlab.jobs.model import model_mse, predict_pairs
from factorlab.operators.factors import init_factors


@pytest.mark.parametrize("name", ["sf0001", "odd"])
def test_same_predictions(spark, request, name):
    folder = request.getfixturevalue(name)
    joined, dealt = (sorted(map(tuple, predict_pairs(spark, folder, blocks=blocks).collect())) for blocks in (None, 3))
    assert joined == dealt and joined
    assert model_mse(spark, folder, blocks=3).first().mse == pytest.approx(model_mse(spark, folder).first().mse)
