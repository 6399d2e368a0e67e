"""Copies of hot vectors, and the layout that keeps user vectors in place."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from factorlab.jobs.inputs import pairs
from factorlab.jobs.training import train_split_hot_ids
from factorlab.operators.blocks import Grid
from factorlab.operators.factors import init_factors
from factorlab.operators.sgd import Copies, StepParams, apply_block, update_vectors
from factorlab.plans.inplace import BlocksInPlace, unpacked
from factorlab.plans.train import TrainConfig, block_pairs, train
from factorlab.workspace import written


@pytest.fixture(scope="module")
def v(spark, sf0001):
    return written(pairs(spark, sf0001).withColumn("rating", (F.col("i") + F.col("j")) % 5 + 1.0), "pairs")


def vectors(factors):
    return sorted((r.kind, r.id, tuple(r.vec)) for r in factors.collect())


# --- copies ------------------------------------------------------------------------------------------


def test_copies_share_updates_evenly():
    owner = np.repeat([0, 1, 2], [130, 64, 1])
    copies = Copies(np.random.default_rng(1).permutation(owner), 4, 64)
    assert copies.number.tolist() == [3, 1, 1, 1]
    assert np.bincount(copies.place).tolist() == [44, 43, 43, 64, 1]


def test_block_with_copies_equals_a_loop_over_pairs():
    """The copies of a hot column are updated one pair at a time, then averaged."""
    import pyarrow as pa

    rng = np.random.default_rng(2)
    w, h = rng.random((50, 3)), rng.random((2, 3))
    i, j = np.concatenate([np.arange(50), np.arange(10)]), np.repeat([0, 1], [50, 10])
    rating, params = rng.random(60) * 5, StepParams(0.05, 0.02, most_updates=8)
    table = pa.table({"i": i, "j": j, "rating": rating, "okey": np.arange(60)})
    got_w, got_h = w.copy(), h.copy()
    sse, n, most_pairs, most_updates = update_vectors(table, np.arange(50), got_w, np.arange(2), got_h, params)
    assert (n, most_pairs, most_updates) == (60, 50, 8)

    copies = {(0, c): h[0].copy() for c in range(7)} | {(1, c): h[1].copy() for c in range(2)}
    turn, want = [0, 0], 0.0
    for a, b, r in zip(i, j, rating):
        copy = copies[b, turn[b] % (7, 2)[b]]
        turn[b] += 1
        own_w, own_h = w[a : a + 1], copy[None]
        want += apply_block(own_w, own_h, np.array([0]), np.array([0]), np.array([r]), params)[0]
        copy[:] = own_h[0]
    assert np.allclose(got_w, w, atol=1e-12) and sse == pytest.approx(want)
    for b, number in ((0, 7), (1, 2)):
        assert np.allclose(got_h[b], np.mean([copies[b, c] for c in range(number)], axis=0), atol=1e-12)


def test_history_of_a_run_with_copies(spark, sf0001):
    rows = train_split_hot_ids(spark, sf0001, most_updates=8, epochs=3).orderBy("it").collect()
    assert len(rows) == 12 and all(r.max_updates <= 8 < r.max_pairs for r in rows)
    known = pairs(spark, sf0001)
    assert sum(r.n_updates for r in rows[:4]) == known.count()
    mse = [sum(r.sse for r in rows[e : e + 4]) / sum(r.n_updates for r in rows[e : e + 4]) for e in (0, 8)]
    assert mse[1] < mse[0]


def test_no_copies_below_the_limit(spark, v):
    plain, split = (train(spark, v, TrainConfig(epochs=1, step=0.01, most_updates=most)) for most in (None, 10**6))
    assert vectors(plain.factors) == vectors(split.factors)


# --- users in place ----------------------------------------------------------------------------------


@pytest.mark.parametrize("options", [{}, {"schedule": "random", "half_precision": True}, {"hashed_blocks": True, "most_updates": 16}])
def test_both_layouts_learn_the_same(spark, v, options):
    rows, packed = (train(spark, v, TrainConfig(epochs=1, step=0.01, users_in_place=place, **options)) for place in (False, True))
    assert vectors(rows.factors) == vectors(packed.factors)
    for table in ("history", "loads"):
        assert getattr(rows, table).orderBy("it").collect() == getattr(packed, table).orderBy("it").collect()


def test_resumed_run_in_place_equals_an_unbroken_one(spark, v, tmp_path):
    config = TrainConfig(epochs=2, step=0.01, users_in_place=True)
    whole = train(spark, v, config)
    for stop in (3, 2, None):
        part = train(spark, v, config, run_dir=str(tmp_path), resume=True, stop_after=stop)
    assert vectors(part.factors) == vectors(whole.factors)
    assert part.history.orderBy("it").collect() == whole.history.orderBy("it").collect()
    assert not list(tmp_path.glob("state/slot=*"))


def test_only_repositories_are_shuffled(spark, v):
    """The one exchange of an iteration moves packed column blocks; pairs and users are read in place."""
    grid = Grid.of(v, 4)
    layout = BlocksInPlace(spark, grid, False)
    blocks, state = layout.pairs(block_pairs(v, grid, 1)), layout.start(init_factors(v, 4))
    plan = layout.iterate(blocks, state, 1, StepParams(0.01, 0.02))._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.split("\n") if "Exchange" in line]
    assert len(moved) == 1 and "BucketedScan" not in moved[0]
    assert vectors(unpacked(state)) == vectors(init_factors(v, 4))
    layout.close()
