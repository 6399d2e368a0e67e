"""Blocks cut into parts, and repositories whose pairs are applied as a chain."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from factorlab.operators import sgd
from factorlab.operators.blocks import Grid
from factorlab.operators.factors import init_factors
from factorlab.operators.sgd import StepParams, apply_block, apply_chain, apply_user, make_numbering, make_part_kernel, make_unpacking
from factorlab.plans import train as T
from factorlab.workspace import checkpoint_root

from test_kernel import serial


@pytest.mark.parametrize("schedule", ["latin", "random"])
def test_small_parts_train_every_pair_of_a_stratum_once(spark, monkeypatch, schedule):
    v = spark.range(1500).select((F.col("id") % 50).alias("i"), F.floor(F.col("id") / 50).alias("j"))
    config = T.TrainConfig(rank=3, blocks=2, epochs=3, step=0.01, schedule=schedule)
    whole = T.train(spark, v, config)
    monkeypatch.setattr(T, "PART_BYTES", 3000)  # of 375 pairs in a block
    assert T.parts_needed(v, Grid.of(v, 2), 3) == 3
    cut = T.train(spark, v, config)
    updates = [[row.n_updates for row in run.history.orderBy("it").collect()] for run in (whole, cut)]
    assert updates[0] == updates[1] and len(updates[0]) == 6
    errors = [row.mse for row in cut.history.orderBy("it").collect()]
    assert np.isfinite(errors).all() and errors[-1] < errors[0]
    assert cut.factors.count() == whole.factors.count() == 80


def test_every_step_meets_other_parts(spark):
    v = spark.range(400).select((F.col("id") % 20).alias("i"), F.floor(F.col("id") / 20).alias("j"), F.lit(5.0).alias("rating"))
    grid = Grid.of(v, 2)
    layout = T.PackedParts(grid, 3, half_precision=False)
    pairs, state = T.block_pairs(v, grid, 1, parts=3), layout.start(init_factors(v, 2))
    assert pairs.groupBy("slot").agg(F.count_distinct("rb").alias("r"), F.count_distinct("rb", "cb").alias("c")).where("r <> c").isEmpty()
    for it in range(2):
        state = layout.iterate(pairs, state, it, StepParams(0.01, 0.02))
    assert state.where("kind = 'M'").agg(F.sum("n")).first()[0] == 400


@pytest.mark.parametrize("freeze", [None, 3])
def test_chain_equals_one_pair_at_a_time(freeze):
    rng = np.random.default_rng(0)
    w, h, users, rating = rng.random((300, 5)), rng.random((1, 5)), rng.permutation(300), rng.uniform(1, 5, 300)
    got_w, got_h = w.copy(), h.copy()
    sse = apply_chain(got_w, got_h[0], users, rating, StepParams(0.03, 0.02, freeze))
    want_w, want_h, want = serial(w, h, users, np.zeros(300, int), rating, 0.03, 0.02, freeze)
    np.testing.assert_allclose(got_w, want_w, atol=1e-12)
    np.testing.assert_allclose(got_h, want_h, atol=1e-12)
    assert sse == pytest.approx(want)


def test_popular_repository_is_a_chain_before_the_others(monkeypatch):
    monkeypatch.setattr(sgd, "LONG_CHAIN", 50)
    i, j = np.concatenate([np.arange(80), np.arange(40)]), np.repeat([7, 9], [80, 40])
    pairs = pa.table({"i": i, "j": j, "okey": np.random.default_rng(1).permutation(120), "rating": np.full(120, 5.0)})
    numbered = make_numbering()(pairs)
    a, c, rounds = (numbered.column(name).to_numpy() for name in ("i", "j", "round"))
    assert (rounds[c == 7] == -1).all() and (rounds[c == 9] >= 0).all()
    first = np.argsort(rounds, kind="stable")
    w, h = np.full((80, 2), 0.1), np.full((10, 2), 0.2)
    want_w, want_h, _ = serial(w, h, a[first], c[first], np.full(120, 5.0), 0.01, 0.02)
    apply_block(w, h, a, c, np.full(120, 5.0), StepParams(0.01, 0.02), rounds)
    np.testing.assert_allclose(w, want_w, atol=1e-12)
    np.testing.assert_allclose(h, want_h, atol=1e-12)


@pytest.mark.parametrize("freeze", [None, 3])
def test_pairs_of_a_busy_user_equal_one_pair_at_a_time(freeze):
    rng = np.random.default_rng(0)
    w, h, repos, rating = rng.random((1, 5)), rng.random((300, 5)), rng.permutation(300), rng.uniform(1, 5, 300)
    got_w, got_h = w.copy(), h.copy()
    sse = apply_user(got_w[0], got_h, repos, rating, StepParams(0.03, 0.02, freeze))
    want_w, want_h, want = serial(w, h, np.zeros(300, int), repos, rating, 0.03, 0.02, freeze)
    np.testing.assert_allclose(got_w, want_w, atol=1e-12)
    np.testing.assert_allclose(got_h, want_h, atol=1e-12)
    assert sse == pytest.approx(want)


def test_busy_users_need_no_round_per_pair(monkeypatch):
    monkeypatch.setattr(sgd, "LONG_CHAIN", 50)
    i, j = np.concatenate([np.full(80, 3), np.arange(10, 90)]), np.concatenate([np.arange(80), np.full(80, 5)])
    pairs = pa.table({"i": i, "j": j, "okey": np.random.default_rng(1).permutation(160), "rating": np.full(160, 5.0)})
    numbered = make_numbering()(pairs)
    a, c, rounds = (numbered.column(name).to_numpy() for name in ("i", "j", "round"))
    assert set(rounds) == {-1, -2}
    first = np.argsort(rounds, kind="stable")
    w, h = np.full((90, 2), 0.1), np.full((80, 2), 0.2)
    want_w, want_h, _ = serial(w, h, a[first], c[first], np.full(160, 5.0), 0.01, 0.02)
    apply_block(w, h, a, c, np.full(160, 5.0), StepParams(0.01, 0.02), rounds)
    np.testing.assert_allclose(w, want_w, atol=1e-12)
    np.testing.assert_allclose(h, want_h, atol=1e-12)


def test_a_task_copies_its_vectors_once():
    n, width = 20_000, 50
    row = lambda kind: {"kind": kind, "part": 0, "ids": np.arange(n), "vec": np.full(n * width, 0.1), "sse": None, "n": None, "it": None}
    schema = pa.schema([
        ("kind", pa.string()), ("part", pa.int32()), ("ids", pa.list_(pa.int64())), ("vec", pa.list_(pa.float64())),
        ("sse", pa.float64()), ("n", pa.int64()), ("it", pa.int32()),
    ])
    parts = pa.Table.from_pylist([row("W"), row("H")], schema)
    pairs = pa.table({"i": [1], "j": [2], "rating": [5.0], "okey": [0], "round": [0]})
    kernel, before = make_part_kernel(StepParams(0.01, 0.02), 0), pa.total_allocated_bytes()
    tracemalloc.start()
    out = kernel((pa.scalar(0, pa.int32()),), pairs, parts)
    most = tracemalloc.get_traced_memory()[1] + pa.total_allocated_bytes() - before
    tracemalloc.stop()
    assert most < 1.5 * 2 * n * width * 8
    assert [r["kind"] for r in out.select(["kind"]).to_pylist()] == ["W", "H", "M"]


def test_timing_an_epoch_leaves_no_factors_behind(spark):
    v = spark.range(300).select((F.col("id") % 20).alias("i"), F.floor(F.col("id") / 20).alias("j"))
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint_root(spark)}/factorlab/throughput-*")
    left = lambda: len(folder.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(folder) or [])
    before = left()
    seconds, updates = T.epoch_seconds(v, T.TrainConfig(rank=2, blocks=2))
    assert seconds > 0 and updates == 300 and left() == before


@pytest.mark.parametrize("half, value_bytes", [(False, 8), (True, 2)])
def test_vectors_move_as_bytes_and_come_back_unchanged(spark, half, value_bytes):
    v = spark.range(300).select((F.col("id") % 20).alias("i"), F.floor(F.col("id") / 20).alias("j"))
    factors = init_factors(v, 3)
    if half:
        factors = factors.withColumn("vec", T.half_vec(F.col("vec")).cast("array<float>"))
    layout = T.PackedParts(Grid.of(v, 2), 1, half)
    packed = layout.start(factors)
    assert packed.agg(F.sum(F.octet_length("vec"))).first()[0] == (20 + 15) * 3 * value_bytes
    back = layout.factors(packed)
    assert back.schema["vec"].dataType == factors.schema["vec"].dataType
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, factors.collect()))


def test_checkpoints_with_lists_can_still_be_read():
    ids, vec = pa.array([[4, 7]], pa.list_(pa.int64())), pa.array([[0.5, 1.0, 1.5, 2.0]], pa.list_(pa.float64()))
    rows = list(make_unpacking()(iter([pa.record_batch({"kind": pa.array(["W"]), "ids": ids, "vec": vec})])))
    assert rows[0].to_pylist() == [{"kind": "W", "id": 4, "vec": [0.5, 1.0]}, {"kind": "W", "id": 7, "vec": [1.5, 2.0]}]
