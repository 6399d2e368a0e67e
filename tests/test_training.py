"""Training loop: no id lost, determinism, resume after a stop, side features, half precision."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from data_folders import data_dir
from factorlab.jobs.inputs import pairs
from factorlab.operators.evaluate import mean_squared_error
from factorlab.plans.train import TrainConfig, train
from factorlab.sources.text import with_rating


def _rows(df):
    return sorted((r["kind"], r["id"], tuple(r["vec"])) for r in df.collect())


def _v(spark):
    return with_rating(pairs(spark, data_dir("sf0.001"))).cache()


def test_training_keeps_every_id_and_lowers_the_error(spark):
    v = _v(spark)
    res = train(spark, v, TrainConfig(rank=4, blocks=4, epochs=3, step=0.01))
    kinds = {r["kind"]: r["n"] for r in res.factors.groupBy("kind").count().withColumnRenamed("count", "n").collect()}
    assert kinds == {"W": v.select("i").distinct().count(), "H": v.select("j").distinct().count()}
    assert res.factors.where(~F.forall("vec", lambda x: ~F.isnan(x))).count() == 0
    hist = res.history.orderBy("it").collect()
    assert len(hist) == 12
    first = sum(r["sse"] for r in hist[:4]) / sum(r["n_updates"] for r in hist[:4])
    last = sum(r["sse"] for r in hist[-4:]) / sum(r["n_updates"] for r in hist[-4:])
    assert last < first
    assert sum(r["n_updates"] for r in hist[:4]) == v.count()
    assert mean_squared_error(v, res.factors) < 25.0


def test_same_result_for_any_partitioning_and_job_size(spark):
    v = _v(spark)
    cfg = dict(rank=4, blocks=4, epochs=2, step=0.01)
    a = train(spark, v, TrainConfig(checkpoint_every=1, **cfg))
    b = train(spark, v.repartition(5), TrainConfig(checkpoint_every=8, **cfg))
    assert _rows(a.factors) == _rows(b.factors)


def test_resume_after_a_stop_equals_an_uninterrupted_run(spark, tmp_path):
    v = _v(spark)
    cfg = TrainConfig(rank=4, blocks=4, epochs=2, step=0.01, checkpoint_every=2)
    whole = train(spark, v, cfg)
    run_dir = str(tmp_path / "run")
    part = train(spark, v, cfg, run_dir=run_dir, stop_after=3)
    assert part.iterations_run == 3
    rest = train(spark, v, cfg, run_dir=run_dir, resume=True)
    assert rest.iterations_run == 5
    assert _rows(rest.factors) == _rows(whole.factors)
    assert [r["it"] for r in rest.history.orderBy("it").collect()] == list(range(8))


def test_side_features_stay_fixed_in_h(spark):
    v = _v(spark)
    side = spark.createDataFrame([(0, [0.5, 0.25]), (1, [1.0, 2.0])], "j BIGINT, feats ARRAY<DOUBLE>")
    res = train(spark, v, TrainConfig(rank=3, blocks=2, epochs=2, step=0.01), side=side, side_width=2)
    h = {r["id"]: r["vec"] for r in res.factors.where("kind = 'H'").collect()}
    assert h[0][3:] == [0.5, 0.25] and h[1][3:] == [1.0, 2.0]
    assert all(vec[3:] == [0.0, 0.0] for j, vec in h.items() if j not in (0, 1))
    w = res.factors.where("kind = 'W'").first()["vec"]
    assert len(w) == 5


def test_half_precision_values_are_binary16(spark):
    v = _v(spark)
    res = train(spark, v, TrainConfig(rank=4, blocks=2, epochs=1, step=0.01, half_precision=True))
    vals = np.array([x for r in res.factors.collect() for x in r["vec"]])
    assert np.all(np.isfinite(vals))
    np.testing.assert_array_equal(vals, vals.astype(np.float16).astype(np.float64))


def test_tolerance_stops_at_an_epoch(spark):
    v = _v(spark)
    res = train(spark, v, TrainConfig(rank=4, blocks=2, epochs=10, step=0.001, abs_tol=1.0))
    assert [e[0] for e in res.epochs] == [0, 1] and res.epochs[-1][2] is True
    assert res.iterations_run == 4


def test_random_schedule_uses_permutations(spark):
    v = _v(spark)
    res = train(spark, v, TrainConfig(rank=4, blocks=4, iterations=6, step=0.01, schedule="random"))
    assert res.history.count() == 6
    assert res.history.where(F.col("sse").isNull() & (F.col("n_updates") > 0)).count() == 0


def test_decaying_step_follows_the_schedule_and_survives_a_resume(spark, tmp_path):
    v = _v(spark)
    cfg = TrainConfig(rank=4, blocks=2, epochs=2, step_tau=5500.0, step_power=-0.8, checkpoint_every=1)
    assert [round(cfg.step_at(t), 12) for t in range(3)] == [round((5500.0 + t) ** -0.8, 12) for t in range(3)]
    # the first iteration uses step tau^power, the same as a constant step of that size
    one = train(spark, v, TrainConfig(rank=4, blocks=2, iterations=1, step_tau=5500.0, step_power=-0.8))
    const = train(spark, v, TrainConfig(rank=4, blocks=2, iterations=1, step=5500.0**-0.8))
    assert _rows(one.factors) == _rows(const.factors)
    whole = train(spark, v, cfg)
    run_dir = str(tmp_path / "run")
    train(spark, v, cfg, run_dir=run_dir, stop_after=3)
    rest = train(spark, v, cfg, run_dir=run_dir, resume=True)
    assert _rows(rest.factors) == _rows(whole.factors)
    flat = train(spark, v, TrainConfig(rank=4, blocks=2, epochs=2, step=5500.0**-0.8))
    assert _rows(flat.factors) != _rows(whole.factors)


def test_decaying_step_job_reports_each_iterations_step(spark):
    from factorlab.jobs.training import decaying_step_training

    hist = decaying_step_training(spark, data_dir("sf0.001"), iterations=4, rank=4, blocks=2)
    rows = hist.orderBy("it").collect()
    assert [r["it"] for r in rows] == [0, 1, 2, 3]
    cfg = TrainConfig(step_tau=5500.0, step_power=-0.8)
    for r in rows:
        assert abs(r["step"] - cfg.step_at(r["it"])) < 1e-15
        assert r["n_updates"] > 0 and r["mse"] >= 0


def test_warm_start_continues_the_step_schedule():
    fresh = TrainConfig(step_tau=5500.0, step_power=-0.8)
    warm = TrainConfig(step_tau=5500.0, step_power=-0.8, first_iteration=12)
    assert warm.step_at(0) == fresh.step_at(12) and warm.step_at(3) == fresh.step_at(15)
    assert TrainConfig(step=0.004).step_at(99) == 0.004
