"""Laws that the jobs promise for their results, checked on the smallest tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from data_folders import data_dir
from factorlab.jobs import inputs, model, shape, storage, training
from factorlab.operators.evaluate import holdout_error, mean_squared_error
from factorlab.plans.train import TrainConfig, train
from factorlab.sources import snapshot as S
from factorlab.sources.events import weighted_ratings
from factorlab.workspace import written

SMALL = {"rank": 4, "epochs": 2, "blocks": 2}


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def v(spark, folder):
    return written(inputs.pairs(spark, folder), "test-pairs")


def ids(frame):
    return {(r["kind"], r["id"]) for r in frame.select("kind", "id").collect()}


def ids_of(v):
    return {("W", r[0]) for r in v.select("i").distinct().collect()} | {("H", r[0]) for r in v.select("j").distinct().collect()}


def vectors(frame):
    return sorted((r["kind"], r["id"], tuple(r["vec"])) for r in frame.collect())


# --- alternating least squares ----------------------------------------------------------------------


def test_als_fits_every_id(spark, folder, v):
    factors = written(training.als_fit(spark, folder), "test-als")
    assert ids(factors) == ids_of(v)
    assert mean_squared_error(v, factors) <= 0.05


def test_als_baseline_scores_every_pair(spark, folder, v):
    row = training.als_baseline_job(spark, folder).first()
    assert row["n_pairs"] == row["n_predicted"] == v.count() and row["mse"] <= 0.05


def test_als_scores_requests(spark, folder, v):
    got = written(training.als_predict_requests(spark, folder), "test-als-requests")
    asked = model.requests(spark, folder).filter("repo_idx IS NOT NULL")
    assert got.count() == asked.count()
    assert got.filter("cold != (prediction IS NULL)").isEmpty()
    known = asked.join(v.select((F.col("i") + 1).alias("user_idx"), (F.col("j") + 1).alias("repo_idx")), ["user_idx", "repo_idx"])
    close = got.join(known, "request_id").agg(F.avg(((5 - F.col("prediction")) ** 2 <= 0.05).cast("int"))).first()[0]
    assert close is None or close >= 0.5


def test_learners_compared_on_the_same_pairs(spark, folder, v):
    rows = {r["model"]: r for r in training.compare_models(spark, folder).collect()}
    assert {r["n_pairs"] for r in rows.values()} == {v.count()}
    assert all(r["seconds_per_epoch"] > 0 for r in rows.values())
    assert rows["als"]["mse"] <= 0.05 and rows["dsgd"]["mse"] < 24.997
    claim = {r["measure"]: r for r in training.dsgd_vs_als_claim(spark, folder, epochs=1).collect()}
    assert all(r["dsgd_better"] == (r["dsgd"] < r["als"]) for r in claim.values()) and set(claim) == {"runtime", "mse"}


# --- training ---------------------------------------------------------------------------------------


def test_text_job_continues_after_a_stop(spark, folder, v, tmp_path):
    config = TrainConfig(rank=4, blocks=2, epochs=3, checkpoint_every=1)
    whole = training.train_from_text(spark, folder, config, str(tmp_path / "whole"))
    training.train_from_text(spark, folder, config, str(tmp_path / "cut"), stop_after=3)
    rest = training.train_from_text(spark, folder, config, str(tmp_path / "cut"))
    assert rest.iterations_run == 3 and rest.epochs == whole.epochs
    assert vectors(rest.factors) == vectors(whole.factors)
    assert sorted(map(tuple, rest.history.collect())) == sorted(map(tuple, whole.history.collect()))
    assert ids(spark.read.parquet(str(tmp_path / "cut/train/factors"))) == ids_of(v)
    assert not list(tmp_path.glob("*/train/state/slot=*"))  # no checkpoint is left once the factors are saved


def test_tolerance_stops_a_continued_run_at_the_same_epoch(spark, v, tmp_path):
    pairs = v.withColumn("rating", F.lit(5.0))
    config = TrainConfig(rank=4, blocks=2, iterations=20, checkpoint_every=1, abs_tol=0.01)
    whole = train(spark, pairs, config)
    for n in (1, 2, whole.iterations_run):
        run = str(tmp_path / f"run{n}")
        train(spark, pairs, config, run_dir=run, stop_after=n)
        rest = train(spark, pairs, config, run_dir=run, resume=True)
        assert rest.iterations_run + n == whole.iterations_run and rest.epochs == whole.epochs


def test_trains_from_raw_text_files(spark, folder, tmp_path):
    inputs.lines(spark, folder).select("line").na.drop().write.text(str(tmp_path / "raw"))
    from_files = training.train_factors_from_text(spark, folder, text_files=str(tmp_path / "raw/part-*"), **SMALL)
    assert vectors(from_files) == vectors(training.train_factors_from_text(spark, folder, **SMALL))


def test_side_values_stay_fixed(spark, folder, v):
    factors = training.train_factors_with_side(spark, folder, **SMALL)
    side = {r["j"]: list(r["feats"]) for r in inputs.side(spark, folder).collect()}
    assert ids(factors) == ids_of(v)
    assert all(r["vec"][4:] == side.get(r["id"], [0.0] * 4) for r in factors.filter("kind = 'H'").collect())


def test_holdout_jobs(spark, folder, v):
    n_test = math.floor(0.1 * v.count())
    for job in (training.train_with_holdout, training.train_side_with_holdout):
        row = job(spark, folder, **SMALL).first()
        assert row["n_test"] == n_test == row["n_scored"] + row["n_cold"] and row["mse"] < 25
    rows = training.side_data_benefit(spark, folder, **SMALL).collect()
    assert {r["variant"] for r in rows} == {"plain", "side"}
    assert min(rows, key=lambda r: r["mse"])["lowest_error"] and sum(r["lowest_error"] for r in rows) == 1


def test_one_stratum_leaves_other_vectors_alone(spark, folder, v):
    start = {(r["kind"], r["id"]): r["vec"] for r in model.saved_factors(spark, folder).collect()}
    got = {(r["kind"], r["id"]): r["vec"] for r in model.dsgd_one_stratum(spark, folder).collect()}
    assert set(got) == set(start) & ids_of(v)
    touched = shape.stratum_filter(spark, folder).select("i", "j").collect()
    touched = {(k, x) for r in touched if ("W", r["i"]) in got and ("H", r["j"]) in got for k, x in (("W", r["i"]), ("H", r["j"]))}
    assert {key for key in got if got[key] != start[key]} == touched


def test_error_histories(spark, folder, v):
    rows = sorted(training.dsgd_train_history(spark, folder, epochs=3, checkpoint_every=4).collect())
    assert [r["it"] for r in rows] == list(range(12)) and sum(r["n_updates"] for r in rows[:4]) == v.count()
    assert sum(r["sse"] for r in rows[8:]) < sum(r["sse"] for r in rows[:4])
    rows = sorted(training.random_strata_training(spark, folder, iterations=8).collect())
    assert len(rows) == 8 and all(math.isfinite(r["sse"]) for r in rows if r["n_updates"])
    epochs = sorted(training.train_with_tolerance(spark, folder, abs_tol=1.0).collect())
    assert [(r["epoch"], r["stopped"]) for r in epochs] == [(0, False), (1, True)]
    partial = training.train_with_tolerance(spark, folder, abs_tol=None, iterations=6).collect()
    assert sorted(r["epoch"] for r in partial) == [0, 1]


def test_half_precision_factors(spark, folder, v):
    factors = training.train_half_precision(spark, folder, **SMALL)
    values = np.array([x for r in factors.collect() for x in r["vec"]])
    assert ids(factors) == ids_of(v) and np.array_equal(values, values.astype(np.float16).astype(float))


def test_other_inputs_of_training(spark, folder, v):
    events = inputs.interactions_from_events(spark, folder)
    assert ids(training.retrain_from_event_log(spark, folder, **SMALL)) == ids_of(events)
    assert ids(training.train_weighted_ratings(spark, folder, **SMALL)) == ids_of(events)
    scored = training.train_and_score_requests(spark, folder, **SMALL)
    assert scored.filter("(status = 'ok') != (prediction IS NOT NULL)").isEmpty()
    assert scored.count() == model.requests(spark, folder).filter("repo_idx IS NOT NULL").count()


def test_weightless_pairs_are_not_rated_best(spark):
    rows = [(1, 1, 1, 0.0), (2, 1, 2, None), (3, 2, 2, 1e9)]  # made up for the test
    events = spark.createDataFrame(rows, "event_id BIGINT, user_idx BIGINT, repo_idx BIGINT, weight DOUBLE").selectExpr(
        "*", "'push' AS action", "timestamp'2025-01-01' AS event_ts", "timestamp'2025-01-01' AS ingest_ts", "'cli' AS client"
    )
    assert sorted(r["rating"] for r in weighted_ratings(events).collect()) == [0.0, 1.0, 5.0]


def test_warm_start_continues_at_the_checkpoint(spark, folder, v):
    result, history = training.warm_start(spark, folder)
    last = S.last_checkpoint(model.snapshot(spark, folder), model.DEFAULT_RUN)
    its = sorted(r["it"] for r in history.collect())
    assert its[-4:] == [last + 1, last + 2, last + 3, last + 4] and len(set(its)) == len(its)
    assert sorted(r["it"] for r in result.history.collect()) == its[-4:]
    assert ids(training.warm_start_training(spark, folder)) == ids_of(v)


def test_hashed_blocks_spread_pairs_beside_an_outlier(spark):
    from factorlab.operators.blocks import Grid
    from factorlab.plans.train import block_pairs

    v = spark.createDataFrame([(i, i * 7 % 50, 5.0) for i in range(400)] + [(2**50, 2**50, 5.0)], "i BIGINT, j BIGINT, rating DOUBLE")
    assert block_pairs(v, Grid.of(v, 3), 1).select("rb", "cb").distinct().count() == 2
    assert block_pairs(v, Grid(3, hashed=True), 1).select("rb", "cb").distinct().count() == 9
    assert train(spark, v, TrainConfig(rank=2, blocks=3, epochs=1, hashed_blocks=True)).factors.count() == 401 + 51


# --- samples, estimates and saved tables ------------------------------------------------------------


def test_holdout_split(spark, folder, v):
    test, rest = model.holdout_sample(spark, folder), model.holdout_train(spark, folder)
    assert test.count() == math.floor(0.1 * v.count())
    assert sorted(map(tuple, test.union(rest).collect())) == sorted(map(tuple, v.collect()))
    row = model.holdout_error(spark, folder).first()
    assert row["n_scored"] + row["n_cold"] == row["n_test"] == test.count()


def test_cold_pairs_are_not_scored(spark):
    pairs = lambda rows: spark.createDataFrame(rows, "i BIGINT, j BIGINT")
    factors = spark.createDataFrame(
        [("W", 1, [1.0]), ("W", 2, [2.0]), ("H", 1, [1.0]), ("H", 2, [3.0])], "kind STRING, id BIGINT, vec ARRAY<DOUBLE>"
    )
    # (2, 1) is warm; row 3 lacks a vector, column 2 has no training pair
    row = holdout_error(pairs([(1, 1), (2, 1), (3, 1)]), pairs([(2, 1), (3, 1), (1, 2)]), factors).first()
    assert (row["n_test"], row["n_scored"], row["n_cold"], row["sse"]) == (3, 1, 2, 9.0)


def test_sampled_error(spark):
    big = data_dir("sf0.1")
    whole, part = model.model_mse(spark, big).first(), model.sampled_model_error(spark, big, fraction=0.1).first()
    assert part["n_sampled"] >= 1000 and abs(part["mse_estimate"] / whole["mse"] - 1) < 0.1
    assert model.sampled_model_error(spark, data_dir("sf0.001"), fraction=0.0).first()["n_sampled"] == 1


def test_estimates_stay_within_their_error(spark):
    folder = data_dir("sf0.01")
    exact = inputs.feedback(spark, folder).filter("user_idx >= 1 AND repo_idx >= 1").groupBy("repo_idx").agg(
        F.count_distinct("user_idx").alias("n")
    )
    rows = shape.approx_repo_reach(spark, folder).join(exact, "repo_idx", "full").collect()
    assert all(abs(r["approx_users"] - r["n"]) <= (2 if r["n"] <= 100 else 0.1 * r["n"]) for r in rows)
    for kind, job in (("user", shape.row_degree), ("repo", shape.col_degree)):
        degrees = np.sort([r["degree"] for r in job(spark, folder).collect()])
        for r in shape.approx_degree_quantiles(spark, folder).filter(F.col("kind") == kind).collect():
            low, high = (np.searchsorted(degrees, r["value"], side) / len(degrees) for side in ("left", "right"))
            assert low - 0.01 <= r["q"] <= high + 0.01
        assert r["value"] <= degrees[-1]


def test_block_loads(spark, folder, v):
    rows = {r["method"]: r for r in shape.block_load_comparison(spark, folder).collect()}
    assert rows["range"]["max_block"] == shape.block_grid_counts(spark, folder).agg(F.max("n")).first()[0]
    assert all(r["mean_block"] == v.count() / 16 <= r["max_block"] for r in rows.values())


def test_first_factors(spark, folder, v):
    factors = written(model.factor_init(spark, folder), "test-init")
    values = np.array([r["vec"] for r in factors.collect()])
    assert ids(factors) == ids_of(v) and values.shape[1] == 8
    assert values.min() >= 0.000610352 and values.max() < 0.00610352
    assert np.histogram(values, 5, (0.000610352, 0.00610352))[0].min() > 0.15 * values.size


def test_side_values_appended(spark, folder, v):
    side = {r["j"]: list(r["feats"]) for r in inputs.side(spark, folder).collect()}
    rows = model.side_append(spark, folder).collect()
    assert {r["j"] for r in rows} == {k for kind, k in ids_of(v) if kind == "H"}
    assert all(r["vec"][4:] == side.get(r["j"], [0.0] * 4) and r["has_side"] == (r["j"] in side) for r in rows)


def test_saved_tables_replace_earlier_ones(spark, folder, tmp_path):
    want = sorted((r["kind"], r["idx"], tuple(r["vec"])) for r in model.resume_state_from_snapshot(spark, folder).collect())
    for _ in range(2):
        got = storage.write_factor_tables(spark, folder, work_dir=str(tmp_path / "factors")).collect()
        assert sorted((r["kind"], r["idx"], tuple(r["vec"])) for r in got) == want
    lines = storage.dense_factor_export(spark, folder).collect()
    assert sorted((r["kind"], r["idx"], tuple(map(float, r["line"].split(",")[1:]))) for r in lines) == want
