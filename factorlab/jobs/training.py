"""Training jobs: whole runs from the raw inputs to saved factors, errors and comparisons.

Defaults follow the small-scale settings under test (rank 8, 4 x 4 blocks, 10 epochs, step
0.001, regularization 0.02, seed 42); the project's own large run used rank 250 and up to 10,000
iterations, which are the same calls with other arguments.

A job given a ``work_dir`` writes its tables there: ``train/factors`` (W and H), ``train/history_table``
(errors), checkpoints and quarantines. Called again with the same folder after a stop, it continues from
the last checkpoint; a folder belongs to one set of inputs and settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.functions import to_double_vec
from factorlab.jobs.inputs import feedback, lines, pairs, side, side_lines
from factorlab.jobs.model import DEFAULT_RUN, requests, snapshot, train_log
from factorlab.operators import evaluate as V
from factorlab.operators import factors as FA
from factorlab.plans.als import fit_als
from factorlab.plans.train import TrainConfig, TrainResult, train
from factorlab.sources import events as E
from factorlab.sources import snapshot as S
from factorlab.sources import text as T
from factorlab.sources import trainlog as L
from factorlab.sources.text import SIDE_WIDTH
from factorlab.workspace import new_work_dir, written


HALF_LIMIT = 65520.0  # from here on, values round to infinity in binary16


def train_from_text_files(
    spark: SparkSession, text_files: str, side_text_files: str, work_dir: str, stop_after: int | None = None, **kw
) -> DataFrame:
    """Learn compact factors from two sets of text files (globs), interactions and side features.

    ``work_dir`` receives the factors (``train/factors``), the error history (``train/history_table``) and
    the rejected lines. Values have half precision and are stored as 32-bit floats. Called again with the
    same folder after a stop, the job continues from its last checkpoint.
    """
    config = _config(half_precision=True, **kw)
    return train_with_side(spark, "", config, work_dir, text_files, side_text_files, stop_after).factors


def _config(**kw) -> TrainConfig:
    return TrainConfig(**kw)


def _save(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def train_from_text(
    spark: SparkSession, folder: str, config: TrainConfig | None = None, work_dir: str | None = None,
    text_files: str | None = None, stop_after: int | None = None,
) -> TrainResult:
    """The base job: text lines -> quarantine -> distinct pairs rated 5 -> blocked SGD.

    ``text_files`` (a glob) names raw text files to read instead of the line table in ``folder``.
    """
    run = new_work_dir(spark, "train-text", work_dir)
    src = lines(spark, folder, text_files)
    _save(T.quarantine_lines(src), f"{run}/quarantine")
    v = T.with_rating(T.interactions_from_lines(src))
    return train(spark, v, config or TrainConfig(), run_dir=f"{run}/train", resume=True, stop_after=stop_after)


def train_factors_from_text(
    spark: SparkSession, folder: str, work_dir: str | None = None, text_files: str | None = None, **kw
) -> DataFrame:
    return train_from_text(spark, folder, _config(**kw), work_dir, text_files).factors


def train_with_side(
    spark: SparkSession, folder: str, config: TrainConfig | None = None, work_dir: str | None = None,
    text_files: str | None = None, side_text_files: str | None = None, stop_after: int | None = None,
) -> TrainResult:
    """Side-data job: H carries the repository's side values (fixed), W learns weights for them.

    ``text_files`` and ``side_text_files`` (globs) name raw text files to read instead of the line tables
    in ``folder``. At half precision, side values that would round to infinity are rejected.
    """
    run = new_work_dir(spark, "train-side", work_dir)
    config = config or TrainConfig()
    src, sl = lines(spark, folder, text_files), side_lines(spark, folder, side_text_files)
    below = HALF_LIMIT if config.half_precision else float("inf")
    _save(T.quarantine_lines(src), f"{run}/quarantine")
    _save(T.quarantine_side_lines(sl, below=below), f"{run}/quarantine_side")
    v = T.with_rating(T.interactions_from_lines(src))
    feats = T.parse_side_lines(sl, below=below)
    _save(FA.side_missing(v, feats), f"{run}/side_missing")
    return train(
        spark, v, config, side=feats, side_width=SIDE_WIDTH, run_dir=f"{run}/train", resume=True,
        stop_after=stop_after,
    )


def train_factors_with_side(spark: SparkSession, folder: str, work_dir: str | None = None, **kw) -> DataFrame:
    return train_with_side(spark, folder, _config(**kw), work_dir).factors


def _holdout_run(
    spark: SparkSession, folder: str, config: TrainConfig, use_side: bool, work_dir: str | None,
    fraction: float = 0.1, seed: int = 42,
) -> DataFrame:
    run = new_work_dir(spark, "holdout", work_dir)
    src = lines(spark, folder)
    _save(T.quarantine_lines(src), f"{run}/quarantine")
    v = written(T.with_rating(T.interactions_from_lines(src)), "pairs")
    train_set, test_set = V.holdout_split(v, fraction, seed)
    _save(test_set, f"{run}/test")
    _save(train_set, f"{run}/train_pairs")
    train_set = spark.read.parquet(f"{run}/train_pairs")
    test_set = spark.read.parquet(f"{run}/test")
    kw = {}
    if use_side:
        kw = {"side": side(spark, folder), "side_width": SIDE_WIDTH}
    res = train(spark, train_set, config, run_dir=f"{run}/train", resume=True, **kw)
    return V.holdout_error(train_set, test_set, res.factors)


def train_with_holdout(spark: SparkSession, folder: str, work_dir: str | None = None, **kw) -> DataFrame:
    return _holdout_run(spark, folder, _config(**kw), False, work_dir)


def train_side_with_holdout(spark: SparkSession, folder: str, work_dir: str | None = None, **kw) -> DataFrame:
    return _holdout_run(spark, folder, _config(**kw), True, work_dir)


def side_data_benefit(spark: SparkSession, folder: str, work_dir: str | None = None, **kw) -> DataFrame:
    """Holdout error with and without side features on the same split and settings."""
    cfg = _config(**kw)
    run = new_work_dir(spark, "side-benefit", work_dir)
    plain = _holdout_run(spark, folder, cfg, False, f"{run}/plain").withColumn("variant", F.lit("plain"))
    with_side = _holdout_run(spark, folder, cfg, True, f"{run}/side").withColumn("variant", F.lit("side"))
    both = plain.unionByName(with_side)
    best = both.where(F.col("mse").isNotNull()).select(F.min_by("variant", "mse")).scalar()
    return both.select(
        "variant", "n_test", "n_scored", "n_cold", "sse", "mse",
        (F.col("variant") == best).alias("lowest_error"),
    )


# --- alternating least squares ------------------------------------------------------------------


def _rated_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct pairs rated 5, written once for the passes ALS and its scoring make over them."""
    return written(T.with_rating(pairs(spark, folder)), "pairs")


def als_fit(spark: SparkSession, folder: str, rank: int = 8, iterations: int = 20, reg: float = 0.02) -> DataFrame:
    v = _rated_pairs(spark, folder)
    return fit_als(v, rank, iterations, reg).factors


def als_baseline_job(
    spark: SparkSession, folder: str, rank: int = 8, iterations: int = 20, reg: float = 0.02
) -> DataFrame:
    """Distinct pairs rated 5 -> ALS -> predict every training pair -> mean squared error."""
    v = _rated_pairs(spark, folder)
    res = fit_als(v, rank, iterations, reg)
    pred = V.predict_pairs(v, res.factors)
    n_pairs = v.select(F.count("*")).scalar()
    return pred.agg(
        F.count("*").alias("n_predicted"),
        F.avg((F.col("rating") - F.col("prediction")) ** 2).alias("mse"),
    ).select(n_pairs.alias("n_pairs"), "n_predicted", "mse")


def als_predict_requests(
    spark: SparkSession, folder: str, rank: int = 8, iterations: int = 20, reg: float = 0.02
) -> DataFrame:
    v = _rated_pairs(spark, folder)
    fac = fit_als(v, rank, iterations, reg).factors
    scored = V.score_requests(requests(spark, folder), fac, one_based=False)
    return scored.select("request_id", "prediction", F.col("prediction").isNull().alias("cold"))


def _compare(spark: SparkSession, folder: str, rank: int, epochs: int, d: int, als_iterations: int = 20) -> DataFrame:
    v = _rated_pairs(spark, folder)
    n = v.count()
    sgd = train(spark, v, TrainConfig(rank=rank, blocks=d, epochs=epochs))
    sgd_mse = V.mean_squared_error(v, sgd.factors)
    als = fit_als(v, rank, als_iterations, 0.02)
    als_mse = V.mean_squared_error(v, als.factors)
    rows = [
        ("dsgd", n, sgd.seconds / epochs, sgd_mse),
        ("als", n, als.seconds / als_iterations, als_mse),
    ]
    return spark.createDataFrame(rows, "model STRING, n_pairs BIGINT, seconds_per_epoch DOUBLE, mse DOUBLE")


def compare_models(spark: SparkSession, folder: str, rank: int = 8, epochs: int = 10, d: int = 4) -> DataFrame:
    """Blocked SGD and ALS on the same pairs and rank: time per pass over them, training error. ALS
    makes its usual 20 passes."""
    return _compare(spark, folder, rank, epochs, d)


def dsgd_vs_als_claim(spark: SparkSession, folder: str, rank: int = 8, epochs: int = 10, d: int = 4) -> DataFrame:
    """The claim that blocked SGD beats ALS on runtime and error for equal numbers of epochs, checked on this data."""
    cmp = _compare(spark, folder, rank, epochs, d, als_iterations=epochs)
    r = {row["model"]: row for row in cmp.collect()}
    faster = r["dsgd"]["seconds_per_epoch"] < r["als"]["seconds_per_epoch"]
    better = (r["dsgd"]["mse"] or float("inf")) < (r["als"]["mse"] or float("inf"))
    rows = [
        ("runtime", float(r["dsgd"]["seconds_per_epoch"]), float(r["als"]["seconds_per_epoch"]), faster),
        ("mse", float(r["dsgd"]["mse"]), float(r["als"]["mse"]), better),
    ]
    return spark.createDataFrame(rows, "measure STRING, dsgd DOUBLE, als DOUBLE, dsgd_better BOOLEAN")


# --- variants of the training loop ---------------------------------------------------------------


def dsgd_train_history(spark: SparkSession, folder: str, checkpoint_every: int = 1, **kw) -> DataFrame:
    """Per-iteration error history of a run from fresh factors, checkpointed every iteration."""
    v = T.with_rating(pairs(spark, folder))
    return train(spark, v, _config(checkpoint_every=checkpoint_every, **kw)).history


def train_split_hot_ids(
    spark: SparkSession, folder: str, most_updates: int = 64, work_dir: str | None = None, **kw
) -> DataFrame:
    """Error and load of every iteration when popular repositories and busy users are copied, so that no
    vector takes more than ``most_updates`` updates one after the other.

    ``max_pairs`` is the most pairs of the iteration that share an id, ``max_updates`` the most that one copy
    took. Factors and error history are saved below ``work_dir`` (``train/factors``, ``train/history_table``).
    """
    run = new_work_dir(spark, "split-hot-ids", work_dir)
    v = T.with_rating(pairs(spark, folder))
    result = train(spark, v, _config(most_updates=most_updates, **kw), run_dir=f"{run}/train", resume=True)
    return result.history.join(result.loads, "it").select(
        "it", "n_updates", F.col("most_pairs").alias("max_pairs"), F.col("most_updates").alias("max_updates"), "sse", "mse"
    )


def random_strata_training(spark: SparkSession, folder: str, iterations: int = 40, **kw) -> DataFrame:
    v = T.with_rating(pairs(spark, folder))
    return train(spark, v, _config(schedule="random", iterations=iterations, **kw)).history


def decaying_step_training(
    spark: SparkSession, folder: str, iterations: int = 40, step_tau: float = 5500.0,
    step_power: float = -0.8, **kw
) -> DataFrame:
    """Per-iteration error history of a run whose step decays as ``(tau + t)^power``, with the
    step each iteration used; large early steps move the factors off their start faster and the
    decay damps the noise of late updates."""
    v = T.with_rating(pairs(spark, folder))
    res = train(spark, v, _config(iterations=iterations, step_tau=step_tau, step_power=step_power, **kw))
    step = F.pow(F.lit(float(step_tau)) + F.col("it"), F.lit(float(step_power)))
    return res.history.withColumn("step", step)


def train_with_tolerance(
    spark: SparkSession, folder: str, abs_tol: float | None = 1e-3, rel_tol: float | None = None,
    iterations: int = 40, **kw
) -> DataFrame:
    v = T.with_rating(pairs(spark, folder))
    res = train(spark, v, _config(abs_tol=abs_tol, rel_tol=rel_tol, iterations=iterations, **kw))
    return spark.createDataFrame(res.epochs, "epoch INT, mse DOUBLE, stopped BOOLEAN")


def train_weighted_ratings(spark: SparkSession, folder: str, **kw) -> DataFrame:
    v = E.weighted_ratings(feedback(spark, folder)).select("i", "j", "rating")
    return train(spark, v, _config(**kw)).factors


def train_half_precision(spark: SparkSession, folder: str, **kw) -> DataFrame:
    v = T.with_rating(pairs(spark, folder))
    factors = train(spark, v, _config(half_precision=True, **kw)).factors
    return factors.withColumn("vec", to_double_vec(F.col("vec")))


def train_and_score_requests(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Learn factors from the text export, then score every requested pair with them."""
    res = train_from_text(spark, folder, _config(**kw))
    scored = V.score_requests(requests(spark, folder), res.factors, one_based=False)
    return scored.select("request_id", "prediction", "status")


def retrain_from_event_log(spark: SparkSession, folder: str, work_dir: str | None = None, **kw) -> DataFrame:
    """Event log -> quarantine -> distinct pairs rated 5 -> blocked SGD, saved with history."""
    run = new_work_dir(spark, "retrain-events", work_dir)
    fb = feedback(spark, folder)
    _save(E.quarantine_events(fb), f"{run}/quarantine")
    v = T.with_rating(E.interactions_from_events(fb))
    return train(spark, v, _config(**kw), run_dir=f"{run}/train", resume=True).factors


def warm_start(
    spark: SparkSession, folder: str, run_id: str = DEFAULT_RUN, epochs: int = 1, d: int = 4,
    step: float = 0.001, reg: float = 0.02, work_dir: str | None = None,
) -> tuple[TrainResult, DataFrame]:
    """Continue a saved run on the current pairs; new ids get fresh seeded vectors.

    Returns the training result and the full history: the saved run's resolved history up to
    its checkpoint, followed by the new rows numbered from the checkpoint + 1.
    """
    v = T.with_rating(pairs(spark, folder))
    snap = snapshot(spark, folder)
    log = train_log(spark, folder)
    c = S.last_checkpoint(snap, run_id)  # the log may go on beyond it
    c = -1 if c is None else c
    start = S.as_zero_based(S.resume_state(snap, run_id))
    rank = 16
    cfg = TrainConfig(rank=rank, blocks=d, epochs=epochs, step=step, reg=reg, first_iteration=c + 1)
    res = train(spark, v, cfg, init=start, work_dir=work_dir)
    old = L.resume_history(log, run_id, c).select(F.col("iteration").alias("it"), "sse", "n_updates", "mse")
    history = old.unionByName(res.history)
    history.write.mode("overwrite").parquet(f"{res.run_dir}/continued_history")
    return res, spark.read.parquet(f"{res.run_dir}/continued_history")


def warm_start_training(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return warm_start(spark, folder, **kw)[0].factors
