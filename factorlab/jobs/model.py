"""Jobs over factors: initialization, saved snapshots, scoring, errors, single SGD steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.functions import dot, half
from factorlab.jobs.inputs import ACCEPTED_SIDE_SQL, DISTINCT_PAIRS_SQL, pairs, side
from factorlab.operators import blocks as B
from factorlab.operators import evaluate as V
from factorlab.operators import factors as FA
from factorlab.operators.sgd import StepParams
from factorlab.sources import snapshot as S
from factorlab.sources import trainlog as L
from factorlab.sources.text import SIDE_WIDTH
from factorlab.tables import read_table
from factorlab.workspace import new_work_dir, written

DEFAULT_RUN = "run-2026-06-b"


def snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "factor_snapshot")


def train_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "train_log")


def requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "score_requests")


def saved_factors(spark: SparkSession, folder: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    """Resume state of a saved run keyed like the pair set: ``(kind, id zero-based, vec)``."""
    return S.as_zero_based(S.resume_state(snapshot(spark, folder), run_id))


# --- initialization and snapshots ---------------------------------------------------------------


def factor_init(spark: SparkSession, folder: str, k: int = 8, seed: int = 42) -> DataFrame:
    return FA.init_factors(pairs(spark, folder), k, seed)


def factor_kind_counts(spark: SparkSession, folder: str, k: int = 8, seed: int = 42) -> DataFrame:
    return FA.kind_counts(FA.init_factors(pairs(spark, folder), k, seed))


def factor_half_precision(spark: SparkSession, folder: str, scale: float = 99999.0) -> DataFrame:
    """Binary16 rounding of scaled-up and scaled-down saved factor values."""
    snap = snapshot(spark, folder).where(F.col("vec").isNotNull())
    x = snap.select("factor_id", F.posexplode("vec").alias("f", "x"))
    d = F.col("x").cast("double")
    return x.select(
        "factor_id",
        F.col("f").cast("int").alias("f"),
        half(d * F.lit(scale)).alias("h_big"),
        half(d / F.lit(scale)).alias("h_small"),
    )


def snapshot_health(spark: SparkSession, folder: str) -> DataFrame:
    return S.snapshot_health(snapshot(spark, folder))


def resume_state_from_snapshot(
    spark: SparkSession, folder: str, run_id: str = DEFAULT_RUN, work_dir: str | None = None
) -> DataFrame:
    """Resume state of ``run_id``; ids dropped for unusable vectors are written as a report."""
    snap = snapshot(spark, folder)
    S.dropped_ids(snap, run_id).write.mode("overwrite").parquet(
        new_work_dir(spark, "dropped-ids", work_dir)
    )
    return S.resume_state(snap, run_id)


def resume_history_from_log(
    spark: SparkSession, folder: str, run_id: str = DEFAULT_RUN, checkpoint: int | None = None
) -> DataFrame:
    log = train_log(spark, folder)
    c = checkpoint if checkpoint is not None else L.last_iteration(log, run_id)
    return L.resume_history(log, run_id, c if c is not None else -1)


def convergence_check(
    spark: SparkSession, folder: str, abs_tol: float = 1e-4, rel_tol: float = 1e-3
) -> DataFrame:
    return L.convergence(train_log(spark, folder), abs_tol, rel_tol)


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    return L.run_summary(train_log(spark, folder))


# --- side features ------------------------------------------------------------------------------


def side_append(spark: SparkSession, folder: str, k: int = 4, seed: int = 42) -> DataFrame:
    v = pairs(spark, folder)
    h = FA.init_factors(v, k, seed).where(F.col("kind") == "H")
    return FA.append_side(h, side(spark, folder), SIDE_WIDTH).select(
        F.col("id").alias("j"), "vec", "has_side"
    )


def side_missing(spark: SparkSession, folder: str) -> DataFrame:
    return FA.side_missing(pairs(spark, folder), side(spark, folder))


# --- scoring and errors -------------------------------------------------------------------------


def predict_pairs(spark: SparkSession, folder: str, run_id: str = DEFAULT_RUN, blocks: int | None = None) -> DataFrame:
    """Predicted rating of every pair. ``blocks`` is for models that are too large to broadcast."""
    return V.predict_pairs(pairs(spark, folder), saved_factors(spark, folder, run_id), blocks)


def squared_error(spark: SparkSession, folder: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    return V.squared_errors(predict_pairs(spark, folder, run_id))


def model_mse(spark: SparkSession, folder: str, run_id: str = DEFAULT_RUN, blocks: int | None = None) -> DataFrame:
    return V.model_mse(pairs(spark, folder), saved_factors(spark, folder, run_id), blocks=blocks)


def sampled_model_error(
    spark: SparkSession, folder: str, run_id: str = DEFAULT_RUN, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    return V.sampled_mse(pairs(spark, folder), saved_factors(spark, folder, run_id), fraction, seed)


def stratum_error_at_snapshot(
    spark: SparkSession, folder: str, d: int = 4, run_id: str = DEFAULT_RUN
) -> DataFrame:
    """Per iteration of the cyclic schedule (2d iterations): error of the saved model over the
    pairs of that iteration's stratum."""
    v = pairs(spark, folder)
    pred = B.assign_blocks(V.predict_pairs(v, saved_factors(spark, folder, run_id)), d)
    sched = B.latin_schedule(spark, d)
    # The schedule has 2 d^2 rows.
    per_it = (
        pred.join(F.broadcast(sched), ["rb", "cb"])
        .withColumn("se", (F.lit(5.0) - F.col("prediction")) ** 2)
        .groupBy("it")
        .agg(F.sum("se").alias("sse"), F.count("*").alias("n_updates"))
    )
    its = spark.range(2 * d).select(F.col("id").cast("int").alias("it"))
    return its.join(F.broadcast(per_it), "it", "left").select(
        "it",
        "sse",
        F.coalesce(F.col("n_updates"), F.lit(0)).cast("bigint").alias("n_updates"),
        F.when(F.col("n_updates") > 0, F.col("sse") / F.col("n_updates")).alias("mse"),
    )


def row_gradient_sum(
    spark: SparkSession, folder: str, step: float = 0.03, reg: float = 0.02, run_id: str = DEFAULT_RUN
) -> DataFrame:
    return FA.update_sums(pairs(spark, folder), saved_factors(spark, folder, run_id), step, reg, "i")


def col_gradient_sum(
    spark: SparkSession, folder: str, step: float = 0.03, reg: float = 0.02, run_id: str = DEFAULT_RUN
) -> DataFrame:
    return FA.update_sums(pairs(spark, folder), saved_factors(spark, folder, run_id), step, reg, "j")


def holdout_sample(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    return V.holdout_split(written(pairs(spark, folder), "pairs"), fraction, seed)[1]


def holdout_train(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    return V.holdout_split(written(pairs(spark, folder), "pairs"), fraction, seed)[0]


def holdout_error(
    spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 42, run_id: str = DEFAULT_RUN
) -> DataFrame:
    train, test = V.holdout_split(written(pairs(spark, folder), "pairs"), fraction, seed)
    return V.holdout_error(train, test, saved_factors(spark, folder, run_id))


def score_request_pairs(spark: SparkSession, folder: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    state = S.resume_state(snapshot(spark, folder), run_id).select(
        "kind", F.col("idx").alias("id"), "vec"
    )
    return V.score_requests(requests(spark, folder), state, one_based=True)


# --- single SGD steps ---------------------------------------------------------------------------


def matching(pred: DataFrame) -> DataFrame:
    """Pairs where j is the smallest scored j of i and i the smallest scored i of j."""
    min_j = pred.groupBy("i").agg(F.min("j").alias("j"))
    min_i = pred.groupBy("j").agg(F.min("i").alias("i"))
    return min_j.join(min_i, ["i", "j"])


def _matching_step(m: DataFrame, factors: DataFrame, params: StepParams) -> DataFrame:
    """One SGD update of every pair of matching ``m``.

    In a matching no two pairs share a vector, so each pair is updated by itself, where the joins put it.
    """
    of = lambda kind, key, name: factors.where(F.col("kind") == kind).select(F.col("id").alias(key), F.col("vec").alias(name))
    s, shrink = F.lit(params.step), F.lit(2.0 * params.reg)
    met = m.join(of("W", "i", "w"), "i").join(of("H", "j", "h"), "j").withColumn("e2", 2.0 * (F.lit(5.0) - dot(F.col("w"), F.col("h"))))
    new_h = F.zip_with("h", "w", lambda h, w: h - s * (shrink * h - F.col("e2") * w))
    if params.freeze_from is not None:
        k = params.freeze_from
        new_h = F.concat(F.slice(new_h, 1, k), F.slice("h", F.lit(k + 1), F.size("h")))
    met = met.withColumn("new_h", new_h)
    new_w = F.zip_with("w", "new_h", lambda w, h: w - s * (shrink * w - F.col("e2") * h))
    rows = F.array(
        F.struct(F.lit("W").alias("kind"), F.col("i").alias("id"), new_w.alias("vec")),
        F.struct(F.lit("H").alias("kind"), F.col("j").alias("id"), F.col("new_h").alias("vec")),
    )
    return met.select(F.inline(rows))


def _matching_vectors(spark: SparkSession, folder: str, run_id: str, with_side: bool, frozen: bool):
    v = pairs(spark, folder)
    fac = saved_factors(spark, folder, run_id)
    m = matching(V.predict_pairs(v, fac).select("i", "j"))
    w = fac.where(F.col("kind") == "W").join(m.select(F.col("i").alias("id")), "id", "left_semi")
    h = fac.where(F.col("kind") == "H").join(m.select(F.col("j").alias("id")), "id", "left_semi")
    vecs = w.select("kind", "id", "vec").unionByName(h.select("kind", "id", "vec"))
    k = 16
    if with_side:
        vecs = FA.extend_with_side(vecs, side(spark, folder), SIDE_WIDTH)
    freeze = k if (with_side and frozen) else None
    return m, vecs, StepParams(0.03, 0.02, freeze)


def sgd_step_matching(spark: SparkSession, folder: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    m, vecs, params = _matching_vectors(spark, folder, run_id, False, False)
    return _matching_step(m, vecs, params)


def sgd_step_side_frozen(spark: SparkSession, folder: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    m, vecs, params = _matching_vectors(spark, folder, run_id, True, True)
    return _matching_step(m, vecs, params)


def sgd_step_side_free(spark: SparkSession, folder: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    m, vecs, params = _matching_vectors(spark, folder, run_id, True, False)
    return _matching_step(m, vecs, params)


def dsgd_one_stratum(
    spark: SparkSession,
    folder: str,
    d: int = 4,
    it: int = 0,
    step: float = 0.001,
    reg: float = 0.02,
    run_id: str = DEFAULT_RUN,
    work_dir: str | None = None,
) -> DataFrame:
    """One parallel iteration from the saved vectors of the pair set's ids; the per-block error
    rows are written beside the result."""
    from factorlab.plans.train import PackedParts, block_pairs, parts_needed

    v = written(pairs(spark, folder).withColumn("rating", F.lit(5.0)), "pairs")
    fac = saved_factors(spark, folder, run_id)
    w = fac.where(F.col("kind") == "W").join(v.select(F.col("i").alias("id")).distinct(), "id", "left_semi")
    h = fac.where(F.col("kind") == "H").join(v.select(F.col("j").alias("id")).distinct(), "id", "left_semi")
    start = w.unionByName(h)
    width = start.agg(F.max(F.size("vec"))).first()[0] or 0
    grid = B.Grid.of(v, d)
    out_dir = new_work_dir(spark, "one-stratum", work_dir)
    layout = PackedParts(grid, parts_needed(v, grid, width), half_precision=False)
    blocked = block_pairs(v, grid, 42, parts=layout.parts)
    done, _ = layout.store(layout.iterate(blocked, layout.start(start), it, StepParams(step, reg)), out_dir)
    return layout.factors(done)


# --- result SQL (DuckDB) ------------------------------------------------------------------------
# Saved factors are those of run 'run-2026-06-b'; steps use s = 0.03, lambda = 0.02.

_V = f"({DISTINCT_PAIRS_SQL})"

KIND_COUNTS_SQL = f"""
SELECT 'W' AS kind, count(DISTINCT i) AS n FROM {_V}
UNION ALL SELECT 'H' AS kind, count(DISTINCT j) AS n FROM {_V}
"""

SNAPSHOT_HEALTH_SQL = """
SELECT run_id, kind, count(*) AS n_rows,
       count(*) FILTER (WHERE vec IS NULL) AS n_null,
       count(*) FILTER (WHERE vec IS NOT NULL AND len(vec) <> 16) AS n_bad_len,
       count(*) FILTER (WHERE list_bool_or(list_transform(vec, lambda x: isnan(x)))) AS n_nan,
       count(*) FILTER (WHERE NOT list_bool_or(list_transform(vec, lambda x: isnan(x)))
                          AND list_bool_or(list_transform(vec, lambda x: isinf(x)))) AS n_inf,
       count(DISTINCT idx) AS n_ids
FROM factor_snapshot GROUP BY run_id, kind
"""

RESUME_STATE_SQL = """
WITH run AS (SELECT * FROM factor_snapshot WHERE run_id = 'run-2026-06-b'),
ok AS (SELECT * FROM run WHERE vec IS NOT NULL AND len(vec) = 16
                          AND list_bool_and(list_transform(vec, lambda x: isfinite(x))))
SELECT kind, idx, max(iteration)::INT AS iteration, arg_max(vec, iteration)::DOUBLE[] AS vec,
       max(iteration) < (SELECT max(iteration) FROM run) AS stale
FROM ok GROUP BY kind, idx
"""

_RESOLVED_LOG = """
  SELECT run_id, iteration, sse, n_updates,
         CASE WHEN sse IS NULL OR n_updates = 0 THEN NULL ELSE sse / n_updates END AS mse
  FROM train_log
  QUALIFY row_number() OVER (PARTITION BY run_id, iteration
                             ORDER BY logged_ts DESC, n_updates DESC, sse DESC NULLS LAST) = 1
"""

RESUME_HISTORY_SQL = f"""
SELECT iteration, sse, n_updates, mse FROM ({_RESOLVED_LOG}) WHERE run_id = 'run-2026-06-b'
"""

CONVERGENCE_SQL = f"""
WITH r AS (
  SELECT run_id, iteration, mse,
         last_value(mse IGNORE NULLS) OVER (PARTITION BY run_id ORDER BY iteration
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM ({_RESOLVED_LOG})
), d AS (
  SELECT run_id, iteration, mse, prev, abs(mse - prev) AS abs_delta,
         CASE WHEN prev = 0 THEN NULL ELSE abs(mse - prev) / prev END AS rel_delta
  FROM r
), h AS (
  SELECT *, coalesce(isfinite(mse) AND isfinite(prev)
                     AND ((coalesce(isfinite(abs_delta), false) AND abs_delta <= 0.0001)
                          OR (coalesce(isfinite(rel_delta), false) AND rel_delta <= 0.001)), false) AS hit
  FROM d
)
SELECT run_id, iteration, mse, abs_delta, rel_delta,
       coalesce(iteration = min(CASE WHEN hit THEN iteration END) OVER (PARTITION BY run_id), false) AS stop
FROM h
"""

RUN_SUMMARY_SQL = f"""
WITH raw AS (SELECT run_id, count(*) AS n_rows, count(DISTINCT iteration) AS n_iterations
             FROM train_log GROUP BY run_id),
res AS (SELECT run_id, max(iteration) AS last_iteration, arg_max(mse, iteration) AS final_mse,
               min(mse) FILTER (WHERE isfinite(mse)) AS best_mse,
               coalesce(bool_or(mse IS NOT NULL AND NOT isfinite(mse)), false) AS diverged
        FROM ({_RESOLVED_LOG}) GROUP BY run_id)
SELECT run_id, n_rows, n_iterations, n_rows - n_iterations AS n_relogged, last_iteration,
       final_mse, best_mse, diverged
FROM raw JOIN res USING (run_id)
"""

SIDE_MISSING_SQL = f"""
SELECT j, count(*) AS n_pairs FROM {_V}
WHERE j NOT IN (SELECT j FROM ({ACCEPTED_SIDE_SQL})) GROUP BY j
"""

_FACTORS = f"({RESUME_STATE_SQL})"

PREDICTIONS_SQL = f"""
SELECT v.i, v.j, list_dot_product(w.vec, h.vec) AS prediction
FROM {_V} v JOIN {_FACTORS} w ON w.kind = 'W' AND w.idx = v.i + 1
            JOIN {_FACTORS} h ON h.kind = 'H' AND h.idx = v.j + 1
"""

SQUARED_ERRORS_SQL = f"""
SELECT i, j, 5.0 - prediction AS error, (5.0 - prediction) * (5.0 - prediction) AS sq_err
FROM ({PREDICTIONS_SQL})
"""

MODEL_MSE_SQL = f"""
SELECT (SELECT count(*) FROM {_V}) AS n_pairs, count(*) AS n_scored, sum(sq_err) AS sse,
       CASE WHEN count(*) > 0 THEN sum(sq_err) / count(*) END AS mse
FROM ({SQUARED_ERRORS_SQL})
"""

STRATUM_ERRORS_SQL = f"""
WITH dims AS (SELECT ceil((max(i) + 1) / 4) AS rbs, ceil((max(j) + 1) / 4) AS cbs FROM {_V}),
p AS (SELECT CAST(floor(i / rbs) AS INT) AS rb, CAST(floor(j / cbs) AS INT) AS cb, prediction
      FROM ({PREDICTIONS_SQL}), dims),
s AS (SELECT CAST(x AS INT) AS it FROM range(8) t(x))
SELECT s.it, sum((5.0 - p.prediction) * (5.0 - p.prediction)) AS sse, count(p.rb) AS n_updates,
       CASE WHEN count(p.rb) > 0 THEN sum((5.0 - p.prediction) * (5.0 - p.prediction)) / count(p.rb) END AS mse
FROM s LEFT JOIN p ON p.cb = (p.rb + s.it) % 4
GROUP BY s.it
"""

_PAIR_VECTORS = f"""
  SELECT v.i, v.j, w.vec AS w, h.vec AS h, 5.0 - list_dot_product(w.vec, h.vec) AS e
  FROM {_V} v JOIN {_FACTORS} w ON w.kind = 'W' AND w.idx = v.i + 1
              JOIN {_FACTORS} h ON h.kind = 'H' AND h.idx = v.j + 1
"""


def _update_sum_sql(key: str, own: str, other: str) -> str:
    return f"""
SELECT {key}, list(x ORDER BY f) AS vec FROM (
  SELECT {key}, f, sum(-0.03 * (-2 * e * {other}[f] + 2 * 0.02 * {own}[f])) AS x
  FROM ({_PAIR_VECTORS}), range(1, 17) t(f)
  GROUP BY {key}, f
) GROUP BY {key}
"""


ROW_UPDATE_SUMS_SQL = _update_sum_sql("i", "w", "h")

COL_UPDATE_SUMS_SQL = _update_sum_sql("j", "h", "w")

SCORED_REQUESTS_SQL = f"""
SELECT r.request_id, r.user_idx, r.repo_idx,
       CASE WHEN w.vec IS NOT NULL AND h.vec IS NOT NULL THEN list_dot_product(w.vec, h.vec) END AS prediction,
       CASE WHEN w.vec IS NULL AND h.vec IS NULL THEN 'cold_both' WHEN w.vec IS NULL THEN 'cold_user'
            WHEN h.vec IS NULL THEN 'cold_repo' ELSE 'ok' END AS status
FROM score_requests r
LEFT JOIN {_FACTORS} w ON w.kind = 'W' AND w.idx = r.user_idx
LEFT JOIN {_FACTORS} h ON h.kind = 'H' AND h.idx = r.repo_idx
WHERE r.repo_idx IS NOT NULL
"""


def _matching_step_sql(side: bool, frozen: bool) -> str:
    width = 20 if side else 16
    side_h = (
        f"list_concat(h.vec, coalesce((SELECT feats FROM ({ACCEPTED_SIDE_SQL}) s WHERE s.j = m.j),"
        " [0.0, 0.0, 0.0, 0.0]))"
        if side
        else "h.vec"
    )
    side_w = "list_concat(w.vec, [0.0, 0.0, 0.0, 0.0])" if side else "w.vec"
    keep = "f > 16" if (side and frozen) else "false"
    return f"""
WITH p AS ({_PAIR_VECTORS}),
m AS (SELECT i, j FROM p WHERE j = (SELECT min(j) FROM p p2 WHERE p2.i = p.i)
                           AND i = (SELECT min(i) FROM p p3 WHERE p3.j = p.j)),
x AS (SELECT m.i, m.j, {side_w} AS w, {side_h} AS h
      FROM m JOIN {_FACTORS} w ON w.kind = 'W' AND w.idx = m.i + 1
             JOIN {_FACTORS} h ON h.kind = 'H' AND h.idx = m.j + 1),
e AS (SELECT *, 5.0 - list_dot_product(w, h) AS e FROM x),
hn AS (SELECT *, list_transform(range(1, {width + 1}), lambda f:
                   CASE WHEN {keep} THEN h[f] ELSE h[f] - 0.03 * (-2 * e * w[f] + 2 * 0.02 * h[f]) END) AS h2
       FROM e)
SELECT 'W' AS kind, i AS id,
       list_transform(range(1, {width + 1}), lambda f: w[f] - 0.03 * (-2 * e * h2[f] + 2 * 0.02 * w[f])) AS vec
FROM hn
UNION ALL
SELECT 'H' AS kind, j AS id, h2 AS vec FROM hn
"""


MATCHING_STEP_SQL = _matching_step_sql(False, False)

MATCHING_STEP_SIDE_FROZEN_SQL = _matching_step_sql(True, True)

MATCHING_STEP_SIDE_FREE_SQL = _matching_step_sql(True, False)

HALF_PRECISION_SQL = """
WITH x AS (SELECT factor_id, CAST(f - 1 AS INT) AS f, vec[f]::DOUBLE AS x
           FROM factor_snapshot, range(1, 17) t(f) WHERE vec IS NOT NULL AND f <= len(vec)),
y AS (SELECT factor_id, f, x * 99999.0 AS big, x / 99999.0 AS small FROM x)
SELECT factor_id, f, {HALF_BIG} AS h_big, {HALF_SMALL} AS h_small FROM y
"""


def _half_sql(c: str) -> str:
    q = f"pow(2.0, greatest(floor(log2(abs({c}))), -14) - 10)"
    r = f"(round_even({c} / {q}, 0)::DOUBLE * {q})"
    return (
        f"CASE WHEN isnan({c}) OR isinf({c}) OR {c} = 0 THEN {c} "
        f"WHEN abs({r}) > 65504 THEN sign({c}) * 'inf'::DOUBLE ELSE {r} END"
    )


HALF_PRECISION_SQL = HALF_PRECISION_SQL.replace("{HALF_BIG}", _half_sql("big")).replace(
    "{HALF_SMALL}", _half_sql("small")
)
