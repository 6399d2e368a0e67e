"""Metric rows of training runs: resolving re-logged iterations, convergence and run summaries.

A restarted run logs a range of iterations again. The row that counts is the latest one by
``logged_ts``, then the one with more updates, then the larger ``sse`` (NULL lowest, NaN
highest, which is Spark's own ordering of doubles). That choice is a plain ``max`` over a struct,
an aggregate with a partial step, not a window sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TRAIN_LOG_SCHEMA = (
    "run_id STRING, iteration INT, sse DOUBLE, n_updates BIGINT, step DOUBLE, logged_ts TIMESTAMP"
)


def mse_of(sse: Column, n: Column) -> Column:
    """``sse / n``; NULL when ``sse`` is NULL or ``n`` is 0; NaN and infinity pass through."""
    return F.when(sse.isNull() | (n == 0), F.lit(None).cast("double")).otherwise(
        sse / n.cast("double")
    )


def resolve_iterations(log: DataFrame) -> DataFrame:
    """One row per ``(run_id, iteration)``: the row that counts when it was logged twice."""
    pick = F.max(F.struct("logged_ts", "n_updates", "sse", "step"))
    return (
        log.groupBy("run_id", "iteration")
        .agg(pick.alias("r"))
        .select(
            "run_id",
            "iteration",
            F.col("r.sse").alias("sse"),
            F.col("r.n_updates").alias("n_updates"),
            F.col("r.step").alias("step"),
            F.col("r.logged_ts").alias("logged_ts"),
        )
    )


def resume_history(log: DataFrame, run_id: str, checkpoint: int) -> DataFrame:
    """The error history run ``run_id`` continues from after checkpoint iteration ``checkpoint``."""
    rows = resolve_iterations(
        log.where((F.col("run_id") == run_id) & (F.col("iteration") <= checkpoint))
    )
    return rows.select(
        "iteration",
        "sse",
        "n_updates",
        mse_of(F.col("sse"), F.col("n_updates")).alias("mse"),
    )


def last_iteration(log: DataFrame, run_id: str) -> int | None:
    row = log.where(F.col("run_id") == run_id).agg(F.max("iteration")).collect()[0]
    return row[0]


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def convergence(log: DataFrame, abs_tol: float = 1e-4, rel_tol: float = 1e-3) -> DataFrame:
    """Per run and iteration: the error change against the previous non-NULL error and the
    first iteration at which a tolerance would stop the run (non-finite values never stop)."""
    rows = resolve_iterations(log).select(
        "run_id", "iteration", mse_of(F.col("sse"), F.col("n_updates")).alias("mse")
    )
    # A run's metric rows are one per iteration and do not grow with the data.
    before = (
        Window.partitionBy("run_id")
        .orderBy("iteration")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev = F.last("mse", ignorenulls=True).over(before)
    with_prev = rows.withColumn("prev", prev)
    abs_delta = F.abs(F.col("mse") - F.col("prev"))
    rel_delta = F.try_divide(F.col("abs_delta"), F.col("prev"))
    out = with_prev.withColumn("abs_delta", abs_delta).withColumn("rel_delta", rel_delta)
    hit = (
        _finite(F.col("mse"))
        & _finite(F.col("prev"))
        & (
            (_finite(F.col("abs_delta")) & (F.col("abs_delta") <= abs_tol))
            | (_finite(F.col("rel_delta")) & (F.col("rel_delta") <= rel_tol))
        )
    )
    first_hit = F.min(F.when(hit, F.col("iteration"))).over(Window.partitionBy("run_id"))
    return out.select(
        "run_id",
        "iteration",
        "mse",
        "abs_delta",
        "rel_delta",
        F.coalesce(F.col("iteration") == first_hit, F.lit(False)).alias("stop"),
    )


def run_summary(log: DataFrame) -> DataFrame:
    """One row per run: length, re-logged rows, final and best error, divergence."""
    raw = log.groupBy("run_id").agg(
        F.count("*").alias("n_rows"), F.count_distinct("iteration").alias("n_iterations")
    )
    res = resolve_iterations(log).withColumn("mse", mse_of(F.col("sse"), F.col("n_updates")))
    finite = _finite(F.col("mse"))
    agg = res.groupBy("run_id").agg(
        F.max("iteration").alias("last_iteration"),
        F.max_by("mse", "iteration").alias("final_mse"),
        F.min(F.when(finite, F.col("mse"))).alias("best_mse"),
        F.coalesce(
            F.max(F.col("mse").isNotNull() & ~finite), F.lit(False)
        ).alias("diverged"),
    )
    return raw.join(agg, "run_id").select(
        "run_id",
        "n_rows",
        "n_iterations",
        (F.col("n_rows") - F.col("n_iterations")).alias("n_relogged"),
        "last_iteration",
        "final_mse",
        "best_mse",
        "diverged",
    )
