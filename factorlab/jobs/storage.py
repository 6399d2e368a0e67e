"""Saving jobs: history and factor tables, and the dense text export, each read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.jobs.model import DEFAULT_RUN, RESUME_HISTORY_SQL, RESUME_STATE_SQL, snapshot, train_log
from factorlab.sinks import tables as K
from factorlab.sinks.releases import publish
from factorlab.sources import snapshot as S
from factorlab.sources import trainlog as L
from factorlab.workspace import new_work_dir, written


def write_history_table(
    spark: SparkSession, folder: str, run_id: str = DEFAULT_RUN, work_dir: str | None = None
) -> DataFrame:
    log = train_log(spark, folder)
    c = L.last_iteration(log, run_id)
    hist = L.resume_history(log, run_id, -1 if c is None else c)
    out = new_work_dir(spark, "history", work_dir)
    K.write_history(hist, out)
    return K.read_history(spark, out)


def publish_model_releases(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Publish every run that has user factors, repository factors and a history, below ``work_dir``.

    One row per run says what it has, whether it was published, and which one readers get by default: the
    complete run that was saved last. Called again, the job publishes only what changed.
    """
    path = new_work_dir(spark, "releases", work_dir)
    snap, log = snapshot(spark, folder), train_log(spark, folder)
    vectors = written(S.latest_vectors(snap), "release-factors")
    history = L.resolve_iterations(log).select("run_id", "iteration", "sse", "n_updates", L.mse_of(F.col("sse"), F.col("n_updates")).alias("mse"))
    history = written(history, "release-history")
    sizes = vectors.groupBy("run_id").agg(F.count_if(F.col("kind") == "W").alias("n_w"), F.count_if(F.col("kind") == "H").alias("n_h"))
    runs = (
        snap.groupBy("run_id").agg(F.max("saved_ts").alias("saved_ts"))
        .join(sizes, "run_id", "left")
        .join(history.groupBy("run_id").agg(F.count("*").alias("n_history")), "run_id", "full")
        .na.fill(0, ["n_w", "n_h", "n_history"])
        .withColumn("complete", F.expr("n_w > 0 AND n_h > 0 AND n_history > 0"))
    )
    runs = written(runs, "release-runs")
    publish(vectors, history, runs.where("complete"), path)
    last = runs.where("complete").select(F.max(F.struct("saved_ts", "run_id"))["run_id"]).scalar()
    return runs.select("run_id", "n_w", "n_h", "n_history", "complete", F.coalesce(F.col("run_id") == last, F.lit(False)).alias("current"))


def write_factor_tables(
    spark: SparkSession, folder: str, run_id: str = DEFAULT_RUN, work_dir: str | None = None
) -> DataFrame:
    state = S.resume_state(snapshot(spark, folder), run_id).select("kind", "idx", "vec")
    out = new_work_dir(spark, "factors", work_dir)
    K.write_factors(state, out)
    return K.read_factors(spark, out)


def dense_factor_export(
    spark: SparkSession, folder: str, run_id: str = DEFAULT_RUN, work_dir: str | None = None
) -> DataFrame:
    state = S.resume_state(snapshot(spark, folder), run_id).select("kind", "idx", "vec")
    out = new_work_dir(spark, "dense", work_dir)
    K.export_dense_text(state, out)
    return K.read_dense_text(spark, out)


# --- result SQL (DuckDB) ------------------------------------------------------------------------
# The tables read back equal their inputs.

SAVED_HISTORY_SQL = RESUME_HISTORY_SQL

SAVED_FACTORS_SQL = f"SELECT kind, idx, vec FROM ({RESUME_STATE_SQL})"

MODEL_RELEASES_SQL = """
WITH state AS (SELECT DISTINCT run_id, kind, idx FROM factor_snapshot
               WHERE len(vec) = 16 AND list_bool_and(list_transform(vec, lambda x: isfinite(x)))),
w AS (SELECT run_id, count(*) AS n FROM state WHERE kind = 'W' GROUP BY run_id),
h AS (SELECT run_id, count(*) AS n FROM state WHERE kind = 'H' GROUP BY run_id),
l AS (SELECT run_id, count(DISTINCT iteration) AS n FROM train_log GROUP BY run_id),
s AS (SELECT run_id, max(saved_ts) AS saved_ts FROM factor_snapshot GROUP BY run_id),
r AS (SELECT run_id, coalesce(w.n, 0) AS n_w, coalesce(h.n, 0) AS n_h, coalesce(l.n, 0) AS n_history, saved_ts
      FROM (SELECT run_id FROM s UNION SELECT run_id FROM l)
      LEFT JOIN w USING (run_id) LEFT JOIN h USING (run_id) LEFT JOIN l USING (run_id) LEFT JOIN s USING (run_id)),
c AS (SELECT *, n_w > 0 AND n_h > 0 AND n_history > 0 AS complete FROM r)
SELECT run_id, n_w, n_h, n_history, complete,
       complete AND row_number() OVER (ORDER BY complete DESC, saved_ts DESC NULLS LAST, run_id DESC) = 1 AS current
FROM c
"""
