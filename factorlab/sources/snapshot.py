"""Saved factors of earlier runs: health checks and the state a run resumes from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlab.functions import to_double_vec, vec_all_finite, vec_has_inf, vec_has_nan

SNAPSHOT_SCHEMA = (
    "factor_id BIGINT, run_id STRING, kind STRING, idx BIGINT, iteration INT, "
    "vec ARRAY<FLOAT>, saved_ts TIMESTAMP"
)


def last_checkpoint(snapshot: DataFrame, run_id: str) -> int | None:
    """Iteration of run ``run_id``'s latest checkpoint."""
    return snapshot.where(F.col("run_id") == run_id).agg(F.max("iteration")).first()[0]


def _usable(rank: int):
    v = F.col("vec")
    return v.isNotNull() & (F.size(v) == rank) & vec_all_finite(v)


def resume_state(snapshot: DataFrame, run_id: str, rank: int = 16) -> DataFrame:
    """Per ``(kind, idx)`` of run ``run_id``: the latest usable vector, as doubles.

    A row is usable when its vector is present, has ``rank`` values and all are finite.
    ``stale`` marks ids whose latest usable vector is older than the run's last checkpoint.
    """
    run = snapshot.where(F.col("run_id") == run_id)
    last = run.select(F.max("iteration")).scalar()
    return (
        run.where(_usable(rank))
        .groupBy("kind", "idx")
        .agg(
            F.max("iteration").alias("iteration"),
            F.max_by("vec", "iteration").alias("vec"),
        )
        .select(
            "kind",
            "idx",
            "iteration",
            to_double_vec(F.col("vec")).alias("vec"),
            (F.col("iteration") < last).alias("stale"),
        )
    )


def latest_vectors(snapshot: DataFrame, rank: int = 16) -> DataFrame:
    """``run_id, kind, idx, vec``: what :func:`resume_state` gives for every run."""
    return snapshot.where(_usable(rank)).groupBy("run_id", "kind", "idx").agg(
        to_double_vec(F.max_by("vec", "iteration")).alias("vec")
    )


def dropped_ids(snapshot: DataFrame, run_id: str, rank: int = 16) -> DataFrame:
    """Ids of run ``run_id`` with no usable vector at all (so a resume cannot use them)."""
    run = snapshot.where(F.col("run_id") == run_id)
    return (
        run.groupBy("kind", "idx")
        .agg(F.count_if(_usable(rank)).alias("n_usable"), F.count("*").alias("n_rows"))
        .where(F.col("n_usable") == 0)
        .select("kind", "idx", "n_rows")
    )


def snapshot_health(snapshot: DataFrame, rank: int = 16) -> DataFrame:
    """Per ``(run_id, kind)``: rows and defect counts (NULL, wrong length, NaN, infinity)."""
    v = F.col("vec")
    present = v.isNotNull()
    nan = present & vec_has_nan(v)
    return snapshot.groupBy("run_id", "kind").agg(
        F.count("*").alias("n_rows"),
        F.count_if(~present).alias("n_null"),
        F.count_if(present & (F.size(v) != rank)).alias("n_bad_len"),
        F.count_if(nan).alias("n_nan"),
        F.count_if(present & ~nan & vec_has_inf(v)).alias("n_inf"),
        F.count_distinct("idx").alias("n_ids"),
    )


def as_zero_based(state: DataFrame) -> DataFrame:
    """Resume state keyed like the interaction matrix: ``(kind, id = idx - 1, vec)``."""
    return state.select("kind", (F.col("idx") - 1).alias("id"), "vec")
