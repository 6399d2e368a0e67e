"""Scoring and error measures: predictions by join, squared errors, holdout splits.

The holdout split is exact and scalable: each pair gets a seeded 64-bit hash key, and the test
set is the pairs whose ``(hash, i, j)`` key is among the ``floor(fraction * |V|)`` smallest. The
cut key is found from histograms of the top hash bits (at most 65,536 counts per level reach
the driver), so neither a global sort nor a single-task window is needed, and the split is a
filter on both sides: train is its exact complement, with no anti-join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlab.functions import dot
from factorlab.operators.factors import attach_vectors
from factorlab.plans.scoring import predict_by_block
from factorlab.workspace import written


def predict_pairs(pairs: DataFrame, factors: DataFrame, blocks: int | None = None) -> DataFrame:
    """``(i, j, prediction)`` for every pair having both vectors; other pairs are absent.

    Vectors are joined to the pairs, which suits factors that Spark can broadcast. For larger ones
    ``blocks`` deals both to a grid, so that no vector is sent once per pair. The predictions are the same.
    """
    if blocks is not None:
        return predict_by_block(pairs.select("i", "j", *(["rating"] if "rating" in pairs.columns else [])), factors, blocks)
    p = attach_vectors(pairs.select("i", "j", *(["rating"] if "rating" in pairs.columns else [])), factors)
    cols = ["i", "j"] + (["rating"] if "rating" in pairs.columns else [])
    return p.select(*cols, dot(F.col("w"), F.col("h")).alias("prediction"))


def squared_errors(pred: DataFrame, rating: float = 5.0) -> DataFrame:
    r = F.col("rating") if "rating" in pred.columns else F.lit(float(rating))
    err = r - F.col("prediction")
    return pred.select("i", "j", err.alias("error"), (err * err).alias("sq_err"))


def model_mse(pairs: DataFrame, factors: DataFrame, rating: float = 5.0, blocks: int | None = None) -> DataFrame:
    """One row: pairs, scored pairs, summed and mean squared error of a model."""
    sq = squared_errors(predict_pairs(pairs, factors, blocks), rating)
    n_pairs = pairs.select(F.count("*")).scalar()
    agg = sq.agg(F.count("*").alias("n_scored"), F.sum("sq_err").alias("sse"))
    return agg.select(
        n_pairs.alias("n_pairs"),
        "n_scored",
        "sse",
        F.when(F.col("n_scored") > 0, F.col("sse") / F.col("n_scored")).alias("mse"),
    )


def mean_squared_error(pairs: DataFrame, factors: DataFrame, rating: float = 5.0, blocks: int | None = None) -> float | None:
    return model_mse(pairs, factors, rating, blocks).select("mse").collect()[0][0]


def sampled_mse(
    pairs: DataFrame, factors: DataFrame, fraction: float = 0.01, seed: int = 42, rating: float = 5.0
) -> DataFrame:
    """Mean squared error estimated from a seeded Bernoulli sample of scored pairs.

    Pair ``(i, j)`` is kept when its seeded uniform is below ``fraction``, so the sample is the
    same on any partitioning. It is drawn before vectors are attached. Should it hold no pair with
    both vectors, the pair with the smallest uniform among those that have them is taken.
    """
    keyed = pairs.withColumn("u", _pair_uniform(seed))
    pred = written(predict_pairs(keyed.where(F.col("u") < fraction), factors), "error-sample")
    if pred.isEmpty():
        known = lambda kind, name: factors.where(F.col("kind") == kind).select(F.col("id").alias(name))
        usable = keyed.join(known("W", "i"), "i", "left_semi").join(known("H", "j"), "j", "left_semi")
        pred = predict_pairs(usable.orderBy("u", "i", "j").limit(1), factors)
    sq = squared_errors(pred, rating)
    return sq.agg(F.count("*").alias("n_sampled"), F.avg("sq_err").alias("mse_estimate"))


def _pair_uniform(seed: int) -> Column:
    bits = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), F.lit(seed), "i", "j"), 11)
    return bits.cast("double") / F.lit(float(1 << 53))


# --- exact holdout ----------------------------------------------------------------------------


def _hash_key(seed: int) -> Column:
    return F.xxhash64(F.lit("holdout"), F.lit(seed), F.col("i"), F.col("j"))


def _bucket_counts(keyed: DataFrame) -> list[tuple[int, int]]:
    """Rows per 16-bit prefix of the hash, in order: at most 65,536 counts, added up in every task first."""
    counts = keyed.groupBy(F.shiftright("h", 48).alias("b")).agg(F.count("*").alias("n")).collect()
    return sorted((row["b"], row["n"]) for row in counts)


def _find_cut(keyed: DataFrame, counts: list[tuple[int, int]], rank: int) -> tuple[int, int, int] | None:
    """The ``(h, i, j)`` key of rank ``rank`` (1-based) in ascending order; ``None`` when ``rank`` is 0.

    The counts tell the bucket that holds it, so only that bucket's rows, about one in 65,536, are ordered.
    """
    if rank <= 0:
        return None
    for bucket, n in counts:
        if rank <= n:
            inside = keyed.where(F.col("h").between(bucket << 48, (bucket << 48) | ((1 << 48) - 1)))
            last = inside.orderBy("h", "i", "j").offset(rank - 1).first()
            return int(last["h"]), int(last["i"]), int(last["j"])
        rank -= n
    raise ValueError("rank exceeds the number of rows")


def holdout_split(v: DataFrame, fraction: float = 0.1, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """``(train, test)``: exactly ``floor(fraction * |V|)`` test pairs, seeded, without
    replacement, every pair with the same chance; train is the rest of ``v``.

    Choosing reads ``v`` twice: once to count pairs by hash prefix, once for the prefix at the cut."""
    keyed = v.withColumn("h", _hash_key(seed))
    counts = _bucket_counts(keyed)
    n_test = int(math.floor(fraction * sum(n for _, n in counts) + 1e-9))
    cut = _find_cut(keyed.select("h", "i", "j"), counts, n_test)
    if cut is None:
        in_test = F.lit(False)
    else:
        in_test = F.struct("h", "i", "j") <= F.struct(
            F.lit(cut[0]).cast("bigint").alias("h"),
            F.lit(cut[1]).cast("bigint").alias("i"),
            F.lit(cut[2]).cast("bigint").alias("j"),
        )
    cols = [c for c in v.columns]
    test = keyed.where(in_test).select(*cols)
    train = keyed.where(~in_test).select(*cols)
    return train, test


def holdout_error(
    train: DataFrame, test: DataFrame, factors: DataFrame, rating: float = 5.0
) -> DataFrame:
    """Test error of a model: pairs whose row or column has no training pair, or that lack a
    vector, are cold and not scored."""
    rows = train.select("i").distinct().withColumn("_ri", F.lit(True))
    cols = train.select("j").distinct().withColumn("_rj", F.lit(True))
    t = test.select("i", "j", *(["rating"] if "rating" in test.columns else []))
    t = t.join(rows, "i", "left").join(cols, "j", "left")
    with_vec = attach_vectors(t, factors, how="left")
    r = F.col("rating") if "rating" in t.columns else F.lit(float(rating))
    warm = (
        F.col("_ri").isNotNull()
        & F.col("_rj").isNotNull()
        & F.col("w").isNotNull()
        & F.col("h").isNotNull()
    )
    err = r - dot(F.col("w"), F.col("h"))
    agg = with_vec.agg(
        F.count("*").alias("n_test"),
        F.count_if(warm).alias("n_scored"),
        F.sum(F.when(warm, err * err)).alias("sse"),
    )
    return agg.select(
        "n_test",
        "n_scored",
        (F.col("n_test") - F.col("n_scored")).alias("n_cold"),
        F.col("sse").cast("double").alias("sse"),
        F.when(F.col("n_scored") > 0, F.col("sse") / F.col("n_scored")).alias("mse"),
    )


def score_requests(requests: DataFrame, factors: DataFrame, one_based: bool = True) -> DataFrame:
    """Prediction per request with a repository; NULL and a cold status when a vector is missing.

    ``factors`` is ``(kind, id, vec)`` keyed like the requests (1-based when ``one_based``).
    """
    off = 0 if one_based else 1
    w = factors.where(F.col("kind") == "W").select(
        (F.col("id") + off).alias("user_idx"), F.col("vec").alias("w")
    )
    h = factors.where(F.col("kind") == "H").select(
        (F.col("id") + off).alias("repo_idx"), F.col("vec").alias("h")
    )
    r = requests.where(F.col("repo_idx").isNotNull()).select("request_id", "user_idx", "repo_idx")
    j = r.join(w, "user_idx", "left").join(h, "repo_idx", "left")
    status = (
        F.when(F.col("w").isNull() & F.col("h").isNull(), F.lit("cold_both"))
        .when(F.col("w").isNull(), F.lit("cold_user"))
        .when(F.col("h").isNull(), F.lit("cold_repo"))
        .otherwise(F.lit("ok"))
    )
    return j.select(
        "request_id",
        "user_idx",
        "repo_idx",
        F.when(F.col("w").isNotNull() & F.col("h").isNotNull(), dot(F.col("w"), F.col("h"))).alias(
            "prediction"
        ),
        status.alias("status"),
    )
