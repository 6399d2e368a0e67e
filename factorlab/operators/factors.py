"""Factor tables ``(kind, id, vec)``: seeded initialization, side features, update sums.

``kind`` is ``'W'`` for user vectors (``id`` = row ``i``) and ``'H'`` for repository vectors
(``id`` = column ``j``). Vectors are ``ARRAY<DOUBLE>``.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlab.functions import dot, seeded_uniform, vec_zeros

# Initial values are drawn from [INIT_LOWER, INIT_UPPER): small positive numbers well inside
# the normal range of half precision.
INIT_LOWER = 0.000610352
INIT_UPPER = INIT_LOWER * 10


def init_vectors(ids: DataFrame, kind: str, k: int, seed: int, id_col: str = "id") -> DataFrame:
    """One seeded vector of ``k`` values per id; the same seed gives the same values anywhere."""
    vec = F.transform(
        F.sequence(F.lit(0), F.lit(k - 1)),
        lambda f: seeded_uniform(
            F.lit(kind), F.lit(seed), F.col(id_col), f, lower=INIT_LOWER, upper=INIT_UPPER
        ),
    )
    return ids.select(F.lit(kind).alias("kind"), F.col(id_col).alias("id"), vec.alias("vec"))


def init_factors(v: DataFrame, k: int, seed: int = 42) -> DataFrame:
    """Initial factors for every distinct row and column of the pair set, and no other id."""
    w = init_vectors(v.select(F.col("i").alias("id")).distinct(), "W", k, seed)
    h = init_vectors(v.select(F.col("j").alias("id")).distinct(), "H", k, seed)
    return w.unionByName(h)


def kind_counts(factors: DataFrame) -> DataFrame:
    return factors.groupBy("kind").agg(F.count("*").alias("n"))


def append_side(h: DataFrame, side: DataFrame, width: int) -> DataFrame:
    """H rows with side features appended: ``(id, vec, has_side)``; zeros where none.

    ``side`` is ``(j, feats)``; the join is an ordinary equi-join on the repository id, so Spark
    broadcasts the side table only when its measured size allows.
    """
    s = side.select(F.col("j").alias("id"), "feats")
    joined = h.join(s, "id", "left")
    return joined.select(
        "id",
        F.concat(F.col("vec"), F.coalesce(F.col("feats"), vec_zeros(width))).alias("vec"),
        F.col("feats").isNotNull().alias("has_side"),
    )


def extend_with_side(factors: DataFrame, side: DataFrame, width: int) -> DataFrame:
    """Factors for side-data training: H gets the side values, W gets ``width`` zeros."""
    w = factors.where(F.col("kind") == "W").select(
        "kind", "id", F.concat(F.col("vec"), vec_zeros(width)).alias("vec")
    )
    h = append_side(factors.where(F.col("kind") == "H"), side, width).select(
        F.lit("H").alias("kind"), "id", "vec"
    )
    return w.unionByName(h)


def side_missing(v: DataFrame, side: DataFrame) -> DataFrame:
    """Columns of the pair set without side features, with their pair counts."""
    per_j = v.groupBy("j").agg(F.count("*").alias("n_pairs"))
    return per_j.join(side.select("j"), "j", "left_anti")


def attach_vectors(pairs: DataFrame, factors: DataFrame, how: str = "inner") -> DataFrame:
    """Pairs with ``w`` (vector of row ``i``) and ``h`` (vector of column ``j``).

    Two equi-joins; adaptive execution turns either into a broadcast when the factor side is
    measured small and splits a skewed column (a hot repository) across tasks otherwise.
    """
    w = factors.where(F.col("kind") == "W").select(F.col("id").alias("i"), F.col("vec").alias("w"))
    h = factors.where(F.col("kind") == "H").select(F.col("id").alias("j"), F.col("vec").alias("h"))
    return pairs.join(w, "i", how).join(h, "j", how)


def update_sums(
    pairs: DataFrame, factors: DataFrame, step: float = 0.03, reg: float = 0.02, by: str = "i"
) -> DataFrame:
    """Per row (``by='i'``) or column (``by='j'``): the elementwise sum of the SGD update
    vectors of its pairs, all computed from the given vectors (no pair sees another's update).

    For a row the update of pair ``(i, j)`` is ``-s(-2e h + 2 reg w)``, for a column
    ``-s(-2e w + 2 reg h)``, with ``e = rating - w.h``.
    """
    p = attach_vectors(pairs, factors)
    rating = F.col("rating") if "rating" in pairs.columns else F.lit(5.0)
    p = p.withColumn("e", rating - dot(F.col("w"), F.col("h")))
    own, other = ("w", "h") if by == "i" else ("h", "w")
    upd = F.zip_with(
        F.col(own),
        F.col(other),
        lambda a, b: F.lit(-step) * (F.lit(-2.0) * F.col("e") * b + F.lit(2.0 * reg) * a),
    )
    # Summarizer.sum is a JVM aggregate with a map-side partial step: a hot id is summed
    # inside each map task before the shuffle.
    summed = p.groupBy(by).agg(Summarizer.sum(array_to_vector(upd)).alias("s"))
    return summed.select(by, vector_to_array(F.col("s")).alias("vec"))
