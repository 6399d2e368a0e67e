"""Vectors for users that a saved model lacks, from their own pairs, with repository vectors fixed.

For one user this is a ridge regression: the vector ``w`` that minimises the squared errors of its pairs
plus ``reg * |w|^2`` per pair. It needs only two sums over the user's repositories, ``h h^T`` and ``h``,
which Spark adds up before and after the shuffle. So a user with very many repositories costs no
task more than one row, and each user is solved alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlab.functions import vec_zeros


def fold_in(pairs: DataFrame, repos: DataFrame, rank: int, reg: float = 0.02, rating: float = 5.0) -> DataFrame:
    """``user_idx, n, vec`` for every user of the distinct ``pairs(user_idx, repo_idx)``.

    ``repos(repo_idx, h)`` are the fixed vectors of length ``rank``. ``n`` counts the user's repositories
    that have one; without any, ``vec`` is NULL.
    """
    h = F.coalesce("h", vec_zeros(rank))
    products = F.flatten(F.transform(h, lambda a: F.transform(h, lambda b: a * b)))
    sums = (
        pairs.join(repos, "repo_idx", "left")
        .select("user_idx", "h", array_to_vector(F.concat(products, h)).alias("terms"))
        .groupBy("user_idx")
        .agg(F.count("h").alias("n"), Summarizer.sum(F.col("terms")).alias("terms"))
    )

    @F.pandas_udf("array<double>")
    def solve(terms: pd.Series, n: pd.Series) -> pd.Series:
        t = np.stack(terms.to_list())
        penalty = reg * np.maximum(n.to_numpy(), 1)[:, None, None] * np.eye(rank)
        left, right = t[:, : rank * rank].reshape(-1, rank, rank) + penalty, rating * t[:, rank * rank :]
        return pd.Series(list(np.linalg.solve(left, right[:, :, None])[:, :, 0]))

    return sums.select(
        "user_idx", "n", F.when(F.col("n") > 0, solve(vector_to_array("terms"), "n")).alias("vec")
    )
