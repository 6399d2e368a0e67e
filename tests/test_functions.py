"""Column functions: binary16 rounding, dot products, seeded uniforms."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from factorlab.functions import dot, half, seeded_uniform


def test_half_equals_numpy_float16(spark):
    rng = np.random.default_rng(7)
    # fixed extremes: zero, smallest subnormal, near the smallest normal, one, largest finite,
    # the rounding boundary to infinity and beyond it
    fixed = [0.0, 2.0**-24, 6.1e-5, 1.0, 65504.0, 65519.99, 65520.0, 70000.0, -70000.0, 2.0**-26, 3 * 2.0**-25]
    values = fixed + list(rng.normal(0, 1, 2000)) + list(rng.normal(0, 1e-5, 500)) + list(rng.normal(0, 3e4, 500))
    df = spark.createDataFrame([(float(x),) for x in values], "x DOUBLE")
    got = [r[0] for r in df.select(half(F.col("x"))).collect()]
    want = np.asarray(values, dtype=np.float64).astype(np.float16).astype(np.float64)
    np.testing.assert_array_equal(np.asarray(got), want)


def test_half_keeps_specials_and_is_idempotent(spark):
    df = spark.createDataFrame([(float("nan"),), (float("inf"),), (float("-inf"),), (0.123456,)], "x DOUBLE")
    rows = df.select(half(F.col("x")).alias("a"), half(half(F.col("x"))).alias("b")).collect()
    assert np.isnan(rows[0]["a"]) and rows[1]["a"] == float("inf") and rows[2]["a"] == float("-inf")
    assert rows[3]["a"] == rows[3]["b"]


def test_dot_and_seeded_uniform(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0], [4.0, 5.0, 6.0], 5)], "a ARRAY<DOUBLE>, b ARRAY<DOUBLE>, id BIGINT")
    r = df.select(
        dot(F.col("a"), F.col("b")).alias("d"),
        seeded_uniform(F.lit("W"), F.lit(1), F.col("id"), lower=2.0, upper=3.0).alias("u"),
    ).collect()[0]
    assert r["d"] == 32.0
    assert 2.0 <= r["u"] < 3.0
    again = df.repartition(3).select(seeded_uniform(F.lit("W"), F.lit(1), F.col("id"), lower=2.0, upper=3.0)).collect()[0][0]
    assert again == r["u"]
