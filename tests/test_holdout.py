"""The exact seeded holdout against a brute-force choice of the smallest keys."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from data_folders import data_dir
from factorlab.jobs.inputs import pairs
from factorlab.operators.evaluate import _bucket_counts, _find_cut, holdout_split


def test_holdout_is_exact_disjoint_and_partition_free(spark):
    v = pairs(spark, data_dir("sf0.01")).cache()
    n = v.count()
    train, test = holdout_split(v, 0.1, 42)
    t = {(r["i"], r["j"]) for r in test.collect()}
    tr = {(r["i"], r["j"]) for r in train.collect()}
    allp = {(r["i"], r["j"]) for r in v.collect()}
    assert len(t) == math.floor(0.1 * n) and not t & tr and t | tr == allp
    _, test2 = holdout_split(v.repartition(3, "j"), 0.1, 42)
    assert {(r["i"], r["j"]) for r in test2.collect()} == t
    _, other = holdout_split(v, 0.1, 7)
    assert {(r["i"], r["j"]) for r in other.collect()} != t


def test_cut_key_matches_brute_force(spark):
    v = pairs(spark, data_dir("sf0.001"))
    keyed = v.withColumn("h", F.xxhash64(F.lit("holdout"), F.lit(42), "i", "j")).select("h", "i", "j")
    rows = sorted((r["h"], r["i"], r["j"]) for r in keyed.collect())
    for rank in (1, 17, len(rows) // 2, len(rows)):
        assert _find_cut(keyed, _bucket_counts(keyed), rank) == rows[rank - 1]


def test_choosing_reads_the_pairs_twice(spark, tmp_path):
    """Counts the rows that jobs read from the stored pairs while the holdout is chosen."""
    spark.range(20_000).selectExpr("id % 300 AS i", "id AS j").write.parquet(str(tmp_path / "pairs"))
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    v = spark.read.parquet(str(tmp_path / "pairs")).mapInArrow(counted, "i BIGINT, j BIGINT")
    _, test = holdout_split(v, 0.1, 42)
    assert read.value == 2 * 20_000
    assert test.count() == 2_000
