"""Blocking and schedules on hand-made grids."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from factorlab.jobs.inputs import pairs
from factorlab.operators import blocks as B
from factorlab.workspace import written


@pytest.fixture(scope="module")
def v(spark, sf0001):
    return written(pairs(spark, sf0001), "pairs")


def test_grid4_latin_schedule_covers_every_block_once(spark):
    v = spark.createDataFrame([(i, j) for i in range(4) for j in range(4)], "i BIGINT, j BIGINT")
    cov = B.latin_coverage(spark, v, d=2).collect()
    assert all(r["n"] == 4 for r in cov)
    epoch = {(r["rb"], r["cb"]) for r in cov if r["it"] < 2}
    assert epoch == {(0, 0), (0, 1), (1, 0), (1, 1)}
    counts = {r["it"]: r["n_updates"] for r in B.stratum_update_counts(spark, v, d=2).collect()}
    assert counts == {0: 8, 1: 8, 2: 8, 3: 8}


def test_ids_with_gaps_never_reach_block_d(spark):
    v = spark.createDataFrame([(0, 0), (1, 1), (2, 2), (97, 97)], "i BIGINT, j BIGINT")
    rows = B.assign_blocks(v, 4).collect()
    assert max(r["rb"] for r in rows) < 4 and max(r["cb"] for r in rows) < 4


def test_empty_stratum_keeps_its_row(spark):
    v = spark.createDataFrame([(0, 0), (1, 1)], "i BIGINT, j BIGINT")
    counts = {r["it"]: r["n_updates"] for r in B.stratum_update_counts(spark, v, d=2).collect()}
    assert counts == {0: 2, 1: 0, 2: 2, 3: 0}


def test_random_schedule_is_a_seeded_permutation(spark, v):
    a = B.strata_schedule(v, 5, 6, seed=3).select("it", "rb", "cb").collect()
    b = B.strata_schedule(v, 5, 6, seed=3).select("it", "rb", "cb").collect()
    assert a == b
    for it in range(6):
        assert sorted(r["cb"] for r in a if r["it"] == it) == list(range(5))
    perm = B.random_permutations(5, 1, 3)[0]
    df = spark.range(5).select(F.col("id").cast("int").alias("rb"))
    back = df.select(B.perm_row_block(B.perm_col_block(F.col("rb"), perm), perm).alias("x")).collect()
    assert [r["x"] for r in back] == list(range(5))
    assert np.array_equal(np.sort(perm), np.arange(5))


def test_blocks_of_the_largest_ids(spark):
    top = 2**63 - 2
    v = spark.createDataFrame([(a, b) for a in (0, 5, top // 2, top) for b in (1, top)], "i BIGINT, j BIGINT")
    rows = B.assign_blocks(v, 4).collect()
    assert {(r["rb"], r["cb"]) for r in rows} <= {(a, b) for a in range(4) for b in range(4)}
    assert {r["rb"] for r in rows if r["i"] == top} == {3}
    assert sum(r["n_updates"] for r in B.stratum_update_counts(spark, v, 4, 4).collect()) == v.count()


def test_schedule_counts_the_pairs_of_each_block(v):
    counts = {(r.rb, r.cb): r.n for r in B.grid_counts(B.assign_blocks(v, 4)).collect()}
    schedule = B.strata_schedule(v, 4, 8).collect()
    assert len(schedule) == 32 and all(r.n == counts.get((r.rb, r.cb), 0) for r in schedule)


def test_balanced_grid_spreads_pairs(spark):
    """Half of all pairs belong to a tenth of the users, who come first."""
    v = spark.range(20_000).select(F.when(F.col("id") % 2 == 0, F.col("id") % 100).otherwise(F.col("id") % 1000).alias("i"), F.col("id").alias("j"))
    loads = {}
    for name, grid in (("equal", B.Grid.of(v, 8)), ("balanced", B.Grid.balanced(v, 8))):
        loads[name] = B.assign_blocks(v, grid=grid).groupBy("rb").count().agg(F.max("count")).first()[0]
    assert loads["balanced"] <= 1.5 * 20_000 / 8 < loads["equal"]


def test_planned_grid_keeps_blocks_within_memory(v):
    n, m = v.select("i").distinct().count(), v.select("j").distinct().count()
    assert B.fewest_blocks(v, 8, 10**9) == 1
    d = B.fewest_blocks(v, 8, 10_000)
    blocked = B.assign_blocks(v, grid=B.Grid.balanced(v, d))
    assert 1 < d < max(n, m) and blocked.groupBy("rb", "cb").count().agg(F.max("count")).first()[0] * B.PAIR_BYTES <= 10_000
