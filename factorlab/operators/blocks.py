"""Blocking of the interaction matrix into a d x d grid and the strata that train in parallel.

A stratum is a set of d blocks that share no row block and no column block; its blocks can be
updated at the same time without touching the same user or repository vector. Two schedules:

* ``latin`` (cyclic): in iteration ``it`` row block ``rb`` meets column block ``(rb + it) mod d``;
  every block is visited exactly once per d iterations.
* ``random``: a seeded random permutation of column blocks per iteration.

Blocks are contiguous id ranges (``floor(id / block_size)``), with the block size taken from
the extent ``max(id) + 1`` so that ids with gaps never reach block d.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlab.operators.profile import hashed_block, matrix_dims, whole_quotient
from factorlab.workspace import written

PAIR_BYTES = 64  # of memory per pair in a training task


def _range_of(c: Column, starts: tuple[tuple[int, int], ...]) -> Column:
    """The block of the last of ``(first id, block)`` whose id is not above ``c``, found by halving."""
    if len(starts) <= 1:
        return F.lit(starts[0][1] if starts else 0)
    half = len(starts) // 2
    return F.when(c < starts[half][0], _range_of(c, starts[:half])).otherwise(_range_of(c, starts[half:]))


@dataclass(frozen=True)
class Grid:
    """Which of ``d`` blocks an id belongs to: by equal id ranges, by ranges with ``starts`` that hold about
    equal numbers of pairs, or by hash when ``hashed``."""

    d: int
    row_block_size: int = 1
    col_block_size: int = 1
    hashed: bool = False
    row_starts: tuple[tuple[int, int], ...] = ()
    col_starts: tuple[tuple[int, int], ...] = ()

    @staticmethod
    def balanced(v: DataFrame, d: int) -> "Grid":
        """Grid for pair set ``v`` with about equal numbers of pairs in every row and every column of blocks."""
        starts: dict[str, list[tuple[int, int]]] = {"row": [], "col": []}
        for side, first, block in balanced_ranges(v, (d,)).select("side", "first_id", "block").orderBy("first_id").collect():
            starts[side].append((first, block))
        return Grid(d, row_starts=tuple(starts["row"]), col_starts=tuple(starts["col"]))

    @staticmethod
    def of(v: DataFrame, d: int) -> "Grid":
        """Grid for pair set ``v`` (one small aggregate job)."""
        r = matrix_dims(v, d).select("row_block_size", "col_block_size").collect()[0]
        return Grid(d, max(int(r[0] or 1), 1), max(int(r[1] or 1), 1))

    def row_block(self, c: Column) -> Column:
        if self.hashed:
            return hashed_block(c, "row", self.d)
        if self.row_starts:
            return _range_of(c, self.row_starts).cast("int")
        return whole_quotient(c, F.lit(self.row_block_size)).cast("int")

    def col_block(self, c: Column) -> Column:
        if self.hashed:
            return hashed_block(c, "col", self.d)
        if self.col_starts:
            return _range_of(c, self.col_starts).cast("int")
        return whole_quotient(c, F.lit(self.col_block_size)).cast("int")


def balanced_ranges(v: DataFrame, grids: tuple[int, ...]) -> DataFrame:
    """``d, side, block, first_id, last_id, n_ids, n_pairs`` for every ``d`` of ``grids``: id ranges with about
    equal numbers of pairs of the distinct pair set ``v``.

    An id with ``p`` pairs before it goes to block ``d p / |V|``, rounded down. An id is never split. ``p`` is
    summed over id ranges that several tasks hold, then within each of them.
    """
    sides = [v.groupBy(F.lit(side).alias("side"), F.col(key).alias("id")).agg(F.count("*").alias("n")) for side, key in (("row", "i"), ("col", "j"))]
    ranged = written(sides[0].union(sides[1]), "degrees").repartitionByRange("side", "id").withColumn("task", F.spark_partition_id())
    ranged = written(ranged, "degrees")
    earlier = Window.partitionBy("side").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = ranged.groupBy("side", "task").agg(F.sum("n").alias("held")).select(
        "side", "task", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"),
        F.sum("held").over(Window.partitionBy("side")).alias("total"),
    )
    within = Window.partitionBy("side", "task").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranged.withColumn("p", F.coalesce(F.sum("n").over(within), F.lit(0))).join(tasks, ["side", "task"])
    block = whole_quotient(F.col("d") * (F.col("p") + F.col("before")), F.col("total")).cast("int")
    return (
        placed.withColumn("d", F.explode(F.array(*[F.lit(d) for d in grids])))
        .groupBy("d", "side", block.alias("block"))
        .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.count("*").alias("n_ids"), F.sum("n").alias("n_pairs"))
    )


def fewest_blocks(v: DataFrame, rank: int, block_bytes: int, make_grid: Callable[[DataFrame, int], Grid] = Grid.balanced) -> int:
    """The smallest power of two ``d`` for which a task that trains one block of a ``d`` x ``d`` grid needs at
    most ``block_bytes`` for its pairs and vectors. A grid finer than the ids can't help further."""

    def most(blocked: DataFrame, counted: Column, *block: str) -> int:
        return blocked.groupBy(*block).agg(counted.alias("n")).agg(F.max("n")).first()[0] or 0

    d = 1
    while True:
        blocked = assign_blocks(v, grid=make_grid(v, d))
        ids = most(blocked, F.count_distinct("i"), "rb") + most(blocked, F.count_distinct("j"), "cb")
        if most(blocked, F.count("*"), "rb", "cb") * PAIR_BYTES + ids * 8 * (rank + 1) <= block_bytes or ids <= 2:
            return d
        d *= 2


def _lazy_sizes(v: DataFrame, d: int) -> tuple[Column, Column]:
    dims = matrix_dims(v, d)
    return dims.select("row_block_size").scalar(), dims.select("col_block_size").scalar()


def assign_blocks(v: DataFrame, d: int = 4, grid: Grid | None = None) -> DataFrame:
    """Pairs with their row block ``rb`` and column block ``cb``."""
    if grid is not None:
        rb, cb = grid.row_block(F.col("i")), grid.col_block(F.col("j"))
    else:
        rbs, cbs = _lazy_sizes(v, d)
        rb = whole_quotient(F.col("i"), rbs).cast("int")
        cb = whole_quotient(F.col("j"), cbs).cast("int")
    return v.withColumn("rb", rb).withColumn("cb", cb)


def grid_counts(blocked: DataFrame) -> DataFrame:
    """Pairs per non-empty block ``(rb, cb, n)``."""
    return blocked.groupBy("rb", "cb").agg(F.count("*").alias("n"))


def block_skew(v: DataFrame, d: int) -> DataFrame:
    """Per block of a ``d`` x ``d`` grid, empty ones too: ``d, rb, cb, n, max_col_degree, rounds``.

    ``rounds`` is the fewest groups of pairs that share no user and no repository, which is how many
    steps the block needs one after another.
    """
    blocked = assign_blocks(v, d)

    def most(key: str) -> DataFrame:
        return blocked.groupBy("rb", "cb", key).agg(F.count("*").alias("n")).groupBy("rb", "cb").agg(
            F.sum("n").alias("n"), F.max("n").alias(f"most_{key}")
        )

    cells = v.sparkSession.range(d * d).select(
        F.lit(d).alias("d"), whole_quotient(F.col("id"), F.lit(d)).cast("int").alias("rb"), (F.col("id") % d).cast("int").alias("cb")
    )
    zero = F.lit(0).cast("bigint")
    loads = cells.join(most("j"), ["rb", "cb"], "left").join(most("i").drop("n"), ["rb", "cb"], "left")
    return loads.select(
        "d", "rb", "cb", F.coalesce("n", zero).alias("n"), F.coalesce("most_j", zero).alias("max_col_degree"),
        F.coalesce(F.greatest("most_i", "most_j"), zero).alias("rounds"),
    )


# --- schedules --------------------------------------------------------------------------------


def latin_col_block(rb: Column, it: int | Column, d: int) -> Column:
    itc = it if isinstance(it, Column) else F.lit(it)
    return F.pmod(rb + itc, F.lit(d)).cast("int")


def latin_row_block(cb: Column, it: int | Column, d: int) -> Column:
    """The row block that meets column block ``cb`` in iteration ``it`` (inverse schedule)."""
    itc = it if isinstance(it, Column) else F.lit(it)
    return F.pmod(cb - itc, F.lit(d)).cast("int")


def random_permutations(d: int, iterations: int, seed: int) -> np.ndarray:
    """``perm[it, rb]`` = column block of row block ``rb`` in iteration ``it``; seeded."""
    rng = np.random.default_rng(seed)
    return np.stack([rng.permutation(d) for _ in range(iterations)]) if iterations else (
        np.zeros((0, d), dtype=np.int64)
    )


def strata_schedule(v: DataFrame, d: int = 4, iterations: int = 8, seed: int = 42) -> DataFrame:
    """Seeded random schedule ``(it, rb, cb, n)``: within an iteration ``cb`` is a permutation, whatever the
    data; ``n`` counts the pairs of the block."""
    perm = random_permutations(d, iterations, seed)
    rows = [(int(it), int(rb), int(perm[it, rb])) for it in range(iterations) for rb in range(d)]
    schedule = v.sparkSession.createDataFrame(rows, "it INT, rb INT, cb INT")
    counts = grid_counts(assign_blocks(v, d))  # d^2 rows at most
    return schedule.join(counts, ["rb", "cb"], "left").select("it", "rb", "cb", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def latin_schedule(spark: SparkSession, d: int = 4, iterations: int | None = None) -> DataFrame:
    """Cyclic schedule ``(it, rb, cb)`` for ``iterations`` (default 2d) iterations."""
    t = 2 * d if iterations is None else iterations
    grid = spark.range(t * d).select(
        (F.col("id") / F.lit(d)).cast("int").alias("it"), F.pmod("id", F.lit(d)).cast("int").alias("rb")
    )
    return grid.withColumn("cb", latin_col_block(F.col("rb"), F.col("it"), d))


def perm_col_block(rb: Column, perm: np.ndarray) -> Column:
    """Column block of ``rb`` under one permutation, as a literal lookup (no join)."""
    return F.element_at(F.array(*[F.lit(int(x)) for x in perm]), rb + 1)


def perm_row_block(cb: Column, perm: np.ndarray) -> Column:
    inverse = np.argsort(perm)
    return F.element_at(F.array(*[F.lit(int(x)) for x in inverse]), cb + 1)


def latin_coverage(spark: SparkSession, v: DataFrame, d: int = 4) -> DataFrame:
    """Cyclic schedule of 2d iterations with the pair count of every scheduled block."""
    counts = grid_counts(assign_blocks(v, d))
    sched = latin_schedule(spark, d)
    # ``counts`` has at most d^2 rows: a bounded side, broadcast.
    return sched.join(F.broadcast(counts), ["rb", "cb"], "left").select(
        "it", "rb", "cb", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.col("rb").alias("inverse_rb"),
    )


def stratum_filter(blocked: DataFrame, it: int, d: int, perm: np.ndarray | None = None) -> DataFrame:
    """Pairs of the blocks of iteration ``it``'s stratum (cyclic unless ``perm`` is given)."""
    want = latin_col_block(F.col("rb"), it, d) if perm is None else perm_col_block(F.col("rb"), perm)
    return blocked.where(F.col("cb") == want)


def stratum_update_counts(spark: SparkSession, v: DataFrame, d: int = 4, iterations: int | None = None) -> DataFrame:
    """Pairs per iteration under the cyclic schedule."""
    cov = latin_coverage(spark, v, d)
    if iterations is not None and iterations != 2 * d:
        counts = grid_counts(assign_blocks(v, d))
        cov = latin_schedule(spark, d, iterations).join(F.broadcast(counts), ["rb", "cb"], "left")
        cov = cov.withColumn("n", F.coalesce(F.col("n"), F.lit(0)))
    return cov.groupBy("it").agg(F.sum("n").cast("bigint").alias("n_updates"))


def factor_block_sizes(v: DataFrame, d: int = 4, it: int = 0) -> DataFrame:
    """Vectors per parallel block in iteration ``it``: W by row block, H by the row block its
    column block meets."""
    rbs, cbs = _lazy_sizes(v, d)
    w = v.select("i").distinct().select(
        F.lit("W").alias("kind"), whole_quotient(F.col("i"), rbs).cast("int").alias("b")
    )
    h = v.select("j").distinct().select(
        F.lit("H").alias("kind"),
        latin_row_block(whole_quotient(F.col("j"), cbs).cast("int"), it, d).alias("b"),
    )
    return w.unionByName(h).groupBy("kind", "b").agg(F.count("*").alias("n"))


def cogroup_block_shape(spark: SparkSession, v: DataFrame, d: int = 4, it: int = 0) -> DataFrame:
    """Per block b of iteration ``it``: stratum pairs, user vectors and repository vectors."""
    blocked = assign_blocks(v, d)
    pairs = stratum_filter(blocked, it, d).groupBy(F.col("rb").alias("b")).agg(
        F.count("*").alias("n_v")
    )
    sizes = factor_block_sizes(v, d, it)
    per_b = sizes.groupBy("b").agg(
        F.sum(F.when(F.col("kind") == "W", F.col("n"))).alias("n_w"),
        F.sum(F.when(F.col("kind") == "H", F.col("n"))).alias("n_h"),
    )
    base = spark.range(d).select(F.col("id").cast("int").alias("b"))
    # All three sides hold at most d rows.
    return (
        base.join(F.broadcast(pairs), "b", "left")
        .join(F.broadcast(per_b), "b", "left")
        .select(
            "b",
            F.coalesce("n_v", F.lit(0)).cast("bigint").alias("n_v"),
            F.coalesce("n_w", F.lit(0)).cast("bigint").alias("n_w"),
            F.coalesce("n_h", F.lit(0)).cast("bigint").alias("n_h"),
        )
    )
