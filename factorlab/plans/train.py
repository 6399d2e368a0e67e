"""Blocked parallel SGD: the training loop over strata.

One iteration is one Spark job:

1. keep the pairs of the iteration's stratum (a filter on the blocked pair table, which is
   written and partitioned by row block once; inside a partition pairs lie by diagonal, so the kept
   batches of other strata are skipped by their bounds);
2. tag the packed factor vectors with the block they meet (W by its row block, H by the row block that
   its column block is paired with) and place block ``b`` in partition ``b``;
3. ``cogroup`` pairs and vectors by block and run the NumPy kernel on each block, d blocks in
   d tasks at once;
4. write the new factors (a lineage cut that survives executor loss) every
   ``checkpoint_every`` iterations, which run as one chained job.

A block too large for one task is cut into ``parts`` x ``parts`` smaller ones, by a hash of the ids. Its iteration
then takes ``parts`` steps, and in each every part of its users meets another part of its repositories. So a
task holds a bounded number of pairs and vectors, and d * ``parts`` tasks run at once.

The driver keeps only scalars: the iteration number and the per-iteration error sums (d rows per
iteration). Everything is seeded (initial values, pair order, random strata), so a rerun, a
recomputed partition or another partitioning gives the same factors.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from factorlab.functions import half_vec
from factorlab.operators.blocks import (
    PAIR_BYTES,
    Grid,
    assign_blocks,
    fewest_blocks,
    grid_counts,
    perm_col_block,
    perm_row_block,
    random_permutations,
)
from factorlab.operators.factors import extend_with_side, init_factors
from factorlab.plans.inplace import BlocksInPlace
from factorlab.operators.sgd import PART_SCHEMA, StepParams, make_numbering, make_packing, make_part_kernel, make_unpacking
from factorlab.workspace import new_work_dir, remove_tree, written

HISTORY_SCHEMA = "it INT, sse DOUBLE, n_updates BIGINT, mse DOUBLE"
PART_BYTES = 64 << 20  # of pairs that a task trains at once
VECTOR_BYTES = 128 << 20  # of vectors that it holds
STEPS_PER_JOB = 4  # beyond them, a job of several iterations would leave too many copies of the vectors in shuffle files
LOAD_SCHEMA = "most_pairs BIGINT, most_updates BIGINT"
SAVED_SCHEMA = f"{HISTORY_SCHEMA}, {LOAD_SCHEMA}, ckpt INT, slot INT"  # with the checkpoint that holds the iteration


@dataclass
class TrainConfig:
    rank: int = 8
    blocks: int | None = 4  # per side of the grid; None: as few as keep a task within ``block_bytes``
    block_bytes: int = 512 << 20
    iterations: int | None = None  # default: epochs * blocks
    epochs: int = 10
    step: float = 0.001
    # decaying step (tau + t)^power at iteration t when step_tau is set; else the constant step
    step_tau: float | None = None
    step_power: float = -0.8
    reg: float = 0.02
    seed: int = 42
    schedule: str = "latin"  # or "random"
    freeze_side: bool = True
    half_precision: bool = False
    abs_tol: float | None = None
    rel_tol: float | None = None
    checkpoint_every: int = 4  # iterations per Spark job; each job ends with a checkpoint
    hashed_blocks: bool = False  # deal ids to blocks by hash, not by range: for outlying or skewed ids
    # Updates that a vector takes in one iteration; beyond them copies of it share the pairs. None: no copies.
    most_updates: int | None = None
    users_in_place: bool = False  # store packed blocks every iteration instead of shuffling user vectors
    balanced_blocks: bool = False  # cut ids into ranges with equal numbers of pairs, not of ids
    first_iteration: int = 0  # numbering of history rows (warm starts continue a run)

    def total_iterations(self) -> int:
        return self.iterations if self.iterations is not None else self.epochs * self.blocks

    def step_at(self, it: int) -> float:
        """Step of iteration ``it`` (counted from the run's first iteration)."""
        if self.step_tau is None:
            return self.step
        return float((self.step_tau + self.first_iteration + it) ** self.step_power)


@dataclass
class Watch:
    """Ends a run that has stopped improving on data it doesn't learn from.

    ``error`` measures factors ``(kind, id, vec)`` after every epoch. After ``patience`` epochs without a new
    least error the run ends. The factors of the epoch with the least error are its result; missing and
    infinite errors count as none.
    """

    error: Callable[[DataFrame], float | None]
    patience: int = 10


@dataclass
class TrainResult:
    factors: DataFrame
    history: DataFrame
    loads: DataFrame  # per iteration the most pairs that share an id, and the most updates of one vector or copy
    run_dir: str
    seconds: float
    iterations_run: int
    epochs: list[tuple[int, float | None, bool]] = field(default_factory=list)
    watched: list[tuple[int, float | None]] = field(default_factory=list)  # epochs from 1, with their errors


def _ensure_rating(v: DataFrame) -> DataFrame:
    if "rating" in v.columns:
        return v.select("i", "j", F.col("rating").cast("double").alias("rating"))
    return v.select("i", "j", F.lit(5.0).alias("rating"))


def parts_needed(v: DataFrame, grid: Grid, width: int) -> int:
    """Into how many parts the users and repositories of a block are cut, so that its tasks stay small."""
    most = grid_counts(assign_blocks(v, grid=grid)).agg(F.max("n")).first()[0] or 0
    ids = v.agg(F.approx_count_distinct("i") + F.approx_count_distinct("j")).first()[0]
    vectors = ids * 8 * (width + 1) / grid.d
    return max(1, math.ceil(vectors / VECTOR_BYTES), math.ceil(math.sqrt(most * PAIR_BYTES / PART_BYTES)))


def _part(block: Column, id_: Column, parts: int) -> Column:
    """The part of a block that an id belongs to, numbered over all blocks."""
    return block if parts == 1 else (block * parts + F.pmod(F.xxhash64(F.lit("part"), id_), F.lit(parts))).cast("int")


def block_pairs(v: DataFrame, grid: Grid, seed: int, most_updates: int | None = None, parts: int = 1) -> DataFrame:
    """Pairs with row block, column block, diagonal ``slot``, a seeded order key and the round of
    their block in which they are applied, partitioned by row block and sorted by slot. With ``parts``, the
    blocks are the smaller ones, and slots count the steps of an epoch."""
    d = grid.d
    keyed = v.select(
        "i",
        "j",
        "rating",
        _part(grid.row_block(F.col("i")), F.col("i"), parts).alias("rb"),
        _part(grid.col_block(F.col("j")), F.col("j"), parts).alias("cb"),
        F.xxhash64(F.lit("order"), F.lit(seed), F.col("i"), F.col("j")).alias("okey"),
    )
    apart = F.pmod(F.floor(F.col("cb") / parts) - F.floor(F.col("rb") / parts), F.lit(d)) * parts
    keyed = keyed.withColumn("slot", (apart + F.pmod(F.col("cb") - F.col("rb"), F.lit(parts))).cast("int"))
    schema = "i BIGINT, j BIGINT, rating DOUBLE, rb INT, cb INT, okey BIGINT, slot INT, round INT"
    return (
        keyed.groupBy("rb", "cb").applyInArrow(make_numbering(most_updates), schema)
        .repartitionById(d * parts, "rb")
        .sortWithinPartitions("slot")
    )


class PackedParts:
    """The state of a run as one row per part of a block, shuffled to the blocks of each step."""

    def __init__(self, grid: Grid, parts: int, half_precision: bool):
        self.grid, self.parts, self.half_precision = grid, parts, half_precision
        self.cached: DataFrame | None = None

    def pairs(self, blocked: DataFrame) -> DataFrame:
        self.cached = blocked.persist(StorageLevel.MEMORY_AND_DISK)
        return self.cached

    def start(self, factors: DataFrame) -> DataFrame:
        id_ = F.col("id")
        block = F.when(F.col("kind") == "W", self.grid.row_block(id_)).otherwise(self.grid.col_block(id_))
        placed = factors.select("kind", _part(block, id_, self.parts).alias("part"), "id", "vec")
        return placed.groupBy("kind", "part").applyInArrow(make_packing(self.half_precision), PART_SCHEMA)

    def step(self, pairs: DataFrame, state: DataFrame, it: int, turn: int, params: StepParams, perm: np.ndarray | None = None) -> DataFrame:
        """The packed rows after the ``turn``-th of the ``parts`` steps of iteration ``it``, plus one metric row per
        block and those that ``state`` already carried."""
        d, parts = self.grid.d, self.parts
        own = np.arange(d * parts)
        met = (own // parts + it) % d if perm is None else np.asarray(perm)[own // parts]
        partner = met * parts + (own + turn) % parts
        inside = F.col("slot") == it % d * parts + turn if perm is None else F.col("cb") == perm_col_block(F.col("rb"), partner)
        block = F.when(F.col("kind") == "H", perm_row_block(F.col("part"), partner)).otherwise(F.col("part"))
        rows = state.select(block.cast("int").alias("b"), *state.columns).repartitionById(d * parts, "b")
        now = pairs.where(inside).select(F.col("rb").alias("b"), "i", "j", "rating", "okey", "round")
        return now.groupBy("b").cogroup(rows.groupBy("b")).applyInArrow(make_part_kernel(params, it), PART_SCHEMA)

    def iterate(self, pairs: DataFrame, state: DataFrame, it: int, params: StepParams, perm: np.ndarray | None = None) -> DataFrame:
        for turn in range(self.parts):
            state = self.step(pairs, state, it, turn, params, perm)
        return state

    def store(self, state: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
        """The stored rows and what the iterations measured."""
        state.write.mode("overwrite").parquet(path)
        done = state.sparkSession.read.schema(PART_SCHEMA).parquet(path)
        measured = done.where(F.col("kind") == "M").select("it", "sse", "n", "most_pairs", "most_updates")
        return done.where(F.col("kind") != "M"), measured

    def factors(self, state: DataFrame) -> DataFrame:
        schema = f"kind STRING, id BIGINT, vec ARRAY<{'FLOAT' if self.half_precision else 'DOUBLE'}>"
        return state.where(F.col("kind") != "M").select("kind", "ids", "vec").mapInArrow(make_unpacking(self.half_precision), schema)

    def close(self) -> None:
        if self.cached is not None:
            self.cached.unpersist()


def _read_progress(spark: SparkSession, run_dir: str, layout: BlocksInPlace | PackedParts):
    """The last complete checkpoint of a run folder, its slot, the history up to it and its factors, or
    ``None``. A finished run has no checkpoint left; its factors are the saved ones."""
    try:
        saved = spark.read.schema(SAVED_SCHEMA).parquet(f"{run_dir}/history")
        last = saved.agg(F.max(F.struct("ckpt", "slot"))).first()[0]
    except AnalysisException:
        return None
    if last is None:
        return None
    rows = saved.where(F.col("ckpt") <= last.ckpt).orderBy("it").collect()
    try:
        factors = layout.factors(spark.read.parquet(f"{run_dir}/state/slot={last.slot}"))
    except AnalysisException:
        factors = written(spark.read.parquet(f"{run_dir}/factors").select("kind", "id", "vec"), "resumed")
    return last.ckpt, last.slot, [tuple(r)[:-2] for r in rows], factors


class BestEpoch:
    """Errors of a watched run, and the factors of its best epoch, kept below its folder."""

    SCHEMA = "epoch INT, error DOUBLE, best INT"

    def __init__(self, spark: SparkSession, run_dir: str, watch: Watch, epochs_done: int):
        self.spark, self.folder, self.watch = spark, f"{run_dir}/best", watch
        try:
            rows = spark.read.schema(self.SCHEMA).parquet(f"{self.folder}/errors").where(F.col("epoch") <= epochs_done)
            saved = rows.orderBy("epoch").collect() if epochs_done else []
        except AnalysisException:
            saved = []
        self.errors = [(row.epoch, row.error) for row in saved]
        self.best = saved[-1].best if saved else None

    def measure(self, epoch: int, factors: DataFrame) -> None:
        """Take the error of an epoch; a new least one saves its factors before it is noted."""
        error = self.watch.error(factors)
        error = error if error is not None and math.isfinite(error) else None
        least = min((e for _, e in self.errors if e is not None), default=math.inf)
        if error is not None and error < least:
            factors.write.mode("overwrite").parquet(f"{self.folder}/epoch={epoch}")
            self.best = epoch
        self.errors.append((epoch, error))
        row = self.spark.createDataFrame([(epoch, error, self.best)], self.SCHEMA)
        row.write.mode("append").parquet(f"{self.folder}/errors")

    def over(self) -> bool:
        return len(self.errors) - (self.best or 0) >= self.watch.patience

    def factors(self) -> DataFrame | None:
        return None if self.best is None else self.spark.read.parquet(f"{self.folder}/epoch={self.best}")


def train(
    spark: SparkSession,
    v: DataFrame,
    config: TrainConfig | None = None,
    *,
    init: DataFrame | None = None,
    side: DataFrame | None = None,
    side_width: int | None = None,
    run_dir: str | None = None,
    work_dir: str | None = None,
    resume: bool = False,
    stop_after: int | None = None,
    watch: Watch | None = None,
) -> TrainResult:
    """Learn W and H for pair set ``v`` (``i, j[, rating]``; rating 5 when absent).

    ``init`` gives start vectors ``(kind, id, vec)``; ids of ``v`` it lacks get seeded initial
    vectors. ``side`` (``j, feats``) appends ``side_width`` fixed side values to H (and zeros
    to W), which W then learns weights for. With ``resume`` the run continues from the last
    complete checkpoint in ``run_dir`` and stops where an unbroken run would. At half precision the
    factors are rounded from the start and come as 32-bit floats. ``stop_after`` ends the
    call after that many iterations. Its checkpoints are removed once the factors are saved. With ``watch``
    the result holds the factors of the best epoch.
    """
    cfg = config or TrainConfig()
    t0 = time.time()
    v = written(_ensure_rating(v), "train-pairs")  # parsed once, read by every step below
    run_dir = run_dir or new_work_dir(spark, "train", work_dir)
    make_grid = (lambda _, d: Grid(d, hashed=True)) if cfg.hashed_blocks else Grid.balanced if cfg.balanced_blocks else Grid.of
    if cfg.blocks is None:
        cfg = replace(cfg, blocks=fewest_blocks(v, cfg.rank + (side_width or 0), cfg.block_bytes, make_grid))
    d = cfg.blocks
    grid = make_grid(v, d)
    total = cfg.total_iterations()

    # Copies of a vector share all its pairs of an iteration, so these stay together.
    whole = cfg.users_in_place or cfg.most_updates is not None
    parts = 1 if whole else parts_needed(v, grid, cfg.rank + (side_width or 0))
    layout = BlocksInPlace(spark, grid, cfg.half_precision) if cfg.users_in_place else PackedParts(grid, parts, cfg.half_precision)

    progress = _read_progress(spark, run_dir, layout) if resume else None
    if progress is not None:
        last_ckpt, slot, history, factors = progress
        start = last_ckpt + 1
    else:
        history = []
        start, slot = 0, 1
        fresh = init_factors(v, cfg.rank, cfg.seed)
        if init is not None:
            given = init.select("kind", "id", "vec")
            keep = given.join(fresh.select("kind", "id"), ["kind", "id"], "left_semi")
            missing = fresh.join(given.select("kind", "id"), ["kind", "id"], "left_anti")
            factors = keep.unionByName(missing)
        else:
            factors = fresh
        if side is not None:
            factors = extend_with_side(factors, side, side_width)
        if cfg.half_precision:
            factors = factors.withColumn("vec", half_vec(F.col("vec")).cast("array<float>"))
    freeze = cfg.rank if (side is not None and cfg.freeze_side) else None
    params = StepParams(cfg.step, cfg.reg, freeze, cfg.half_precision, cfg.most_updates)
    perms = random_permutations(d, total, cfg.seed) if cfg.schedule == "random" else None

    blocked = layout.pairs(block_pairs(v, grid, cfg.seed, cfg.most_updates, parts))
    epochs = [_epoch_row(history, d, e) for e in range(start // d)]
    if epochs and _tolerance_hit(epochs, cfg):
        epochs[-1] = (*epochs[-1][:2], True)
    ran = 0
    it = start
    state = layout.start(factors)
    made = set()
    best = None if watch is None else BestEpoch(spark, run_dir, watch, it // d)
    try:
        while True:
            if best is not None and it and it % d == 0 and len(best.errors) < it // d:
                best.measure(it // d, layout.factors(state))
            stopped = (epochs and epochs[-1][2]) or (best is not None and best.over())
            if it >= total or stopped or (stop_after is not None and ran >= stop_after):
                break
            # One Spark job runs up to ``checkpoint_every`` chained iterations and ends with a
            # checkpoint; jobs never cross an epoch boundary when the run may stop there.
            chunk = 1 if cfg.users_in_place else min(cfg.checkpoint_every, total - it, max(1, STEPS_PER_JOB // parts) if parts > 1 else total)
            if cfg.abs_tol is not None or cfg.rel_tol is not None or watch is not None:
                chunk = min(chunk, d - it % d)
            if stop_after is not None:
                chunk = min(chunk, stop_after - ran)
            out = state
            for t in range(it, it + chunk):
                step_params = replace(params, step=cfg.step_at(t))
                out = layout.iterate(blocked, out, t, step_params, perms[t] if perms is not None else None)
            last_it = it + chunk - 1
            # Two slots take turns: the last complete checkpoint stays until the next one is.
            slot = 1 - slot
            path = f"{run_dir}/state/slot={slot}"
            made.add(path)
            state, measured = layout.store(out, path)
            # The d errors of an iteration are added in order, so that their sum is the same on any partitioning.
            in_order = F.aggregate(F.sort_array(F.collect_list("sse")), F.lit(0.0), lambda total, x: total + x)
            metrics = (
                measured.groupBy("it")
                .agg(in_order.alias("sse"), F.sum("n").alias("n"), F.max("most_pairs").alias("pairs"), F.max("most_updates").alias("updates"))
                .orderBy("it")
                .collect()
            )
            rows = []
            for m in metrics:
                sse, n = float(m["sse"] or 0.0), int(m["n"] or 0)
                rows.append((cfg.first_iteration + int(m["it"]), sse if n else None, n, sse / n if n else None, int(m["pairs"]), int(m["updates"])))
            history.extend(rows)
            spark.createDataFrame(rows, f"{HISTORY_SCHEMA}, {LOAD_SCHEMA}").select(
                "*", F.lit(last_it).alias("ckpt"), F.lit(slot).alias("slot")
            ).write.mode("append").parquet(f"{run_dir}/history")
            ran += chunk
            it += chunk
            while len(epochs) < it // d or (it == total and len(epochs) * d < it):
                epochs.append(_epoch_row(history, d, len(epochs)))
                if _tolerance_hit(epochs, cfg):
                    epochs[-1] = (*epochs[-1][:2], True)
        factors = layout.factors(state)
        if best is not None and best.best is not None:
            factors = best.factors()
        final = f"{run_dir}/factors"
        factors.write.mode("overwrite").partitionBy("kind").parquet(final)
    finally:
        layout.close()
    hist_df = spark.createDataFrame(history, f"{HISTORY_SCHEMA}, {LOAD_SCHEMA}")
    hist_df.write.mode("overwrite").parquet(f"{run_dir}/history_table")
    result_factors = spark.read.schema(factors.schema).parquet(final).select("kind", "id", "vec")
    for path in made if watch is None else ():  # a watched run may go on from its last epoch, not its best
        remove_tree(spark, path)
    return TrainResult(
        factors=result_factors,
        history=spark.read.parquet(f"{run_dir}/history_table").select("it", "sse", "n_updates", "mse"),
        loads=spark.read.parquet(f"{run_dir}/history_table").select("it", "most_pairs", "most_updates"),
        run_dir=run_dir,
        seconds=time.time() - t0,
        iterations_run=ran,
        epochs=epochs,
        watched=[] if best is None else best.errors,
    )


def epoch_seconds(v: DataFrame, config: TrainConfig) -> tuple[float, int]:
    """Seconds and pair updates of one epoch over ``v``. Every step of an iteration stores its factors, and the
    ones before it are removed. Blocking the pairs and making the first factors come before the clock starts."""
    spark, v = v.sparkSession, _ensure_rating(v)
    grid = Grid.of(v, config.blocks)
    layout = PackedParts(grid, parts_needed(v, grid, config.rank), config.half_precision)
    blocked = layout.pairs(block_pairs(v, grid, config.seed, config.most_updates, layout.parts))
    updates = 0
    path = new_work_dir(spark, "throughput")
    try:
        blocked.count()
        state, _ = layout.store(layout.start(init_factors(v, config.rank, config.seed)), path)
        begin = time.perf_counter()
        for it in range(config.blocks):
            params = StepParams(config.step_at(it), config.reg, most_updates=config.most_updates)
            for turn in range(layout.parts):
                before, path = path, new_work_dir(spark, "throughput")
                state, measured = layout.store(layout.step(blocked, state, it, turn, params), path)
                updates += measured.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
                remove_tree(spark, before)
        seconds = time.perf_counter() - begin
    finally:
        layout.close()
        remove_tree(spark, path)
    return seconds, updates


def _epoch_row(history: list[tuple], d: int, e: int) -> tuple[int, float | None, bool]:
    rows = history[e * d : (e + 1) * d]
    sse = sum(r[1] for r in rows if r[1] is not None)
    n = sum(r[2] for r in rows)
    return e, (sse / n if n else None), False


def _tolerance_hit(epochs: list[tuple[int, float | None, bool]], cfg: TrainConfig) -> bool:
    if len(epochs) < 2 or (cfg.abs_tol is None and cfg.rel_tol is None):
        return False
    prev, cur = epochs[-2][1], epochs[-1][1]
    if prev is None or cur is None or not np.isfinite(prev) or not np.isfinite(cur):
        return False
    delta = abs(cur - prev)
    return (cfg.abs_tol is not None and delta <= cfg.abs_tol) or (
        cfg.rel_tol is not None and delta <= cfg.rel_tol * prev
    )
