"""Factor blocks that stay in place: user vectors are stored by row block and never shuffled.

An iteration pairs every row block with one column block, and the next iteration with another. So only
the repositories' vectors have to move. Here the vectors of a block are packed: one row holds a row
block's ids and its vectors as one matrix, next to those of the column block that it met last. The rows are
stored in buckets, one per row block, and so are the pairs. The next iteration reads the users' half
from the same bucket, sends the ``d`` packed column blocks to their new partners, and meets the pairs
without another exchange.

Every iteration stores its rows, so this layout suits models whose user vectors take longer to move than
to write. Results equal those of training with shuffled parts, where no block is cut.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.operators.blocks import Grid, latin_row_block, perm_col_block, perm_row_block
from factorlab.operators.sgd import StepParams, make_packed_kernel, packed_schema
from factorlab.workspace import new_work_dir, remove_tree


def bucket_keys(spark: SparkSession, d: int) -> list[int]:
    """For each of ``d`` buckets a number that belongs to it, so that every block has a bucket of its own."""
    number = F.col("id").cast("int")
    tried = spark.range(64 * d).select(number.alias("key"), F.pmod(F.hash(number), F.lit(d)).alias("bucket"))
    return [row.key for row in tried.groupBy("bucket").agg(F.min("key").alias("key")).orderBy("bucket").collect()]


class BlocksInPlace:
    """The state of a run as ``d`` packed rows, and its pairs in the same buckets."""

    def __init__(self, spark: SparkSession, grid: Grid, half_precision: bool):
        self.spark, self.grid = spark, grid
        self.keys = bucket_keys(spark, grid.d)
        self.schema = packed_schema(half_precision)
        self.tables: list[str] = []
        self.inputs = [new_work_dir(spark, "blocks-in-place") for _ in range(2)]

    def key(self, block: Column) -> Column:
        return F.element_at(F.array(*[F.lit(k) for k in self.keys]), block + 1)

    def bucketed(self, rows: DataFrame, path: str, *order: str) -> DataFrame:
        """``rows`` stored at ``path`` by bucket and read back."""
        name = f"factorlab_{uuid.uuid4().hex}"
        writer = rows.write.mode("overwrite").format("parquet").option("path", path).bucketBy(self.grid.d, "key")
        (writer.sortBy(*order) if order else writer).saveAsTable(name)
        self.tables.append(name)
        return self.spark.table(name)

    def pairs(self, blocked: DataFrame) -> DataFrame:
        """Blocked pairs, each bucket sorted by the iteration that uses them."""
        return self.bucketed(blocked.withColumn("key", self.key(F.col("rb"))), self.inputs[0], "slot")

    def start(self, factors: DataFrame) -> DataFrame:
        """Packed rows of ``factors(kind, id, vec)``; row block b lies beside column block b."""
        rows = self.spark.range(self.grid.d).select(F.col("id").cast("int").alias("cb"))
        for half, block in (("w", self.grid.row_block), ("h", self.grid.col_block)):
            own = factors.where(F.col("kind") == half.upper()).groupBy(block(F.col("id")).alias("cb"))
            vectors = own.agg(F.sort_array(F.collect_list(F.struct("id", "vec"))).alias("v")).select(
                "cb", F.col("v.id").alias(f"{half}_ids"), F.flatten("v.vec").alias(half)
            )
            rows = rows.join(vectors, "cb", "left")
        empty = [F.coalesce(c, F.array()).alias(c) for c in ("w_ids", "w", "h_ids", "h")]
        return self.bucketed(rows.select(self.key(F.col("cb")).alias("key"), "cb", *empty), self.inputs[1])

    def iterate(self, pairs: DataFrame, state: DataFrame, it: int, params: StepParams, perm: np.ndarray | None = None) -> DataFrame:
        """The packed rows after iteration ``it``."""
        partner = latin_row_block(F.col("cb"), it, self.grid.d) if perm is None else perm_row_block(F.col("cb"), perm)
        moved = state.select(self.key(partner).alias("key"), "cb", "h_ids", "h")
        rows = state.select("key", "w_ids", "w").join(moved.hint("shuffle_hash"), "key")
        inside = F.col("slot") == it % self.grid.d if perm is None else F.col("cb") == perm_col_block(F.col("rb"), perm)
        met = pairs.where(inside).select("key", "i", "j", "rating", "okey", "round")
        return met.groupBy("key").cogroup(rows.groupBy("key")).applyInArrow(make_packed_kernel(params, it), self.schema)

    def store(self, state: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
        """The stored rows and what the iteration measured."""
        done = self.bucketed(state, path)
        return done, done.select("it", "sse", "n", "most_pairs", "most_updates")

    def factors(self, state: DataFrame) -> DataFrame:
        return unpacked(state)

    def close(self) -> None:
        """Forget the tables of this run, and remove those that no resumed run needs."""
        for name in self.tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        for path in self.inputs:
            remove_tree(self.spark, path)


def unpacked(state: DataFrame) -> DataFrame:
    """One row per vector, ``kind, id, vec``, of packed rows."""

    def vectors(half: str) -> DataFrame:
        width = (F.size(half) / F.greatest(F.size(f"{half}_ids"), F.lit(1))).cast("int")
        one = lambda id_, at: F.struct(F.lit(half.upper()).alias("kind"), id_.alias("id"), F.slice(half, at * width + 1, width).alias("vec"))
        return state.select(F.inline(F.transform(f"{half}_ids", one)))

    return vectors("w").union(vectors("h"))
