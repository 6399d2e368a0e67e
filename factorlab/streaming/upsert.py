"""An upsert table for streaming sinks, exactly once per micro-batch.

Each micro-batch writes its changed rows into its own partition ``batch_id=N``, replacing that
partition if the batch is replayed after a failure, so a replay never double counts. The current
table is, per key, the row of the highest batch id. Readers see only batches that finished:
Spark writes a partition with its commit protocol, and offsets of a batch are committed to the
stream checkpoint only after ``foreachBatch`` returns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class UpsertLog:
    def __init__(self, path: str, keys: Sequence[str]):
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/batch_id={int(batch_id)}")

    def raw(self, spark: SparkSession, upto: int | None = None) -> DataFrame | None:
        """All written rows with their ``batch_id`` (those of batches ``<= upto`` if given), or
        ``None`` before the first batch."""
        try:
            rows = spark.read.parquet(self.path)
        except AnalysisException:
            return None
        return rows if upto is None else rows.where(F.col("batch_id") <= F.lit(int(upto)))

    def current(
        self, spark: SparkSession, upto: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame | None:
        """Latest row per key (as of batch ``upto`` if given; only for the keys in ``keys`` if
        given), or ``None`` before the first batch."""
        raw = self.raw(spark, upto)
        if raw is None:
            return None
        if keys is not None:
            raw = raw.join(keys.select(*self.keys), self.keys, "left_semi")
        values = [c for c in raw.columns if c not in self.keys and c != "batch_id"]
        latest = raw.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col("batch_id")).alias("_row")
        )
        return latest.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def stream_path(path: str) -> str:
    """A path the file stream source accepts: a folder as is; a single file as a one-file glob
    (the source lists a folder or a glob, not a bare file)."""
    p = path.rstrip("/")
    if any(ch in p for ch in "*?[{"):
        return p
    return p[:-1] + f"[{p[-1]}]"
