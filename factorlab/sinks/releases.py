"""Publish models so that readers always get user factors, repository factors and history of one run.

A release is complete before anyone can see it: its tables are written into a folder of their own, and
only then one row in the list of releases names them. The list grows by whole files, so a reader finds
that row or doesn't. Whatever a writer leaves behind when it stops halfway is named by no row. Releases
are never changed, so readers of an earlier one can finish.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

LIST_SCHEMA = "run_id STRING, saved_ts TIMESTAMP, content STRING, version INT, batch STRING"
FACTOR_SCHEMA = "run_id STRING, kind STRING, idx BIGINT, vec ARRAY<DOUBLE>"
HISTORY_SCHEMA = "run_id STRING, iteration INT, sse DOUBLE, n_updates BIGINT, mse DOUBLE"


def listed(spark: SparkSession, path: str) -> DataFrame:
    """All releases below ``path``, also superseded ones."""
    try:
        return spark.read.schema(LIST_SCHEMA).parquet(f"{path}/list")
    except AnalysisException:
        return spark.createDataFrame([], LIST_SCHEMA)


def _content(*columns: str) -> Column:
    """A number that tells the rows of a group apart from other rows, in whatever order they come."""
    return F.concat_ws(":", F.count("*"), F.bit_xor(F.xxhash64(*columns)), F.sum(F.xxhash64(F.lit(1), *columns).cast("decimal(38)")))


def publish(factors: DataFrame, history: DataFrame, saved: DataFrame, path: str) -> int:
    """Publish the runs in ``saved(run_id, saved_ts)`` below ``path``; returns how many were new or changed.

    ``factors`` is ``(run_id, kind, idx, vec)``, ``history`` ``(run_id, iteration, sse, n_updates, mse)``;
    both must be stored. A run that is already published with the same content is left as it is.
    """
    spark = factors.sparkSession
    tables = {"factors": (factors, "kind", "idx", "vec"), "history": (history, "iteration", "sse", "n_updates", "mse")}
    found = saved.select("run_id", "saved_ts")
    for name, (table, *columns) in tables.items():
        found = found.join(table.groupBy("run_id").agg(_content(*columns).alias(name)), "run_id")
    found = found.select("run_id", "saved_ts", F.concat_ws(" ", "factors", "history").alias("content"))
    known = listed(spark, path).groupBy("run_id").agg(F.max(F.struct("version", "content", "saved_ts")).alias("last"))
    same = F.equal_null(F.struct("content", "saved_ts"), F.struct("last.content", "last.saved_ts"))
    batch = uuid.uuid4().hex
    new = found.join(known, "run_id", "left").where(~same).select(
        "run_id", "saved_ts", "content", (F.coalesce("last.version", F.lit(0)) + 1).alias("version"), F.lit(batch).alias("batch")
    )
    new.coalesce(1).write.parquet(f"{path}/batches/{batch}/runs")
    new = spark.read.schema(LIST_SCHEMA).parquet(f"{path}/batches/{batch}/runs")
    count = new.count()
    if count:
        for name, (table, *columns) in tables.items():
            table.join(new.select("run_id"), "run_id", "left_semi").select("run_id", *columns).write.parquet(f"{path}/batches/{batch}/{name}")
        new.coalesce(1).write.mode("append").parquet(f"{path}/list")
    return count


def read_release(spark: SparkSession, path: str, run_id: str | None = None) -> tuple[str, DataFrame, DataFrame] | None:
    """``(run_id, factors, history)`` of a published run, or of the one saved last; ``None`` without any."""
    releases = listed(spark, path)
    if run_id is not None:
        releases = releases.where(F.col("run_id") == run_id)
    last = releases.groupBy("run_id").agg(F.max(F.struct("version", "saved_ts", "batch")).alias("r"))
    found = last.orderBy(F.col("r.saved_ts").desc(), F.col("run_id").desc()).first()
    if found is None:
        return None
    read = lambda name, schema: spark.read.schema(schema).parquet(f"{path}/batches/{found.r.batch}/{name}").where(
        F.col("run_id") == found.run_id
    ).drop("run_id")
    return found.run_id, read("factors", FACTOR_SCHEMA), read("history", HISTORY_SCHEMA)
