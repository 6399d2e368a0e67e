"""Structured Streaming over the feedback log and the request log.

All streams read with a declared schema from a file source and keep their offsets and operator
state in a checkpoint folder, so a restarted query continues where it stopped without counting
a delivery twice:

* ``ingest``: per valid event its first delivery, kept in Spark's streaming state keyed by
  ``event_id``; the pairs a micro-batch touches are recomputed and upserted into the interaction
  table; invalid events go to a quarantine table (a file sink, exactly once).
* ``matrix_growth``: per pair the smallest ingest time, kept in streaming state; per arrival day
  the number of pairs first seen.
* ``daily_activity``: per event the first delivery (streaming state keyed by ``event_id``); the
  rows of the days an update touches (before and after it) are recomputed and upserted, so late
  events update the day they belong to.
* ``score_requests``: requests joined with a fixed model (stream-static joins) into a file sink,
  which records committed files and so outputs each request once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlab.functions import dot
from factorlab.sources.events import (
    FEEDBACK_SCHEMA,
    first_delivery,
    is_valid_event,
    normalized_action,
    pair_activity,
    utc_day,
)
from factorlab.streaming.upsert import UpsertLog, stream_path

REQUESTS_SCHEMA = (
    "request_id BIGINT, user_idx BIGINT, repo_idx BIGINT, top_n INT, requested_ts TIMESTAMP"
)


def read_stream(
    spark: SparkSession, source: str, schema: str, max_files: int = 1000
) -> DataFrame:
    """A file stream with a declared schema; a micro-batch takes at most ``max_files`` new files."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files)
        .option("recursiveFileLookup", "true")
        .parquet(stream_path(source))
    )


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


PAIR = ["user_idx", "repo_idx"]


def _touched_rows(log: UpsertLog, spark: SparkSession, batch_id: int, keys: list[str], agg):
    """Aggregate rows for the ``keys`` groups a batch touched, from the latest version of every
    event in them: the groups of the events written by ``batch_id`` and the groups those events
    were in before. Groups left without events get a row with ``n_events = 0``."""
    fresh = log.raw(spark).where(F.col("batch_id") == F.lit(int(batch_id)))
    touched = fresh.select(*keys)
    before = log.current(spark, upto=batch_id - 1, keys=fresh)
    if before is not None:
        touched = touched.unionByName(before.select(*keys))
    touched = touched.distinct()
    ids = log.raw(spark, upto=batch_id).join(touched, keys, "left_semi").select("event_id")
    now = log.current(spark, upto=batch_id, keys=ids.distinct()).join(touched, keys, "left_semi")
    rows = touched.join(agg(now), keys, "left")
    return rows.withColumn("n_events", F.coalesce(F.col("n_events"), F.lit(0).cast("bigint")))


def ingest(spark: SparkSession, source: str, state_dir: str) -> DataFrame:
    """Maintain the de-duplicated interaction table from the feedback stream; returns it.

    The first delivery of each valid event (see ``first_delivery``) is kept in Spark's streaming
    state keyed by ``event_id``; each micro-batch upserts the events it changed and recomputes
    the pairs they touch, so a redelivered event never counts twice and a restart resumes from
    the checkpoint.
    """
    src = read_stream(spark, source, FEEDBACK_SCHEMA)
    events = UpsertLog(f"{state_dir}/events", ["event_id"])
    table = UpsertLog(f"{state_dir}/interactions", PAIR)
    _run(
        src.where(~F.coalesce(is_valid_event(), F.lit(False)))
        .writeStream.format("parquet")
        .option("path", f"{state_dir}/quarantine"),
        f"{state_dir}/checkpoint-quarantine",
    )
    per_event = (
        src.where(is_valid_event())
        .groupBy("event_id")
        .agg(first_delivery([*PAIR, "event_ts", "weight"]).alias("e"))
        .select("event_id", "e.user_idx", "e.repo_idx", "e.event_ts", "e.weight")
    )

    def upsert(changed: DataFrame, batch_id: int) -> None:
        events.write(changed, batch_id)
        table.write(_touched_rows(events, changed.sparkSession, batch_id, PAIR, pair_activity), batch_id)

    _run(
        per_event.writeStream.outputMode("update").foreachBatch(upsert),
        f"{state_dir}/checkpoint-ingest",
    )
    cur = table.current(spark)
    if cur is None:
        return spark.createDataFrame(
            [], "user_idx BIGINT, repo_idx BIGINT, n_events BIGINT, first_ts TIMESTAMP, "
            "last_ts TIMESTAMP, total_weight DOUBLE"
        )
    return cur.where(F.col("n_events") > 0).select(
        *PAIR, "n_events", "first_ts", "last_ts", "total_weight"
    )


def matrix_growth(spark: SparkSession, source: str, state_dir: str) -> DataFrame:
    """Pairs first seen per arrival day (UTC date of the earliest ingest) and running total."""
    src = read_stream(spark, source, FEEDBACK_SCHEMA)
    table = UpsertLog(f"{state_dir}/first_seen", ["user_idx", "repo_idx"])
    first = (
        src.where(is_valid_event())
        .groupBy("user_idx", "repo_idx")
        .agg(F.min("ingest_ts").alias("first_ingest"))
    )
    _run(
        first.writeStream.outputMode("update").foreachBatch(table.write),
        f"{state_dir}/checkpoint-growth",
    )
    cur = table.current(spark)
    if cur is None:
        return spark.createDataFrame([], "day DATE, new_pairs BIGINT, total_pairs BIGINT")
    per_day = cur.groupBy(utc_day("first_ingest").alias("day")).agg(F.count("*").alias("new_pairs"))
    # One row per arrival day: the running total is a window over a bounded table.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select(
        "day", "new_pairs", F.sum("new_pairs").over(running).cast("bigint").alias("total_pairs")
    )


def daily_activity(spark: SparkSession, source: str, state_dir: str) -> DataFrame:
    """Per (UTC event day, action): distinct events, users and late events (first delivery more
    than a day after the event). Day, action and user come from each event's first delivery."""
    src = read_stream(spark, source, FEEDBACK_SCHEMA)
    events = UpsertLog(f"{state_dir}/events", ["event_id"])
    days = UpsertLog(f"{state_dir}/daily", ["day", "action"])
    per_event = (
        src.groupBy("event_id")
        .agg(
            first_delivery(["event_ts", "action", "user_idx"]).alias("e"),
            F.min("ingest_ts").alias("first_ingest"),
        )
        .select(
            "event_id",
            "e.event_ts",
            F.coalesce(normalized_action("e.action"), F.lit("unknown")).alias("action"),
            "e.user_idx",
            "first_ingest",
            utc_day("e.event_ts").alias("day"),
        )
    )
    late = (F.unix_micros(F.col("first_ingest")) - F.unix_micros(F.col("event_ts"))) > F.lit(
        86_400_000_000
    )

    def per_day(ev: DataFrame) -> DataFrame:
        return ev.groupBy("day", "action").agg(
            F.count("*").alias("n_events"),
            F.count_distinct("user_idx").alias("n_users"),
            F.count_if(late).alias("n_late"),
        )

    def upsert(changed: DataFrame, batch_id: int) -> None:
        events.write(changed, batch_id)
        rows = _touched_rows(events, changed.sparkSession, batch_id, ["day", "action"], per_day)
        days.write(rows, batch_id)

    _run(
        per_event.writeStream.outputMode("update").foreachBatch(upsert),
        f"{state_dir}/checkpoint-daily",
    )
    cur = days.current(spark)
    if cur is None:
        return spark.createDataFrame(
            [], "day DATE, action STRING, n_events BIGINT, n_users BIGINT, n_late BIGINT"
        )
    return cur.where(F.col("n_events") > 0).select("day", "action", "n_events", "n_users", "n_late")


def score_requests(spark: SparkSession, source: str, factors: DataFrame, state_dir: str) -> DataFrame:
    """Score requests with a repository as they arrive, against fixed factors ``(kind, id, vec)``
    keyed by the request ids; each request is output once."""
    src = read_stream(spark, source, REQUESTS_SCHEMA)
    w = factors.where(F.col("kind") == "W").select(F.col("id").alias("user_idx"), F.col("vec").alias("w"))
    h = factors.where(F.col("kind") == "H").select(F.col("id").alias("repo_idx"), F.col("vec").alias("h"))
    scored = (
        src.where(F.col("repo_idx").isNotNull())
        .join(w, "user_idx", "left")
        .join(h, "repo_idx", "left")
        .select(
            "request_id",
            "user_idx",
            "repo_idx",
            F.when(F.col("w").isNotNull() & F.col("h").isNotNull(), dot(F.col("w"), F.col("h"))).alias(
                "prediction"
            ),
            F.when(F.col("w").isNull() & F.col("h").isNull(), F.lit("cold_both"))
            .when(F.col("w").isNull(), F.lit("cold_user"))
            .when(F.col("h").isNull(), F.lit("cold_repo"))
            .otherwise(F.lit("ok"))
            .alias("status"),
        )
    )
    out = f"{state_dir}/scores"
    _run(scored.writeStream.format("parquet").option("path", out), f"{state_dir}/checkpoint-scores")
    return spark.read.parquet(out)
