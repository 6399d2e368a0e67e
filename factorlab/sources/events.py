"""The typed feedback event log: de-duplication of deliveries, validity, pairs and ratings.

Every aggregation here is a built-in aggregate with a map-side partial step, so a hot
repository or an automation user that holds a large share of the log is pre-aggregated in
each task before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEEDBACK_SCHEMA = (
    "event_id BIGINT, user_idx BIGINT, repo_idx BIGINT, action STRING, weight DOUBLE, "
    "event_ts TIMESTAMP, ingest_ts TIMESTAMP, client STRING"
)
EVENT_COLUMNS = [
    "event_id",
    "user_idx",
    "repo_idx",
    "action",
    "weight",
    "event_ts",
    "ingest_ts",
    "client",
]


def normalized_action(c: Column | str = "action") -> Column:
    """Action trimmed of white space and lower-cased; NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(col, r"^\s+|\s+\z", ""))


def is_valid_event(user: str = "user_idx", repo: str = "repo_idx") -> Column:
    """An event names a real user and a real repository (ids are 1-based)."""
    return (F.col(user) >= 1) & (F.col(repo) >= 1)


def utc_day(c: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(
        F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int")
    )


def valid_events(feedback: DataFrame) -> DataFrame:
    return feedback.where(is_valid_event())


def quarantine_events(feedback: DataFrame) -> DataFrame:
    """Events without a usable user or repository id, with the reason."""
    reason = (
        F.when(F.col("user_idx").isNull(), F.lit("user_idx missing"))
        .when(F.col("user_idx") < 1, F.lit("user_idx not positive"))
        .when(F.col("repo_idx").isNull(), F.lit("repo_idx missing"))
        .when(F.col("repo_idx") < 1, F.lit("repo_idx not positive"))
    )
    return feedback.select(*EVENT_COLUMNS, reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


# Order of the deliveries of one event: earliest ingest first, then the content, NULLs after
# values, so that one delivery wins even where copies of an event id disagree.
_ORDER_FIELDS = [
    ("ingest_ts", "unix_micros", 0),
    ("user_idx", None, 0),
    ("repo_idx", None, 0),
    ("event_ts", "unix_micros", 0),
    ("weight", None, 0.0),
    ("action", None, ""),
    ("client", None, ""),
]


def delivery_order() -> Column:
    """Sort key of a delivery within its event (smallest first); never NULL."""
    parts = []
    for k, (name, conv, fill) in enumerate(_ORDER_FIELDS):
        col = F.unix_micros(F.col(name)) if conv else F.col(name)
        parts += [F.col(name).isNull().alias(f"n{k}"), F.coalesce(col, F.lit(fill)).alias(f"v{k}")]
    return F.struct(*parts)


def _order_sql() -> str:
    parts = []
    for k, (name, conv, fill) in enumerate(_ORDER_FIELDS):
        val = f"epoch_us({name})" if conv else name
        lit = repr(fill) if not isinstance(fill, str) else "''"
        parts.append(f"'n{k}': {name} IS NULL, 'v{k}': coalesce({val}, {lit})")
    return "{" + ", ".join(parts) + "}"


# The same key in DuckDB, for statements that state results over the feedback table.
DELIVERY_ORDER_SQL = _order_sql()


def first_delivery(columns: Iterable[str]) -> Column:
    """Aggregate: the given columns of the first delivery of each group, as one struct (all
    fields from the same row)."""
    return F.min_by(F.struct(*[F.col(c) for c in columns]), delivery_order())


def dedupe_events(feedback: DataFrame) -> DataFrame:
    """One row per ``event_id``: its first delivery (smallest ``ingest_ts``, ties broken on the
    content). ``action`` is normalized; ``n_deliveries`` counts the rows of the event.
    """
    first = first_delivery([c for c in EVENT_COLUMNS if c != "event_id"])
    return (
        feedback.groupBy("event_id")
        .agg(first.alias("e"), F.count("*").alias("n_deliveries"))
        .select(
            "event_id",
            "e.user_idx",
            "e.repo_idx",
            normalized_action("e.action").alias("action"),
            "e.weight",
            "e.event_ts",
            "e.ingest_ts",
            "e.client",
            "n_deliveries",
        )
    )


def interactions_from_events(
    feedback: DataFrame, actions: Iterable[str] | None = None
) -> DataFrame:
    """Distinct zero-based pairs of valid events; optionally only the given actions."""
    ev = valid_events(feedback)
    if actions is not None:
        wanted = sorted({a.strip().lower() for a in actions})
        ev = ev.where(normalized_action().isin(wanted))
    return (
        ev.select((F.col("user_idx") - 1).alias("i"), (F.col("repo_idx") - 1).alias("j"))
        .dropDuplicates(["i", "j"])
    )


def weighted_ratings(feedback: DataFrame, cap: float = 5.0) -> DataFrame:
    """Graded rating per pair from feedback strength.

    Each event counts once however often it was delivered; a NULL weight counts as 1;
    ``rating = least(cap, 1 + ln(total_weight))``. A total weight of 0 or less has no logarithm
    and gives the rating 0.
    """
    per_event = (
        valid_events(feedback)
        .groupBy("event_id")
        .agg(first_delivery(["user_idx", "repo_idx", "weight"]).alias("e"))
        .select("e.user_idx", "e.repo_idx", F.coalesce(F.col("e.weight"), F.lit(1.0)).alias("w"))
    )
    return (
        per_event.groupBy(
            (F.col("user_idx") - 1).alias("i"), (F.col("repo_idx") - 1).alias("j")
        )
        .agg(F.count("*").alias("n_events"), F.sum("w").alias("total_weight"))
        .withColumn(
            "rating",
            F.when(F.col("total_weight") <= 0, F.lit(0.0)).otherwise(
                F.least(F.lit(float(cap)), F.lit(1.0) + F.ln(F.col("total_weight")))
            ),
        )
    )


def pair_activity(events: DataFrame) -> DataFrame:
    """Per ``(user_idx, repo_idx)`` of valid, already de-duplicated events: counts, first and
    last event time and summed weight (NULL weights skipped, NULL when all are NULL)."""
    return events.groupBy("user_idx", "repo_idx").agg(
        F.count("*").alias("n_events"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        F.sum("weight").alias("total_weight"),
    )


def late_arrival_report(feedback: DataFrame) -> DataFrame:
    """Per UTC event day: events by delay band of their first delivery, and the largest delay.
    The event time is that of the first delivery."""
    ev = feedback.groupBy("event_id").agg(
        first_delivery(["event_ts"]).event_ts.alias("event_ts"), F.min("ingest_ts").alias("ingest_ts")
    )
    delay = F.unix_micros(F.col("ingest_ts")) - F.unix_micros(F.col("event_ts"))
    minute, day = 60 * 1_000_000, 86_400 * 1_000_000
    return (
        ev.withColumn("delay", delay)
        .groupBy(utc_day("event_ts").alias("day"))
        .agg(
            F.count("*").alias("n_events"),
            F.count_if(F.col("delay") <= minute).alias("n_within_minute"),
            F.count_if((F.col("delay") > minute) & (F.col("delay") <= day)).alias("n_within_day"),
            F.count_if(F.col("delay") > day).alias("n_later"),
            F.floor(F.max("delay") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
        )
    )
