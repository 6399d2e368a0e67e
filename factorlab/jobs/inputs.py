"""Loading jobs: parse, validate, de-duplicate and rate the raw inputs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from factorlab.sources import events as E
from factorlab.sources import text as T
from factorlab.tables import read_table
from factorlab.workspace import new_work_dir


def lines(spark: SparkSession, folder: str, text_files: str | None = None) -> DataFrame:
    """Interaction lines: the table in ``folder``, or the raw text files that ``text_files`` (a glob)
    names."""
    return T.read_text_files(spark, text_files) if text_files else read_table(spark, folder, "feedback_lines")


def side_lines(spark: SparkSession, folder: str, text_files: str | None = None) -> DataFrame:
    """Side-feature lines, from the table or from raw text files."""
    return T.read_text_files(spark, text_files) if text_files else read_table(spark, folder, "repo_side_lines")


def feedback(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feedback")


def pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct zero-based pair set of the interaction text export."""
    return T.interactions_from_lines(lines(spark, folder))


def side(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted side features keyed by zero-based column ``j``."""
    return T.parse_side_lines(side_lines(spark, folder))


def parse_feedback_lines(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    return T.parse_lines(lines(spark, folder), strict=strict)


def quarantine_feedback_lines(
    spark: SparkSession, folder: str, strict: bool = False, work_dir: str | None = None
) -> DataFrame:
    """Invalid interaction lines, written to their own table; strict mode fails on any."""
    src = lines(spark, folder)
    out = new_work_dir(spark, "quarantine-lines", work_dir)
    T.quarantine_lines(src).write.mode("overwrite").parquet(out)
    if strict:
        T.assert_no_bad_lines(src)
    return spark.read.parquet(out)


def interactions_distinct(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Distinct pairs, written as a table and read back."""
    out = new_work_dir(spark, "pairs", work_dir)
    pairs(spark, folder).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def interactions_from_events(
    spark: SparkSession, folder: str, actions: Iterable[str] | None = None
) -> DataFrame:
    return E.interactions_from_events(feedback(spark, folder), actions)


def dedupe_feedback_events(spark: SparkSession, folder: str) -> DataFrame:
    return E.dedupe_events(feedback(spark, folder))


def parse_side_lines(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Accepted side features; rejected lines are written with their reason."""
    src = side_lines(spark, folder)
    T.quarantine_side_lines(src).write.mode("overwrite").parquet(
        new_work_dir(spark, "quarantine-side", work_dir)
    )
    return T.parse_side_lines(src)


def quarantine_side_lines(spark: SparkSession, folder: str) -> DataFrame:
    return T.quarantine_side_lines(side_lines(spark, folder))


def side_width_check(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    return T.check_side_width(side_lines(spark, folder), strict=strict)


def implicit_rating(spark: SparkSession, folder: str, value: float = 5.0) -> DataFrame:
    return T.with_rating(pairs(spark, folder), value)


def weighted_rating(spark: SparkSession, folder: str) -> DataFrame:
    return E.weighted_ratings(feedback(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    return E.late_arrival_report(feedback(spark, folder))


# --- result SQL (DuckDB) ------------------------------------------------------------------------
# Each statement runs over the input tables registered as views under their names and states the
# result of the job of the same name.

_SPLIT_LINES = r"""
  SELECT line_id, file, line, parts, len(parts) AS n_fields,
         trim(parts[1], ' ' || chr(9)) AS f1, trim(parts[2], ' ' || chr(9)) AS f2
  FROM (SELECT line_id, file, line,
               string_split(regexp_replace(line, '\r$', ''), ',') AS parts
        FROM feedback_lines)
"""

_LINE_REASON = """
  CASE WHEN line IS NULL THEN 'null line'
       WHEN n_fields < 2 THEN 'fewer than two fields'
       WHEN NOT regexp_full_match(f1, '[0-9]+') THEN 'user id not digits'
       WHEN coalesce(TRY_CAST(f1 AS BIGINT) < 1, true) THEN 'user id out of range'
       WHEN NOT regexp_full_match(f2, '[0-9]+') THEN 'repository id not digits'
       WHEN coalesce(TRY_CAST(f2 AS BIGINT) < 1, true) THEN 'repository id out of range'
  END
"""

PARSED_LINES_SQL = f"""
SELECT line_id, TRY_CAST(f1 AS BIGINT) - 1 AS i, TRY_CAST(f2 AS BIGINT) - 1 AS j
FROM ({_SPLIT_LINES}) WHERE ({_LINE_REASON}) IS NULL
"""

QUARANTINED_LINES_SQL = f"""
SELECT line_id, file, line, reason FROM (
  SELECT line_id, file, line, {_LINE_REASON} AS reason FROM ({_SPLIT_LINES})
) WHERE reason IS NOT NULL
"""

DISTINCT_PAIRS_SQL = f"SELECT DISTINCT i, j FROM ({PARSED_LINES_SQL})"

RATED_PAIRS_SQL = f"SELECT i, j, 5.0::DOUBLE AS rating FROM ({DISTINCT_PAIRS_SQL})"

EVENT_PAIRS_SQL = """
SELECT DISTINCT user_idx - 1 AS i, repo_idx - 1 AS j FROM feedback
WHERE user_idx >= 1 AND repo_idx >= 1
"""

FIRST_DELIVERIES_SQL = rf"""
SELECT event_id, e.user_idx, e.repo_idx,
       lower(regexp_replace(e.action, '^\s+|\s+$', '', 'g')) AS action,
       e.weight, e.event_ts, e.ingest_ts, e.client, n_deliveries
FROM (
  SELECT event_id,
         arg_min({{'user_idx': user_idx, 'repo_idx': repo_idx, 'action': action, 'weight': weight,
                   'event_ts': event_ts, 'ingest_ts': ingest_ts, 'client': client}},
                 {E.DELIVERY_ORDER_SQL}) AS e,
         count(*) AS n_deliveries
  FROM feedback GROUP BY event_id
)
"""

_SIDE_CLASSIFIED = r"""
  SELECT line_id, line, repo_idx,
         CASE WHEN line IS NULL OR repo_idx IS NULL THEN 'malformed'
              WHEN n_values <> 4 THEN 'width'
              WHEN NOT list_bool_and(list_transform(vals, lambda v: regexp_full_match(v,
                     '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')))
                   OR NOT list_bool_and(list_transform(vals, lambda v: coalesce(isfinite(TRY_CAST(v AS DOUBLE)), false)))
                THEN 'value'
         END AS defect,
         list_transform(vals, lambda v: TRY_CAST(v AS DOUBLE)) AS feats
  FROM (
    SELECT line_id, line, len(parts) - 1 AS n_values,
           CASE WHEN regexp_full_match(trim(parts[1], ' '), '[0-9]+')
                     AND TRY_CAST(trim(parts[1], ' ') AS BIGINT) >= 1
                THEN TRY_CAST(trim(parts[1], ' ') AS BIGINT) END AS repo_idx,
           list_transform(parts[2:], lambda v: trim(v, ' ')) AS vals
    FROM (SELECT line_id, line, string_split(line, ',') AS parts FROM repo_side_lines)
  )
"""

_SIDE_ACCEPTANCE = f"""
  SELECT repo_idx, count(*) FILTER (WHERE defect IS NOT NULL) = 0
                   AND count(DISTINCT feats) FILTER (WHERE defect IS NULL) = 1 AS accepted,
         any_value(feats) FILTER (WHERE defect IS NULL) AS feats
  FROM ({_SIDE_CLASSIFIED}) WHERE repo_idx IS NOT NULL GROUP BY repo_idx
"""

ACCEPTED_SIDE_SQL = f"""
SELECT repo_idx, repo_idx - 1 AS j, feats FROM ({_SIDE_ACCEPTANCE}) WHERE accepted
"""

REJECTED_SIDE_SQL = f"""
SELECT c.line_id, c.line, coalesce(c.defect, CASE WHEN NOT v.accepted THEN 'conflict' END) AS reason
FROM ({_SIDE_CLASSIFIED}) c LEFT JOIN ({_SIDE_ACCEPTANCE}) v USING (repo_idx)
WHERE coalesce(c.defect, CASE WHEN NOT v.accepted THEN 'conflict' END) IS NOT NULL
"""

SIDE_WIDTHS_SQL = """
SELECT (len(string_split(line, ',')) - 1)::INT AS width, count(*) AS n_lines
FROM repo_side_lines
WHERE regexp_full_match(trim(string_split(line, ',')[1], ' '), '[0-9]+')
GROUP BY 1
"""

WEIGHTED_RATINGS_SQL = f"""
SELECT e.user_idx - 1 AS i, e.repo_idx - 1 AS j, count(*) AS n_events, sum(w) AS total_weight,
       least(5.0, 1.0 + ln(sum(w)))::DOUBLE AS rating
FROM (SELECT e, coalesce(e.weight, 1.0) AS w
      FROM (SELECT arg_min({{'user_idx': user_idx, 'repo_idx': repo_idx, 'weight': weight}},
                           {E.DELIVERY_ORDER_SQL}) AS e
            FROM feedback WHERE user_idx >= 1 AND repo_idx >= 1 GROUP BY event_id))
GROUP BY 1, 2
"""

LATE_ARRIVALS_SQL = f"""
SELECT day, count(*) AS n_events,
       count(*) FILTER (WHERE delay <= 60000000) AS n_within_minute,
       count(*) FILTER (WHERE delay > 60000000 AND delay <= 86400000000) AS n_within_day,
       count(*) FILTER (WHERE delay > 86400000000) AS n_later,
       floor(max(delay) / 1000000)::BIGINT AS max_delay_seconds
FROM (SELECT CAST(timezone('UTC', event_ts) AS DATE) AS day,
             epoch_us(first_ingest) - epoch_us(event_ts) AS delay
      FROM (SELECT arg_min({{'t': event_ts}}, {E.DELIVERY_ORDER_SQL}).t AS event_ts,
                   min(ingest_ts) AS first_ingest
            FROM feedback GROUP BY event_id))
GROUP BY day
"""
