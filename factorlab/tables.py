"""Named input tables of a data folder, each read with its declared schema.

A data folder holds one parquet table per name (``<folder>/<name>.parquet``): the raw text
exports ``feedback_lines``, ``repo_side_lines`` and ``rating_lines``, the typed event log ``feedback``, saved
factors ``factor_snapshot``, ``score_requests`` and the metric log ``train_log``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorlab.sources.events import FEEDBACK_SCHEMA
from factorlab.sources.snapshot import SNAPSHOT_SCHEMA
from factorlab.sources.text import LINE_SCHEMA, SIDE_LINE_SCHEMA
from factorlab.sources.trainlog import TRAIN_LOG_SCHEMA

REQUESTS_SCHEMA = (
    "request_id BIGINT, user_idx BIGINT, repo_idx BIGINT, top_n INT, requested_ts TIMESTAMP"
)

SCHEMAS = {
    "feedback_lines": LINE_SCHEMA,
    "repo_side_lines": SIDE_LINE_SCHEMA,
    "rating_lines": SIDE_LINE_SCHEMA,
    "feedback": FEEDBACK_SCHEMA,
    "factor_snapshot": SNAPSHOT_SCHEMA,
    "score_requests": REQUESTS_SCHEMA,
    "train_log": TRAIN_LOG_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(folder, name))
