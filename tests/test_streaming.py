"""Streams resume from their checkpoint without counting a delivery twice."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from data_folders import data_dir
from factorlab.jobs.inputs import feedback
from factorlab.jobs.model import requests, saved_factors
from factorlab.sources.events import pair_activity, valid_events
from factorlab.streaming import feedback as SF


def _batch_table(fb):
    ev = valid_events(fb).groupBy("event_id").agg(
        F.first("user_idx").alias("user_idx"), F.first("repo_idx").alias("repo_idx"),
        F.first("event_ts").alias("event_ts"), F.first("weight").alias("weight"),
    )
    return pair_activity(ev)


def _rows(df):
    return sorted(tuple(r) for r in df.select("user_idx", "repo_idx", "n_events", "first_ts", "last_ts", "total_weight").collect())


def test_ingest_restarts_without_double_counting(spark, tmp_path):
    fb = feedback(spark, data_dir("sf0.01"))
    cut = fb.agg(F.expr("percentile_approx(unix_micros(ingest_ts), 0.5)")).collect()[0][0]
    src = str(tmp_path / "landing")
    state = str(tmp_path / "state")
    early = fb.where(F.unix_micros("ingest_ts") < cut)
    late = fb.where(F.unix_micros("ingest_ts") >= cut)
    early.write.parquet(f"{src}/batch1")
    SF.ingest(spark, src, state)
    late.write.parquet(f"{src}/batch2")
    # a file delivered again, as a redelivery of a whole batch
    late.limit(500).write.parquet(f"{src}/batch3")
    second = SF.ingest(spark, src, state)
    assert _rows(second) == _rows(_batch_table(fb))
    # running again with nothing new changes nothing
    assert _rows(SF.ingest(spark, src, state)) == _rows(second)


def _halves(table, column, path):
    """Write ``table`` as two deliveries, earlier rows first."""
    cut = table.agg(F.expr(f"percentile_approx(unix_micros({column}), 0.5)")).first()[0]
    late = F.coalesce(F.unix_micros(column) >= cut, F.lit(True))
    return lambda part: table.where(late if part else ~late).write.parquet(f"{path}/batch{part}")


@pytest.mark.parametrize("stream", [SF.matrix_growth, SF.daily_activity])
def test_restarted_reports_equal_one_run_over_everything(spark, tmp_path, stream):
    deliver = _halves(feedback(spark, data_dir("sf0.001")), "ingest_ts", tmp_path / "landing")
    source, state = str(tmp_path / "landing"), str(tmp_path / "state")
    deliver(0)
    first = sorted(map(str, stream(spark, source, state).collect()))
    deliver(1)
    second = sorted(map(str, stream(spark, source, state).collect()))
    assert first != second == sorted(map(str, stream(spark, source, str(tmp_path / "fresh")).collect()))
    assert sorted(map(str, stream(spark, source, state).collect())) == second


def test_each_request_is_scored_once_across_restarts(spark, tmp_path):
    asked = requests(spark, data_dir("sf0.001"))
    deliver = _halves(asked, "requested_ts", tmp_path / "landing")
    factors = saved_factors(spark, data_dir("sf0.001")).selectExpr("kind", "id + 1 AS id", "vec")
    for part in (0, 1):
        deliver(part)
        for _ in range(2):
            scored = SF.score_requests(spark, str(tmp_path / "landing"), factors, str(tmp_path / "state"))
    want = sorted(r[0] for r in asked.where("repo_idx IS NOT NULL").select("request_id").collect())
    assert sorted(r[0] for r in scored.select("request_id").collect()) == want
