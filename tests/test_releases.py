"""Readers of published models never see parts of two runs."""

from __future__ import annotations

import datetime as dt

import pytest

from factorlab.jobs.storage import publish_model_releases
from factorlab.sinks import releases
from factorlab.sinks.releases import publish, read_release
from factorlab.workspace import written


def run(spark, name, value, day):
    """One run whose vectors and errors all hold ``value``."""
    factors = spark.createDataFrame([(name, kind, n, [value]) for kind in "WH" for n in range(3)], releases.FACTOR_SCHEMA)
    history = spark.createDataFrame([(name, n, value, 1, value) for n in range(2)], releases.HISTORY_SCHEMA)
    saved = spark.createDataFrame([(name, dt.datetime(2026, 1, day))], "run_id string, saved_ts timestamp")
    return [written(table, "release-test") for table in (factors, history, saved)]


def values(found):
    """The run that a reader got and the values in its three parts."""
    name, factors, history = found
    parts = {r.kind: r.vec[0] for r in factors.collect()} | {"history": history.first().sse}
    assert set(parts) == {"W", "H", "history"}
    return name, set(parts.values())


def test_readers_get_whole_runs(spark, tmp_path):
    path = str(tmp_path)
    assert read_release(spark, path) is None
    assert publish(*run(spark, "a", 1.0, 1), path) == 1
    before = read_release(spark, path)
    assert publish(*run(spark, "b", 2.0, 2), path) == 1
    assert publish(*run(spark, "0", 3.0, 1), path) == 1
    assert values(read_release(spark, path)) == ("b", {2.0})
    assert values(read_release(spark, path, "0")) == ("0", {3.0})
    assert values(before) == ("a", {1.0})
    assert publish(*run(spark, "b", 2.0, 2), path) == 0
    assert publish(*run(spark, "b", 5.0, 2), path) == 1
    assert values(read_release(spark, path)) == ("b", {5.0})


@pytest.mark.parametrize("lost", ["factors", "history", "list"])
def test_a_stop_halfway_changes_nothing_for_readers(spark, tmp_path, monkeypatch, lost):
    path = str(tmp_path)
    publish(*run(spark, "a", 1.0, 1), path)
    from pyspark.sql import DataFrameWriter

    save = DataFrameWriter.parquet

    def stop(writer, to, *rest, **options):
        if to.endswith(lost):
            raise RuntimeError("stopped")
        return save(writer, to, *rest, **options)

    new = run(spark, "b", 2.0, 2)
    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", stop)
        with pytest.raises(RuntimeError):
            publish(*new, path)
    assert values(read_release(spark, path)) == ("a", {1.0})
    assert publish(*new, path) == 1
    assert values(read_release(spark, path)) == ("b", {2.0})


def test_job_publishes_complete_runs_once(spark, sf0001, tmp_path):
    first = sorted(publish_model_releases(spark, sf0001, str(tmp_path)).collect())
    assert first == sorted(publish_model_releases(spark, sf0001, str(tmp_path)).collect())
    current = next(r for r in first if r.current)
    assert releases.listed(spark, str(tmp_path)).count() == sum(r.complete for r in first)
    name, factors, history = read_release(spark, str(tmp_path))
    assert (name, factors.count(), history.count()) == (current.run_id, current.n_w + current.n_h, current.n_history)
