"""Laws of the jobs that tune, backtest and extend models, checked on the smallest tables."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import duck
from data_folders import data_dir
from factorlab.jobs import inputs, training
from factorlab.jobs.model import DEFAULT_RUN, snapshot
from factorlab.operators.evaluate import mean_squared_error
from factorlab.plans.foldin import fold_in
from factorlab.sources import text as T


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def test_folded_in_vectors_minimise_the_users_error(spark):
    rng = np.random.default_rng(1)
    repos = {j: rng.normal(size=3) for j in range(20)}
    chosen = {1: [0, 1, 2, 3, 4], 2: [5], 3: [99], 4: [6, 99], 5: list(range(20))}  # 99 has no vector
    pairs = spark.createDataFrame([(u, j) for u, js in chosen.items() for j in js], "user_idx BIGINT, repo_idx BIGINT")
    table = spark.createDataFrame([(j, h.tolist()) for j, h in repos.items()], "repo_idx BIGINT, h ARRAY<DOUBLE>")
    got = {r["user_idx"]: r for r in fold_in(pairs, table, 3).collect()}
    assert set(got) == set(chosen) and got[3]["vec"] is None and got[3]["n"] == 0
    for user in (1, 2, 4, 5):
        h = np.array([repos[j] for j in chosen[user] if j in repos])
        # The penalty as extra rows of an ordinary least squares problem.
        rows = np.vstack([h, math.sqrt(0.02 * len(h)) * np.eye(3)])
        want = np.linalg.lstsq(rows, np.r_[np.full(len(h), 5.0), np.zeros(3)], rcond=None)[0]
        assert got[user]["n"] == len(h) and np.allclose(got[user]["vec"], want)


def test_rating_lines(spark):
    lines = [
        "1,2,3.5", "1,2,4\r", " 01 ,2,\t4.50 ,x", "3,4,5.01", "3,4", "3,4,", "3,4,.5", "3,4,5.", "3,4,1e0", "3,4,0.5", "0,4,3", None,
    ]
    got = T.classify_rating_lines(spark.createDataFrame(list(enumerate(lines)), "line_id BIGINT, line STRING"))
    rows = {r["line_id"]: r for r in got.collect()}
    assert [n for n, r in rows.items() if r["reason"] is None] == [0, 1, 2]
    assert {rows[n]["reason"] for n in (3, 9)} == {"rating out of range"} and rows[4]["reason"] == "no rating"
    assert [tuple(r) for r in T.latest_ratings(got).collect()] == [(0, 1, 4.5)]


POPULAR_LATER_SQL = """
WITH p AS (SELECT user_idx, repo_idx, coalesce(min(ingest_ts) < TIMESTAMP '2026-06-01', false) AS known
           FROM feedback WHERE user_idx >= 1 AND repo_idx >= 1 GROUP BY ALL),
k AS (SELECT user_idx, repo_idx FROM p WHERE known),
pop AS (SELECT repo_idx, count(*) AS n FROM k GROUP BY repo_idx),
t AS (SELECT user_idx, repo_idx FROM p WHERE NOT known AND user_idx IN (SELECT user_idx FROM k) AND repo_idx IN (SELECT repo_idx FROM k)),
best AS (SELECT user_idx, repo_idx FROM (SELECT DISTINCT user_idx FROM t), pop
         WHERE (user_idx, repo_idx) NOT IN (SELECT (user_idx, repo_idx) FROM k)
         QUALIFY row_number() OVER (PARTITION BY user_idx ORDER BY n DESC, repo_idx) <= 10)
SELECT (SELECT count(DISTINCT user_idx) FROM t), (SELECT count(*) FROM t), count(*), count(DISTINCT user_idx)
FROM t JOIN best USING (user_idx, repo_idx)
"""


def test_text_files_train_alike_however_they_are_cut(spark, tmp_path):
    folder, small = data_dir("sf0.001"), {"rank": 4, "epochs": 2, "blocks": 2}
    for name, n, end in (("few", 1, "\n"), ("many", 5, "\r\n")):
        for table in ("feedback_lines", "repo_side_lines"):
            lines = inputs.read_table(spark, folder, table).select("line").dropna()
            lines.repartition(n).write.option("lineSep", end).text(str(tmp_path / name / table))
    run = lambda name, out, **kw: training.train_from_text_files(
        spark, str(tmp_path / name / "feedback_lines/*.txt"), str(tmp_path / name / "repo_side_lines/*.txt"), str(tmp_path / out), **small, **kw
    )
    whole, many = (sorted(map(str, run(name, f"out-{name}").collect())) for name in ("few", "many"))
    run("few", "stopped", stop_after=2)
    factors = run("few", "stopped")
    assert whole == many == sorted(map(str, factors.collect()))
    assert dict(factors.dtypes)["vec"] == "array<float>"
    values = np.array([r["vec"] for r in factors.collect()], dtype=np.float32)
    assert values.shape[1] == 8 and np.array_equal(values, values.astype(np.float16).astype(np.float32))
    assert mean_squared_error(inputs.pairs(spark, folder), factors) < 25
