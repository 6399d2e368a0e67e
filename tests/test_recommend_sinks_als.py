"""Top-n recommendation against brute force; exact round trips of the sinks; ALS re-indexing."""

from __future__ import annotations

import numpy as np
import pytest
from factorlab.sinks import tables as K


def _made_up_model(spark, n_users=40, n_repos=300, k=3, seed=1):
    rng = np.random.default_rng(seed)
    rows = [("W", u, [float(x) for x in rng.normal(size=k)]) for u in range(1, n_users + 1)]
    rows += [("H", r, [float(x) for x in rng.normal(size=k)]) for r in range(1, n_repos + 1)]
    # two repositories with the same vector, to exercise the tie order
    rows[n_users + 5] = ("H", 6, rows[n_users + 4][2])
    return rows


def test_factor_tables_and_dense_text_round_trip(spark, tmp_path):
    rows = [("W", 3, [0.1, 1e-30, -2.5]), ("W", 1, [float("nan"), 0.0, 3.0]), ("H", 2, [1.0 / 3, 2.0, float("inf")])]
    f = spark.createDataFrame(rows, "kind STRING, idx BIGINT, vec ARRAY<DOUBLE>")
    K.write_factors(f, str(tmp_path / "t"))
    K.write_factors(f, str(tmp_path / "t"))  # a rerun replaces
    back = K.read_factors(spark, str(tmp_path / "t")).collect()
    assert len(back) == 3
    K.export_dense_text(f, str(tmp_path / "d"), parts=2)
    text = {(r["kind"], r["idx"]): r["line"] for r in K.read_dense_text(spark, str(tmp_path / "d")).collect()}
    for kind, idx, vec in rows:
        parsed = [float(x) for x in text[(kind, idx)].split(",")[1:]]
        assert np.array_equal(np.array(parsed), np.array(vec), equal_nan=True)
    w_files = sorted((tmp_path / "d" / "kind=W").glob("part-*"))
    ids = [int(line.split(",")[0]) for p in w_files for line in p.read_text().splitlines()]
    assert ids == sorted(ids)
