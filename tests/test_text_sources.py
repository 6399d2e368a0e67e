"""Hand-made edge lines for the text sources."""

from __future__ import annotations

import pytest

from factorlab.sources import text as T


def _lines(spark, rows):
    return spark.createDataFrame(
        [(k + 1, "export/made-up.txt", line) for k, line in enumerate(rows)], T.LINE_SCHEMA
    )


def test_line_rules(spark):
    rows = [
        "1,2",  # plain
        " 0003 \t,\t4 ,x,y",  # padding, leading zeros, extra fields ignored
        "5,6\r",  # one trailing carriage return
        "5,6\r\r",  # two carriage returns: the second field is not digits
        "1,2,3",  # the same pair again, with a third field
        "﻿1,2",  # byte-order mark
        "１,2",  # full-width digit
        "0,5",  # zero id
        "-3,5",
        "0x1F,2",
        "9223372036854775807,1",  # largest 64-bit value
        "9223372036854775808,1",  # beyond 64 bits
        "7;8",
        "",
        "7",
        "1,,2",
        None,
    ]
    lines = _lines(spark, rows)
    parsed = {r["line_id"]: (r["i"], r["j"]) for r in T.parse_lines(lines).collect()}
    assert parsed == {
        1: (0, 1),
        2: (2, 3),
        3: (4, 5),
        5: (0, 1),
        11: (9223372036854775806, 0),
    }
    bad = {r["line_id"] for r in T.quarantine_lines(lines).collect()}
    assert bad | set(parsed) == set(range(1, len(rows) + 1)) and not bad & set(parsed)
    pairs = T.interactions_from_lines(lines).collect()
    assert len(pairs) == 4  # (0, 1) appears twice


def test_strict_mode_names_a_bad_line(spark):
    lines = _lines(spark, ["1,2", "a,b"])
    with pytest.raises(T.BadLinesError, match="line_id 2"):
        T.parse_lines(lines, strict=True)


def test_side_rules(spark):
    rows = [
        "repo,a,b,c,d",  # header
        "1,0.1,0.2,0.3,0.4",
        "2, 1e-2 ,2,3,4 ",  # spaces and exponent notation
        "3,1,2,3",  # width 3
        "4,1,2,3,NaN",
        "5,1,2,3,4",
        "5,1.0,2,3,4",  # same values written differently: still one value set
        "6,1,2,3,4",
        "6,1,2,3,5",  # conflicting repeat
        "7,1,2,3,4",
        "7,1,2,3",  # a bad line rejects the id's good line too
        "8,0.3.1,1,1,1",
        "9,1e999,1,1,1",  # not finite
    ]
    side = spark.createDataFrame([(k + 1, line) for k, line in enumerate(rows)], T.SIDE_LINE_SCHEMA)
    ok = {r["repo_idx"]: r["feats"] for r in T.parse_side_lines(side).collect()}
    assert ok == {1: [0.1, 0.2, 0.3, 0.4], 2: [0.01, 2.0, 3.0, 4.0], 5: [1.0, 2.0, 3.0, 4.0]}
    reasons = {r["line_id"]: r["reason"] for r in T.quarantine_side_lines(side).collect()}
    assert reasons == {
        1: "malformed", 4: "width", 5: "value", 8: "conflict", 9: "conflict",
        10: "conflict", 11: "width", 12: "value", 13: "value",
    }
    widths = {r["width"]: r["n_lines"] for r in T.side_width_counts(side).collect()}
    assert widths == {4: 10, 3: 2}
    with pytest.raises(T.BadLinesError):
        T.check_side_width(side, strict=True)


def test_lines_are_trimmed_without_regular_expressions(spark):
    plan = T.parse_lines(_lines(spark, [" 1\t, 2 \r"]))
    assert "regexp_replace" not in plan._jdf.queryExecution().optimizedPlan().toString()
    assert [(row.i, row.j) for row in plan.collect()] == [(0, 1)]
