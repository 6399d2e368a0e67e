"""Small document tables that the tests of the text operators share. All texts are made up."""

from __future__ import annotations

import pytest
from sample_texts import passage

SCHEMA = "doc_id long, text string, source string, lang string, hash string, key string, n long, component string"


@pytest.fixture(scope="session")
def table(spark):
    """Makes a documents table from (doc_id, text, source), with columns whose names operators use inside."""

    def make(rows):
        return spark.createDataFrame([(*row, None, "x", "y", 7, "z") for row in rows], SCHEMA).repartition(3)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty, blank and very long texts, copies, near copies, a repeated row and null fields."""
    base = passage(1, 60).split()
    near = [*base[:30], "changed", *base[31:]]
    rows = [
        (1, None, "a"), (2, "", "a"), (3, " \t\n", None), (4, " ".join(base), "a"), (5, "  ".join(base), "b"),
        (6, " ".join(near), "b"), (7, " ".join(base).upper(), None), (8, "one", "c"), (9, "One", "c"),
        (10, passage(2, 50_000), "c"), (11, "x" * 100_000, "a"), (12, "é ü ß 漢字 🙂", "b"), (13, "tie", "b"),
    ]
    return [*rows, (14, passage(3, 80), "a"), (14, passage(3, 80), "a"), (None, passage(4, 30), None)]
