"""Exact duplicates against plain grouping, with and without hash collisions."""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict

import duckdb
from pyspark.sql import functions as F

from factorlab.llm.exact import DOCUMENT_COPIES_SQL, document_copies, exact_duplicates


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id))
    out = []
    for bare, members in groups.items():
        keep = min(members)[2]
        digest = hashlib.sha256(bare.encode()).hexdigest()
        out += [(doc_id, keep, len(members), doc_id == keep, digest) for _, _, doc_id in members]
    return sorted(out, key=str)


def test_groups_copies(table, odd_rows):
    assert sorted(map(tuple, exact_duplicates(table(odd_rows)).collect()), key=str) == expected(odd_rows)


def test_splits_colliding_hashes_by_text(table, odd_rows):
    same = lambda text: F.lit("one hash for all")
    assert sorted(map(tuple, exact_duplicates(table(odd_rows), hash_text=same).collect()), key=str) == expected(odd_rows)


def test_empty_table(table):
    assert exact_duplicates(table([])).count() == 0


def test_same_rows_as_sql(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
    assert sorted(con.execute(DOCUMENT_COPIES_SQL).fetchall()) == sorted(map(tuple, document_copies(spark, folder).collect()))
