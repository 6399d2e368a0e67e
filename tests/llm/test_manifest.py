"""Merkle manifests against trees worked out by hand; proofs of chosen documents; changed documents."""

from __future__ import annotations

import merkle_by_hand
import numpy as np
import pytest
from pyspark.sql import functions as F

from factorlab.llm.manifest import dataset_manifest, folded, grown, missing, record_digest, with_proofs
from factorlab.workspace import written

FIELDS = ("doc_id", "source", "text")


def as_tuples(manifest):
    rows = manifest.select("doc_id", "leaf", "subroot", "root", "proof").collect()
    return sorted(((r.doc_id, r.leaf, r.subroot, r.root, [tuple(step) for step in r.proof]) for r in rows), key=str)


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 2, None: 1}, {"a": 1025, "é": 512, "z": 3, "": 1, None: 7}])
def test_equals_trees_by_hand(table, sizes):
    rows = [(n, f"text {n % 5}", group) for n, group in enumerate(g for g, size in sizes.items() for _ in range(size))]
    found = as_tuples(dataset_manifest(table(rows), FIELDS, group_col="source"))
    assert found == sorted(merkle_by_hand.manifest([(i, g, (i, g, t)) for i, t, g in rows]), key=str)


def test_odd_rows(table, odd_rows):
    found = as_tuples(dataset_manifest(table(odd_rows), FIELDS, group_col="source"))
    assert found == sorted(merkle_by_hand.manifest([(i, g, (i, g, t)) for i, t, g in odd_rows]), key=str)


def test_empty_table(table):
    assert dataset_manifest(table([]), FIELDS).count() == 0


def test_changed_documents_lead_elsewhere(table):
    docs = table([(n, f"text {n}", "ab"[n % 2]) for n in range(40)])
    now = record_digest("doc_id", "source", F.when(F.col("doc_id") == 7, "changed").otherwise(F.col("text")))
    checked = dataset_manifest(docs.withColumn("now", now), FIELDS, group_col="source", keep=("now",))
    wrong = checked.filter(folded("now", "proof") != F.col("root"))
    assert [r.doc_id for r in wrong.collect()] == [7]


def test_proofs_of_some_leaves(spark):
    """Proofs for a few leaves of a tree need few of its nodes and still lead to its root."""
    leaves = [merkle_by_hand.digest(str(n)) for n in range(1000)]
    rows = spark.createDataFrame([("t", n, leaf, 1000) for n, leaf in enumerate(leaves)], "tree string, place long, digest string, group_size long")
    rows = written(rows, "leaves")
    some = with_proofs(rows.filter("place % 37 = 5"), grown(rows))
    assert {r.root for r in some.select(folded("digest", "proof").alias("root")).collect()} == {merkle_by_hand.tree(leaves)[0]}
    assert some.count() == 27


def test_asks_only_for_what_cannot_be_derived():
    assert missing(np.arange(8), 8) == []
    assert missing(np.array([2, 3]), 8) == [(1, 0), (2, 1)]
    assert missing(np.array([4]), 5) == [(2, 0)]
