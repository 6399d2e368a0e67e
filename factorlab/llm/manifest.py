"""A Merkle manifest of a data set: one root hash for all documents, and a proof for each.

Documents are leaves. The leaves of a group, say a language, form a tree in the order of their ids, and
the groups' roots form the tree above. Nodes are joined two by two; a last node without a partner is
hashed alone. Whoever knows the root can check a single document with its proof, the digests that stand
beside the path from the leaf to the root.

Trees are built from runs of neighbouring nodes, several levels at a time, and all nodes are stored.
Proofs are then made for runs of leaves together: a run works out which nodes it can't derive from its
own leaves, fetches the union of them once, derives what lies between, and reads every proof off locally.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlab.llm.places import numbered
from factorlab.workspace import written

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
LEVELS = 8  # of a tree that one pass adds
NODES = "tree string, level int, place bigint, digest string"
PROOF = "array<struct<before: string, after: string>>"


def record_digest(*fields: Column | str) -> Column:
    """SHA-256 of a record. A field counts as its length in bytes, a colon and its text; null as ``-``, so
    that no two different records give the same bytes."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(digest: Column | str, proof: Column | str) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, F.col(digest) if isinstance(digest, str) else digest, lambda d, beside: F.sha2(F.concat(beside.before, d, beside.after), 256))


def joined(nodes: list[str]) -> list[str]:
    """The level above neighbouring nodes, the first of which has an even place."""
    return [sha256("".join(nodes[i : i + 2]).encode()).hexdigest() for i in range(0, len(nodes), 2)]


def height(size: int) -> int:
    """Levels above the leaves of a tree."""
    return (size - 1).bit_length()


def missing(places: np.ndarray, size: int) -> list[tuple[int, int]]:
    """``(level, place)`` of all nodes that proofs for the leaves at ``places`` need and these leaves
    don't give."""
    out, known = [], np.unique(places)
    for level in range(height(size)):
        beside = known ^ 1
        beside = beside[(beside <= (size - 1) >> level) & ~np.isin(beside, known)]
        out += [(level, place) for place in beside.tolist()]
        known = np.unique(known >> 1)
    return out


def grown(leaves: DataFrame) -> DataFrame:
    """All nodes ``tree, level, place, digest`` of the trees over ``leaves(tree, place, digest, group_size)``."""

    def add_levels(key: tuple, nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("place")
        level, first = nodes.column("level")[0].as_py(), nodes.column("place")[0].as_py()
        row, rows = nodes.column("digest").to_pylist(), []
        for up in range(1, min(LEVELS, height(nodes.column("group_size")[0].as_py()) - level) + 1):
            row = joined(row)
            rows += [(level + up, (first >> up) + k, digest) for k, digest in enumerate(row)]
        levels, places, digests = zip(*rows) if rows else ((), (), ())
        n = len(rows)
        return pa.table({
            "tree": pa.array([key[0].as_py()] * n, pa.string()), "level": pa.array(levels, pa.int32()), "place": pa.array(places, pa.int64()),
            "digest": pa.array(digests, pa.string()), "group_size": pa.array([nodes.column("group_size")[0].as_py()] * n, pa.int64()),
        })

    row = leaves.select("tree", F.lit(0).alias("level"), "place", "digest", "group_size")
    nodes = row.drop("group_size")
    largest = leaves.agg(F.max("group_size")).first()[0] or 1
    for level in range(0, height(largest), LEVELS):
        open_nodes = row.filter(F.col("level") == level).filter(F.col("group_size") > 1)
        row = written(
            open_nodes.groupBy("tree", F.shiftright("place", LEVELS).alias("run")).applyInArrow(add_levels, f"{NODES}, group_size bigint"),
            "manifest-nodes",
        )
        nodes = nodes.union(row.drop("group_size"))
    return nodes


def with_proofs(leaves: DataFrame, nodes: DataFrame, run_leaves: int = 256) -> DataFrame:
    """``leaves(tree, place, digest, group_size, ...)``, all of a tree's or some, plus ``proof``: what to put
    before and after the digest on every level before it is hashed again."""
    run = F.floor(F.col("place") / run_leaves).alias("run")

    @F.udf("array<struct<level: int, place: bigint>>")
    def needed(places, size):
        return missing(np.array(places), size)

    def read_off(key: tuple, own: pa.Table, fetched: pa.Table) -> pa.Table:
        levels: list[dict[int, str]] = [{} for _ in range(height(own.column("group_size")[0].as_py()) + 1)]
        for level, place, digest in zip(*(fetched.column(c).to_pylist() for c in ("level", "place", "digest"))):
            levels[level][place] = digest
        places = own.column("place").to_pylist()
        levels[0].update(zip(places, own.column("digest").to_pylist()))
        for below, level in zip(levels, levels[1:]):
            for place in below:
                if not place & 1 and place >> 1 not in level:
                    level[place >> 1] = joined([below[place], below.get(place + 1, "")])[0]
        before, after = [], []
        for place in places:
            for level in levels[:-1]:
                beside = level.get(place ^ 1, "")
                before.append(beside if place & 1 else "")
                after.append("" if place & 1 else beside)
                place >>= 1
        steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], names=["before", "after"])
        ends = np.arange(len(places) + 1, dtype=np.int32) * (len(levels) - 1)
        return own.drop_columns("run").append_column("proof", pa.ListArray.from_arrays(pa.array(ends), steps))

    wanted = leaves.groupBy("tree", run).agg(F.collect_list("place").alias("places"), F.first("group_size").alias("size"))
    wanted = wanted.select(F.col("tree").alias("for_tree"), F.col("run").alias("for_run"), F.explode(needed("places", "size")).alias("w"))
    found = (F.col("for_tree") == F.col("tree")) & (F.col("w.level") == F.col("level")) & (F.col("w.place") == F.col("place"))
    fetched = wanted.join(nodes, found).select("for_tree", "for_run", "level", "place", "digest")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in leaves.schema)
    return (
        leaves.withColumn("run", run).groupBy("tree", "run")
        .cogroup(fetched.groupBy("for_tree", "for_run")).applyInArrow(read_off, f"{kinds}, proof {PROOF}")
    )


def dataset_manifest(
    docs: DataFrame, fields: tuple[str, ...] = FIELDS, id_col: str = "doc_id", group_col: str = "lang", keep: tuple[str, ...] = ()
) -> DataFrame:
    """One row per document: ``doc_id, leaf, subroot, root, proof`` and the columns ``keep``.

    ``leaf`` is the digest of the document's ``fields``, ``subroot`` the root of its group, and ``proof``
    leads from the leaf to ``root``. Groups lie in the order of their names' bytes, a null group first.
    Documents of a group lie by id, null ids first, and rows that repeat an id by digest; equal rows are
    leaves of their own. Null fields and empty ones differ. An empty table gives an empty result.
    """
    kept = F.struct(*[F.col(c) for c in keep] or [F.lit(None).alias("none")]).alias("kept")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("tree")
    leaves = written(docs.select(tree, F.col(id_col).alias("doc_id"), record_digest(*fields).alias("digest"), kept), "manifest-leaves")
    leaves = written(numbered(leaves, "tree", ["doc_id", "digest"]), "manifest-leaves")
    nodes = grown(leaves)

    levels = F.when(F.col("group_size") > 1, F.length(F.bin(F.col("group_size") - 1))).otherwise(0)
    sizes = leaves.filter("place = 0").select("tree", levels.alias("level"), "place")
    tops = written(nodes.join(sizes, ["tree", "level", "place"]).select(F.lit("").alias("all"), F.col("tree").alias("name"), "digest"), "manifest-tops")
    tops = written(numbered(tops, "all", ["name"]).withColumnRenamed("all", "tree"), "manifest-tops")
    above = written(with_proofs(tops, grown(tops)), "manifest-above").select(
        F.col("name").alias("tree"), F.col("digest").alias("subroot"), folded("digest", "proof").alias("root"), F.col("proof").alias("rest")
    )
    return with_proofs(leaves, nodes).join(above, "tree").select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.concat("proof", "rest").alias("proof"), *[f"kept.{c}" for c in keep]
    )
