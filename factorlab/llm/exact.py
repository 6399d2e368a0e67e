"""Exact de-duplication of documents by content hash, confirmed on the bytes.

Texts count as equal when they are identical after white space is removed. Documents are grouped by
a 128-bit hash of that normal form; each group also carries its smallest and its largest text, which
are the same string exactly when all texts of the group are. A group where they differ holds a hash
collision and is split by the texts themselves. Counts, survivors and both texts are combined before
the shuffle, so a text copied into a third of all rows costs one row per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.workspace import written

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def content_hash(text: Column) -> Column:
    """128-bit hash of a text."""
    return F.unhex(F.md5(text))


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    hash_text: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the one with the most code points stays, then the smallest id. A null text
    counts as empty, so null, empty and blank texts form one group. A null id loses against any
    other. Rows that repeat both id and text are counted one by one and share their verdict.
    Other columns of ``docs`` are ignored. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    bare = F.regexp_replace(text, WHITE_SPACE, "")
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.char_length(text).alias("points"), bare.alias("bare")
    ).withColumn("digest", hash_text(F.col("bare")))
    best = F.min(F.struct(-F.col("points"), F.col("doc_id").isNull(), "doc_id"))["doc_id"]

    groups = written(
        rows.groupBy("digest")
        .agg(
            F.count("*").alias("group_size"),
            best.alias("keep_id"),
            F.min("bare").alias("low"),
            F.max("bare").alias("high"),
        )
        .select(
            "digest", "group_size", "keep_id",
            F.sha2("low", 256).alias("text_sha256"),
            (F.col("low") != F.col("high")).alias("collision"),
        ),
        "exact-groups",
    )
    out = ["doc_id", "keep_id", "group_size", F.equal_null("doc_id", "keep_id").alias("kept"), "text_sha256"]
    sound = rows.select("doc_id", "digest").join(groups.filter(~F.col("collision")), "digest").select(*out)
    clashing = groups.filter("collision").select("digest")
    if clashing.isEmpty():
        return sound
    mixed = rows.join(clashing, "digest", "left_semi")
    by_text = written(
        mixed.groupBy("bare").agg(F.count("*").alias("group_size"), best.alias("keep_id")), "exact-collisions"
    ).withColumn("text_sha256", F.sha2("bare", 256))
    return sound.unionByName(mixed.select("doc_id", "bare").join(by_text, "bare").select(*out))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one's text, and which copy stays."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))


#: What :func:`document_copies` returns, stated over the same table.
DOCUMENT_COPIES_SQL = r"""
WITH bare AS (
  SELECT doc_id, length(coalesce(text, '')) AS points,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g') AS bare
  FROM documents
), ranked AS (
  SELECT doc_id, bare, count(*) OVER (PARTITION BY bare) AS group_size,
         first_value(doc_id) OVER (PARTITION BY bare ORDER BY points DESC, doc_id) AS keep_id
  FROM bare
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(bare) AS text_sha256 FROM ranked
"""
