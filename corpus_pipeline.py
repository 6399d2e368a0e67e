"""From raw documents to token shards in training order, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns a table that is stored before the next stage
reads it. ``folder`` holds the tables that stages look things up in. All stages but the last return
the columns of ``docs``, whatever further columns these have.

In every stage null texts count as empty, texts of any length are read whole, and an empty table gives an
empty table. Documents without an id are judged by the quality model only and otherwise stay.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.llm.decontaminate import benchmark_overlaps
from factorlab.llm.mixing import mix_sources
from factorlab.llm.neardup import near_duplicates
from factorlab.llm.quality import learn_quality, quality_score
from factorlab.llm.shards import read_ranks, write_shards
from factorlab.workspace import new_work_dir, written


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model rejects. It learns from the labelled ones.

    Empty texts are scored like any other, a score of exactly one half stays, and repeated rows stay or go together.
    """
    model = learn_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.filter(quality_score(model, F.col("text")) >= 0.5)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles.

    The smallest id stays. Of rows that repeat both id and text one stays. Empty texts are copies of nothing.
    """
    dropped = near_duplicates(docs).filter(~F.col("kept")).select("doc_id")
    kept = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    repeated = docs.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL").select("doc_id")
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns)
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).union(once)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Repeated rows go together. Benchmark items without words match nothing.
    """
    leaks = benchmark_overlaps(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source brings its share of the words.

    Documents without a source form one of their own. Empty texts bring no words.
    """
    mixed = mix_sources(docs).filter("mix.copies > 0")
    return mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("mix.copies").cast("int")))).select(docs.columns)


def write_token_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the documents as token ids in training order; returns where each one lies.

    Repeated rows are written as often as they occur, each at a place of its own.
    """
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return write_shards(docs, ranks, new_work_dir(spark, "token-shards"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_weights),
    ("token shards", write_token_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder), "pipeline-stage")
    return docs
