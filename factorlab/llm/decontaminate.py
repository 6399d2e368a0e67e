"""Find training documents that contain benchmark passages, with spaced seeds.

A seed is the hash of five words at fixed offsets; the words between them do not count, so a passage
still meets its seeds after single words were replaced. Every word position of the documents is
hashed under four masks. A bit table, filled from the benchmark and sized by it, drops nearly all of
these hashes during the scan; the rest are joined to the benchmark's seeds. A match only tells where a
passage may lie in a document. There the passage is compared with the document's words one by one, and
the equal ones are counted. For this every hit carries the hashes of the words around it; whole texts
are not shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.workspace import written

#: Word offsets of the seeds. The mask without gaps also fits passages of five words.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 3, 8), (0, 1, 5, 8, 10), (0, 6, 7, 8, 10))
SHORTEST = 5  # words; shorter items have to be the whole document
PASSAGE = 60  # words at most
MOST_TABLE_WORDS = 1 << 20  # longs in the bit table, 8 MB


def word_hashes(text: Column) -> Column:
    """Hash of each lower-cased word."""
    words = F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+", " ")), " ")
    return F.transform(words, lambda word: F.xxhash64(word))


def seed(words: list[Column], mask: int) -> Column:
    return F.xxhash64(*words, F.lit(mask))


def benchmark_passages(benchmark: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``item_id, words, passage``: items longer than a passage are cut into passages that overlap by half.
    Items without words have none."""
    step = PASSAGE // 2
    items = benchmark.select(F.col(id_col).alias("item_id"), word_hashes(F.col(text_col)).alias("words"))
    parts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil((F.size("words") - PASSAGE) / step)).cast("int"))
    passages = items.filter(F.get("words", F.lit(0)) != F.xxhash64(F.lit(""))).select(
        "item_id", "words", F.explode(parts).alias("part")
    )
    return passages.select(
        "item_id", F.slice("words", F.col("part") * step + 1, PASSAGE).alias("words"),
        F.monotonically_increasing_id().alias("passage"),
    )


def passage_seeds(passages: DataFrame) -> DataFrame:
    """``seed, passage, start``: every seed of every passage. Passages shorter than a seed have one, of the
    words that they have. The words stay apart from the seeds, so that these are small enough to broadcast."""
    starts = passages.select(
        "*", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("words") - SHORTEST))).alias("start")
    )
    seeds = [
        F.when(
            (F.col("start") + mask[-1] < F.size("words")) | (F.lit(m == 0) & (F.col("start") == 0)),
            seed([F.get("words", F.col("start") + offset) for offset in mask], m),
        )
        for m, mask in enumerate(MASKS)
    ]
    return starts.select("passage", "start", F.explode(F.array_compact(F.array(*seeds))).alias("seed"))


def table_words(n_seeds: int) -> int:
    """Longs in the bit table: at least 256 bits a seed, so that at most one hash in 256 passes by chance, until
    the table has its largest size (from 262,144 seeds on); then more hashes pass, and the join drops them."""
    return min(MOST_TABLE_WORDS, 1 << max(16, (4 * n_seeds).bit_length()))


def bit_table(seeds: DataFrame, size: int) -> Column:
    """The seeds as one array of ``size`` longs."""
    filled = seeds.groupBy(F.pmod("seed", F.lit(size)).alias("id")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(shiftrightunsigned(seed, 58) AS int))")).alias("bits")
    )
    slots = seeds.sparkSession.range(size).join(filled, "id", "left")
    row = F.struct("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))
    return slots.agg(F.sort_array(F.collect_list(row))["bits"]).scalar()


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    least: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Documents that hold at least ``least`` of a benchmark passage's words, in place:
    ``doc_id, item_id, matched_words, passage_words, overlap``, one row per document and item.

    Passages are whole benchmark items, or pieces of 60 words of longer ones. Words may be replaced,
    not inserted. Exact copies are always found, and so is a passage of 11 words or more with one word
    replaced; with more replaced words a passage is missed when they break every seed. Items of fewer than
    five words occur in many harmless texts, so they match only documents that consist of them. Null and
    empty texts match nothing. Rows that repeat an id are reported once. Other columns are ignored.
    """
    passages = written(benchmark_passages(benchmark, item_id_col, item_text_col), "benchmark-passages")
    seeds = written(passage_seeds(passages), "benchmark-seeds")
    size = table_words(seeds.count())
    table = bit_table(seeds, size)
    # Every position with the words at the masks' offsets beside it; beyond the end these are null, and
    # hashes skip nulls, so the last words of a text can only meet items shorter than a seed. The outer form of explode keeps Spark from
    # deriving a filter that would compute the whole expression again.
    offsets = sorted({offset for mask in MASKS for offset in mask})
    shifted = [F.slice("words", F.lit(offset + 1), F.size("words")).alias(f"w{offset}") for offset in offsets]
    places = (
        docs.select(F.col(id_col).alias("doc_id"), word_hashes(F.col(text_col)).alias("words"))
        .select("doc_id", "words", F.arrays_zip(*shifted).alias("places"))
        .select("doc_id", "words", F.posexplode_outer("places").alias("at", "near"))
    )
    hashed = places.select(
        "doc_id", "words", "at",
        *[seed([F.col(f"near.w{offset}") for offset in mask], m).alias(f"s{m}") for m, mask in enumerate(MASKS)],
    )

    def known(key: str) -> Column:
        word = F.get(table, F.pmod(key, F.lit(size)).cast("int"))
        return F.getbit(word, F.shiftrightunsigned(key, 58).cast("int")) == 1

    keys = [f"s{m}" for m in range(len(MASKS))]
    some = reduce(Column.__or__, [known(key) for key in keys])
    # The words that a passage with a seed here can cover, and the position of the first of them.
    first = F.greatest(F.lit(0), F.col("at") - (PASSAGE - SHORTEST))
    near = F.slice("words", first + 1, F.lit(2 * PASSAGE - SHORTEST))
    hits = (
        hashed.filter(some)
        .select("doc_id", "at", near.alias("near"), first.alias("first"), F.explode_outer(F.array(*keys)).alias("seed"))
        .filter(known("seed"))
    )
    begin = F.col("at") - F.col("start") - F.col("first")
    equal = F.filter(
        F.transform("words", lambda word, i: (begin + i >= 0) & word.eqNullSafe(F.get("near", begin + i))), lambda same: same
    )
    aligned = (
        hits.join(seeds, "seed").join(passages, "passage")
        .filter((F.size("words") >= SHORTEST) | (F.size("near") == F.size("words")))
        .select("doc_id", "item_id", F.size("words").alias("n_words"), F.size(equal).cast("long").alias("matched_words"))
        .withColumn("overlap", F.col("matched_words") / F.col("n_words"))
        .filter(F.col("overlap") >= least)
    )
    best = F.max(F.struct("overlap", "matched_words", F.col("n_words").alias("passage_words")))
    return aligned.groupBy("doc_id", "item_id").agg(best.alias("b")).select(
        "doc_id", "item_id", "b.matched_words", "b.passage_words", "b.overlap"
    )


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    return benchmark_overlaps(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )
