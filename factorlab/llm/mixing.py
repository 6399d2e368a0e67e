"""Mix documents from several sources so that each source brings its share of the words.

Every source gets a target number of words. A target above the source's size is met by repeating
whole documents, the remainder by a random subset. The subset is found without sorting documents:
each one has a hash, words are summed by source and hash bucket, and the cut falls into one boundary
bucket, which alone is divided again, until it holds a single hash. All documents whose hash lies
below the cut get one more copy. Only histograms are shuffled, at most 4,096 rows per source and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlab.workspace import written

WORD = r"[^\x20\x09-\x0D]+"
BITS = 12  # of the hash that one histogram level tells apart
HASH_BITS = 60


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """``source, source_size`` plus ``target``: the total size shared by weight.

    Weights go to the sources in code-point order (null last), repeating. No target exceeds
    ``most`` times its source's size; what is cut off is shared among the others by weight. Sources
    are visited in the order in which a growing share per weight reaches their limit; the first one
    whose limit the share does not reach fixes the share of all that follow.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    limits = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(most)))
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shares = limits.withColumn(
        "share",
        (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        / F.sum("weight").over(after),
    ).withColumn("free", F.col("share") * F.col("weight") < F.col("most"))
    share = F.first(F.when(F.col("free"), F.col("share")), ignorenulls=True).over(everything)
    open_from = F.max(F.col("free").cast("int")).over(order)
    return shares.select(
        "source", "source_size",
        F.when(open_from == 1, share * F.col("weight")).otherwise(F.col("most")).alias("target"),
    )


def hash_cuts(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source the hash below which documents get one more copy: ``source, cut``."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = written(
        targets.withColumn("copies", whole.cast("long")).select(
            "*",
            (F.col("target") - F.col("copies") * F.col("source_size")).alias("left"),
            F.lit(0).cast("long").alias("cut"),
        ),
        "mix-plan",
    )
    for shift in range(HASH_BITS - BITS, -1, -BITS):
        own = F.col("d.source").eqNullSafe(F.col("p.source"))
        inside = F.shiftright(F.col("d.hash"), shift + BITS) == F.shiftright(F.col("p.cut"), shift + BITS)
        buckets = (
            sized.alias("d")
            .join(plan.filter("left > 0").alias("p"), own & inside)
            .groupBy("p.source", "p.left", F.shiftright("d.hash", shift).alias("bucket"))
            .agg(F.sum("size").alias("size"), F.min("hash").alias("first"), F.max("hash").alias("last"))
        )
        upto = Window.partitionBy("source").orderBy("bucket")
        boundary = (
            buckets.withColumn("upto", F.sum("size").over(upto))
            .filter("upto > left")
            .groupBy("source")
            .agg(F.min(F.struct("bucket", "upto", "size", "first", "last")).alias("b"))
        )
        below = F.col("b.upto") - F.col("b.size")
        # One hash left in the boundary bucket: it goes to the nearer side.
        single = F.col("b.first") == F.col("b.last")
        near = F.when(2 * (F.col("left") - below) >= F.col("b.size"), F.col("b.last") + 1).otherwise(F.col("b.first"))
        plan = written(
            plan.alias("p").join(boundary.alias("n"), F.col("p.source").eqNullSafe(F.col("n.source")), "left").select(
                "p.source", "source_size", "target", "copies",
                F.when(F.col("b").isNull() | single, 0.0).otherwise(F.col("left") - below).alias("left"),
                F.when(F.col("b").isNull(), F.col("cut"))
                .when(single, near)
                .otherwise(F.shiftleft("b.bucket", shift))
                .alias("cut"),
            ),
            "mix-plan",
        )
        if plan.filter("left > 0").isEmpty():
            break
    return plan


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    most: float = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """``docs`` plus a struct ``mix``: ``size, source_size, target, copies, taken``.

    ``size`` counts the words of the text (null: 0), ``copies`` says how often the mix takes the
    document, ``taken`` is their product. A null source is a source of its own. Rows that repeat
    id and text share a hash and so are taken alike. Documents without words bring nothing and are
    taken as often as their hash says. Reruns over the same rows agree. Columns keep their names and
    order; one already called ``mix`` is replaced.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    key = F.shiftrightunsigned(F.xxhash64(id_col, text_col), 64 - HASH_BITS)
    measured = docs.drop("mix").select("*", F.struct(size.alias("size"), key.alias("hash")).alias("mix"))
    sized = written(measured.select(F.col(source_col).alias("source"), "mix.size", "mix.hash"), "mix-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = hash_cuts(sized, source_targets(totals, weights, most)).select(F.struct("*").alias("mix_plan"))
    copies = F.col("mix_plan.copies") + (F.col("mix.hash") < F.col("mix_plan.cut")).cast("long")
    mix = F.struct(
        "mix.size", "mix_plan.source_size", "mix_plan.target",
        copies.alias("copies"), (copies * F.col("mix.size")).alias("taken"),
    )
    return (
        measured.join(plan, F.col(source_col).eqNullSafe(F.col("mix_plan.source")))
        .withColumn("mix", mix)
        .drop("mix_plan")
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the weighted mix takes from each document, repeats counted."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return mix_sources(docs).select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken", "source", "mix.copies")
