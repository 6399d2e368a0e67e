"""Shape of the interaction matrix: degrees, dimensions, sparsity and skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlab.workspace import written

# Sizes of two well-known rating sets the interaction matrix is compared with:
# name, number of ratings, users, items.
KNOWN_RATING_SETS = [
    ("netflix", 100_000_000, 500_000, 17_000),
    ("movielens", 10_000_000, 71_600, 10_700),
]


def row_degree(v: DataFrame) -> DataFrame:
    """Distinct repositories per user of the (distinct) pair set."""
    return v.groupBy(F.col("i").alias("id")).agg(F.count("*").alias("degree"))


def col_degree(v: DataFrame) -> DataFrame:
    """Distinct users per repository of the (distinct) pair set."""
    return v.groupBy(F.col("j").alias("id")).agg(F.count("*").alias("degree"))


def whole_quotient(a: Column, b: Column) -> Column:
    """``a / b`` rounded down, for ``a >= 0``, in 64-bit integers: exact for every id."""
    return F.call_function("div", a, b)


def block_size(extent: Column, d: int) -> Column:
    """``extent / d`` rounded up, without leaving the 64-bit range."""
    return whole_quotient(extent - 1, F.lit(d)) + 1


def hashed_block(c: Column, side: str, d: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(side), c), F.lit(d)).cast("int")


def matrix_dims(v: DataFrame, d: int = 4) -> DataFrame:
    """Distinct ids, extents (max id + 1) and the block sizes of a ``d`` x ``d`` grid.

    Extents, not counts, set the block sizes, so ids with gaps never reach block ``d``.
    """
    return v.agg(
        F.count_distinct("i").alias("n"),
        F.count_distinct("j").alias("m"),
        (F.max("i") + 1).alias("extent_i"),
        (F.max("j") + 1).alias("extent_j"),
    ).select(
        "n",
        "m",
        "extent_i",
        "extent_j",
        block_size(F.col("extent_i"), d).alias("row_block_size"),
        block_size(F.col("extent_j"), d).alias("col_block_size"),
    )


def sparsity_profile(v: DataFrame) -> DataFrame:
    """Nonzeros, distinct rows and columns, cells and density of the pair set."""
    return v.agg(
        F.count("*").alias("nnz"),
        F.count_distinct("i").alias("n"),
        F.count_distinct("j").alias("m"),
    ).select(
        "nnz",
        "n",
        "m",
        (F.col("n") * F.col("m")).alias("cells"),
        (F.col("nnz").cast("double") / (F.col("n") * F.col("m")).cast("double")).alias("density"),
    )


def density_comparison(spark: SparkSession, v: DataFrame) -> DataFrame:
    """Size and density of the pair set against the rating sets in ``KNOWN_RATING_SETS``.

    ``size_ratio`` = their cells / ours; ``density_ratio`` = their density / ours.
    """
    refs = spark.createDataFrame(
        KNOWN_RATING_SETS, "name STRING, nnz BIGINT, users BIGINT, items BIGINT"
    )
    own = sparsity_profile(v)
    own_cells = own.select(F.col("cells").cast("double")).scalar()
    own_density = own.select("density").scalar()
    cells = (F.col("users") * F.col("items")).cast("double")
    return refs.select(
        "name",
        (cells / own_cells).alias("size_ratio"),
        ((F.col("nnz") / cells) / own_density).alias("density_ratio"),
    )


def hot_repositories(v: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` repositories with the most distinct users, with their share of all pairs.

    A top-``n`` report: the limit is the feature. The ordering runs as a distributed
    take-ordered (each task keeps its own top ``n``), so no task sees all repositories.
    """
    total = v.select(F.count("*")).scalar()
    top = col_degree(v).orderBy(F.col("degree").desc(), F.col("id").asc()).limit(n)
    w = Window.orderBy(F.col("degree").desc(), F.col("id").asc())
    # ``top`` holds at most ``n`` rows, so this window runs over a bounded input.
    return top.select(
        F.row_number().over(w).alias("rank"),
        F.col("id").alias("j"),
        "degree",
        (F.col("degree") / total.cast("double")).alias("share"),
    )


def approx_degree_quantiles(v: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile degree of users and repositories, plus the
    exact maximum. ``accuracy`` bounds the rank error by ``count / accuracy``."""
    qs = [0.5, 0.9, 0.99]

    def one(deg: DataFrame, kind: str) -> DataFrame:
        a = deg.agg(
            F.percentile_approx("degree", qs, accuracy).alias("p"), F.max("degree").alias("mx")
        )
        return a.select(
            F.lit(kind).alias("kind"),
            F.explode(
                F.arrays_zip(
                    F.array(*[F.lit(q) for q in qs + [1.0]]).alias("q"),
                    F.concat(F.col("p"), F.array(F.col("mx"))).alias("value"),
                )
            ).alias("z"),
        ).select("kind", F.col("z.q").alias("q"), F.col("z.value").cast("bigint").alias("value"))

    return one(row_degree(v), "user").unionByName(one(col_degree(v), "repo"))


def approx_repo_reach(events: DataFrame, registers_log2: int = 14) -> DataFrame:
    """Approximate distinct users per repository of valid events, by sketches that stay small for
    repositories with few users. The relative standard error is about ``1 / sqrt(2^registers_log2)``."""
    return (
        events.where((F.col("user_idx") >= 1) & (F.col("repo_idx") >= 1))
        .groupBy("repo_idx")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_idx", registers_log2)).alias("approx_users"))
    )


def heavy_repositories(events: DataFrame, share: float = 0.005) -> DataFrame:
    """Repositories receiving more than ``share`` of all valid events (deliveries once).

    Counts are exact: per repository the distinct event ids, with partial aggregation on both
    keys, so a repository that holds a third of the log is split across all map tasks.
    """
    valid = events.where((F.col("user_idx") >= 1) & (F.col("repo_idx") >= 1))
    per_repo = written(
        valid.select("repo_idx", "event_id").distinct().groupBy("repo_idx").agg(F.count("*").alias("approx_events")),
        "repository-events",
    )
    total = per_repo.select(F.sum("approx_events")).scalar()
    return per_repo.where(F.col("approx_events") > total * F.lit(share))


def block_load(v: DataFrame, d: int = 4) -> DataFrame:
    """Largest block of range blocking and of hashed blocking against the mean block."""
    from factorlab.operators.blocks import assign_blocks, grid_counts

    ranged = grid_counts(assign_blocks(v, d))
    hashed = v.groupBy(
        hashed_block(F.col("i"), "row", d).alias("rb"),
        hashed_block(F.col("j"), "col", d).alias("cb"),
    ).agg(F.count("*").alias("n"))
    mean = v.select(F.count("*") / F.lit(float(d * d))).scalar()
    loads = ranged.select(F.lit("range").alias("method"), "n").unionByName(
        hashed.select(F.lit("hash").alias("method"), "n")
    )
    return loads.groupBy("method").agg(F.max("n").alias("max_block")).select(
        "method", "max_block", mean.alias("mean_block")
    )
