"""Jobs that describe the matrix and its blocking: degrees, sparsity, grid loads, schedules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.jobs.inputs import DISTINCT_PAIRS_SQL, feedback, pairs
from factorlab.operators import blocks as B
from factorlab.operators import profile as P
from factorlab.workspace import written


def row_degree(spark: SparkSession, folder: str) -> DataFrame:
    return P.row_degree(pairs(spark, folder))


def col_degree(spark: SparkSession, folder: str) -> DataFrame:
    return P.col_degree(pairs(spark, folder))


def matrix_dims(spark: SparkSession, folder: str, d: int = 4) -> DataFrame:
    return P.matrix_dims(pairs(spark, folder), d)


def sparsity_profile(spark: SparkSession, folder: str) -> DataFrame:
    return P.sparsity_profile(pairs(spark, folder))


def density_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return P.density_comparison(spark, pairs(spark, folder))


def block_assignment(spark: SparkSession, folder: str, d: int = 4) -> DataFrame:
    return B.assign_blocks(pairs(spark, folder), d)


def block_grid_counts(spark: SparkSession, folder: str, d: int = 4) -> DataFrame:
    return B.grid_counts(B.assign_blocks(pairs(spark, folder), d))


def block_skew_report(spark: SparkSession, folder: str, grids: tuple[int, ...] = (4, 16, 96)) -> DataFrame:
    """Load and hottest repository of every block for several grid sizes, to choose one for skewed data."""
    v = written(pairs(spark, folder), "pairs")
    return reduce(DataFrame.union, [B.block_skew(v, d) for d in grids])


def block_load_comparison(spark: SparkSession, folder: str, d: int = 4) -> DataFrame:
    return P.block_load(pairs(spark, folder), d)


def strata_schedule(
    spark: SparkSession, folder: str, d: int = 4, iterations: int = 8, seed: int = 42
) -> DataFrame:
    """The random schedule that training uses, with the pairs that each block brings to its iteration."""
    return B.strata_schedule(pairs(spark, folder), d, iterations, seed)


def balanced_block_ranges(spark: SparkSession, folder: str, grids: tuple[int, ...] = (4, 16, 96)) -> DataFrame:
    """Id ranges with about equal numbers of pairs, for several grid sizes."""
    return B.balanced_ranges(pairs(spark, folder), grids)


def latin_schedule_coverage(spark: SparkSession, folder: str, d: int = 4) -> DataFrame:
    return B.latin_coverage(spark, pairs(spark, folder), d)


def stratum_filter(spark: SparkSession, folder: str, d: int = 4, it: int = 0) -> DataFrame:
    blocked = B.assign_blocks(pairs(spark, folder), d)
    return B.stratum_filter(blocked, it, d).select("i", "j", "rb", "cb")


def stratum_update_counts(spark: SparkSession, folder: str, d: int = 4) -> DataFrame:
    return B.stratum_update_counts(spark, pairs(spark, folder), d)


def factor_block_sizes(spark: SparkSession, folder: str, d: int = 4, it: int = 0) -> DataFrame:
    return B.factor_block_sizes(pairs(spark, folder), d, it)


def cogroup_block_shape(spark: SparkSession, folder: str, d: int = 4, it: int = 0) -> DataFrame:
    return B.cogroup_block_shape(spark, pairs(spark, folder), d, it)


def hot_repositories(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    return P.hot_repositories(pairs(spark, folder), n)


def approx_repo_reach(spark: SparkSession, folder: str) -> DataFrame:
    return P.approx_repo_reach(feedback(spark, folder))


def approx_degree_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return P.approx_degree_quantiles(pairs(spark, folder))


def approx_heavy_repositories(spark: SparkSession, folder: str, share: float = 0.005) -> DataFrame:
    return P.heavy_repositories(feedback(spark, folder), share).select(
        "repo_idx", F.col("approx_events").cast("bigint").alias("approx_events")
    )


# --- result SQL (DuckDB) ------------------------------------------------------------------------
# ``d`` = 4 blocks per side, cyclic schedule over 2d iterations.

_V = f"({DISTINCT_PAIRS_SQL})"

ROW_DEGREES_SQL = f"SELECT i AS id, count(*) AS degree FROM {_V} GROUP BY i"

COL_DEGREES_SQL = f"SELECT j AS id, count(*) AS degree FROM {_V} GROUP BY j"

_DIMS = f"""
  SELECT count(DISTINCT i) AS n, count(DISTINCT j) AS m, max(i) + 1 AS extent_i, max(j) + 1 AS extent_j,
         CAST(ceil((max(i) + 1) / 4) AS BIGINT) AS row_block_size,
         CAST(ceil((max(j) + 1) / 4) AS BIGINT) AS col_block_size
  FROM {_V}
"""

MATRIX_DIMS_SQL = _DIMS

SPARSITY_SQL = f"""
SELECT count(*) AS nnz, count(DISTINCT i) AS n, count(DISTINCT j) AS m,
       count(DISTINCT i) * count(DISTINCT j) AS cells,
       count(*)::DOUBLE / (count(DISTINCT i) * count(DISTINCT j)) AS density
FROM {_V}
"""

DENSITY_COMPARISON_SQL = f"""
WITH own AS ({SPARSITY_SQL}),
refs(name, nnz, users, items) AS (VALUES ('netflix', 100000000::BIGINT, 500000::BIGINT, 17000::BIGINT),
                                         ('movielens', 10000000::BIGINT, 71600::BIGINT, 10700::BIGINT))
SELECT name, (users * items)::DOUBLE / own.cells AS size_ratio,
       (refs.nnz::DOUBLE / (users * items)) / own.density AS density_ratio
FROM refs, own
"""

_BLOCKED = f"""
  SELECT i, j, CAST(floor(i / s.row_block_size) AS INT) AS rb, CAST(floor(j / s.col_block_size) AS INT) AS cb
  FROM {_V}, ({_DIMS}) s
"""

BLOCK_ASSIGNMENT_SQL = _BLOCKED

BLOCK_COUNTS_SQL = f"SELECT rb, cb, count(*) AS n FROM ({_BLOCKED}) GROUP BY rb, cb"

BLOCK_SKEW_SQL = f"""
WITH v AS ({DISTINCT_PAIRS_SQL}), g AS (SELECT unnest([4, 16, 96]) AS d),
s AS (SELECT d, max(i) // d + 1 AS rows_each, max(j) // d + 1 AS cols_each FROM v, g GROUP BY d),
b AS (SELECT d, i // rows_each AS rb, j // cols_each AS cb, i, j FROM v, s),
c AS (SELECT d, rb, cb, max(n) AS most_j, sum(n) AS n FROM (SELECT d, rb, cb, j, count(*) AS n FROM b GROUP BY ALL) GROUP BY ALL),
r AS (SELECT d, rb, cb, max(n) AS most_i FROM (SELECT d, rb, cb, i, count(*) AS n FROM b GROUP BY ALL) GROUP BY ALL)
SELECT CAST(g.d AS INT) AS d, CAST(x.rb AS INT) AS rb, CAST(y.cb AS INT) AS cb, coalesce(n, 0)::BIGINT AS n,
       coalesce(most_j, 0) AS max_col_degree, coalesce(greatest(most_i, most_j), 0) AS rounds
FROM g JOIN range(96) x(rb) ON x.rb < g.d JOIN range(96) y(cb) ON y.cb < g.d
LEFT JOIN c ON c.d = g.d AND c.rb = x.rb AND c.cb = y.cb LEFT JOIN r ON r.d = g.d AND r.rb = x.rb AND r.cb = y.cb
"""

_LATIN = """
  SELECT CAST(x // 4 AS INT) AS it, CAST(x % 4 AS INT) AS rb, CAST(((x % 4) + (x // 4)) % 4 AS INT) AS cb
  FROM range(32) t(x)
"""

LATIN_COVERAGE_SQL = f"""
SELECT s.it, s.rb, s.cb, coalesce(c.n, 0) AS n, s.rb AS inverse_rb
FROM ({_LATIN}) s LEFT JOIN ({BLOCK_COUNTS_SQL}) c USING (rb, cb)
"""

STRATUM_ROWS_SQL = f"SELECT i, j, rb, cb FROM ({_BLOCKED}) WHERE cb = rb % 4"

STRATUM_UPDATES_SQL = f"SELECT it, sum(n)::BIGINT AS n_updates FROM ({LATIN_COVERAGE_SQL}) GROUP BY it"

_FACTOR_BLOCKS = f"""
  SELECT 'W' AS kind, CAST(floor(i / s.row_block_size) AS INT) AS b
  FROM (SELECT DISTINCT i FROM {_V}), ({_DIMS}) s
  UNION ALL
  SELECT 'H' AS kind, CAST(floor(j / s.col_block_size) AS INT) AS b
  FROM (SELECT DISTINCT j FROM {_V}), ({_DIMS}) s
"""

FACTOR_BLOCK_SIZES_SQL = f"SELECT kind, b, count(*) AS n FROM ({_FACTOR_BLOCKS}) GROUP BY kind, b"

COGROUP_SHAPE_SQL = f"""
SELECT CAST(x AS INT) AS b,
       (SELECT count(*) FROM ({_BLOCKED}) WHERE rb = x AND cb = x) AS n_v,
       (SELECT count(*) FROM ({_FACTOR_BLOCKS}) WHERE kind = 'W' AND b = x) AS n_w,
       (SELECT count(*) FROM ({_FACTOR_BLOCKS}) WHERE kind = 'H' AND b = x) AS n_h
FROM range(4) t(x)
"""

HOT_REPOSITORIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY degree DESC, id) AS INT) AS rank, id AS j, degree,
       degree / (SELECT count(*) FROM {_V})::DOUBLE AS share
FROM ({COL_DEGREES_SQL}) QUALIFY rank <= 20
"""

HEAVY_REPOSITORIES_SQL = """
WITH per AS (SELECT repo_idx, count(DISTINCT event_id) AS approx_events FROM feedback
             WHERE user_idx >= 1 AND repo_idx >= 1 GROUP BY repo_idx)
SELECT repo_idx, approx_events FROM per WHERE approx_events > 0.005 * (SELECT sum(approx_events) FROM per)
"""

BALANCED_RANGES_SQL = f"""
WITH v AS ({DISTINCT_PAIRS_SQL}), g AS (SELECT unnest([4, 16, 96]) AS d),
s AS (SELECT 'row' AS side, i AS id, count(*) AS n FROM v GROUP BY i UNION ALL SELECT 'col', j, count(*) FROM v GROUP BY j),
p AS (SELECT *, sum(n) OVER (PARTITION BY side ORDER BY id) - n AS before FROM s)
SELECT CAST(d AS INT) AS d, side, CAST(CAST(d * before AS BIGINT) // (SELECT count(*) FROM v) AS INT) AS block,
       min(id) AS first_id, max(id) AS last_id, count(*) AS n_ids, CAST(sum(n) AS BIGINT) AS n_pairs
FROM p, g GROUP BY ALL
"""
