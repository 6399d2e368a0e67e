"""Text sources: interaction lines ``user,repo[,more]`` and repository side-feature lines.

Both exports are read with a declared schema and validated with column expressions only, so a
parse is one narrow stage over the scan. Every line ends up either in the parsed output or in the
quarantine with a reason; the two partition the line ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_SCHEMA = "line_id BIGINT, file STRING, line STRING"
SIDE_LINE_SCHEMA = "line_id BIGINT, line STRING"
SIDE_WIDTH = 4

_DIGITS = r"^[0-9]+\z"
# A finite decimal in fixed or exponent notation (no NaN, inf, hex or thousands separators).
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


class BadLinesError(ValueError):
    """Raised in strict mode when a source holds lines that cannot be parsed."""


def read_text_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Raw text files (a glob) as ``(line_id, file, line)``.

    ``line_id`` is unique and stable for a given set of files and split size; ``file`` is the
    source path of each line.
    """
    raw = spark.read.schema("value STRING").text(pattern)
    return raw.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file"),
        F.col("value").alias("line"),
    )


def _strip(c: Column, chars: str) -> Column:
    return F.btrim(c, F.lit(chars))


def _positive_id(field: Column) -> Column:
    """Value of an all-ASCII-digit field in 1..2^63-1, else NULL."""
    value = field.try_cast("bigint")
    return F.when(field.rlike(_DIGITS) & (value >= 1), value)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Each line with ``i``, ``j`` (zero-based) when valid and a ``reason`` when not."""
    # Everything beyond the second comma stays one piece: it can be thousands of characters long.
    split = lines.select("line_id", "file", "line", F.split("line", ",", 3).alias("parts"))
    second = F.get("parts", F.lit(1))
    fields = split.select(
        "line_id", "file", "line", F.size("parts").alias("n_fields"),
        _strip(F.get("parts", F.lit(0)), " \t").alias("f1"),
        # a carriage return can end the line only
        _strip(F.when((F.size("parts") == 2) & F.endswith(second, F.lit("\r")), F.left(second, F.length(second) - 1)).otherwise(second), " \t").alias("f2"),
    )
    f1, f2 = F.col("f1"), F.col("f2")
    u, r = _positive_id(f1), _positive_id(f2)
    reason = (
        F.when(F.col("line").isNull(), F.lit("null line"))
        .when(F.col("n_fields") < 2, F.lit("fewer than two fields"))
        .when(~f1.rlike(_DIGITS), F.lit("user id not digits"))
        .when(u.isNull(), F.lit("user id out of range"))
        .when(~f2.rlike(_DIGITS), F.lit("repository id not digits"))
        .when(r.isNull(), F.lit("repository id out of range"))
    )
    return fields.select(
        "line_id",
        "file",
        "line",
        (u - 1).alias("i"),
        (r - 1).alias("j"),
        reason.alias("reason"),
    )


def parse_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Valid lines as ``(line_id, i, j)``, ids shifted to zero base; repeats stay.

    In strict mode the call fails, naming a bad line id, when any line is invalid.
    """
    if strict:
        assert_no_bad_lines(lines)
    c = classify_lines(lines)
    return c.where(F.col("reason").isNull()).select("line_id", "i", "j")


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Invalid lines as ``(line_id, file, line, reason)``."""
    c = classify_lines(lines)
    return c.where(F.col("reason").isNotNull()).select("line_id", "file", "line", "reason")


def assert_no_bad_lines(lines: DataFrame) -> None:
    bad = quarantine_lines(lines).select("line_id", "reason").limit(1).collect()
    if bad:
        raise BadLinesError(
            f"interaction source holds invalid lines, e.g. line_id {bad[0]['line_id']}: "
            f"{bad[0]['reason']}"
        )


def distinct_pairs(pairs: DataFrame) -> DataFrame:
    """The nonzero set of the matrix: one row per distinct ``(i, j)``."""
    return pairs.select("i", "j").dropDuplicates(["i", "j"])


def interactions_from_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    return distinct_pairs(parse_lines(lines, strict=strict))


def with_rating(pairs: DataFrame, value: float = 5.0) -> DataFrame:
    """Attach one constant implicit rating to every pair (5 by default)."""
    return pairs.select("i", "j", F.lit(float(value)).alias("rating"))


# --- ratings ----------------------------------------------------------------------------------


def classify_rating_lines(lines: DataFrame) -> DataFrame:
    """Each line ``user,repo,rating[,more]`` with ``i``, ``j`` and ``rating`` (1 to 5) when valid and a
    ``reason`` when not."""
    ids = classify_lines(lines.select("line_id", F.lit(None).cast("string").alias("file"), "line"))
    fields = F.split(F.regexp_replace("line", r"\r\z", ""), ",", 4)
    field = _strip(F.get(fields, F.lit(2)), " \t")
    rating = F.when(field.rlike(r"^[0-9]+(\.[0-9]+)?\z"), field.try_cast("double"))
    reason = F.coalesce(
        F.col("reason"),
        F.when(field.isNull(), F.lit("no rating")).when(rating.isNull(), F.lit("rating not a number"))
        .when(~rating.between(1, 5), F.lit("rating out of range")),
    )
    return ids.select("line_id", "line", "i", "j", rating.alias("rating"), reason.alias("reason"))


def latest_ratings(classified: DataFrame) -> DataFrame:
    """One rating per pair ``(i, j)``: that of its last valid line."""
    valid = classified.where(F.col("reason").isNull())
    return valid.groupBy("i", "j").agg(F.max(F.struct("line_id", "rating"))["rating"].alias("rating"))


# --- side features ----------------------------------------------------------------------------


def classify_side_lines(side_lines: DataFrame, width: int = SIDE_WIDTH, below: float = float("inf")) -> DataFrame:
    """Each side line with its id, parsed values and the first defect found, if any.

    Defects, in order: ``malformed`` (bad id field), ``width`` (not ``width`` values),
    ``value`` (a value that is not a finite decimal, or whose magnitude is not ``below`` the limit).
    """
    parts = F.split(F.col("line"), ",", -1)
    id_field = _strip(F.get(parts, 0), " ")
    repo = _positive_id(id_field)
    values = F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(1))), lambda v: _strip(v, " "))
    n_values = F.size(parts) - 1
    all_decimal = F.forall(values, lambda v: v.rlike(_DECIMAL))
    doubles = F.transform(values, lambda v: v.try_cast("double"))
    finite = F.forall(doubles, lambda x: x.isNotNull() & (F.abs(x) < F.lit(below)))
    defect = (
        F.when(F.col("line").isNull() | repo.isNull(), F.lit("malformed"))
        .when(n_values != width, F.lit("width"))
        .when(~all_decimal | ~finite, F.lit("value"))
    )
    return side_lines.select(
        "line_id",
        "line",
        repo.alias("repo_idx"),
        F.when(defect.isNull(), doubles).alias("feats"),
        defect.alias("defect"),
    )


def _side_acceptance(classified: DataFrame) -> DataFrame:
    """Per repository id: accepted when all its lines are well formed and carry equal values."""
    return (
        classified.where(F.col("repo_idx").isNotNull())
        .groupBy("repo_idx")
        .agg(
            F.count_if(F.col("defect").isNotNull()).alias("n_bad"),
            F.count_distinct(F.col("feats")).alias("n_values"),
            F.first("feats", ignorenulls=True).alias("feats"),
        )
        .withColumn("accepted", (F.col("n_bad") == 0) & (F.col("n_values") == 1))
    )


def parse_side_lines(side_lines: DataFrame, width: int = SIDE_WIDTH, below: float = float("inf")) -> DataFrame:
    """One row per accepted repository: ``(repo_idx, j, feats)`` with ``j = repo_idx - 1``."""
    acceptance = _side_acceptance(classify_side_lines(side_lines, width, below))
    return acceptance.where("accepted").select(
        "repo_idx", (F.col("repo_idx") - 1).alias("j"), "feats"
    )


def quarantine_side_lines(side_lines: DataFrame, width: int = SIDE_WIDTH, below: float = float("inf")) -> DataFrame:
    """Rejected side lines ``(line_id, line, reason)``; well formed lines of a rejected id are
    ``conflict``."""
    c = classify_side_lines(side_lines, width, below)
    acceptance = _side_acceptance(c).select("repo_idx", "accepted")
    joined = c.join(acceptance, "repo_idx", "left")
    reason = F.coalesce(
        F.col("defect"), F.when(~F.col("accepted"), F.lit("conflict"))
    )
    return joined.where(reason.isNotNull()).select("line_id", "line", reason.alias("reason"))


def side_width_counts(side_lines: DataFrame) -> DataFrame:
    """Number of lines per width (values after the id) over lines with a digit id."""
    parts = F.split(F.col("line"), ",", -1)
    id_field = _strip(F.get(parts, 0), " ")
    return (
        side_lines.where(id_field.rlike(_DIGITS))
        .groupBy((F.size(parts) - 1).cast("int").alias("width"))
        .agg(F.count("*").alias("n_lines"))
    )


def check_side_width(side_lines: DataFrame, strict: bool = False) -> DataFrame:
    """Width report; in strict mode fails when more than one width occurs."""
    counts = side_width_counts(side_lines)
    if strict:
        widths = [r["width"] for r in counts.select("width").limit(2).collect()]
        if len(widths) > 1:
            raise BadLinesError(f"side lines have differing widths, e.g. {sorted(widths)}")
    return counts
