"""Find credentials in texts and tell live ones from copied examples by who owns them.

Patterns find candidates with their exact positions. The hash of each candidate's value is then
counted over the whole corpus: in how many documents it occurs and how many owners (sources) these
have. A key that many owners share, or that one owner repeats in very many documents, is a copied example;
one that belongs to a few is likely live.
Candidates of the plain patterns are always reported; those of the broad patterns, which also match
harmless text, only when their value is owner-specific.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlab.workspace import written

#: kind: pattern, group that holds the value, and fewest characters of that value.
PLAIN = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Broad patterns, in the same form.
BROAD = {
    "host_token": (r"\b(?:gh[pousr]_|glpat-|xox[abprs]-|sk_live_)[A-Za-z0-9_-]{16,}", 0, 20),
    "web_token": (r"\beyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 28),
    "url_login": (r"://[^\s/:@]+:([^\s/:@]{6,})@", 1, 6),
}
MATCH = "struct<kind:string, place:int, number:int, gap:int, length:int, value:bigint, reported:boolean>"


def matches(text: Column, kind: str, place: int, pattern: str, group: int, least: int) -> Column:
    """Array of the pattern's leftmost matches that do not overlap, each with the number of code points
    between it and the match before. Short values use up the text that they cover, but aren't reported."""
    regex = F.lit(pattern)
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, regex, F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, regex, F.lit(group)).alias("value"),
    )
    found = F.transform(
        F.filter(parts, lambda part: part["whole"].isNotNull()),
        lambda part, i: F.struct(
            F.lit(kind).alias("kind"), F.lit(place).alias("place"), i.alias("number"),
            F.char_length(part["gap"]).alias("gap"), F.char_length(part["whole"]).alias("length"),
            F.xxhash64(part["value"]).alias("value"), (F.char_length(part["value"]) >= least).alias("reported"),
        ),
    )
    return F.when(text.rlike(pattern), found.cast(f"array<{MATCH}>")).otherwise(F.array().cast(f"array<{MATCH}>"))


def placed(found: DataFrame) -> DataFrame:
    """``row, owner, kind, place, start, stop, value``: a match starts where all gaps and matches before it end.

    Running sums take time in proportion to the matches, also in a text with very many.
    """
    so_far = Window.partitionBy("row", "place").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    stop = F.sum((F.col("gap") + F.col("length")).cast("long")).over(so_far)
    return found.withColumn("stop", stop).filter("reported").select(
        "row", "owner", "kind", "place", (F.col("stop") - F.col("length")).alias("start"), "stop", "value"
    )


def find_secrets(
    docs: DataFrame,
    few_owners: int = 2,
    few_documents: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
    owner_col: str = "source",
) -> DataFrame:
    """One row per document: ``doc_id, spans``, the latter an array of
    ``kind, place, start, stop, value, documents, owners, live`` in order of start, then kind.

    ``value`` is the hash of the candidate, never the secret itself; ``documents`` and ``owners``
    count where it occurs; ``live`` says that at most ``few_owners`` owners have it, in at most
    ``few_documents`` documents for each of them. A null text is
    empty and has no spans. A null owner counts as one owner. Rows that repeat an id are kept apart.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    kinds = {**PLAIN, **BROAD}
    found = F.concat(*[matches(text, kind, i, *kinds[kind]) for i, kind in enumerate(kinds)])
    scanned = written(
        docs.select(
            F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
            F.coalesce(F.concat(F.lit("="), F.col(owner_col).cast("string")), F.lit("")).alias("owner"),
            found.alias("found"),
        ),
        "secret-candidates",
    )
    spans = written(placed(scanned.select("row", "owner", F.inline("found"))), "secret-places")
    owned = (
        spans.select("row", "owner", "value").distinct()
        .groupBy("value", "owner").agg(F.count("*").alias("documents"))
        .groupBy("value").agg(F.sum("documents").alias("documents"), F.count("*").alias("owners"))
    )
    judged = spans.drop("owner").join(written(owned, "secret-owners"), "value")
    live = (F.col("owners") <= few_owners) & (F.col("documents") <= few_documents * F.col("owners"))
    reported = judged.filter(F.col("kind").isin(*PLAIN) | live)
    span = F.struct("start", "place", "stop", "kind", "value", "documents", "owners", live.alias("live"))
    lists = reported.groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    none = F.array().cast(lists.schema["spans"].dataType)
    return scanned.select("row", "doc_id").join(lists, "row", "left").select(
        "doc_id", F.coalesce("spans", none).alias("spans")
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: counts of the plain kinds, a digest of their positions, all
    positions, and how many belong to few sources."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    plain = F.filter("spans", lambda s: s["kind"].isin(*PLAIN))
    place = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))
    joined = lambda spans: F.array_join(F.transform(spans, place), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(kind) for kind in PLAIN],
        F.sha2(joined(plain), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
    )
