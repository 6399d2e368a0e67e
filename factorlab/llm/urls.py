"""Judge URLs by fixed rules first, then by what their path template is known for.

URLs form a tree per host: each level is one path segment. The verdicts of the rules are the labels. Going
down level by level, a segment gets a branch of its own when its labelled URLs are blocked more or less
often than those of its siblings; all others merge into a wildcard. The path left at the end, such as
``en/*``, is the template. One more tree, over all hosts together, tells which segments mean something
anywhere; these also get branches on hosts that have no labels for them. A template is rejected when the
share of blocked URLs among its labelled ones is high. That share is smoothed by the share of the same
template over all hosts, and this in turn by the overall share.

The tree is built on counts of the labelled URLs alone. The pages are read once to count these and once to
be judged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.workspace import written

#: Rule (host/path) and verdict.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the URL's or a parent domain and whose path starts the URL's."""
    longest_first = sorted(rules, key=lambda rule: (-len(rule), rule))

    def fits(rule: str) -> Column:
        domain, slash, start = rule.partition("/")
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)

    return F.coalesce(*[F.when(fits(rule), F.lit(rule)) for rule in longest_first], F.lit(None).cast("string"))


def differs(known: Column, bad: Column, all_known: Column, all_bad: Column, z: float) -> Column:
    """Whether ``bad`` of ``known`` URLs are more than ``z`` standard errors away from what a draw of that size
    from all siblings together would give. Without labelled siblings there is nothing to be like."""
    usual = all_bad / all_known
    error = F.sqrt(known * (1 - known / all_known) * usual * (1 - usual))
    return (known == all_known) | (F.abs(bad - known * usual) - 0.5 > z * error)


def own_branches(counts: DataFrame, parent: list[str], z: float) -> DataFrame:
    """The labelled segments below each parent; ``own`` tells those that differ from their siblings."""
    branches = counts.filter("segment IS NOT NULL").groupBy(*parent, "segment").agg(
        F.sum("known").alias("known"), F.sum("bad").alias("bad"), F.max("common").alias("common")
    )
    parents = branches.groupBy(*parent).agg(F.sum("known").alias("all_known"), F.sum("bad").alias("all_bad"))
    own = differs(F.col("known"), F.col("bad"), F.col("all_known"), F.col("all_bad"), z)
    return branches.join(parents, parent).select(*parent, "segment", "common", own.alias("own"))


def step_down(rows: DataFrame, level: int, shared: DataFrame, own: DataFrame | None) -> DataFrame:
    """``rows`` with the next segment, or a wildcard, added to their path in the shared tree, and in their
    host's tree if ``own`` is given."""
    add = lambda path, keep: F.concat(
        path, F.when(F.col("segment").isNull(), "").when(keep, F.concat(F.lit("/"), "segment")).otherwise("/*")
    )
    if own is None:
        rows = rows.withColumn("segment", F.get("segments", F.lit(level)))
        rows = rows.join(shared.withColumn("common", F.lit(True)), ["shared", "segment"], "left")
        common = F.coalesce("common", F.lit(False))
        return rows.withColumns({"common": common, "shared": add("shared", common)})
    rows = rows.join(own, ["host", "template", "segment"], "left")
    return rows.withColumn("template", add("template", F.coalesce("own", "common"))).drop("own", "common", "segment")


def can_split(counts: DataFrame, parent: list[str], level: int, z: float) -> bool:
    """Whether any path still has a lower level where some segment could differ from its siblings."""
    deeper = counts.filter(F.size("segments") > level).groupBy(*parent).agg(F.sum("known").alias("n"), F.sum("bad").alias("bad"))
    # The clearest split puts all blocked URLs into one segment.
    return not deeper.filter((F.col("bad") < F.col("n")) & differs(F.col("bad"), F.col("bad"), F.col("n"), F.col("bad"), z)).isEmpty()


def judge_urls(
    pages: DataFrame,
    rules: dict[str, str] = RULES,
    z: float = 2.0,
    weight: float = 10.0,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict, template, block_share``.

    Templates go as deep as labels still tell segments apart; below, ``*`` stands for one segment and ``**`` for several. A segment differs
    from its siblings when its blocked URLs are more than ``z`` standard errors from their usual number.
    ``weight`` is the number of labelled URLs that a prior counts for. A URL that is null or has no ``://``
    has empty host and path, fits no rule and is judged like any other host without labels. Repeated rows
    are judged alike. Without any labels the prior share is one half, and ties are allowed. Other columns
    are ignored.
    """
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda group: F.coalesce(F.regexp_extract(url_col, pattern, group), F.lit(""))
    rows = pages.select(
        F.col(id_col).alias("page_id"), F.translate(part(1), UPPER, LOWER).alias("host"), part(2).alias("path")
    ).withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    blocked = reduce(
        Column.__or__, [F.col("rule") == rule for rule, verdict in rules.items() if verdict == "block"], F.lit(False)
    )
    rows = rows.withColumns(
        {
            "blocked": F.when(F.col("rule").isNotNull(), F.coalesce(blocked, F.lit(False)).cast("int")),
            "segments": F.filter(F.split("path", "/"), lambda segment: segment != ""),
            "template": F.lit(""),
            "shared": F.lit(""),
        }
    )
    keys = ["host", "segments", "template", "shared"]
    counts = written(
        rows.filter("blocked IS NOT NULL").groupBy(*keys).agg(F.count("*").alias("known"), F.sum("blocked").alias("bad")),
        "url-labels",
    )
    level = 0
    while can_split(counts, ["shared"], level, z) or can_split(counts, ["host", "template"], level, z):
        ahead = counts.withColumns({"segment": F.get("segments", F.lit(level)), "common": F.lit(False)})
        shared = written(own_branches(ahead, ["shared"], z).filter("own").select("shared", "segment"), "url-shared-branches")
        counts = step_down(counts, level, shared, None)
        # Segments that no tree tells apart become wildcards without being listed.
        own = own_branches(counts, ["host", "template"], z).filter("own OR common").drop("common")
        own = written(own, "url-branches")
        counts = written(step_down(counts, level, shared, own), "url-labels")
        rows = step_down(step_down(rows, level, shared, None), level, shared, own)
        level += 1
    below = F.size("segments") - level
    rest = F.when(below > 1, "/**").when(below == 1, "/*").otherwise("")

    total = counts.agg(F.sum("bad").alias("bad"), F.sum("known").alias("known")).first()
    overall = ((total["bad"] or 0) + 0.5) / ((total["known"] or 0) + 1)
    sums = lambda keys, known, bad: written(
        counts.groupBy(*keys).agg(F.sum("known").alias(known), F.sum("bad").alias(bad)), "url-templates"
    )
    smoothed = lambda known, bad, usual: (F.coalesce(bad, F.lit(0)) + weight * usual) / (F.coalesce(known, F.lit(0)) + weight)
    rows = rows.join(sums(["shared"], "usual_known", "usual_bad"), "shared", "left")
    rows = rows.join(sums(["host", "template"], "known", "bad"), ["host", "template"], "left")
    share = smoothed("known", "bad", smoothed("usual_known", "usual_bad", F.lit(overall)))
    learned = F.when(F.col("block_share") > 0.5, "block").otherwise("allow")
    ruled = F.when(F.col("blocked") == 1, "block").when(F.col("blocked") == 0, "allow")
    return rows.withColumn("block_share", share).select(
        "page_id", "host", "path", "rule", F.coalesce(ruled, learned).alias("verdict"),
        F.concat("template", rest).alias("template"), "block_share",
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and why."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
