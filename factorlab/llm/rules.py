"""Drop documents that fail quality rules, and those of hosts where nearly every document does.

Each document is measured once. Rules are conditions on these measures. Documents that fail a base
rule are dropped. For every rule, failures are also counted by host, and a host's failure rate is
drawn towards the rate of all hosts: the counts of all hosts give the beta distribution that their
rates follow, and the host's own documents are added to it. So a host with three documents is not
judged by these three, while one with thousands is. Documents of a host whose drawn-in rate is above
the limit are dropped too, whatever they look like themselves.

Only the measures are stored, and only counts by host are shuffled; texts stay where they are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.llm.words import SAME, WHITE, mix, pieces, word_hashes
from factorlab.workspace import written

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

BASE_RULES = {
    "short": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
}
# Signs of markup, tables and broken text: too weak to drop one document, telling when a host has little else.
HOST_RULES = BASE_RULES | {
    "symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "repeated_lines": "5 * n_dup_lines > n_words",
}


def repeated_words(words: np.ndarray, starts: np.ndarray, width: int = 3) -> np.ndarray:
    """Which words lie in a window of ``width`` words that their text holds more than once."""
    n = len(words)
    covered = np.zeros(n, dtype=bool)
    if n < width:
        return covered
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    window = owner[: n - width + 1].astype(np.uint64)
    for k in range(width):
        window = mix(window * np.uint64(0x9E3779B97F4A7C15) + words[k : n - width + 1 + k])
    inside = np.flatnonzero(owner[: n - width + 1] == owner[width - 1 :])
    order = inside[np.argsort(window[inside])]
    same = window[order[1:]] == window[order[:-1]]
    for k in range(width):
        covered[order[1:][same] + k] = True
        covered[order[:-1][same] + k] = True
    return covered


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\v\f\r")]
    return len(lines) - len(set(lines))


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id, host`` and the measures of ``docs(doc_id, host, text)``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            texts = [text or b"" for text in batch.column("text").to_pylist()]
            words, starts = word_hashes(texts, letters=SAME)
            covered = np.concatenate([[0], np.cumsum(repeated_words(words, starts))])
            data = [np.frombuffer(text, dtype=np.uint8) for text in texts]
            columns = [
                np.diff(starts),
                [np.count_nonzero(((x & 0xC0) != 0x80) & ~WHITE[x]) for x in data],
                [np.count_nonzero(SYMBOLS[x]) for x in data],
                [repeated_lines(text) for text in texts],
                covered[starts[1:]] - covered[starts[:-1]],
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("host"), *(pa.array(c, pa.int64()) for c in columns)],
                names=["doc_id", "host", *MEASURES],
            )

    kinds = {field.name: field.dataType.simpleString() for field in docs.schema}
    return docs.mapInArrow(
        measure, f"doc_id {kinds['doc_id']}, host {kinds['host']}, " + ", ".join(f"{name} bigint" for name in MEASURES)
    )


def host_rates(documents: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``host, rule, n, failures, rate``: how often a host's documents fail a rule, drawn towards all hosts.

    With ``k`` of ``n`` documents failing, ``m`` the rate of all documents and ``r`` the share of the spread
    between hosts that chance does not explain, the beta distribution has the parameters ``m s`` and
    ``(1 - m) s`` with ``s = 1 / r - 1``, and the rate is ``(k + m s) / (n + s)``. Without such spread, or
    with one host, every host has the rate ``m``.
    """
    counts = documents.groupBy("host").agg(
        F.count("*").alias("n"), *(F.count_if(F.expr(rule)).alias(name) for name, rule in rules.items())
    )
    by_rule = written(counts.unpivot(["host", "n"], list(rules), "rule", "failures"), "host-failures")
    n, k = F.col("n").cast("double"), F.col("failures").cast("double")
    sums = by_rule.groupBy("rule").agg(
        F.count("*").alias("hosts"), F.sum(n).alias("all"), F.sum(k).alias("failing"),
        F.sum(n * n).alias("squares"), F.sum(k * k / n).alias("spread"),
    )
    mean = F.col("failing") / F.col("all")
    chance, others = mean * (1 - mean), F.col("hosts") - 1
    found = F.col("spread") - F.col("failing") * mean - chance * others
    possible = chance * (F.col("all") - F.col("squares") / F.col("all") - others)
    share = F.when(possible > 0, F.least(found / possible, F.lit(1.0)))
    prior = sums.select("rule", mean.alias("mean"), F.when(share > 0, 1 / share - 1).alias("strength"))
    drawn = (k + F.col("mean") * F.col("strength")) / (n + F.col("strength"))
    return by_rule.join(prior, "rule").select("host", "rule", "n", "failures", F.coalesce(drawn, "mean").alias("rate"))


def judge_documents(
    docs: DataFrame,
    base_rules: dict[str, str] = BASE_RULES,
    host_rules: dict[str, str] = HOST_RULES,
    most: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """One row per document: ``doc_id``, the measures, ``base_failed, kept, host, host_rate``.

    A host is dropped when its rate for one of ``host_rules`` is above ``most``; ``host_rate`` is its
    highest. Null, empty and blank texts have no words and fail the rule for short texts. A null host is
    a host of its own, a null id stays null. Rows that repeat count one by one. Other columns are ignored.
    An empty table gives an empty result.
    """
    texts = docs.select(
        F.col(id_col).alias("doc_id"), F.col(host_col).alias("host"), F.col(text_col).cast("string").cast("binary").alias("text")
    )
    documents = written(measured(texts), "rule-measures")
    worst = host_rates(documents, host_rules).groupBy("host").agg(F.max("rate").alias("host_rate")).withColumnRenamed("host", "judged")
    failed = F.lit(False)
    for rule in base_rules.values():
        failed = failed | F.expr(rule)
    return documents.join(written(worst, "host-rates"), F.equal_null("host", "judged")).select(
        "doc_id", *MEASURES, failed.alias("base_failed"), (~failed & (F.col("host_rate") <= most)).alias("kept"), "host", "host_rate"
    )


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, judged with the sources they come from."""
    return judge_documents(spark.read.parquet(f"{folder}/documents.parquet"))
