"""Score text quality with an additive model of lookup tables.

Each text is measured once. Every measure has a table of score contributions, learned by boosting:
tree after tree of at most three leaves, one measure at a time in a fixed cycle, so that no measure
takes the credit of another. Afterwards tables over pairs of measures learn what the sum still
misses. Scoring adds one number per table, so each score can be read off the tables.

The model is fitted on a bounded sample of labelled texts; scoring runs in the tasks that read them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MEASURES = (
    "log_bytes", "word_length", "upper", "digits", "bars", "shouts", "symbols", "other_marks", "high_bytes",
    "lines_per_word", "distinct_words", "repeated_neighbours", "repeated_lines", "log_words", "closed_words",
)


def byte_class(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode())] = True
    return table


UPPER = byte_class("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
LETTERS = byte_class("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
DIGITS = byte_class("0123456789")
SYMBOLS = byte_class("#$%&*@^~<>{}[]\\=+_")
MARKS = byte_class(".,;:'\"()-?/")


def measure(text: str | None) -> list[float]:
    """The measures of one text; null counts as empty, and an empty text measures 0 throughout."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return [0.0] * len(MEASURES)
    counts = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    size, n = len(raw), len(words)
    lines = [line for line in raw.split(b"\n") if line]
    again = sum(map(bytes.__eq__, words, words[1:]))
    marks = sum(word[-1] in b".,;:!?|" for word in words)
    return [
        np.log1p(size), (size - counts[32]) / n, counts[UPPER].sum() / max(1, counts[LETTERS].sum()),
        counts[DIGITS].sum() / size, counts[124] / n, counts[33] / n, counts[SYMBOLS].sum() / n,
        counts[MARKS].sum() / n, counts[128:].sum() / size, len(lines) / n, len(set(words)) / n, again / n,
        1 - len(set(lines)) / len(lines), np.log1p(n), marks / n,
    ]


@dataclass
class AdditiveModel:
    """Lookup tables over binned measures and over pairs of them."""

    edges: list[np.ndarray]
    base: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)
    coarse: int = 8

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, v, side="right") for e, v in zip(self.edges, values.T)], axis=1)

    def pair_bins(self, bins: np.ndarray, pair: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
        a, b = (bins[:, k] * self.coarse // (len(self.edges[k]) + 1) for k in pair)
        return a, b

    def score(self, values: np.ndarray) -> np.ndarray:
        bins = self.bins(values)
        total = np.full(len(bins), self.base)
        for k, table in enumerate(self.tables):
            total += table[bins[:, k]]
        for pair, table in self.pairs.items():
            total += table[self.pair_bins(bins, pair)]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def best_cut(gradient: np.ndarray, hessian: np.ndarray, ridge: float) -> tuple[float, int]:
    """Gain of the best split of a histogram into a left and a right part, and its place."""
    g, h = gradient.cumsum(), hessian.cumsum()
    whole = g[-1] ** 2 / (h[-1] + ridge)
    gain = g[:-1] ** 2 / (h[:-1] + ridge) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + ridge) - whole
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) else (0.0, 0)


def shallow_tree(gradient: np.ndarray, hessian: np.ndarray, ridge: float) -> np.ndarray:
    """Value per bin of a tree of at most three leaves over one measure."""
    leaves = [(0, len(gradient))]
    for _ in range(2):
        cuts = [(*best_cut(gradient[a:b], hessian[a:b], ridge), a, b) for a, b in leaves]
        gain, cut, a, b = max(cuts)
        if gain <= 1e-9:
            break
        leaves.remove((a, b))
        leaves += [(a, a + cut), (a + cut, b)]
    out = np.empty(len(gradient))
    for a, b in leaves:
        out[a:b] = gradient[a:b].sum() / (hessian[a:b].sum() + ridge)
    return out


def pair_tree(gradient: np.ndarray, hessian: np.ndarray, ridge: float) -> tuple[float, np.ndarray]:
    """Gain and cell values of a tree that cuts one measure, then each side by the other."""
    found = (-np.inf, np.zeros_like(gradient))
    for axis in (0, 1):
        g, h = (gradient, hessian) if axis == 0 else (gradient.T, hessian.T)
        for cut in range(1, len(g)):
            gain, out = 0.0, np.empty_like(g)
            for part in (slice(0, cut), slice(cut, None)):
                gs, hs = g[part].sum(axis=0), h[part].sum(axis=0)
                more, at = best_cut(gs, hs, ridge)
                gain += more + gs.sum() ** 2 / (hs.sum() + ridge)
                for side in (slice(0, at), slice(at, None)):
                    if len(gs[side]):
                        out[part, side] = gs[side].sum() / (hs[side].sum() + ridge)
            if gain > found[0]:
                found = (gain, out if axis == 0 else out.T)
    return found


def fit(
    values: np.ndarray, labels: np.ndarray, cycles: int = 200, rate: float = 0.1, bins: int = 48, n_pairs: int = 4,
    ridge: float = 5.0,
) -> AdditiveModel:
    """Fit the tables to labels 0 and 1. Without rows or with one class only, every score is the
    smoothed share of label 1."""
    quantiles = np.linspace(0, 1, bins + 1)[1:-1]
    edges = [np.unique(np.quantile(v, quantiles)) if len(v) else np.zeros(0) for v in values.T]
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges])
    if len(np.unique(labels)) < 2:
        return model
    place = model.bins(values)
    total = np.full(len(labels), model.base)

    def push() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(cycles):
        for k, table in enumerate(model.tables):
            residual, curvature = push()
            g, h = (np.bincount(place[:, k], w, len(table)) for w in (residual, curvature))
            tree = rate * shallow_tree(g, h, ridge)
            table += tree
            total += tree[place[:, k]]

    def histogram(pair: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
        a, b = model.pair_bins(place, pair)
        return tuple(
            np.bincount(a * model.coarse + b, w, model.coarse**2).reshape(model.coarse, -1) for w in push()
        )

    ranked = sorted(combinations(range(len(edges)), 2), key=lambda pair: -pair_tree(*histogram(pair), ridge)[0])
    model.pairs = {pair: np.zeros((model.coarse, model.coarse)) for pair in ranked[:n_pairs]}
    for _ in range(cycles // 4):
        for pair, table in model.pairs.items():
            tree = rate * pair_tree(*histogram(pair), ridge)[1]
            table += tree
            total += tree[model.pair_bins(place, pair)]
    return model


def learn_quality(
    docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "quality",
) -> AdditiveModel:
    """Fit the model on the texts of at most ``most_rows`` labelled rows, chosen by hash.

    Rows with a null id or label are left out.
    """
    chosen = (
        labels.select(F.col(id_col).alias("label_id"), F.col(label_col).cast("double").alias("label"))
        .dropna()
        .orderBy(F.xxhash64("label_id"), "label_id", "label")
        .limit(most_rows)
    )

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measure(text) for text in batch.column("text").to_pylist()]
            flat = pa.array(rows, pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("label"), flat], names=["label", "measures"])

    texts = docs.select(F.col(id_col).alias("label_id"), F.col(text_col).cast("string").alias("text"))
    sample = texts.join(F.broadcast(chosen), "label_id").select("label", "text")
    rows = sample.mapInArrow(measured, "label double, measures array<double>").toPandas()
    values = np.array(rows["measures"].tolist(), dtype=float).reshape(-1, len(MEASURES))
    order = np.lexsort([*values.T, rows["label"]])  # whatever order the tasks deliver
    return fit(values[order], rows["label"].to_numpy()[order])


def quality_score(model: AdditiveModel, text: Column) -> Column:
    """Score of a text between 0 and 1, higher when label 1 is likelier. Null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([measure(t) for t in texts], dtype=float).reshape(-1, len(MEASURES))))

    return score(text)


def held_out(doc_id: Column, folds: int) -> Column:
    """Whether a document is kept from learning: one fold of ``folds``, by checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 1, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out(F.col("doc_id"), 3))
    scored = docs.select("doc_id", held_out(F.col("doc_id"), 3).alias("held_out"), quality_score(learn_quality(docs, labels), F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
