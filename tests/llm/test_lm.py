"""Language model scores against plain counts; the automaton's arcs form a distribution."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from sample_texts import passage

from factorlab.llm.lm import chances, language_scores, sequences
from factorlab.llm.words import word_hashes


def test_word_counts(table, odd_rows):
    rows = odd_rows + [(100 + i, passage(i, 50), "a") for i in range(40)]
    docs = table(rows)
    trains = F.col("doc_id") % 3 != 1
    got = language_scores(docs, trains, block_bytes=50_000).collect()
    tokens = lambda text: [*(text or "").encode().lower().split(), None]
    learned = [doc for doc in rows if doc[0] is not None and doc[0] % 3 != 1]
    counts = Counter(word for _, text, _ in learned for word in tokens(text))
    total, floor = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    want = sorted(
        (str(d), len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), round(sum(math.log10((counts[w] + 0.5) / floor) for w in tokens(t)), 4))
        for d, t, _ in rows
    )
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 4)) for r in got) == want
    assert {r.train_tokens for r in got} == {total}


def test_every_word_sequence_counts(table):
    rows = [(i, passage(i, 1000), "a") for i in range(75)]
    tokens = lambda text: [*text.split(), None]
    seen = Counter()
    for i, text, _ in rows:
        if i % 5:
            seen.update(tuple(tokens(text)[a : a + n]) for n in (1, 2, 3) for a in range(1002 - n))
    words = [n for sequence, n in seen.items() if len(sequence) == 1]
    floor = sum(words) + 0.5 * (len(words) + 1)

    def score(text):
        total, stream = 0.0, tokens(text)
        for i, word in enumerate(stream):
            chance = (seen[(word,)] + 0.5) / floor
            for before in range(1, min(i, 2) + 1):
                state = tuple(stream[i - before : i])
                chance = (seen[(*state, word)] + chance) / (seen[state] + 1)
            total += math.log10(chance)
        return total

    want = {i: score(text) for i, text, _ in rows}
    for common in (1 << 16, 100, 0):
        got = language_scores(table(rows), F.col("doc_id") % 5 > 0, block_bytes=50_000, most_common=common).collect()
        assert len(got) == len(rows) and all(abs(r.score - want[r.doc_id]) < 1e-6 for r in got)


def test_arcs_of_each_state_sum_to_one():
    stream = np.array([5, 9, 0, 5, 9, 0, 5, 9, 5, 0, 9, 5, 0, 9, 0], dtype=np.uint64)
    texts = np.flatnonzero(stream == 0)
    common = np.array([0, 5], dtype=np.uint64)
    seen = [Counter() for _ in range(3)]
    for n, bits, _, keys in sequences(stream, texts, 3, common):
        seen[n - 1].update((bits, key) for key in keys.tolist())
    root = {word: n / len(stream) for word, n in Counter(stream.tolist()).items()}
    for context in ([5], [9], [5, 9], [9, 9]):
        mass = 0
        for word in root:
            text = np.array([*context, word], dtype=np.uint64)
            end = np.array([len(text) - 1])
            counts = [np.zeros(len(text), dtype=np.int64) for _ in seen]
            for n, bits, at, keys in sequences(text, end, 3, common):
                counts[n - 1][at] = [seen[n - 1][bits, key] for key in keys.tolist()]
            mass += chances(counts, end, np.array([root[w] for w in text.tolist()]), 1.0)[-1]
        assert abs(mass - 1) < 1e-9


def test_order_of_words_matters_and_empty_tables(table):
    rows = [(i, "alpha beta gamma delta " * 20, "a") for i in range(10)]
    rows += [(100, "alpha beta gamma delta", "a"), (101, "delta beta alpha gamma", "a")]
    got = {r.doc_id: r for r in language_scores(table(rows), F.col("doc_id") < 100).collect()}
    assert got[100].score > got[101].score and abs(got[100].base_score - got[101].base_score) < 1e-9
    assert language_scores(table([]), F.lit(True)).count() == 0
    nothing = language_scores(table(rows[:1]), F.lit(False)).first()
    assert nothing.n_known == 0 and nothing.train_tokens == 0 and math.isfinite(nothing.score)


def test_word_hashes_do_not_depend_on_how_texts_are_grouped():
    texts = [passage(i, i * 7 % 40).encode() for i in range(60)] + [None, b"", b" ", passage(99, 3000).encode(), b"end"]
    whole = word_hashes(texts)
    for size in (1, 50, 1000):
        assert all(map(np.array_equal, word_hashes(texts, size), whole))
    assert [len(part) for part in word_hashes([])] == [0, 1]
