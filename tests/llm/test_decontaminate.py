"""Benchmark leaks: exact and altered passages are found, clean texts left alone."""

from __future__ import annotations

from sample_texts import passage

from factorlab.llm.decontaminate import PASSAGE, benchmark_overlaps, table_words


def test_finds_passages_with_replaced_words(spark, table, odd_rows):
    items = {0: passage(100, 15), 1: passage(101, 40), 2: passage(102, 150), 3: "too short to tell", 4: None, 5: ""}
    benchmark = spark.createDataFrame([*items.items(), (None, None)], "item_id long, text string")
    altered = items[1].split()
    for place in (3, 11, 19, 27, 35):
        altered[place] = "other"
    spoiled = [w if i % 3 else "other" for i, w in enumerate(items[1].split())]
    rows = [
        (100, f"{passage(5, 33)} {items[0].upper()} {passage(6, 9)}", "a"),
        (101, passage(7, 5) + "\n" + "\t".join(altered), "a"),
        (102, " ".join(items[2].split()[35:125]), "a"),
        (103, " ".join(spoiled), "a"),
        (104, " ".join(items[1].split()[:20]), "a"),
        (105, items[3], "a"),
        (106, items[0], "a"), (106, items[0], "a"),
        (107, " ".join([items[0]] * 3000), "a"),
    ]
    got = benchmark_overlaps(table(rows + odd_rows), benchmark).collect()
    found = [(100, 0), (101, 1), (102, 2), (105, 3), (106, 0), (107, 0)]
    assert sorted((r.doc_id, r.item_id) for r in got) == found
    assert {r.doc_id: r.overlap for r in got}[100] == 1.0


def test_empty_tables(spark, table, odd_rows):
    none = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_overlaps(table(odd_rows), none).count() == 0
    assert benchmark_overlaps(table([]), none).count() == 0


def test_counts_equal_words_outside_whole_seeds(spark, table):
    """One word replaced in each of several passages, and a fifth of a long one's in a row."""
    items = {n: passage(200 + n, n) for n in (12, 15, 20, 40)}
    replaced = {12: [1], 15: [0, 14], 20: [2, 3, 19], 40: [0, 5, 10, 15, 36, 37, 38, 39]}
    rows = []
    for n, text in items.items():
        words = ["other" if i in replaced[n] else word for i, word in enumerate(text.split())]
        rows.append((n, f"{passage(n, 70)} {' '.join(words)} {passage(n + 1, 5)}", "a"))
    got = benchmark_overlaps(table(rows), spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.matched_words) for r in got} == {(n, n, n - len(replaced[n])) for n in items}


def test_short_items(spark, table):
    """Items of five words and more are found anywhere, shorter ones only as whole documents."""
    items = {n: passage(300 + n, n) for n in range(1, 12)}
    rows = [(n, f"{passage(n, 80)} {text} {passage(n + 50, 9)}", "a") for n, text in items.items()]
    rows += [(100 + n, f" {text.upper()}\n", "a") for n, text in items.items()]
    rows += [(200 + n, f"{passage(n, 3)} {text}", "a") for n, text in items.items()]
    got = benchmark_overlaps(table(rows), spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    want = {(n + base, n) for n in items for base in (0, 100, 200) if n >= 5 or base == 100}
    assert {(r.doc_id, r.item_id) for r in got} == want


def test_equals_comparing_every_place(spark, table):
    """Against every alignment of every item; one word in twelve of each copy is replaced."""
    items = {n: passage(400 + n, 8 + n) for n in range(52)}
    rows = []
    for n, text in items.items():
        words = ["other" if i % 12 == n % 12 and len(items[n].split()) > 10 else word for i, word in enumerate(text.split())]
        rows.append((n, f"{passage(n, 20)} {' '.join(words[: len(words) - n % 9])} {passage(n + 1, 15)}", "a"))

    def best(doc, item):
        places = range(-len(item), len(doc))
        return max(sum(0 <= p + i < len(doc) and doc[p + i] == word for i, word in enumerate(item)) for p in places)

    want = {
        (doc_id, item_id, matched)
        for doc_id, text, _ in rows for item_id, item in items.items()
        for matched in [best(text.split(), item.split())] if matched >= 0.8 * len(item.split())
    }
    assert max(len(item.split()) for item in items.values()) < PASSAGE and len(want) > 30
    got = benchmark_overlaps(table(rows), spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.matched_words) for r in got} == want


def test_large_benchmarks_get_larger_tables(spark, table):
    assert [table_words(n) for n in (0, 1_000, 100_000, 10**9)] == [1 << 16, 1 << 16, 1 << 19, 1 << 20]
    items = [(n, passage(1000 + n, 30)) for n in range(3000)]
    rows = [(n, f"{passage(n, 9)} {items[n][1]}", "a") for n in range(0, 3000, 100)]
    got = benchmark_overlaps(table(rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got if r.overlap == 1} == {(n, n) for n in range(0, 3000, 100)}
