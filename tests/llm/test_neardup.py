"""Near duplicates against all pairs, and components against union-find."""

from __future__ import annotations

import random
import warnings

import pytest
from sample_texts import passage

from factorlab.llm.components import connected_components
from factorlab.llm.neardup import near_duplicates, shingle_sets, signatures


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize("width", [2, 5])
def test_matches_all_pairs(table, odd_rows, width):
    draw, rows = random.Random(3), [row for row in odd_rows if row[0] is not None]
    for family in range(6):
        base = passage(family, 120).split()
        for copy in range(12):
            words = list(base)
            for _ in range(copy):
                words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
            rows.append((100 + family * 20 + copy, " ".join(words), "a"))
    common = passage(50, 60)  # most of a text, but not always enough of it
    for n in range(60):
        rows.append((500 + n, f"{common} {passage(200 + n, 5 + n % 15)}", "a"))
    for n in range(30):  # copies without an original: some pairs lie just above the threshold, some below
        words = passage(51, 200).split()
        for place in draw.sample(range(200), 12):
            words[place] = f"other{draw.randrange(10**6)}"
        rows.append((600 + n, " ".join(words[: 200 - n % 4 * 8]), "a"))
    sets = {doc_id: shingles(text, width) for doc_id, text, _ in rows}
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    want = roots(sets, links)
    got = {tuple(r) for r in near_duplicates(table(rows), width).collect()}
    assert got == {(d, len(sets[d]), want[d], want[d] == d) for d in sets}


def test_documents_without_id_and_empty_table(table):
    same = passage(1, 30)
    got = near_duplicates(table([(None, same, "a"), (None, same, "a"), (3, same, "a")])).collect()
    assert [(r.component_id, r.kept) for r in sorted(got, key=str)] == [(3, True), (None, True), (None, True)]
    assert near_duplicates(table([])).count() == 0


def test_signatures_estimate_similarity():
    with warnings.catch_warnings():
        warnings.simplefilter("error")
        a, b = (passage(9, 900).encode(), (passage(9, 800) + " " + passage(10, 100)).encode())
        one, two = shingle_sets([a, b], 2)
        signs = signatures([one, two])
    true = len(set(one) & set(two)) / len(set(one) | set(two))
    assert abs((signs[0] == signs[1]).mean() - true) < 0.12


def test_components(spark):
    draw = random.Random(5)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 100 + i) for i in range(1, 80)] + [(500, 150)]
    links += [(draw.randrange(1000, 1400), draw.randrange(1000, 1400)) for _ in range(250)]
    frame = spark.createDataFrame([*links, *links[:9], (7, 7), (None, 3)], "a long, b long")
    links = [(a, b) for a, b in links if a != b]
    nodes = {n for link in links for n in link}
    assert {tuple(r) for r in connected_components(frame).collect()} == set(roots(nodes, links).items())
