"""Document measures against plain counting, and host verdicts on hosts with known habits."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from sample_texts import passage

from factorlab.llm.rules import MEASURES, judge_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    twice = [windows[tuple(words[i : i + 3])] > 1 for i in range(len(words) - 2)]
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
        sum(any(twice[max(0, i - 2) : i + 1]) for i in range(len(words))),
    )


def test_measures_equal_plain_counts(table, odd_rows):
    lines = "one # two\nthree | four\none # two\n\n \nOne # two\nthree | four\r\n"
    rows = [*odd_rows, (20, lines * 9, "a"), (21, "a a a a", "a"), (22, "a b c a b", "a"), (23, "x y z\vx y z", None)]
    found = judge_documents(table(rows)).collect()
    assert sorted((str(r.doc_id), *(r[m] for m in MEASURES)) for r in found) == sorted((str(i), *counted(t)) for i, t, _ in rows)
    for r in found:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert r.kept == (not r.base_failed)


@pytest.fixture(scope="module")
def hosts(table):
    """One host with little but short texts, a small one with two of three, and ordinary ones."""
    habits = {"spam": (300, 297), "small": (3, 2), None: (40, 2), **{f"h{n}": (60, n % 5) for n in range(20)}}
    rows, doc_id = [], 0
    for host, (n, short) in habits.items():
        for k in range(n):
            doc_id += 1
            rows.append((doc_id, passage(doc_id, 5 if k < short else 70), host))
    return {r.doc_id: r for r in judge_documents(table(rows)).collect()}


def test_good_documents_share_the_fate_of_a_bad_host(hosts):
    assert not any(r.kept for r in hosts.values() if r.host == "spam")
    assert all(r.kept != r.base_failed for r in hosts.values() if r.host != "spam")


def drawn_in(hosts):
    """Failure rate of each host: its own counts added to a beta prior with the moments of all hosts."""
    n, k = (np.array([h[i] for h in hosts.values()], dtype=float) for i in (0, 1))
    mean, chance = k.sum() / n.sum(), k.sum() / n.sum() * (1 - k.sum() / n.sum())
    spread = (n * (k / n - mean) ** 2).sum() - chance * (len(n) - 1)
    share = spread / chance / (n.sum() - (n**2).sum() / n.sum() - (len(n) - 1))
    strength = 1 / share - 1
    return dict(zip(hosts, (k + mean * strength) / (n + strength)))


def test_hosts_are_drawn_towards_all_hosts(hosts):
    counts = {}
    for r in hosts.values():
        n, k = counts.get(r.host, (0, 0))
        counts[r.host] = (n + 1, k + (r.n_words < 50))
    for host, rate in drawn_in(counts).items():
        assert [r.host_rate for r in hosts.values() if r.host == host] == pytest.approx([rate] * counts[host][0])


def test_empty_table(table):
    assert judge_documents(table([])).count() == 0
