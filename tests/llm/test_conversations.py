"""Conversation repair against a plain search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from factorlab.llm.conversations import CUT_OFF, DELETE, INSERT, REROLE, edits_from, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string, place int"
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def cheapest(turns):
    """``(cost, audit, roles)`` of the best repair of ``(initial, fault)`` turns: every edit at every turn is tried."""
    best = {"": (0, "", ""), "a": (0, "", "")}

    def with_inserts(best):
        for _ in range(3):
            for state in ("", "s", "u", "a"):
                for role in "ua":
                    rest = best.get(NEXT.get((state, role)))
                    if rest:
                        best[state] = min(best.get(state, (10**9,)), (rest[0] + INSERT, "I" + rest[1], role + rest[2]))
        return best

    best = with_inserts(best)
    for initial, fault in reversed(turns):
        now = {}
        for state in ("", "s", "u", "a"):
            ways = [(DELETE, "D", "", state)]
            if fault not in ("blank", "duplicate"):
                more = CUT_OFF if fault else 0
                ways += [(more, "K", initial, NEXT.get((state, initial)))]
                ways += [(REROLE + more, "R", role, NEXT.get((state, role))) for role in "ua"]
            found = [(best[to][0] + c, e + best[to][1], r + best[to][2]) for c, e, r, to in ways if to in best]
            if found:
                now[state] = min(found)
        best = with_inserts(now)
    return best[""]


def faults(rows):
    """Ordered ``(initial, fault)`` of one conversation's ``(turn, role, text)`` rows."""
    out, seen = [], set()
    for _, role, text in rows:
        bare = text.rstrip(" \t\n\v\f\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        out.append((role[:1], fault))
    return out


@pytest.fixture(scope="module")
def talks():
    pick = random.Random(5)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    out = {}
    for conv_id in range(300):
        n = pick.choice([1, 2, 3, 5, 8, 13, 70, 150])
        texts = ["Yes.", "No!", "Why", " ", f"Number {conv_id}?", *(f"Turn {k}." for k in range(n))]
        out[conv_id] = [(turn * pick.choice([1, 1, 2]) + 1000 * turn, pick.choice(roles), pick.choice(texts)) for turn in range(n)]
    return out


@pytest.mark.parametrize("piece_turns", [7, 64, 4096])
def test_equals_search_over_all_edits(spark, talks, piece_turns):
    rows = [(conv_id, *turn, "x", 1) for conv_id, turns in talks.items() for turn in turns]
    edits, report = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5), piece_turns)
    done = {}
    for row in edits.collect():
        done.setdefault(row.conv_id, []).append(row)
    report = {row.conv_id: row for row in report.collect()}
    assert set(report) == set(done) == set(talks)
    for conv_id, turns in talks.items():
        known = faults(turns)
        cost, audit, roles = cheapest(known)
        assert (report[conv_id].cost, "".join(r.edit for r in done[conv_id])) == (cost, audit)
        kept = [r for r in done[conv_id] if r.edit != "D"]
        assert "".join(r.role[0] for r in kept) == roles and re.fullmatch("(s?(ua)+)?", roles)
        assert [r.text for r in done[conv_id] if r.edit != "I"] == [text for _, _, text in turns]
        assert [r.turn for r in done[conv_id] if r.edit != "I"] == [turn for turn, _, _ in turns]
        for fault in ("blank", "duplicate", "truncated"):
            assert report[conv_id][fault] == sum(f == fault for _, f in known)
        assert report[conv_id].illegal == sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(known, known[1:]))
        assert report[conv_id].gaps == turns[-1][0] - turns[0][0] + 1 - len(turns)


def test_odd_rows(spark):
    rows = [
        (None, 1, "user", "Hello there.", None, 0), (None, None, None, None, None, 0),
        (1, None, "user", "First?", None, 0), (1, None, "user", "First?", None, 0), (1, 4, "assistant", "word " * 100_000 + ".", None, 0),
        (2, None, None, None, None, 0),
    ]
    edits, report = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    audits = {}
    for row in edits.collect():
        audits[row.conv_id] = audits.get(row.conv_id, "") + row.edit
    assert audits == {None: "DD", 1: "KDK", 2: "D"}
    assert sorted(map(tuple, report.collect()), key=str) == sorted(
        [(None, 0, 1, 0, 0, 1, 4), (1, 0, 0, 1, 0, 1, 2), (2, 0, 1, 0, 0, 0, 2)], key=str
    )


def test_empty_table(spark):
    edits, report = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert edits.count() == report.count() == 0


def test_long_conversation_is_solved_in_stretches():
    turns = "ua" * 20_000 + "uu" + "ua" * 20_000 + "$"
    cost, state, edits = edits_from(turns, [0] * 4)[0]
    assert (cost, len(edits)) == (1, len(turns) - 1)
