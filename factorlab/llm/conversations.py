"""Repair conversations whose turns are missing, doubled, cut off or said by the wrong side.

A sound conversation is empty or has an optional system turn and then pairs of a user's and an
assistant's turn. Turns may be kept, given to the other side, deleted, or put in between, each at a
cost. The cheapest repair is a shortest path through a lattice: a node says how many turns are done and
what may come next, an arc is one edit. The auction algorithm finds it. Every node has a price, a lower
bound of what the rest costs. The path grows along the cheapest arc while the price of its last node
is right; where it is too low, it is raised and the path steps back. At the end, all cheapest repairs
run along tight arcs, whose cost is exactly the difference of two prices, and the one whose edits come
first in the alphabet is read off.

The lattice needs one letter per turn, not the texts. It is cut into short stretches, solved from the
last to the first, with the prices at the start of one as the costs at the end of the one before. Long
conversations are cut into pieces of ``PIECE_TURNS`` turns, which are solved apart for every way to
enter and leave them and then put together. Texts are read again at the end, and pass through one task
per conversation as a stream, in order.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlab.workspace import written

WHITE = " \t\n\v\f\r"
PIECE_TURNS = 4096  # solved together; a conversation may have any number of pieces
STRETCH_TURNS = 32  # in one auction

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
# What may come next: anything, a user's turn after the system's, an assistant's turn, another user's turn.
START, OPENED, ASKED, ANSWERED = range(4)
NEEDED = {START: "u", OPENED: "u", ASKED: "a", ANSWERED: "u"}
AFTER = {"s": OPENED, "u": ASKED, "a": ANSWERED}
# More than any two nodes of one place can differ in what the rest costs; stands for "not this way".
FAR = 4 * INSERT


def arcs(turn: str, state: int) -> list[tuple[str, str, int, int, int]]:
    """Edits at one turn: ``letter in the audit, what is done, cost, turns consumed, next state``.

    ``turn`` is the role's initial, a capital where the text is cut off, ``-`` where the turn has to go,
    and ``$`` at the end. ``u`` and ``a`` insert a turn, ``U`` and ``A`` give one to that side.
    """
    need = NEEDED[state]
    insert = ("I", need, INSERT, 0, AFTER[need])
    if turn == "$":
        return [insert, ("", "", 0, 1, START)] if state in (START, ANSWERED) else [insert]
    out = [("D", "D", DELETE, 1, state), insert]
    if turn != "-":
        more = CUT_OFF if turn.isupper() else 0
        if turn.lower() == need or (turn.lower() == "s" and state == START):
            out.append(("K", "K", KEEP + more, 1, AFTER[turn.lower()]))
        out.append(("R", need.upper(), REROLE + more, 1, AFTER[need]))
    return out


@lru_cache(maxsize=1 << 14)
def auction(turns: str, exits: tuple[int, ...]) -> tuple[list[int], list[tuple[int, list[str]]]]:
    """For every state at the first turn: what the rest costs, and the state and edits per turn of the
    cheapest way on. ``exits`` says what each state costs after the last turn."""
    end = len(turns)
    ways = {
        (place, state): [(letter, done, cost, (place + step, after)) for letter, done, cost, step, after in sorted(arcs(turn, state))]
        for place, turn in enumerate(turns) for state in range(4)
    }
    ways |= {(end, state): [("", "", exits[state], None)] for state in range(4)}
    price = dict.fromkeys(ways, 0) | {None: 0}
    for state in range(4):
        path = [(0, state)]
        while path[-1] is not None:
            node = path[-1]
            least, onward = min(((cost + price[after], k) for k, (_, _, cost, after) in enumerate(ways[node])))
            if price[node] < least:
                price[node] = least
                if len(path) > 1:
                    path.pop()
            else:
                path.append(ways[node][onward][3])

    # Tight arcs that lead to the end. Within one place, insertions may chain three nodes.
    tight: dict = {None: None}
    for place in range(end, -1, -1):
        for node in [(place, state) for state in range(4)] * 3:
            for _, done, cost, after in ways[node]:
                if after in tight and price[node] == cost + price[after]:
                    tight[node] = done, after
                    break
    found = []
    for state in range(4):
        node, edits = (0, state), [""] * end
        while node[0] < end:
            done, after = tight[node]
            edits[node[0]] += done
            node = after
        found.append((node[1], edits))
    return [price[0, state] for state in range(4)], found


def solved(turns: str, exits: list[int]) -> tuple[list[int], list[list[tuple[int, list[str]]]]]:
    """Costs from every state at the first turn, and the solutions of all stretches in order."""
    stretches = []
    for begin in range((len(turns) - 1) // STRETCH_TURNS * STRETCH_TURNS, -1, -STRETCH_TURNS):
        least = min(exits)
        costs, found = auction(turns[begin : begin + STRETCH_TURNS], tuple(cost - least for cost in exits))
        exits = [cost + least for cost in costs]
        stretches.append(found)
    return exits, stretches[::-1]


def crossing_costs(turns: str) -> list[list[int]]:
    """For every state to leave a piece in, the costs from every state to enter it."""
    if turns.endswith("$"):
        return [solved(turns, [0] * 4)[0]]
    return [solved(turns, [0 if state == last else FAR for state in range(4)])[0] for last in range(4)]


def costs_after(crossings: list[list[list[int]]]) -> list[list[int]]:
    """What the rest costs after each piece of a conversation, by state."""
    after = [[0] * 4]
    for ways in reversed(crossings[1:]):
        after.append([min(way[state] + rest for way, rest in zip(ways, after[-1])) for state in range(4)])
    return after[::-1]


def edits_from(turns: str, exits: list[int]) -> list[tuple[int, int, list[str]]]:
    """For every state to enter a piece: the cost from there on, the state after it, the edits per turn."""
    costs, stretches = solved(turns, exits)
    out = []
    for state, cost in enumerate(costs):
        edits: list[str] = []
        for found in stretches:
            state, some = found[state]
            edits += some
        if turns.endswith("$"):
            edits[-2:] = ["".join(edits[-2:])]  # what is inserted at the end follows the last turn
        out.append((cost, state, edits))
    return out


def states_before(ends: list[list[int]]) -> list[int]:
    """The state in which each piece of a conversation is entered."""
    before = [START]
    for after in ends[:-1]:
        before.append(after[before[-1]])
    return before


def along_conversation(pieces: DataFrame, value: str, name: str, fold, kind: str) -> DataFrame:
    """``pieces`` plus column ``name``: what ``fold`` makes of the ``value`` of all pieces of a conversation."""
    ordered = F.sort_array(F.collect_list(F.struct("piece", value)))
    folded = pieces.groupBy(F.col("conv_id").alias("of")).agg(ordered.alias("all"))
    folded = folded.select("of", F.posexplode(F.udf(lambda values: fold(values), f"array<{kind}>")(F.col(f"all.{value}"))).alias("at", name))
    return pieces.join(folded, F.equal_null("conv_id", "of") & (F.col("piece") == F.col("at"))).drop("of", "at")


def prepared(turns: DataFrame) -> DataFrame:
    """``turns(conv_id, turn, role, text)`` with ``digest`` of the text; null roles and texts are empty."""
    return turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("digest", F.md5("text"))


def examined(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, digest, place, fault, initial, illegal`` of prepared turns, without their texts.

    ``fault`` is the first of blank, duplicate and truncated that holds; ``illegal`` marks a turn whose
    role can't follow the one before.
    """
    bare = F.rtrim("text", F.lit(WHITE))
    marks = turns.select(
        "conv_id", "turn", "role", "digest", F.left("role", F.lit(1)).alias("initial"), (bare == "").alias("blank"),
        (~F.right(bare, F.lit(1)).isin(".", "!", "?")).alias("truncated"),
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "digest")
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("place")) > 1
    fault = F.when(F.col("blank"), "blank").when(again, "duplicate").when(F.col("truncated"), "truncated")
    follows = F.concat(F.lag("initial").over(order), "initial")
    return marks.select("*", (F.row_number().over(order) - 1).alias("place"), (~follows.isin("su", "ua", "au")).alias("illegal")).select(
        "conv_id", "turn", "role", "digest", "place", fault.alias("fault"), "initial", F.coalesce("illegal", F.lit(False)).alias("illegal")
    )


def planned(examined_turns: DataFrame, piece_turns: int = PIECE_TURNS) -> DataFrame:
    """One row per piece of a conversation: ``conv_id, piece, cost, edits`` and the ``turn, role, digest`` of
    its first turn. ``cost`` is that of all edits from there on."""
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    letter = F.when(F.col("fault") == "truncated", F.upper(known)).when(F.col("fault").isNotNull(), "-").otherwise(known)
    pieces = examined_turns.groupBy("conv_id", F.floor(F.col("place") / piece_turns).cast("int").alias("piece")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", letter.alias("letter")))), lambda x: x.letter), "").alias("turns"),
        F.min(F.struct("place", "turn", "role", "digest")).alias("first"),
    )
    last = F.max("piece").over(Window.partitionBy("conv_id")) == F.col("piece")
    pieces = pieces.withColumn("turns", F.concat("turns", F.when(last, "$").otherwise("")))
    crossed = written(pieces.withColumn("crossing", F.udf(lambda turns: crossing_costs(turns), "array<array<int>>")("turns")), "conversation-pieces")
    exits = along_conversation(crossed, "crossing", "exits", costs_after, "array<int>")
    ways = F.udf(lambda turns, exits: edits_from(turns, exits), "array<struct<cost: int, state: int, edits: array<string>>>")("turns", "exits")
    ways = written(exits.select("conv_id", "piece", "first", ways.alias("ways")).withColumn("ends", F.col("ways.state")), "conversation-pieces")
    chosen = along_conversation(ways, "ends", "state", states_before, "int")
    return chosen.select("conv_id", "piece", "first.turn", "first.role", "first.digest", F.get("ways", "state").alias("way")).select(
        "*", "way.cost", "way.edits"
    ).drop("way")


def edited(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """The edits of a plan, applied to prepared turns."""
    kinds = {f.name: f.dataType.simpleString() for f in turns.schema}
    sides = {"u": "user", "a": "assistant"}

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: deque[str] = deque()  # edits of the pieces begun, not yet used
        for batch in batches:
            source, edits, roles, inserted = [], [], [], []

            def put(row: int, done: str, role: str) -> None:
                for letter in done:
                    source.append(row)
                    inserted.append(letter in sides)
                    edits.append("I" if letter in sides else "R" if letter in "UA" else letter)
                    roles.append(role if letter in "KD" else sides[letter.lower()])

            for row, (role, plan_edits) in enumerate(zip(batch.column("role").to_pylist(), batch.column("edits").to_pylist())):
                if plan_edits is not None:
                    waiting.extend(plan_edits)
                    continue
                put(row, waiting.popleft(), role)
            rows, made = batch.take(pa.array(source, pa.int64())), pa.array(inserted, pa.bool_())
            turn = rows.column("turn")
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("conv_id"), pc.if_else(made, pa.scalar(None, turn.type), turn), pa.array(edits, pa.string()),
                    pa.array(roles, pa.string()), pc.if_else(made, "", rows.column("text")),
                ],
                names=["conv_id", "turn", "edit", "role", "text"],
            )

    keys = ["conv_id", "turn", "role", "digest"]
    both = turns.select(*keys, "text", F.lit(None).cast("array<string>").alias("edits"), F.lit(1).alias("after")).union(
        plan.select(*keys, F.lit(None).cast("string"), "edits", F.lit(0))
    )
    return both.repartition("conv_id").sortWithinPartitions(*keys, "after").mapInArrow(
        apply, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, edit string, role string, text string"
    )


def repair_conversations(turns: DataFrame, piece_turns: int = PIECE_TURNS) -> tuple[DataFrame, DataFrame]:
    """The cheapest repair of every conversation in ``turns(conv_id, turn, role, text)``, and what was wrong.

    The first table has one row per edit, in order: ``conv_id, turn, edit, role, text``. ``edit`` is K for a
    kept turn, R for one given to the user or the assistant, D for a deleted one and I for an inserted one,
    which has no ``turn`` and an empty text. All edits of a conversation lie in one partition, one after
    the other. Among equally cheap repairs the first in the alphabet is taken.

    The second has one row per conversation: ``conv_id, gaps, blank, duplicate, truncated, illegal, cost``.
    ``gaps`` counts turn numbers that are missing between the first and the last. A turn without a word is
    blank; one whose role and text came before is a duplicate; one that doesn't end in a full stop, question
    or exclamation mark is truncated; only the first of these counts. ``illegal`` counts turns whose role
    can't follow the one before.

    Turns lie by number, null ones first, then by role and text. Null roles and texts are empty. A null
    ``conv_id`` is one conversation. Other columns are ignored. Empty tables give empty tables.
    """
    turns = prepared(turns)
    seen = written(examined(turns), "conversation-turns")
    plan = written(planned(seen, piece_turns), "conversation-plan")
    faults = [F.count_if(F.coalesce(F.col("fault") == name, F.lit(False))).alias(name) for name in ("blank", "duplicate", "truncated")]
    missing = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long")
    report = seen.groupBy("conv_id").agg(missing.alias("gaps"), *faults, F.count_if("illegal").alias("illegal"))
    costs = plan.filter("piece = 0").select(F.col("conv_id").alias("of"), F.col("cost").cast("long").alias("cost"))
    return edited(turns, plan), report.join(costs, F.equal_null("conv_id", "of")).drop("of")
