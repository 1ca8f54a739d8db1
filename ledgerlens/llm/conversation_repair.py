"""Repair of conversations whose turns are missing, repeated, cut off or given to the wrong role.

A repaired conversation is an optional system turn and then user and assistant
in turns.  Ways to get there form a lattice: its nodes say how many turns have
been read and which role may follow, its edges keep, rerole or delete the next
turn or insert an empty one.  Dijkstra's search runs from both ends.  When the
two meet, all crossings of the least cost are finished, and the one with the
least concatenated audit is taken.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: White space that does not count as text, and the marks that end a complete turn.
BLANKS, ENDS = " \t\n\v\f\r", ".!?"
#: Cost of every edit, and of leaving a turn in that was cut off.
COSTS = {"D": 2, "I": 5, "K": 0, "R": 1}
CUT_OFF = 5

#: What has been said so far: nothing, a system turn, a question, an answer.
NOTHING, SYSTEM, QUESTION, ANSWER = range(4)
AFTER = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): QUESTION, (SYSTEM, "u"): QUESTION, (QUESTION, "a"): ANSWER,
         (ANSWER, "u"): QUESTION}
WANTED = {NOTHING: "u", SYSTEM: "u", QUESTION: "a", ANSWER: "u"}
FINISHED = (NOTHING, ANSWER)
ROLES = {"u": "user", "a": "assistant"}

#: A turn's sign is its role's initial (``x`` for others), in upper case if it was cut off, or this if it must go.
USELESS = "-"


def _turn_edits(sign: str, said: int) -> list[tuple[str, int, int]]:
    """Edits (letter, cost, what has been said then) of a turn with this sign."""
    edits = [("D", COSTS["D"], said)]
    if sign != USELESS:
        left_in = CUT_OFF if sign.isupper() else 0
        edits.append(("R", COSTS["R"] + left_in, AFTER[said, WANTED[said]]))
        if (said, sign.lower()) in AFTER:
            edits.append(("K", COSTS["K"] + left_in, AFTER[said, sign.lower()]))
    return edits


SAID = range(4)
INSERTS = [[("I", COSTS["I"], AFTER[said, WANTED[said]])] for said in SAID]
EDITS = {sign: [_turn_edits(sign, said) for said in SAID] for sign in "suaxSUAX" + USELESS}


def _turned(edges: list[list[tuple[str, int, int]]]) -> list[list[tuple[str, int, int]]]:
    """The same edges by the node they lead to."""
    return [[(letter, cost, start) for start in SAID for letter, cost, end in edges[start] if end == said] for said in SAID]


INSERTS_BACK = _turned(INSERTS)
EDITS_BACK = {sign: _turned(edges) for sign, edges in EDITS.items()}

Node = tuple[int, int]


class _Search:
    """Dijkstra's search over the lattice from one of its ends."""

    def __init__(self, signs: str, starts: list[Node], back: bool):
        self.signs, self.back = signs, back
        self.costs = dict.fromkeys(starts, 0)
        self.heap = [(0, node) for node in starts]

    def edges(self, node: Node) -> Iterator[tuple[str, int, Node]]:
        at, said = node
        for letter, cost, other in (INSERTS_BACK if self.back else INSERTS)[said]:
            yield letter, cost, (at, other)
        if self.back and at > 0:
            for letter, cost, other in EDITS_BACK[self.signs[at - 1]][said]:
                yield letter, cost, (at - 1, other)
        elif not self.back and at < len(self.signs):
            for letter, cost, other in EDITS[self.signs[at]][said]:
                yield letter, cost, (at + 1, other)

    def step(self) -> list[Node]:
        """Settle the nearest node; return the nodes that this brings nearer."""
        cost, node = heapq.heappop(self.heap)
        nearer = []
        if cost == self.costs[node]:
            for _, more, other in self.edges(node):
                if cost + more < self.costs.get(other, cost + more + 1):
                    self.costs[other] = cost + more
                    heapq.heappush(self.heap, (cost + more, other))
                    nearer.append(other)
        return nearer


@lru_cache(maxsize=100_000)
def cheapest_edits(signs: str) -> tuple[int, str]:
    """Least cost of repairing turns with these signs, and the first audit in ASCII order that has it.

    The audit has one letter for each edit: D, I, K or R.
    """
    end = len(signs)
    ahead = _Search(signs, [(0, NOTHING)], back=False)
    behind = _Search(signs, [(end, said) for said in FINISHED], back=True)
    best = 0 if not signs else sum(COSTS["D"] for _ in signs)  # deleting all is one way
    while ahead.heap and behind.heap and ahead.heap[0][0] + behind.heap[0][0] <= best:
        one, other = (ahead, behind) if ahead.heap[0] <= behind.heap[0] else (behind, ahead)
        for node in one.step():
            if node in other.costs:
                best = min(best, one.costs[node] + other.costs[node])

    # Nodes before the crossings that lie on a cheapest way; those behind them are known by their cost.
    reached = [node for node, cost in ahead.costs.items() if cost + behind.costs.get(node, best + 1) == best]
    before = set(reached)
    turned = _Search(signs, [], back=True)
    while reached:
        node = reached.pop()
        for _, cost, earlier in turned.edges(node):
            if earlier not in before and ahead.costs.get(earlier, best + 1) + cost == ahead.costs[node]:
                before.add(earlier)
                reached.append(earlier)

    # A letter leads to one node only, so the least letter at each node gives the least audit.
    audit, node, spent = [], (0, NOTHING), 0
    while spent < best or node[0] < end:
        letter, cost, node = min((letter, cost, after) for letter, cost, after in ahead.edges(node)
                                 if (after in before and ahead.costs[after] == spent + cost)
                                 or behind.costs.get(after, best + 1) == best - spent - cost)
        audit.append(letter)
        spent += cost
    return best, "".join(audit)


def _edited(turns: list[tuple[str, str]], audit: str) -> Iterator[dict[str, str]]:
    said, rest = NOTHING, iter(turns)
    for letter in audit:
        role, text = (None, "") if letter == "I" else next(rest)
        if letter == "D":
            continue
        initial = role[0] if letter == "K" else WANTED[said]
        said = AFTER[said, initial]
        yield {"role": role if letter == "K" else ROLES[initial], "text": text}


def repair_turns(turns: list[tuple[int | None, str, str]]) -> dict[str, object]:
    """Faults, cheapest edits and repaired turns of one conversation, given as (turn, role, text) in order."""
    numbers = {turn for turn, _, _ in turns if turn is not None}
    spoken = [(role, text) for _, role, text in turns]
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    seen: set[tuple[str, str]] = set()
    signs = []
    for turn in spoken:
        role, text = turn
        seen_before = turn in seen
        seen.add(turn)
        shown = text.rstrip(BLANKS)
        sign = role[:1] if role[:1] in AFTER_INITIALS else "x"
        fault = "blank" if not shown else "duplicate" if seen_before else "truncated" if shown[-1] not in ENDS else None
        if fault:
            faults[fault] += 1
            sign = sign.upper() if fault == "truncated" else USELESS
        signs.append(sign)
    initials = [role[:1] for role, _ in spoken]
    cost, audit = cheapest_edits("".join(signs))
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, **faults,
            "illegal": sum(pair not in (("s", "u"), ("u", "a"), ("a", "u")) for pair in zip(initials, initials[1:])),
            "cost": cost, "audit": audit, "repaired": list(_edited(spoken, audit))}


AFTER_INITIALS = frozenset("sua")

RESULT = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in (
    "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()),
    ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])


def _repair_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    repaired = ({"conv_id": conv_id, **repair_turns([turn for _, present, *turn in of_one if present])}
                for conv_id, of_one in groupby(rows, key=lambda row: row[0]))
    while some := list(islice(repaired, 200)):
        yield pa.RecordBatch.from_pylist(some, schema=RESULT)


def repair(conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``conversations``: its faults, the cheapest edits and the repaired turns.

    Reads ``conv_id`` (long), ``turn``, ``role`` and ``text``, and ignores
    other columns.  Turns are taken by number, those without one first, equal
    numbers by role and text.  A NULL role or text counts as one space; a row
    where both are NULL is no turn and only names its conversation.  An empty
    table gives an empty result.

    ``gaps`` are turn numbers missing between the first and the last.  Every
    turn counts under its first fault: ``blank``, ``duplicate`` (role and text
    seen earlier) or ``truncated`` (no closing mark at the end).  ``illegal``
    counts neighbours whose roles may not follow each other.  ``audit`` has a
    letter for each edit: Keep, Rerole, Delete, Insert.  ``repaired`` lists
    role and text of the turns then left.

    A conversation is read by one task, as its turns depend on all earlier
    ones; tasks hold one conversation at a time.
    """
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), (F.col("role").isNotNull() | F.col("text").isNotNull()).alias("present"),
        "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(_repair_sorted, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                        "cost long, audit string, repaired array<struct<role:string,text:string>>"))
