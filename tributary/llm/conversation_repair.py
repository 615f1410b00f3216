"""Repair of conversations whose turns are missing, empty, repeated or cut, at the least cost of edits.

A sound conversation is empty, or has user and assistant in turn, perhaps after a system message. Every turn is kept,
given another role or deleted, and missing turns are inserted. The choices form a lattice of (turns read, last role); its
cheapest way through is found by the auction shortest-path algorithm: every node has a price, and a path from the start
grows by the arc that is cheapest together with the price at its end, or, if the price of its last node is too low for
any arc, raises this price and steps back. Long conversations are priced from their end on, some turns at a time, each
part starting from the prices already settled, so the work grows with their length only.

At the end, an arc on a cheapest way costs exactly the difference between the prices at its ends. Of several cheapest ways,
the one whose edits come first in the alphabet is followed along these arcs.

Spark brings each conversation's turns together in order. A task holds one conversation at a time, as the result is one
row with the repaired conversation.

Defined results: turns without a number come first; turns with equal numbers are ordered by role and text; a null role
or text is an empty one; conversations without an id are one conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
#: What a cut turn costs in addition, unless it is deleted.
CUT_COST = 3
PART_TURNS = 16

_SPACE = " \t\n\v\f\r"
_LEGAL = {"su", "ua", "au"}
#: Last roles by number: none yet, system, user, assistant. Each leads on to these by the next turn's initial.
_NEXT = ({"u": 2, "s": 1}, {"u": 2}, {"a": 3}, {"u": 2})
_ENDS = (0, 3)
_ROLES = {2: "user", 3: "assistant"}

RESULT = (
    "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
    "repaired array<struct<role: string, text: string>>"
)
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def find_faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of every (role, text), or an empty string."""
    seen, faults = set(), []
    for turn in turns:
        words = turn[1].rstrip(_SPACE)
        faults.append("blank" if not words else "duplicate" if turn in seen else "" if words[-1] in ".!?" else "truncated")
        seen.add(turn)
    return faults


class EditLattice:
    """All ways to repair a conversation. Node ``4 * turns read + last role``; the last node is the end."""

    def __init__(self, initials: list[str], faults: list[str]) -> None:
        self.initials, self.faults = initials, faults
        self.end = 4 * len(initials) + 4
        self.prices = [0] * (self.end + 1)

    def arcs(self, node: int) -> list[tuple[str, int, int]]:
        """Edit, cost and next node of each way on, in the order of the alphabet."""
        read, last = divmod(node, 4)
        way = _NEXT[last]
        wanted = 3 if last == 2 else 2
        insert = (INSERT, COSTS[INSERT], 4 * read + wanted)
        if read == len(self.initials):
            return [("", 0, self.end), insert] if last in _ENDS else [insert]
        found = [(DELETE, COSTS[DELETE], node + 4), insert]
        if self.faults[read] in ("blank", "duplicate"):
            return found
        extra = CUT_COST if self.faults[read] == "truncated" else 0
        kept = way.get(self.initials[read])
        if kept:
            found.append((KEEP, COSTS[KEEP] + extra, 4 * read + 4 + kept))
        return [*found, (REROLE, COSTS[REROLE] + extra, 4 * read + 4 + wanted)]

    def settle(self) -> int:
        """Price the nodes by auction; the first node's price is then the least cost of a repair."""
        settled = self.end
        while settled:
            first = max(0, (settled - 1) // 4 - PART_TURNS) * 4
            floor = 0 if settled == self.end else min(self.prices[settled : settled + 4])
            self.prices[first:settled] = [floor] * (settled - first)
            for start in range(first, first + 4 if first else 1):
                self._auction(start, settled)
            settled = first
        return self.prices[0]

    def _auction(self, start: int, settled: int) -> None:
        """Grow and shrink a path from ``start`` until it reaches a node whose price is settled."""
        prices, path = self.prices, [start]
        while path[-1] < settled:
            node = path[-1]
            cost, following = min((cost + prices[following], following) for _, cost, following in self.arcs(node))
            if cost == prices[node]:
                path.append(following)
                continue
            prices[node] = cost
            if len(path) > 1:
                path.pop()

    def edits(self) -> str:
        """The cheapest edits that come first in the alphabet; call ``settle`` first."""

        def tight(node: int) -> Iterator[tuple[str, int]]:
            price = self.prices[node]
            return iter([(edit, to) for edit, cost, to in self.arcs(node) if price == cost + self.prices[to]])

        made, path, seen = [], [(0, tight(0))], {0}
        while path[-1][0] != self.end:
            for edit, node in path[-1][1]:
                if node not in seen:
                    seen.add(node)
                    made.append(edit)
                    path.append((node, tight(node) if node != self.end else iter(())))
                    break
            else:  # the prices beyond are not settled this far from the cheapest way
                path.pop()
                made.pop()
        return "".join(made)


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[dict[str, str]]:
    """The conversation after the edits."""
    made, last, rest = [], 0, iter(turns)
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(rest)
        if edit == DELETE:
            continue
        wanted = 3 if last == 2 else 2
        last = _NEXT[last][role[0]] if edit == KEEP else wanted
        made.append({"role": role if edit == KEEP else _ROLES[last], "text": text})
    return made


def repair(numbers: list[int | None], turns: list[tuple[str, str]]) -> dict:
    """Faults and cheapest repair of one conversation, whose turns come in order."""
    initials, faults = [role[:1] for role, _ in turns], find_faults(turns)
    lattice = EditLattice(initials, faults)
    cost = lattice.settle()
    edits = lattice.edits()
    known = {number for number in numbers if number is not None}
    return {
        "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in _LEGAL for a, b in pairwise(initials)),
        "cost": cost,
        "audit": edits,
        "repaired": apply_edits(turns, edits),
    }


def repair_conversations(
    turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row for each conversation: ``key``, its faults, the cost and initials of the edits, and the repaired turns.

    ``gaps`` counts the numbers missing between the first and last turn, ``illegal`` the neighbours whose roles do not follow
    each other.
    """
    said = [F.coalesce(F.col(name).cast("string"), F.lit("")).alias(to) for name, to in ((role, "role"), (text, "text"))]
    rows = turns.select(F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"), *said)
    ordered = rows.repartition("key").sortWithinPartitions("key", F.col("turn").asc_nulls_first(), "role", "text")
    kind = rows.schema["key"].dataType.simpleString()

    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def lines() -> Iterator[tuple]:
            for batch in batches:
                keys.append(batch.schema.field(0).type)
                yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)

        def batch_of(rows: list[dict]) -> pa.RecordBatch:
            texts, counts = {"audit": pa.string(), "repaired": _TURNS}, {"key": keys[0]}
            return pa.RecordBatch.from_pydict(
                {name: pa.array([row[name] for row in rows], (texts | counts).get(name, pa.int64())) for name in rows[0]}
            )

        keys, made, held = [], [], 0
        for name, group in groupby(lines(), itemgetter(0)):
            numbers, pairs = zip(*((number, (who, what)) for _, number, who, what in group), strict=True)
            made.append({"key": name, **repair(numbers, list(pairs))})
            held += len(pairs)
            if held >= 5_000:
                yield batch_of(made)
                made, held = [], 0
        if made:
            yield batch_of(made)

    return ordered.mapInArrow(conversations, f"key {kind}, {RESULT}")
