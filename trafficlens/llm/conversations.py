"""Repair the structure of conversations at the least cost.

A repaired conversation alternates between user and assistant, may open with one system turn and
closes with the assistant. Its edits are a path through a lattice: a point is the number of turns
read and what the repaired ones end with, and each edit leads to another point. Two searches for
the cheapest path run towards each other, one from the start and one from the ends. They go on
until no cheaper or equally cheap crossing is left to find, and of the paths of least cost the
one whose edits read first in ASCII order is taken.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What a repaired conversation ends with so far: nothing, a system turn, a user turn, an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ORDERLY = ("su", "ua", "au")
RELABEL, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
LAST_CHARACTER = re.compile(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z")


class Turn(NamedTuple):
    initial: str
    fault: str | None  # the first of blank, duplicate and truncated that holds


class Edit(NamedTuple):
    """An edit, the point on its outer side, and the chain of edits from there to the start or an end."""

    letter: str
    point: tuple[int, int]
    next: Edit | None
    length: int


def edits_from(turns: list[Turn], at: int, last: int) -> Iterator[tuple[int, str, int, int]]:
    """Cost, letter and target of every edit after ``at`` turns, when the repaired ones end with ``last``."""
    for role in "ua":
        if (last, role) in FOLLOWS:
            yield INSERT, "I", at, FOLLOWS[last, role]
    if at < len(turns):
        initial, fault = turns[at]
        yield DELETE, "D", at + 1, last
        if fault in (None, "truncated"):
            extra = CUT_OFF if fault else 0
            if (last, initial) in FOLLOWS:
                yield extra, "K", at + 1, FOLLOWS[last, initial]
            for role in "ua":
                if (last, role) in FOLLOWS:
                    yield extra + RELABEL, "R", at + 1, FOLLOWS[last, role]


def edits_to(turns: list[Turn], at: int, last: int) -> Iterator[tuple[int, str, int, int]]:
    """Cost, letter and origin of every edit that leads to the given point."""
    for before in (at, at - 1) if at else (at,):
        for origin in (NOTHING, SYSTEM, USER, ASSISTANT):
            for cost, letter, reached, state in edits_from(turns, before, origin):
                if (reached, state) == (at, last):
                    yield cost, letter, before, origin


def earlier(a: Edit | None, b: Edit | None) -> bool:
    """Whether chain ``a`` of edits from the start reads before ``b``, which leads to the same point at the same cost.

    Neither begins with the other, as what one had more would cost more. They share their chain up to the first difference.
    """
    while a.length > b.length:
        a = a.next
    while b.length > a.length:
        b = b.next
    while a.next is not b.next:
        a, b = a.next, b.next
    return a.letter < b.letter


def letters(chain: Edit | None) -> list[str]:
    found = []
    while chain:
        found.append(chain.letter)
        chain = chain.next
    return found


@lru_cache(maxsize=1 << 14)
def cheapest_edits(turns: tuple[Turn, ...]) -> tuple[int, str]:
    """The least cost of a repair and its edits: K(eep), R(elabel), D(elete), I(nsert)."""
    end = len(turns)
    # Per side and point: cost and edits. Edits without cost read a turn, so points go by cost and then by turns read.
    found = [{(0, NOTHING): (0, None)}, {(end, NOTHING): (0, None), (end, ASSISTANT): (0, None)}]
    heaps = [[(0, 0, NOTHING)], [(0, -end, NOTHING), (0, -end, ASSISTANT)]]
    closed: list[set[tuple[int, int]]] = [set(), set()]
    least = float("inf") if turns else 0
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= least:
        side = int((heaps[1][0][0], len(closed[1])) < (heaps[0][0][0], len(closed[0])))
        _, at, last = heapq.heappop(heaps[side])
        point = abs(at), last
        if point in closed[side]:
            continue
        closed[side].add(point)
        so_far, chain = found[side][point]
        for cost, letter, *target in (edits_to if side else edits_from)(turns, *point):
            target, total = tuple(target), so_far + cost
            edit = Edit(letter, point, chain, chain.length + 1 if chain else 1)
            known = found[side].get(target)
            if known is None or total < known[0]:
                heapq.heappush(heaps[side], (total, -target[0] if side else target[0], target[1]))
            # Edits from one point all have different letters, so the first tells which of two ways to an end is earlier.
            elif total > known[0] or not (letter < known[1].letter if side else earlier(edit, known[1])):
                continue
            found[side][target] = total, edit
            least = min(least, total + found[1 - side].get(target, (least,))[0])
    # Each of the cheapest paths is known where it leaves the points that the search from the start has closed.
    crossings = []
    for point in closed[0] or {(0, NOTHING)}:
        cost, onward = found[1].get(point, (least + 1, None))
        if found[0][point][0] + cost == least and not (onward and onward.point in closed[0]):
            crossings.append("".join(letters(found[0][point][1])[::-1] + letters(onward)))
    return least, min(crossings)


def faults(rows: list[tuple[str, str]]) -> list[Turn]:
    """The turns' initials and first faults; ``rows`` are roles and texts in order."""
    turns, seen = [], set()
    for role, text in rows:
        last = LAST_CHARACTER.search(text)
        fault = "blank" if last is None else "duplicate" if (role, text) in seen else "truncated" if last[1] not in ".!?" else None
        turns.append(Turn(role[:1], fault))
        seen.add((role, text))
    return turns


def edited(rows: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The roles and texts that the edits leave."""
    out, last, left = [], NOTHING, iter(rows)
    for letter in edits:
        role, text = next(left) if letter != "I" else ("", "")
        if letter == "D":
            continue
        if letter != "K":
            role = "assistant" if last == USER else "user"
        last = FOLLOWS[last, role[0]]
        out.append((role, text))
    return out


def repaired_conversations(df: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Each conversation's faults and its cheapest repair.

    Turns go by number, null first, then by role and text; repeated rows are turns of their own. Null
    roles and texts count as empty, and null keys are one conversation. Each turn has one fault at
    most: it is ``blank``, a ``duplicate`` of an earlier one, or ``truncated``, not ending with ``.``,
    ``!`` or ``?``. Blank turns and duplicates must go.

    Returns ``key``, ``gaps`` (numbers missing between the first and the last), the counts of the three
    faults, ``illegal`` (neighbours whose roles do not follow each other), ``cost``, ``audit`` (one
    letter per edit) and ``repaired`` (roles and texts). A conversation is one value of the result, so it
    is one task's work and has to fit in its memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list] = [[] for _ in kinds]
            for turns in batch.column(2).to_pylist():
                rows = [(t["role"], t["text"]) for t in turns]
                marked = faults(rows)
                cost, edits = cheapest_edits(tuple(marked))
                counts = [sum(t.fault == fault for t in marked) for fault in ("blank", "duplicate", "truncated")]
                illegal = sum(a.initial + b.initial not in ORDERLY for a, b in zip(marked, marked[1:]))
                repaired = [{"role": r, "text": t} for r, t in edited(rows, edits)]
                for column, value in zip(found, (*counts, illegal, cost, edits, repaired), strict=True):
                    column.append(value)
            columns = [batch.column(0), batch.column(1), *(pa.array(c, k) for c, k in zip(found, kinds.values(), strict=True))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "gaps", *kinds])

    kinds = {c: pa.int64() for c in ("blank", "duplicate", "truncated", "illegal", "cost")}
    kinds |= {"audit": pa.string(), "repaired": pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))}
    row = F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    turns = df.groupBy(F.col(key).alias("key")).agg(F.sort_array(F.collect_list(row)).alias("turns"))
    numbers = F.array_compact(F.array_distinct(F.col("turns.turn")))
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("long")
    kind = df.schema[key].dataType.simpleString()
    schema = f"key {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired array<struct<role: string, text: string>>"
    return turns.select("key", gaps.alias("gaps"), "turns").mapInArrow(run, schema).withColumnRenamed("key", key)
