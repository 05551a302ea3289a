"""Repair of conversations whose turns are lost, empty, repeated, cut off or out of order.

A sound conversation may open with a system turn, and then user and assistant take turns.
The repair is the cheapest list of edits that makes it so, found by branch and bound.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

#: What an edit costs; a cut-off turn that stays costs as much as a changed role.
COSTS = {"Delete": 4, "Insert": 3, "Keep": 0, "Rerole": 3}
TRUNCATED_COST = 3
WHITE_SPACE = " \t\n\v\f\r"
#: The initials of the roles that may follow each other; an empty initial starts and ends a conversation.
FOLLOWS = {"": ("", "s", "u"), "s": ("u",), "u": ("a",), "a": ("", "u")}
SPOKEN = {"u": "user", "a": "assistant"}
REPAIR_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [(name, pa.string()) for name in ("audit", "repaired")]
)

Turn = tuple[str, str]


def faults(turns: list[Turn]) -> list[str]:
    """The first fault of every turn, or an empty string."""
    found, seen = [], set()
    for role, text in turns:
        end = text.rstrip(WHITE_SPACE)[-1:]
        if not end:
            found.append("blank")
        elif (role, text) in seen:
            found.append("duplicate")
        else:
            found.append("" if end in ".!?" else "truncated")
        seen.add((role, text))
    return found


def edits(role: str, fault: str, last: str) -> Iterator[tuple[str, str, int]]:
    """What can be done with a turn after the role ``last``: the edit, the last role then, and the cost."""
    yield "Delete", last, COSTS["Delete"]
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if fault else 0
        for new in FOLLOWS[last]:
            if new and new == role[:1]:
                yield "Keep", new, COSTS["Keep"] + extra
            elif new in SPOKEN:
                yield "Rerole", new, COSTS["Rerole"] + extra


def inserts(last: str) -> Iterator[str]:
    """The roles that can be put in after the role ``last``."""
    return (new for new in FOLLOWS[last] if new in SPOKEN)


def suffix_bounds(turns: list[Turn], found: list[str]) -> tuple[list[int], int]:
    """The least that the turns from each one on can cost, whatever stands before them, and the least for all."""

    def settled(costs: dict[str, int]) -> dict[str, int]:
        # A third insert in a row would only repeat the first.
        for _ in range(2):
            costs = {last: min(cost, *(costs[new] + COSTS["Insert"] for new in inserts(last))) for last, cost in costs.items()}
        return costs

    far = (len(turns) + 2) * (COSTS["Delete"] + COSTS["Insert"])
    costs = settled({last: 0 if "" in FOLLOWS[last] else far for last in FOLLOWS})
    bounds = [min(costs.values())]
    for (role, _), fault in zip(reversed(turns), reversed(found), strict=True):
        costs = settled({last: min(cost + costs[new] for _, new, cost in edits(role, fault, last)) for last in FOLLOWS})
        bounds.append(min(costs.values()))
    return bounds[::-1], costs[""]


def cheapest(turns: list[Turn], found: list[str]) -> tuple[int, str]:
    """The least cost, and of the edits that reach it those whose initials come first in ASCII order.

    The search goes depth first and tries edits in the order of their initials, so the first
    complete list within the least cost is the answer. A branch ends where its cost and the
    bound of the turns left exceed that, or where an earlier branch, which is better on
    equal cost, came to the same turn and role for no more.
    """
    bounds, least = suffix_bounds(turns, found)
    entered: dict[tuple[int, str], int] = {}
    path: list[str] = []
    stack = [(0, "", 0, 0, "")]
    while stack:
        at, last, cost, depth, initial = stack.pop()
        if cost + bounds[at] > least or entered.get((at, last), least + 1) <= cost:
            continue
        entered[at, last] = cost
        path[max(depth - 1, 0) :] = initial
        if at == len(turns) and "" in FOLLOWS[last]:
            break
        options = [("Insert", at, new, COSTS["Insert"]) for new in inserts(last)]
        if at < len(turns):
            options += [(edit, at + 1, new, more) for edit, new, more in edits(turns[at][0], found[at], last)]
        # The last one pushed is tried first.
        for edit, then, new, more in sorted(options, reverse=True):
            stack.append((then, new, cost + more, depth + 1, edit[0]))
    return least, "".join(path)


def edited(turns: list[Turn], audit: str) -> list[Turn]:
    """The turns after the edits that ``audit`` names."""
    left, done = iter(turns), []
    for initial in audit:
        role, text = ("", "") if initial == "I" else next(left)
        if initial in "IR":
            role = SPOKEN["a" if done and done[-1][0][:1] == "u" else "u"]
        if initial != "D":
            done.append((role, text))
    return done


def repair(turns: DataFrame) -> DataFrame:
    """Faults, cheapest repair and repaired text of every conversation (``REPAIR_SCHEMA``).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are taken in order, those
    without a number first, and those of one number by role and text. ``gaps`` counts missing
    numbers, ``illegal`` neighbours whose roles may not follow each other. ``audit`` has one
    letter for each edit: Keep, Rerole, Delete or Insert. A missing role or text counts as one
    space. An empty table gives no rows. A conversation is repaired as a whole, in one task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns), strict=True) for batch in batches)
        held = []
        for conv_id, own in groupby(rows, key=lambda row: row[0]):
            held.append({"conv_id": conv_id} | _repaired(list(own)))
            if len(held) == 1000:
                yield pa.RecordBatch.from_pylist(held, REPAIR_SCHEMA)
                held = []
        if held:
            yield pa.RecordBatch.from_pylist(held, REPAIR_SCHEMA)

    filled = turns.select("conv_id", "turn", *(F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")))
    ordered = filled.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(run, from_arrow_schema(REPAIR_SCHEMA))


def _repaired(rows: list[tuple]) -> dict:
    numbers = {turn for _, turn, _, _ in rows if turn is not None}
    turns = [(role, text) for _, _, role, text in rows]
    found = faults(turns)
    cost, audit = cheapest(turns, found)
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{fault: found.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(left[:1] + right[:1] not in ("su", "ua", "au") for (left, _), (right, _) in pairwise(turns)),
        "cost": cost,
        "audit": audit,
        "repaired": "\n".join(f"{role}:{text}" for role, text in edited(turns, audit)),
    }
