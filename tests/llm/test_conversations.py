"""Conversation repair against every possible list of edits, on made-up turns."""

import random
import re
import time

from keyflux.llm import conversations

SOUND = re.compile(r"(s?(ua)+)?")


def every_repair(turns, found, most_inserts=3):
    """The least (cost, edits) of all lists of edits with few inserts that give a sound conversation."""
    best = []

    def go(at, roles, cost, audit, inserts):
        if at == len(turns) and SOUND.fullmatch(roles):
            best[:] = [min([*best, (cost, audit)])]
        if inserts < most_inserts:
            for role in "ua":
                go(at, roles + role, cost + 3, audit + "I", inserts + 1)
        if at < len(turns):
            go(at + 1, roles, cost + 4, audit + "D", inserts)
            if found[at] not in ("blank", "duplicate"):
                extra = 3 if found[at] else 0
                go(at + 1, roles + turns[at][0][:1], cost + extra, audit + "K", inserts)
                for role in "ua":
                    go(at + 1, roles + role, cost + extra + 3, audit + "R", inserts)

    go(0, "", 0, "", 0)
    return best[0]


def test_no_repair_is_cheaper():
    draw = random.Random(4)
    for _ in range(300):
        roles = ["user", "user", "assistant", "assistant", "system", "tool", " ", "s"]
        turns = [(draw.choice(roles), draw.choice(["a.", "b", "", "c! ", "d?", f"{draw.random()}."])) for _ in range(draw.randint(0, 4))]
        found = conversations.faults(turns)
        cost, audit = conversations.cheapest(turns, found)
        assert (cost, audit) == every_repair(turns, found), turns
        assert SOUND.fullmatch("".join(role[:1] for role, _ in conversations.edited(turns, audit)))


def test_long_conversations_take_linear_time():
    draw = random.Random(5)
    turns = [(draw.choice(["user", "assistant", "system"]), f"{i}{draw.choice('.. ')}") for i in range(20_000)]
    started = time.monotonic()
    conversations.cheapest(turns, conversations.faults(turns))
    conversations.cheapest([("user", "")] * 20_000, ["blank"] * 20_000)
    assert time.monotonic() - started < 20


def test_faults_and_repaired_text(spark):
    rows = [
        (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hi?", "x"), (1, 1, "user", "Hi?", "x"),
        (1, 4, "user", "more", "x"), (1, 5, "assistant", " \n", "x"),
        (2, None, "assistant", "Alone.", "x"), (3, None, None, None, "x"), (None, 7, "user", "No id.", "x"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    found = {row.conv_id: row for row in conversations.repair(turns.repartition(3)).collect()}
    assert len(found) == 4
    first = found[1]
    assert (first.gaps, first.blank, first.duplicate, first.truncated, first.illegal) == (2, 1, 1, 1, 2)
    assert (first.cost, first.audit) == (14, "KKDRD")
    assert first.repaired == "system:Be kind.\nuser:Hi?\nassistant:more"
    assert tuple(found[2])[1:] == (0, 0, 0, 0, 0, 3, "IK", "user:\nassistant:Alone.")
    assert tuple(found[3])[1:] == (0, 1, 0, 0, 0, 4, "D", "")
    assert found[None].audit == "KI"
    assert conversations.repair(turns.limit(0)).count() == 0
