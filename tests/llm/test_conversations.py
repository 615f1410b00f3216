"""Conversation repair against a plain search through all edits; all turns are made up for these tests."""

import random

from tributary.llm import jobs
from tributary.llm.conversation_repair import find_faults, repair, repair_conversations

NEXT = {"": {"u": "u", "s": "s"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
ROLES = {"u": "user", "a": "assistant"}


def cheapest(turns, faults):
    """Least (cost, edits, repaired lines) by working back from the end."""
    after = dict.fromkeys(NEXT)
    for at in range(len(turns), -1, -1):
        here = {}
        for last, ways in NEXT.items():
            found = [(0, "", [])] if at == len(turns) and last in ("", "a") else []
            if at < len(turns):
                role, text = turns[at]
                cost, edits, lines = after[last]
                found.append((cost + 4, "D" + edits, lines))
                if faults[at] not in ("blank", "duplicate"):
                    extra, wanted = 3 * (faults[at] == "truncated"), "a" if last == "u" else "u"
                    cost, edits, lines = after[wanted]
                    found.append((cost + 3 + extra, "R" + edits, [(ROLES[wanted], text), *lines]))
                    if role[:1] in ways:
                        cost, edits, lines = after[ways[role[:1]]]
                        found.append((cost + extra, "K" + edits, [(role, text), *lines]))
            here[last] = min(found, default=None)
        for _ in range(4):
            for last in NEXT:
                wanted = "a" if last == "u" else "u"
                if here[wanted]:
                    cost, edits, lines = here[wanted]
                    new = (cost + 3, "I" + edits, [(ROLES[wanted], ""), *lines])
                    here[last] = min(here[last] or new, new)
        after = here
    return after[""]


def test_repair_is_the_cheapest_and_first_in_the_alphabet():
    for seed in range(600):
        dice = random.Random(seed)
        ends = ["a.", "b!", "c", " ", "", "d.", "e?"]
        turns = [(dice.choice(["user", "assistant", "system", " "]), dice.choice(ends)) for _ in range(dice.choice([0, 1, 2, 5, 9, 50]))]
        if seed % 2:
            turns = [(role, text and f"{k} {text}") for k, (role, text) in enumerate(turns)]
        found = repair([None] * len(turns), turns)
        lines = [(turn["role"], turn["text"]) for turn in found["repaired"]]
        assert (found["cost"], found["audit"], lines) == cheapest(turns, find_faults(turns))


def test_faults_gaps_and_order_of_turns(spark):
    rows = [
        (1, 4, "assistant", "Fine.", "x"), (1, 1, "user", "How are you?", "x"), (1, 4, "assistant", "Fine.", "x"),
        (2, None, "user", "Hello", "x"), (2, 7, None, None, "x"),
        (None, 1, "user", "Who?", "x"), (None, 2, "assistant", "Me.", "x"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    found = {row.key: row for row in repair_conversations(turns).collect()}
    assert (found[1].gaps, found[1].duplicate, found[1].illegal, found[1].audit) == (2, 1, 1, "KKD")
    assert (found[2].gaps, found[2].truncated, found[2].blank, found[2].audit) == (0, 1, 1, "DD")
    assert found[None].audit == "KK" and [turn.text for turn in found[None].repaired] == ["Who?", "Me."]
    assert repair_conversations(turns.limit(0)).count() == 0


def test_conversation_without_turns_needs_no_repair(spark):
    kind = "conv_id long, turn long, role string, text string"
    turns = spark.createDataFrame([(1, 0, "user", "Well?")], kind)
    named = spark.createDataFrame([(1,), (2,), (2,)], "conv_id long")
    rows = {row.conv_id: row for row in jobs.conversation_repairs(turns, named).collect()}
    assert rows[1].audit == "KI" and rows[1].cost == 3
    assert (rows[2].cost, rows[2].gaps, rows[2].audit) == (0, 0, "")
    assert rows[2].repaired_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
