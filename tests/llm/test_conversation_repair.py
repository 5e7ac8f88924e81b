"""Repaired conversations against a plain dynamic program.  All conversations are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from salesplan.llm import conversation_repair
from salesplan.llm.conversation_repair import Repair, repair, repaired_messages

NEXT = {"^": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"s": "system", "u": "user", "a": "assistant", "?": "tool"}
SCHEMA = "conv_id long, turn long, role string, text string, at string, repeated string, lang string"


def plain_repair(codes):
    """The least (cost, audit): after each message, the best way to every state."""
    def with_inserts(ways):
        for _ in range(3):
            for state, (cost, audit) in list(ways.items()):
                ways[NEXT[state]] = min(ways.get(NEXT[state], (99 ** 9, "")), (cost + 5, audit + "I"))
        return ways

    ways = {"^": (0, "")}
    for code in codes:
        reached = defaultdict(list)
        for state, (cost, audit) in with_inserts(ways).items():
            reached[state].append((cost + 2, audit + "D"))
            if code != "x":
                cost += 5 if code.isupper() or code == "!" else 0
                reached[NEXT[state]].append((cost + 1, audit + "R"))
                if code.lower() == NEXT[state] or (state, code.lower()) == ("^", "s"):
                    reached[code.lower()].append((cost, audit + "K"))
        ways = {state: min(found) for state, found in reached.items()}
    ways = with_inserts(ways)
    return min(ways[s] for s in "^a" if s in ways)


@pytest.mark.parametrize("block", [1, 2, 5, 32])
def test_search_finds_the_cheapest_edits(monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "BLOCK", block)
    rng = random.Random(block)
    for size in [*range(12)] * 60 + [150] * 5:
        codes = "".join(rng.choice("suaSUA?!xuaua") for _ in range(size))
        own = Repair()
        for turn, code in enumerate(codes):
            role = NAMES["?" if code in "!x" else code.lower()]
            own.add(turn, role, "" if code == "x" else f"{turn}" + "." * (code in "sua?"), False)
        assert own.report()[5:7] == plain_repair(codes), codes


def test_reports_and_repaired_messages(spark):
    long = [(1, t, "user" if t % 3 else "assistant", f"Line {t}.") for t in range(300)]
    rows = [*long, (2, 1, "system", "Be brief."), (2, 2, "user", "Hello!"), (2, 2, "user", "Hello!"), (2, 5, "assistant", "Hi"),
            (3, None, None, None), (3, None, "user", "Who?"), (3, 4, "assistant", "Me. \n"), (None, 1, "user", "Alone."),
            (4, 1, "", "x."), (5, 7, "user", " "), (5, 8, "assistant", "é" * 100_000 + ".")]
    messages = spark.createDataFrame([(*r, "clash", "clash", "en") for r in rows], SCHEMA).repartition(1)
    listed = spark.createDataFrame([(i,) for i in (1, 2, 2, 3, None, 4, 5, 6)], "conv_id long")
    repairs = repair(messages, listed)
    got = {r.conv_id: r for r in repairs.collect()}
    assert len(got) == 7 and got[1].cost == plain_repair(["u" if t % 3 else "a" for t in range(300)])[0]
    assert tuple(got[2])[1:8] == (2, 0, 1, 1, 1, 6, "RRDD")
    assert (got[3].gaps, got[3].blank, got[3].audit) == (0, 1, "DKK")
    assert got[None].audit == "D" and got[4].audit == "D"
    assert tuple(got[6])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    texts = defaultdict(list)
    for r in repaired_messages(messages, repairs).orderBy("conv_id", "position").collect():
        texts[r.conv_id].append(f"{r.role}:{r.text}")
    assert all(hashlib.sha256("\n".join(texts[c]).encode()).hexdigest() == r.repaired_sha256 for c, r in got.items())


def test_an_empty_table(spark):
    assert repair(spark.createDataFrame([], SCHEMA)).count() == 0
