"""Repaired conversations against a search through all edits. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import count

import pytest

from churnscope.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def all_edits(rows, budget):
    """Every (audit, cost, turns) that deals with ``rows`` (role, text, fault) for at most ``budget``."""
    if budget >= 2:
        for role in ("user", "assistant"):
            for audit, cost, turns in all_edits(rows, budget - 2):
                yield "I" + audit, cost + 2, [(role, ""), *turns]
    if not rows:
        yield "", 0, []
        return
    (role, text, fault), later = rows[0], rows[1:]
    ways = [("D", 3, [])]
    if fault not in "bd":
        stays = int(fault == "t")
        ways += [("K", stays, [(role, text)])] + [("R", 2 + stays, [(r, text)]) for r in ("user", "assistant")]
    for edit, price, kept in ways:
        if price <= budget:
            for audit, cost, turns in all_edits(later, budget - price):
                yield edit + audit, cost + price, kept + turns


def expected(rows):
    """The summary of (turn, role, text) rows, worked out without items and agenda."""
    spaced = [(t, *(" " if v is None else v for v in row)) for t, *row in rows]
    rows = sorted(spaced, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = "", set()
    for _, role, text in rows:
        said = re.findall("[^\x20\x09-\x0d]", text)
        faults += "b" if not said else "d" if (role, text) in seen else "t" if said[-1] not in ".!?" else "-"
        seen.add((role, text))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    edited = [(role, text, fault) for (_, role, text), fault in zip(rows, faults)]
    for budget in count():
        sound = [
            (audit, turns)
            for audit, cost, turns in all_edits(edited, budget)
            if cost == budget and re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in turns))
        ]
        if sound:
            audit, turns = min(sound)
            digest = hashlib.sha256("\n".join(f"{r}:{x}" for r, x in turns).encode()).hexdigest()
            return (gaps, *(faults.count(f) for f in "bdt"), illegal, budget, audit, digest), turns


@pytest.fixture(scope="module")
def conversations():
    draw = random.Random(8)
    found = {2**60 + 1: [(0, "user", "Why?"), (1, "assistant", "So.")], None: [(0, "system", "Hello.")]}
    for i in range(70):
        turns = [None, *range(5)]
        rows = [
            (draw.choice(turns), draw.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None]), draw.choice(["Yes.", "no", "Go!", " \n", None, "é?"]))
            for _ in range(draw.randrange(1, 6))
        ]
        found[i] = rows + rows[:1] * (i % 7 == 0)
    return found


@pytest.mark.parametrize("piece_rows", [repair.PIECE_ROWS, 1, 2])
def test_equals_trying_all_edits(spark, conversations, piece_rows):
    rows = [(c, *row, "x") for c, found in conversations.items() for row in found]
    table = spark.createDataFrame(rows, SCHEMA)
    wanted = {c: expected(found) for c, found in conversations.items()}
    got = {r[0]: tuple(r)[1:] for r in repair.repair_summary(table, piece_rows).collect()}
    assert got == {c: summary for c, (summary, _) in wanted.items()}
    turns = sorted(map(tuple, repair.repaired_turns(table, piece_rows).collect()), key=repr)
    assert turns == sorted(((c, i, *turn) for c, (_, made) in wanted.items() for i, turn in enumerate(made)), key=repr)


def test_long_conversation_is_cut_and_joined(spark):
    roles = ["system"] + ["user", "assistant"] * 4_000
    rows = [(1, i, role, f"Turn {i}.", None) for i, role in enumerate(roles) if i not in (2_000, 5_001)]
    found = repair.repair_summary(spark.createDataFrame(rows, SCHEMA)).collect()
    audit = "K" * 2_000 + "I" + "K" * 3_000 + "I" + "K" * 2_999
    assert [tuple(r)[:8] for r in found] == [(1, 2, 0, 0, 0, 2, 4, audit)]


def test_no_conversations(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert repair.repair_summary(table).collect() == [] == repair.repaired_turns(table).collect()
