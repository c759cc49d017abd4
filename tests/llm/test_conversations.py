"""Cheapest repairs against trying every list of edits. All turns are made up for the tests."""

import itertools
import random
import re

import pytest

from eventide.llm import conversations, edits
from eventide.llm.conversations import audit_conversations, conversation_hashes, repair_conversations
from eventide.llm.edits import CUT, DROP, SOUND, Best, Edits, finished, joined, paths_of

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def every_repair(turns):
    """The least (cost, audit) over all edit lists with one insert at most between turns."""
    found = []
    for inserts in itertools.product((False, True), repeat=len(turns) + 1):
        for letters in itertools.product("DKR", repeat=len(turns)):
            cost, audit, roles = 0, "", ""
            for (initial, fault), letter, insert in zip([*turns, ("", None)], (*letters, ""), inserts):
                if insert:
                    roles += "a" if roles.endswith("u") else "u"
                    cost, audit = cost + 5, audit + "I"
                if letter == "D":
                    cost += 2
                elif letter:
                    roles += initial if letter == "K" else "a" if roles.endswith("u") else "u"
                    cost += (letter == "R") + 5 * (fault == CUT) + 1000 * (fault == DROP)
                audit += letter
            if re.fullmatch("(s?(ua)+)?", roles):
                found.append((cost, audit))
    return min(found)


def repair(turns, cuts=()):
    parts, bounds = [], [0, *cuts, len(turns)]
    for a, b in zip(bounds, bounds[1:]):
        best = {s: Best({s: (0, Edits())}) for s in (edits.STATES if a else ("",))}
        for initial, fault in turns[a:b]:
            best = {s: x.after(initial, fault) for s, x in best.items()}
        parts.append(paths_of(best))
    return finished(joined(parts))


def test_cheapest_edits_equal_a_search_over_all():
    draw = random.Random(2)
    for n in [*range(5)] * 12:
        turns = [(draw.choice("suax"), draw.choice((DROP, CUT, SOUND, SOUND))) for _ in range(n)]
        assert repair(turns) == every_repair(turns), turns


def test_parts_join_to_the_whole():
    draw = random.Random(6)
    for _ in range(40):
        turns = [(draw.choice("sua"), draw.choice((DROP, CUT, SOUND, SOUND))) for _ in range(30)]
        assert repair(turns, sorted(draw.sample(range(1, 30), 4))) == repair(turns)


def test_order_of_edits_survives_equal_hashes(monkeypatch):
    monkeypatch.setattr(edits, "MODULUS", 2)  # nearly all hashes collide
    draw = random.Random(7)
    for _ in range(300):
        a, b = ("".join(draw.choices("DIKR", k=draw.randint(0, 12))) for _ in range(2))
        x, y = Edits(), Edits()
        for letter in a:
            x = Edits(x, letter)
        for letter in b:
            y = Edits(y, letter)
        assert (x < y) == (a < b)


@pytest.mark.parametrize("part_turns", [2, 4096])
def test_repaired_turns(spark, monkeypatch, part_turns):
    monkeypatch.setattr(conversations, "PART_TURNS", part_turns)
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."),     # sound
            (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 3, "user", "Well?"), (2, 4, "user", "Yes."),  # repeated, wrong role
            (3, 5, "assistant", " \t"), (4, None, None, None),                                       # nothing is left
            (5, 1, "user", "Open?"), (5, 9, "assistant", "It stops here"), (None, 1, "user", "Lost.")]
    table = spark.createDataFrame([(*r, "K") for r in rows], SCHEMA).repartition(3)
    audits = audit_conversations(table)
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in audits.collect()}
    assert found == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 0, 1, 0, 3, 5, "DDKR"),
                     3: (0, 1, 0, 0, 0, 2, "D"), 4: (0, 1, 0, 0, 0, 2, "D"), 5: (7, 0, 0, 1, 0, 4, "DD")}
    repaired = repair_conversations(table, audits)
    left = {i: [r[1:] for r in sorted(repaired.where(f"conv_id = {i}").select("conv_id", "position", "role", "text").collect())]
            for i in (1, 2, 3)}
    assert left[1] == [(0, "system", "Be brief."), (1, "user", "Why?"), (2, "assistant", "So.")]
    assert [r[1] for r in left[2]] == ["user", "assistant"] and left[3] == []
    assert {r.conv_id for r in conversation_hashes(repaired).collect()} == {1, 2}


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    audits = audit_conversations(none)
    assert audits.count() == 0 and conversation_hashes(repair_conversations(none, audits)).count() == 0
