"""Repair of conversations against a search over all states; all turns are made up for the tests."""

from __future__ import annotations

import random

import pytest

from orderdeck.llm import conversations
from orderdeck.llm.conversations import align_block, audit_conversations, join_blocks, repaired_digests, repaired_turns

NEXT = {"-": "u", "s": "u", "a": "u", "u": "a"}


def cheapest(turns: tuple[str, ...]) -> tuple[int, str]:
    """Least cost and audit trail, by extending the best repair to each state turn by turn."""
    def with_insertions(states: dict) -> dict:
        for _ in range(4):
            for state, (cost, trail) in list(states.items()):
                new = cost + 2, trail + "I"
                states[NEXT[state]] = min(states.get(NEXT[state], new), new)
        return states

    states = with_insertions({"-": (0, "")})
    for role, fault in turns:
        after: dict = {}
        for state, (cost, trail) in states.items():
            ways = [(state, cost + 3, "D")]
            if fault not in "bd":
                ways.append((NEXT[state], cost + (fault == "t") + 2 * (role != NEXT[state]), "K" if role == NEXT[state] else "R"))
                if state == "-" and role == "s":
                    ways.append(("s", cost + (fault == "t"), "K"))
            for target, paid, letter in ways:
                after[target] = min(after.get(target, (paid, trail + letter)), (paid, trail + letter))
        states = with_insertions(after)
    return min(states[s] for s in "-a" if s in states)


def test_alignment_is_cheapest_and_blocks_can_be_joined():
    rng = random.Random(1)
    best = lambda repairs: min(repairs[s] for s in ("--", "-a") if s in repairs)
    for _ in range(800):
        turns = tuple(rng.choice("suaua?") + rng.choice("....bdt") for _ in range(rng.randint(0, 12)))
        cut = rng.randint(0, len(turns))
        assert best(align_block(turns)) == cheapest(turns) == best(join_blocks(align_block(turns[:cut]), align_block(turns[cut:])))


@pytest.mark.parametrize("block", [2, 64])
def test_conversations(spark, monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"), (1, 2, "user", " \n"), (1, 5, "user", "Bye?"), (1, 5, "user", "Bye?"), (1, 6, "assistant", "cut off"),
        (2, 0, "system", "Be kind."), (2, 1, "assistant", "Yes."),
        (3, None, None, None),
        (None, 4, "user", "Alone."),
    ] + [(9, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(200)]
    turns = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn long, role string, text string, audit string").repartition(5)
    audits = audit_conversations(turns)
    assert {r.conv_id: tuple(r)[1:] for r in audits.collect()} == {
        1: (2, 1, 1, 1, 2, 7, "KKDKDK"), 2: (0, 0, 0, 0, 1, 2, "KIK"), 3: (0, 1, 0, 0, 0, 3, "D"), None: (0, 0, 0, 0, 0, 2, "KI"), 9: (0, 0, 0, 0, 0, 0, "K" * 200)}
    repaired = [tuple(r) for r in repaired_turns(turns, audits).collect() if r.conv_id in (1, 2, None)]
    assert sorted(repaired, key=lambda r: (r[0] or 0, r[1])) == [
        (None, 0, "user", "Alone.", "K"), (None, 1, "assistant", "", "I"),
        (1, 0, "user", "Hello.", "K"), (1, 1, "assistant", "Hi!", "K"), (1, 2, "user", "Bye?", "K"), (1, 3, "assistant", "cut off", "K"),
        (2, 0, "system", "Be kind.", "K"), (2, 1, "user", "", "I"), (2, 2, "assistant", "Yes.", "K")]
    assert repaired_digests(turns, audits).distinct().count() == 5
    assert audit_conversations(turns.limit(0)).count() == 0
