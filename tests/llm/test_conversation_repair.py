import heapq
import itertools
import random
import re

import pytest

from canopy.llm.conversation_repair import audit_conversations, cheapest_edits, inspect_turns, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, place string, fault int"


def best_by_enumeration(turns):
    """Cheapest and then smallest edits by trying whole edit strings in order of (cost, letters)."""
    def sound(roles):
        return re.fullmatch("(s?(ua)+)?", roles) is not None

    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, edits, at, roles = heapq.heappop(heap)
        if at == len(turns) and sound(roles):
            return cost, edits
        if (at, roles) in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add((at, roles))
        for role in "ua":
            heapq.heappush(heap, (cost + 5, edits + "I", at, roles + role))
        if at < len(turns):
            heapq.heappush(heap, (cost + 2, edits + "D", at + 1, roles))
            if turns[at] != "-":
                more = 5 * turns[at].isupper()
                heapq.heappush(heap, (cost + more, edits + "K", at + 1, roles + turns[at].lower()))
                for role in "ua":
                    heapq.heappush(heap, (cost + more + 1, edits + "R", at + 1, roles + role))


def test_short_conversations_equal_enumeration():
    for size in range(4):
        for turns in map("".join, itertools.product("suaoSUAO-", repeat=size)):
            assert cheapest_edits(turns) == best_by_enumeration(turns), turns


def test_longer_conversations_equal_enumeration():
    rng = random.Random(8)
    for _ in range(150):
        turns = "".join(rng.choices("suaUAo-", [1, 8, 8, 1, 1, 1, 1], k=rng.randrange(4, 12)))
        assert cheapest_edits(turns) == best_by_enumeration(turns), turns


@pytest.mark.parametrize("size", [31, 32, 33, 64, 200])
def test_blocks_change_nothing(monkeypatch, size):
    rng = random.Random(size)
    turns = "".join(x if rng.random() < 0.9 else rng.choice("suaoUA-") for x in ("ua" * size)[:size])
    found = cheapest_edits(turns)
    monkeypatch.setattr("canopy.llm.conversation_repair._BLOCK", 7)
    assert cheapest_edits(turns) == found


def test_very_long_conversation():
    cost, edits = cheapest_edits("uaaAu-" * 20_000)
    assert len(edits) >= 120_000 and cost > 0


def test_faults_and_repairs_of_made_up_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, None, "user", "Why?"), (2, 4, "user", "Why?"), (2, 4, "user", "So what?"), (2, 7, "assistant", "No idea. \n"),
        (3, 0, "user", "cut of"), (3, 1, None, None), (4, None, "tool", "x."), (4, None, "assistant", "　."), (None, 3, "user", "Ok."),
    ]
    inspected = inspect_turns(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA))
    audits = audit_conversations(inspected)
    keys = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    assert {r.conv_id: tuple(r[k] for k in keys) for r in audits.collect()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 0, 1, 0, 2, 4, "DKDK"), 3: (0, 1, 0, 1, 1, 4, "DD"),
        4: (0, 0, 0, 0, 1, 2, "RR"), None: (0, 0, 0, 0, 0, 2, "D")}
    fixed = {}
    for r in sorted(repaired_turns(inspected, audits).collect(), key=lambda r: r.position):
        fixed.setdefault(r.conv_id, []).append((r.role, r.text))
    assert fixed == {
        1: [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello.")],
        2: [("user", "So what?"), ("assistant", "No idea. \n")], 4: [("user", "　."), ("assistant", "x.")]}


def test_empty_table(spark):
    inspected = inspect_turns(spark.createDataFrame([], SCHEMA))
    assert repaired_turns(inspected, audit_conversations(inspected)).collect() == []
