"""Conversation repair against a search over all lists of edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

from workforce_lake.llm import conversations
from workforce_lake.llm.conversations import cheapest_edits, repair_conversations, repair_reports

FAULTS = (None, None, None, "blank", "duplicate", "truncated")


def searched(turns):
    """The least of the cheapest lists of edits, by trying all of them in order of cost."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    heap, best = [(0, "", "", 0)], None
    while heap:
        cost, edits, end, k = heapq.heappop(heap)
        if best and cost > best[0]:
            return best[1]
        if k == len(turns) and end in ("", "a"):
            best = min(best or (cost, edits), (cost, edits))
        for role in set(follows[end]) - {"s"}:
            heapq.heappush(heap, (cost + 2, edits + "I", role, k))
        if k < len(turns):
            initial, fault = turns[k]
            heapq.heappush(heap, (cost + 3, edits + "D", end, k + 1))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                if initial and initial in follows[end]:
                    heapq.heappush(heap, (cost + extra, edits + "K", initial, k + 1))
                for role in set(follows[end]) - {"s"}:
                    heapq.heappush(heap, (cost + 2 + extra, edits + "R", role, k + 1))
    return best[1]


def plain(turns):
    """The same by whole strings, for conversations too long to search."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    def grown(found):
        for _ in range(4):
            for end, (cost, edits) in list(found.items()):
                for role in set(follows[end]) - {"s"}:
                    found[role] = min(found.get(role, (cost + 2, edits + "I")), (cost + 2, edits + "I"))
        return found

    best = grown({"": (0, "")})
    for initial, fault in turns:
        options = []
        for end, (cost, edits) in best.items():
            options.append((end, cost + 3, edits + "D"))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                options += [(initial, cost + extra, edits + "K")] if initial and initial in follows[end] else []
                options += [(role, cost + 2 + extra, edits + "R") for role in set(follows[end]) - {"s"}]
        found = {}
        for end, cost, edits in options:
            found[end] = min(found.get(end, (cost, edits)), (cost, edits))
        best = grown(found)
    return min(best[end] for end in ("", "a") if end in best)[1]


def test_short_conversations_equal_the_search():
    choice = random.Random(4)
    for _ in range(1_500):
        turns = [(choice.choice("suuaat"), choice.choice(FAULTS)) for _ in range(choice.randrange(7))]
        assert "".join(cheapest_edits(turns)) == searched(turns) == plain(turns), turns


def test_long_conversations_are_settled_piece_by_piece(monkeypatch):
    choice = random.Random(6)
    for roles in ("ua", "uuua", "u", "suat"):
        for _ in range(6):
            turns = [(choice.choice(roles), choice.choice(FAULTS)) for _ in range(700)]
            assert "".join(cheapest_edits(turns)) == plain(turns)
    pieces = list(cheapest_edits([("u", None), ("a", None)] * 500))
    assert len(pieces) > 10 and "".join(pieces) == "K" * 1_000


def test_equal_hashes_of_different_lists_change_nothing(monkeypatch):
    monkeypatch.setattr(conversations, "MODULUS", 3)
    choice = random.Random(9)
    for _ in range(300):
        turns = [(choice.choice("uuas"), choice.choice(FAULTS)) for _ in range(30)]
        assert "".join(cheapest_edits(turns)) == plain(turns)


def test_reports_and_repaired_turns(spark):
    rows = [(1, 1, "system", "Be brief."), (1, 2, "user", "Hi?"), (1, 3, "assistant", "Yes."),
            (2, 1, "assistant", "Well"), (2, 4, "user", "Hi?"), (2, 4, "user", "Hi?"), (2, None, None, None),
            (3, None, "user", " \n"), (4, 7, "tool", "x" * 50_000 + "!"), (5, 1, "user", "A."), (5, 2, "user", "A.")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, fault string")
    found = {r.conv_id: r.asDict() for r in repair_reports(turns).collect()}

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    assert found[1] == {"conv_id": 1, "gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0, "audit": "KKK",
                        "repaired_sha256": digest("system:Be brief.\nuser:Hi?\nassistant:Yes.")}
    assert (found[2]["gaps"], found[2]["blank"], found[2]["duplicate"], found[2]["truncated"], found[2]["illegal"]) == (2, 1, 1, 1, 2)
    assert (found[2]["audit"], found[2]["cost"]) == ("DDKDI", 11) and found[2]["repaired_sha256"] == digest("user:Hi?\nassistant:")
    assert (found[3]["audit"], found[3]["gaps"], found[3]["repaired_sha256"]) == ("D", 0, digest(""))
    assert (found[4]["audit"], found[5]["audit"]) == ("D", "KDI")
    repaired = repair_conversations(turns).where("conv_id = 2 AND edit <> 'D'").orderBy("step").collect()
    assert [(r.step, r.edit, r.role, r.text) for r in repaired] == [(2, "K", "user", "Hi?"), (4, "I", "assistant", "")]
    assert repair_reports(turns.limit(0)).count() == repair_conversations(turns.limit(0)).count() == 0
