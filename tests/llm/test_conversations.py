"""Repaired conversations against a search over all edits, on chat turns made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from tallyport.llm import conversation_repair
from tallyport.llm.conversation_repair import Repair

SCHEMA = "conv_id long, turn long, role string, text string, at string, conversation string"
LEGAL = re.compile("(s?(ua)+)?")


def cheapest(turns):
    """(cost, audit, repaired turns) by best-first search; ``turns`` are (role, text, fault)."""
    waiting = [(0, "", 0, ())]
    seen = set()
    while True:
        cost, audit, at, done = heapq.heappop(waiting)
        initials = "".join(role[:1] or "-" for role, _ in done)
        if at == len(turns) and LEGAL.fullmatch(initials):
            return cost, audit, done
        state = at, initials[-2:], len(initials) % 2, "s" in initials
        if state in seen or not re.fullmatch("s?(ua)*u?", initials):
            continue
        seen.add(state)
        for role in ("user", "assistant"):
            heapq.heappush(waiting, (cost + 2, audit + "I", at, (*done, (role, ""))))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(waiting, (cost + 3, audit + "D", at + 1, done))
            if fault not in ("blank", "duplicate"):
                cost += fault == "truncated"
                heapq.heappush(waiting, (cost, audit + "K", at + 1, (*done, (role, text))))
                for other in ("user", "assistant"):
                    heapq.heappush(waiting, (cost + 2, audit + "R", at + 1, (*done, (other, text))))


def expected(rows):
    """What a repair returns for one conversation's (turn, role, text)."""
    rows = sorted(((turn is not None, turn or 0), role or "", text or "") for turn, role, text in rows)
    seen, turns = set(), []
    for _, role, text in rows:
        last = text.rstrip(" \t\n\v\f\r")[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else ""
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {turn for (known, turn), _, _ in rows if known}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    faults = [sum(fault == kind for _, _, fault in turns) for kind in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, done = cheapest(turns)
    lines = "\n".join(f"{role}:{text}" for role, text in done)
    return gaps, *faults, illegal, cost, audit, hashlib.sha256(lines.encode()).hexdigest() if done else None


def check(spark, conversations):
    rows = [(i, *turn, "x", "y") for i, turns in conversations.items() for turn in turns]
    random.Random(1).shuffle(rows)
    repair = Repair(spark.createDataFrame(rows, SCHEMA))
    digests = {r.conv_id: r.sha256 for r in repair.digests().collect()}
    got = {r.conv_id: (*r[1:], digests.get(r.conv_id)) for r in repair.conversations.collect()}
    assert got == {i: expected(turns) for i, turns in conversations.items()}


def conversations():
    draw = random.Random(4)
    roles, texts = ["user", "user", "assistant", "assistant", "system", "tool", "", None], ["Yes.", "No!", "Well", "", " \n", None, "So?  "]
    return {i: [(draw.choice([None, *range(9)]), draw.choice(roles), draw.choice(texts) if draw.random() < 0.4 else f"Line {draw.random()}.")
                for _ in range(draw.randrange(1, 9))] for i in range(250)}


def test_repair_matches_search(spark):
    check(spark, {None: [(0, "user", "Hi.")], **conversations()})


def test_conversations_in_several_stretches(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "STRETCH", 1)
    check(spark, conversations())


def test_no_conversations(spark):
    repair = Repair(spark.createDataFrame([], SCHEMA))
    assert repair.conversations.count() == repair.turns.count() == repair.digests().count() == 0
