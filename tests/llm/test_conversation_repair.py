"""Conversation repair against a search over all edits.

All conversations here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from tripwright.llm.conversation_repair import repair_conversations
from tripwright.llm.jobs import conversation_repairs

SCHEMA = "conv_id long, turn int, role string, text string, first string"
SEEN = re.compile("[^ \t\n\x0b\f\r]")


def _cheapest(rows):
    """Faults, cost, edit letters and text of the first cheapest repair."""
    faults, seen = [], set()
    for role, text in rows:
        marks = SEEN.findall(text)
        faults.append("blank" if not marks else "duplicate" if (role, text) in seen else "truncated" if marks[-1] not in ".!?" else "")
        seen.add((role, text))
    queue, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, edits, at, state, out = heapq.heappop(queue)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(rows) and state in (0, 3):
            return faults, cost, edits, "\n".join(out)
        after = 3 if state == 2 else 2
        name = {2: "user", 3: "assistant"}[after]
        heapq.heappush(queue, (cost + 3, edits + "I", at, after, (*out, name + ":")))
        if at == len(rows):
            continue
        role, text = rows[at]
        heapq.heappush(queue, (cost + 4, edits + "D", at + 1, state, out))
        if faults[at] in ("", "truncated"):
            extra = cost + 3 * (faults[at] != "")
            heapq.heappush(queue, (extra + 3, edits + "R", at + 1, after, (*out, f"{name}:{text}")))
            if role[:1] == name[0] or (role[:1] == "s" and state == 0):
                heapq.heappush(queue, (extra, edits + "K", at + 1, 1 if role[:1] == "s" else after, (*out, f"{role}:{text}")))


@pytest.mark.parametrize("block_rows", [4_096, 3])
def test_repairs_are_the_cheapest(spark, monkeypatch, block_rows):
    rng = random.Random(6)
    texts = ["Yes.", "No!", "cut of", " \t", "", "Why?", "ends in blanks. \n", None]
    rows = [
        (conv, turn * 2, rng.choice(["user", "user", "assistant", "assistant", "system", "tool", "", None]), rng.choice(texts), "kept")
        for conv in range(60)
        for turn in range(rng.choice([1, 2, 5, 9, 30]))
    ]
    monkeypatch.setattr(repair_conversations, "__defaults__", (*repair_conversations.__defaults__[:-1], block_rows))
    got = {r.conv_id: r for r in conversation_repairs(spark.createDataFrame(rows, SCHEMA).repartition(6)).collect()}
    conversations = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        conversations[conv].append((turn, role or "", text or ""))
    assert set(got) == set(conversations)
    for conv, messages in conversations.items():
        said = [m[1:] for m in sorted(messages)]
        faults, cost, edits, text = _cheapest(said)
        starts = [role[:1] for role, _ in said]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(starts, starts[1:]))
        assert tuple(got[conv])[1:] == (
            len(said) - 1, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, edits, hashlib.sha256(text.encode()).hexdigest(),
        )


def test_odd_conversations(spark):
    rows = [(None, None, "user", "Hi.", ""), (None, 1, "assistant", "Hello.", ""), (5, None, None, None, ""), (6, 1, "user", "Same.", ""), (6, 1, "user", "Same.", "")]
    faults, edits = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    assert {r.conv_id: (r.gaps, r.blank, r.duplicate, r.cost) for r in faults.collect()} == {None: (0, 0, 0, 0), 5: (0, 1, 0, 4), 6: (0, 0, 1, 7)}
    steps = [(r.conv_id, r.edit, r.role, r.text) for r in edits.orderBy("conv_id", "position").collect()]
    assert steps == [
        (None, "K", "user", "Hi."), (None, "K", "assistant", "Hello."), (5, "D", None, None),
        (6, "K", "user", "Same."), (6, "D", None, None), (6, "I", "assistant", ""),
    ]
    assert conversation_repairs(spark.createDataFrame([], SCHEMA)).count() == 0
