"""Conversation repair against a plain search over all edits. All turns are made up."""

import hashlib
import heapq
import random
import re

import pytest

from tidewater.llm import conversations
from tidewater.llm.conversations import repair, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, place int, cost string"


def cheapest(turns):
    """Dijkstra over (turns read, roles so far), ordered by cost and then by audit."""
    follow = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
    queue, seen = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, i, state, kept = heapq.heappop(queue)
        if (i, state) in seen:
            continue
        seen.add((i, state))
        if i == len(turns) and state in ("", "a"):
            return cost, audit, "\n".join(kept)
        for name in ("user", "assistant"):
            if (state, name[0]) in follow:
                heapq.heappush(queue, (cost + 5, audit + "I", i, name[0], (*kept, name + ":")))
        if i == len(turns):
            continue
        role, text, fault = turns[i]
        heapq.heappush(queue, (cost + 2, audit + "D", i + 1, state, kept))
        if fault not in ("blank", "duplicate"):
            extra = 5 * (fault == "truncated")
            if (state, role[:1]) in follow:
                heapq.heappush(queue, (cost + extra, audit + "K", i + 1, role[0], (*kept, f"{role}:{text}")))
            for name in ("user", "assistant"):
                if (state, name[0]) in follow:
                    heapq.heappush(queue, (cost + extra + 1, audit + "R", i + 1, name[0], (*kept, f"{name}:{text}")))


def plain(rows):
    seen, turns = set(), []
    for _, _, role, text, *_ in rows:
        role, text = " " if role is None else role, " " if text is None else text
        words = re.sub(r"[\x20\x09-\x0D]+", "", text)
        turns.append((role, text, "blank" if not words else "duplicate" if (role, text) in seen
                      else "truncated" if words[-1] not in ".!?" else None))
        seen.add((role, text))
    numbers = [r[1] for r in rows if r[1] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    faults = [t[2] for t in turns]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, text = cheapest(turns)
    return gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest()


def conversation(rng, conv_id, length):
    turn = 0
    for _ in range(length):
        turn += rng.choice([0, 1, 1, 1, 3])
        role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
        text = rng.choice(["", " \t", None, "Yes.", "No", "Why?\n", f"Turn {rng.random()}.", f"Turn {rng.random()}!", f"Cut {rng.random()}"])
        yield conv_id, rng.choice([None, turn]) if turn < 2 else turn, role, text, 1, "x"


@pytest.mark.parametrize("chunk_bits", [16, 2])
def test_equals_a_plain_search(spark, monkeypatch, chunk_bits):
    monkeypatch.setattr(conversations, "CHUNK_BITS", chunk_bits)
    rng = random.Random(5)
    groups = {i: sorted(conversation(rng, i, rng.randrange(1, 12)), key=lambda r: (r[1] is not None, r[1] or 0)) for i in range(60)}
    groups[None] = [(None, 1, "user", "Hello.", 0, ""), (None, 2, "user", "Hello again.", 0, "")]
    groups[99] = [(99, i, ("user", "assistant")[i % 2], f"Open end {i}", 0, "") for i in range(40)]
    turns = spark.createDataFrame([r for g in groups.values() for r in g], SCHEMA).coalesce(1)
    ids = spark.createDataFrame([(i,) for i in [*groups, 100, 3]], "conv_id long")
    got = {r[0]: tuple(r[1:]) for r in repair_report(turns, ids).collect()}
    assert got.pop(100) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert got == {i: plain(g) for i, g in groups.items()}


def test_edits_and_no_turns(spark):
    rows = [(1, 1, "assistant", "Welcome.", 0, ""), (1, 2, "user", "Hi.", 0, ""), (1, 3, "user", "Hi.", 0, ""), (1, 4, "tool", "Found it.", 0, "")]
    edits = repair(spark.createDataFrame(rows, SCHEMA)).orderBy("place", "step").select("edit", "role", "text").collect()
    assert [tuple(e) for e in edits] == [("D", "assistant", "Welcome."), ("K", "user", "Hi."), ("D", "user", "Hi."), ("R", "assistant", "Found it.")]
    assert repair(spark.createDataFrame([], SCHEMA)).count() == 0
