"""Repaired conversations against an exhaustive search. All turns are made up for the test."""

import hashlib
import heapq
import random

import pytest

from kestrel.llm import conversations

NEXT = {"": "user", "s": "user", "u": "assistant", "a": "user"}
ALLOWED = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def cheapest(turns):
    """(cost, edits, lines) of the cheapest, then smallest edits of (role, fault, text) turns."""
    heap, seen = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, at, state, out = heapq.heappop(heap)
        if at == len(turns) and state in ("", "a"):
            return cost, edits, out
        if (at, state) in seen:
            continue
        seen.add((at, state))
        given = NEXT[state]
        heapq.heappush(heap, (cost + 5, edits + "I", at, given[0], (*out, f"{given}:")))
        if at < len(turns):
            role, fault, text = turns[at]
            heapq.heappush(heap, (cost + 2, edits + "D", at + 1, state, out))
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault else 0
                if (state, role[:1]) in ALLOWED:
                    heapq.heappush(heap, (cost + extra, edits + "K", at + 1, role[:1], (*out, f"{role}:{text}")))
                heapq.heappush(heap, (cost + 1 + extra, edits + "R", at + 1, given[0], (*out, f"{given}:{text}")))
    return None


def made_up(rng, turns):
    role = lambda i: rng.choice(["user", "assistant", "system", "", None]) if rng.random() < 0.3 else ["user", "assistant"][i % 2]
    text = lambda i: rng.choice(["", " \n", None, "cut off", "again.", "again."]) if rng.random() < 0.3 else f"Text {i}. "
    return [(i, role(i), text(i)) for i in range(turns)]


@pytest.mark.parametrize("stretch", [1, 3, 16])
def test_edits_are_the_cheapest(stretch, monkeypatch):
    monkeypatch.setattr(conversations, "STRETCH", stretch)
    rng = random.Random(stretch)
    for _ in range(300):
        rows = [(1, i, role or " ", text or "", rng.choice([None, None, None, "blank", "duplicate", "truncated"]))
                for i, role, text in made_up(rng, rng.randint(1, 12))]
        found = list(conversations._repaired(iter(rows)))
        cost, edits, lines = cheapest([(role, fault, text) for _, _, role, text, fault in rows])
        assert (sum(r[7] for r in found), "".join(r[6] for r in found)) == (cost, edits)
        assert tuple(f"{r[2]}:{r[3]}" for r in found if r[6] != "D") == lines


def test_whole_conversations(spark):
    rng = random.Random(9)
    talks = {i: made_up(rng, n) for i, n in enumerate([1, 2, 5, 8, 40, 90])} | {None: made_up(rng, 3)}
    talks[6] = [(None, "user", "Hi."), (None, "user", "Hi."), (7, "assistant", "Yes!"), (3, "assistant", "So?")]
    rows = [(conv, *turn, 0) for conv, turns in talks.items() for turn in turns]
    frame = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, cost int").repartition(7)
    got = {r.conv_id: tuple(r)[1:] for r in
           conversations.audit_repairs(conversations.repair_conversations(frame)).collect()}
    for conv, turns in talks.items():
        plain = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in turns))
        seen, known = set(), []
        for _, _, role, text in plain:
            end = text.strip(" \t\n\x0b\x0c\r")[-1:]
            known.append((role, "blank" if not end else "duplicate" if (role, text) in seen else
                          None if end in ".!?" else "truncated", text))
            seen.add((role, text))
        cost, edits, lines = cheapest(known)
        numbers = {t for t, _, _ in turns if t is not None}
        faults = [sum(f == kind for _, f, _ in known) for kind in ("blank", "duplicate", "truncated")]
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(known, known[1:]))
        assert got[conv] == (max(numbers) - min(numbers) + 1 - len(numbers), *faults, illegal, cost, edits,
                             hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert conversations.audit_repairs(conversations.repair_conversations(none)).collect() == []
