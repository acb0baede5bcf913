"""All turns here are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from ledgerlens.llm import conversation_repair as repair

SOUND = re.compile("(s?(ua)+)?")
ROWS = "conv_id long, turn long, role string, text string"


def faults_of(turns):
    seen = set()
    for turn in turns:
        last = re.findall(r"[^\x20\x09-\x0D]", turn[1])[-1:]
        yield "blank" if not last else "duplicate" if turn in seen else "" if last[0] in ".!?" else "truncated"
        seen.add(turn)


def cheapest(turns):
    """Cost, audit and repaired turns, from all ways to edit a short conversation."""
    faults, found = list(faults_of(turns)), []
    for letters in itertools.product("KRD", repeat=len(turns)):
        if any(f in ("blank", "duplicate") and e != "D" for f, e in zip(faults, letters)):
            continue
        for inserts in itertools.chain.from_iterable(itertools.combinations_with_replacement(range(len(turns) + 1), k) for k in range(3)):
            audit, slots = "", []
            for i in range(len(turns) + 1):
                audit += "I" * inserts.count(i)
                slots += [None] * inserts.count(i)
                if i < len(turns):
                    audit += letters[i]
                    slots += {"K": [turns[i]], "R": [turns[i][1]], "D": []}[letters[i]]
            free = [i for i, slot in enumerate(slots) if not isinstance(slot, tuple)]
            for roles in itertools.product(("user", "assistant"), repeat=len(free)):
                out = list(slots)
                for i, role in zip(free, roles):
                    out[i] = role, out[i] or ""
                if SOUND.fullmatch("".join(role[:1] or "?" for role, _ in out)):
                    cut = sum(f == "truncated" and e != "D" for f, e in zip(faults, letters))
                    found.append((5 * len(inserts) + letters.count("R") + 2 * letters.count("D") + 5 * cut, audit, out))
    return min(found)


def by_table(turns):
    """Cost and audit of a conversation of any length, with whole trails in the table."""
    roles = {"": "su", "s": "u", "u": "a", "a": "u"}

    def closed(found):
        for _ in range(3):
            found = {q: min(v, (5 + found[roles[q][-1]][0], "I" + found[roles[q][-1]][1])) for q, v in found.items()}
        return found

    after = closed({"": (0, ""), "a": (0, ""), "s": (1e9, ""), "u": (1e9, "")})
    for turn, fault in reversed(list(zip(turns, faults_of(turns)))):
        found = {}
        for q in roles:
            ways = [(2, "D", q)]
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                ways.append((1 + extra, "R", roles[q][-1]))
                if turn[0][:1] and turn[0][:1] in roles[q]:
                    ways.append((extra, "K", turn[0][:1]))
            found[q] = min((cost + after[to][0], letter + after[to][1]) for cost, letter, to in ways)
        after = closed(found)
    return after[""]


def summary(rows):
    """What the operator returns for one conversation given in order, with its audit taken from the table."""
    turns = [(role if role is not None else " ", text if text is not None else " ") for _, role, text in rows]
    cost, audit = by_table(turns)
    out, left = [], list(turns)
    for letter in audit:
        role, text = ("", "") if letter == "I" else left.pop(0)
        if letter != "D":
            out.append((role if letter == "K" else "assistant" if out and out[-1][0][:1] == "u" else "user", text))
    faults = list(faults_of(turns))
    numbers = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
    text = "\n".join(f"{role}:{text}" for role, text in out)
    return gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest()


def random_turns(rng, size):
    texts = ["Hello there.", "What is it?", "It is", "No!", "", " \n", "Once more.", "a" * 60 + ".", "a" * 60 + "!"]
    return [(rng.choice(["user", "assistant", "system", "user", "assistant", "tool", ""]), rng.choice(texts)) for _ in range(size)]


def test_trails_are_the_first_of_the_cheapest():
    rng = random.Random(4)
    for size in [0, 1, 2, 3] * 40:
        turns = random_turns(rng, size)
        assert by_table(turns) == cheapest(turns)[:2]


@pytest.mark.parametrize("segment", [3, 4096])
def test_long_conversations_in_segments(monkeypatch, segment):
    monkeypatch.setattr(repair, "SEGMENT", segment)
    rng, codes, expected = random.Random(segment), b"", []
    faults = {"": 0, "blank": 1, "duplicate": 2, "truncated": 3}
    for size in [0, 1, 5, 300, 2, 0, 40]:
        turns = random_turns(rng, size)
        initials = [("sua" + (role[:1] or "?")).index(role[:1] or "?") for role, _ in turns]
        codes += bytes(i + 4 * faults[f] for i, f in zip(initials, faults_of(turns))) + bytes([repair.END])
        expected.append(by_table(turns))
    audits, costs = repair.audit_trails(codes)
    assert list(zip(costs, audits)) == expected


def test_conversations(spark):
    rng = random.Random(1)
    rows = []
    for conv in [None, *range(60)]:
        turns = random_turns(rng, rng.choice([1, 3, 6, 12]))
        rows += [(conv, 3 * i if i % 4 else 3 * i + 1, role or "user", text) for i, (role, text) in enumerate(turns)]
    rows += [(100, None, "user", "First."), (100, None, "user", "First."), (100, 4, None, "x."), (100, 5, "assistant", None)]
    frame = spark.createDataFrame(rows, ROWS).selectExpr("*", "1 AS code", "'x' AS audit", "2 AS copies", "3 AS place")
    got = {r["conv_id"]: tuple(r)[1:] for r in repair.repair_summary(frame.repartition(5)).collect()}
    assert got == {conv: summary([r[1:] for r in rows if r[0] == conv]) for conv in {r[0] for r in rows}}
    assert repair.repair_summary(frame.limit(0)).collect() == []
