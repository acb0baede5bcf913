"""Repairing conversations whose turns are missing, repeated, blank or cut off.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  The cheapest edits that make a conversation
sound are found in three steps:

1. Spark marks the faults of each turn, from hashes of the texts.
2. The turns of each conversation, one byte each, go through a cost table from
   the last turn to the first.  Edits on a cheapest path are then ranked by
   the next 1, 2, 4, ... letters of their audit trails, with pointers doubled
   alongside, which gives the alphabetically first of the cheapest trails.
3. The turns are read again in order and the trail is applied to them.

Texts stream past in order, so a task never holds a long conversation's text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import new_work_dir

KEEP_CUT, REROLE, DELETE, INSERT = 5, 1, 2, 5
#: Turns whose edits are ranked at a time.
SEGMENT = 1 << 12

# A turn's code is the place of its role's initial here plus 4 times its fault.
INITIALS = "sua"
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
END = 16

# What a sound conversation has so far: nothing, a system turn, a user turn last, an assistant turn last.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The state after one more user or assistant turn, whichever fits.
NEXT = (USER, USER, ASSISTANT, USER)
KEPT = {(NOTHING, 0): SYSTEM, (NOTHING, 1): USER, (SYSTEM, 1): USER, (USER, 2): ASSISTANT, (ASSISTANT, 1): USER}
NEVER = 1 << 40

PLAN = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
TURNS = "conv_id long, place long, role string, text string"


@lru_cache(None)
def edits(code: int, state: int) -> tuple[tuple[str, int, int, int], ...]:
    """Edits of a turn: letter, cost, how many turns it moves on, and the state after it."""
    insert = ("I", INSERT, 0, NEXT[state])
    if code == END:
        return (("\n", 0, 1, NOTHING), insert) if state in (NOTHING, ASSISTANT) else (insert,)
    initial, fault = code % 4, code // 4
    found = [("D", DELETE, 1, state), insert]
    if fault not in (BLANK, DUPLICATE):
        extra = KEEP_CUT if fault == TRUNCATED else 0
        if (state, initial) in KEPT:
            found.append(("K", extra, 1, KEPT[state, initial]))
        found.append(("R", REROLE + extra, 1, NEXT[state]))
    return tuple(found)


@lru_cache(1 << 16)
def costs_before(code: int, after: tuple[int, ...]) -> tuple[int, tuple[int, ...]]:
    """The least costs to the end from each state before a turn, as the smallest and what each has above it."""
    costs = [min((c + after[to] for _, c, move, to in edits(code, s) if move), default=NEVER) for s in range(4)]
    for _ in range(3):
        costs = [min(cost, INSERT + costs[NEXT[s]]) for s, cost in enumerate(costs)]
    least = min(costs)
    return least, tuple(cost - least for cost in costs)


def cost_table(codes: bytes, after: tuple[int, ...]) -> tuple[int, list[tuple[int, ...]]]:
    """The relative costs before each turn and, last, after all; and the least cost that all of them add."""
    total, table = 0, [after]
    for code in reversed(codes):
        least, after = costs_before(code, after)
        total += least
        table.append(after)
    table.reverse()
    return total, table


@lru_cache(1 << 16)
def cheapest_edits(code: int, before: tuple[int, ...], after: tuple[int, ...]) -> list[tuple[int, int, int]]:
    """The edits on a cheapest path: state, letter, and 4 * turns moved + state after."""
    least = costs_before(code, after)[0]
    return [
        (state, ord(letter), 4 * move + to)
        for state in range(4)
        for letter, cost, move, to in edits(code, state)
        if before[state] + least == cost + (after[to] if move else least + before[to])
    ]


def first_trail(codes: bytes, table: list[tuple[int, ...]], state: int) -> tuple[bytes, int]:
    """The alphabetically first of the cheapest audit trails from a state, and the state that it ends in.

    Each edit on a cheapest path is a node, and points to the edit that comes
    next.  Its rank, at first by its own letter, is doubled in length with the
    ranks of the nodes that the pointers lead to, and the pointers double their
    steps.  From the best edit of the first state they unfold the trail, twice
    as much of it each time.
    """
    optimal = [cheapest_edits(code, table[i], table[i + 1]) for i, code in enumerate(codes)]
    turn = np.repeat(np.arange(len(codes)), [len(found) for found in optimal])
    states, letters, moves = np.array([edit for found in optimal for edit in found]).T
    last = 4 * len(codes)
    # Four nodes that point to themselves stand for the states after all turns.
    source, target = (np.append(4 * turn + part, last + np.arange(4)) for part in (states, moves))
    letters = np.append(letters, np.zeros(4, np.int64))
    rank = letters
    # The edits of one state have different letters, so those decide which comes next.
    order = np.lexsort((rank, source))
    best = np.full(last + 4, -1)
    best[source[order[::-1]]] = order[::-1]
    pointers = [best[target]]
    while len(codes) * 3 >> len(pointers):
        _, rank = np.unique(rank * (int(rank.max()) + 1) + rank[pointers[-1]], return_inverse=True)
        pointers.append(pointers[-1][pointers[-1]])
    first = np.flatnonzero(source == state)
    trail = first[np.argmin(rank[first])][None]
    for doubled in pointers:
        trail = np.append(trail, doubled[trail])
    trail = trail[:np.argmax(source[trail] >= last) + 1]
    return letters[trail[:-1]].astype(np.uint8).tobytes(), int(source[trail[-1]]) - last


def audit_trails(codes: bytes) -> tuple[list[str], list[int]]:
    """Audit trail and cost of each conversation; ``codes`` has its turns, each conversation ended by ``END``."""
    segments = [codes[low:low + SEGMENT] for low in range(0, len(codes), SEGMENT)]
    after = [(0, NEVER, NEVER, NEVER)]
    for segment in reversed(segments):
        after.append(cost_table(segment, after[-1])[1][0])
    trails, state = [], NOTHING
    for segment, costs in zip(segments, after[-2::-1], strict=True):
        trail, state = first_trail(segment, cost_table(segment, costs)[1], state)
        trails.append(trail)
    audits = b"".join(trails).decode().split("\n")[:-1]
    kept = [np.frombuffer(c, np.uint8) for c in codes.split(bytes([END]))[:-1]]
    price = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}
    costs = []
    for audit, turns in zip(audits, kept, strict=True):
        edited = np.frombuffer(audit.replace("I", "").encode(), np.uint8)
        cut = int(((turns // 4 == TRUNCATED) & (edited != ord("D"))).sum())
        costs.append(sum(audit.count(letter) * cost for letter, cost in price.items()) + KEEP_CUT * cut)
    return audits, costs


def _faults(text: Column) -> Column:
    last = F.right(F.rtrim(text, F.lit(" \t\n\x0b\f\r")), F.lit(1))
    return F.when(last == "", BLANK).when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)


def _ordered_turns(conversations: DataFrame) -> DataFrame:
    """The turns with what orders those of the same number: role, first characters and hash of the text."""
    text, role = (F.coalesce(name, F.lit(" ")) for name in ("text", "role"))
    return conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"),
        F.left(text, F.lit(32)).alias("head"), F.unhex(F.md5(text)).alias("digest"), text.alias("text"),
    )


ORDER = ["turn", "role", "head", "digest"]


def _marked_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, code, and how many duplicates follow each different turn, with the order's columns."""
    fault, initial = _faults(F.col("text")), F.left("role", F.lit(1))
    place = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    rows = turns.groupBy("conv_id", *ORDER, fault.alias("fault"), place.alias("initial")).agg(F.count("*").alias("copies"))
    first = rows.groupBy(
        F.col("conv_id").alias("_conv"), F.col("role").alias("_role"), F.col("digest").alias("_digest")
    ).agg(F.min(F.struct("turn")).alias("_first"))
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("role") == F.col("_role")) & (F.col("digest") == F.col("_digest"))
    later = ~F.col("turn").eqNullSafe(F.col("_first.turn")) & (F.col("fault") != BLANK)
    code = F.col("initial") + 4 * F.when(later, DUPLICATE).otherwise(F.col("fault"))
    return rows.join(first, same).select("conv_id", *ORDER, code.cast("int").alias("code"), "copies")


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Plans of whole conversations, whose turns come in order."""

    def plans() -> pa.RecordBatch:
        audits, costs = audit_trails(b"".join(codes + bytes([END]) for _, codes, _ in done))
        rows = []
        for (conv, codes, gaps), audit, cost in zip(done, audits, costs, strict=True):
            turns = np.frombuffer(codes, np.uint8)
            faults = np.bincount(turns // 4, minlength=4)
            pairs = turns[:-1] % 4 * 4 + turns[1:] % 4
            illegal = int((~np.isin(pairs, [0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1])).sum())
            rows.append((conv, gaps, int(faults[BLANK]), int(faults[DUPLICATE]), int(faults[TRUNCATED]), illegal, cost, audit))
        names = [field.split()[0] for field in PLAN.split(", ")]
        kinds = [pa.int64()] * 7 + [pa.string()]
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names=names
        )

    done: list[tuple[int | None, bytes, int]] = []
    conv, codes, gaps, last, size, started = None, bytearray(), 0, None, 0, False
    for batch in batches:
        for row_conv, turn, code, copies in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if not started or row_conv != conv:
                if started:
                    done.append((conv, bytes(codes), gaps))
                    size += len(codes)
                    if size >= SEGMENT:
                        yield plans()
                        done, size = [], 0
                conv, codes, gaps, last, started = row_conv, bytearray(), 0, None, True
            codes.append(code)
            if copies > 1:
                codes += bytes([code if code // 4 == BLANK else code % 4 + 4 * DUPLICATE]) * (copies - 1)
            if turn is not None:
                gaps += max(turn - last - 1, 0) if last is not None else 0
                last = turn
    if started:
        done.append((conv, bytes(codes), gaps))
        yield plans()


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and their cost for each conversation that has turns.

    Takes conv_id, turn, role and text; other columns are ignored.  NULL roles
    and texts count as one space, and a NULL conv_id as a conversation of its
    own.  Turns are taken by number, NULL first; those of the same number by
    role, then by the first characters and the hash of their text.

    A turn is blank, a duplicate of an earlier one with the same role and text,
    or truncated when it does not end a sentence; its first such fault counts.
    ``gaps`` are the missing turn numbers, ``illegal`` the neighbours whose
    roles cannot follow each other.  ``audit`` has a letter for each edit, in
    order: Keep, Rerole, Delete or Insert.
    """
    marked = _marked_turns(_ordered_turns(conversations))
    ordered = marked.repartition("conv_id").sortWithinPartitions("conv_id", *ORDER)
    return ordered.select("conv_id", "turn", "code", "copies").mapInArrow(_plan, PLAN)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns, from each conversation's audit trail followed by its turns in order."""
    audit, at, conv, last, place = "", 0, None, "", 0
    out: list[tuple] = []

    def add(role: str | None, text: str) -> None:
        nonlocal last, place
        last = role if role is not None else "assistant" if last[:1] == "u" else "user"
        out.append((conv, place, last, text))
        place += 1

    def insert() -> None:
        nonlocal at
        while audit[at:at + 1] == "I":
            add(None, "")
            at += 1

    def turns() -> pa.RecordBatch:
        columns = zip(*out, strict=True) if out else [[]] * 4
        kinds = pa.int64(), pa.int64(), pa.string(), pa.string()
        arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)]
        return pa.RecordBatch.from_arrays(arrays, names=["conv_id", "place", "role", "text"])

    for batch in batches:
        for row_conv, trail, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if trail is not None:
                insert()
                audit, at, conv, last, place = trail, 0, row_conv, "", 0
                continue
            insert()
            if audit[at] != "D":
                add(role if audit[at] == "K" else None, text)
            at += 1
        yield turns()
        out.clear()
    insert()
    yield turns()


def apply_repairs(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, place (0, 1, ...), role and text.

    ``plans`` comes from :func:`plan_repairs` on the same conversations.  The
    turns of a conversation are in one partition and in order.
    """
    turns = _ordered_turns(conversations).withColumn("audit", F.lit(None).cast("string"))
    both = plans.select("conv_id", "audit").unionByName(turns, allowMissingColumns=True)
    # A conversation's trail comes before its turns.
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER)
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(_apply, TURNS)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """conv_id and SHA-256 of each conversation's ``role:text`` lines, for turns as :func:`apply_repairs` gives them."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, found = None, None
        for batch in batches:
            ids, digests = [], []
            for row_conv, place, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if place == 0:
                    if found:
                        ids.append(conv)
                        digests.append(found.hexdigest())
                    conv, found = row_conv, hashlib.sha256()
                found.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], names=["conv_id", "sha256"])
        if found:
            yield pa.RecordBatch.from_arrays([pa.array([conv], pa.int64()), pa.array([found.hexdigest()])], names=["conv_id", "sha256"])

    return turns.select("conv_id", "place", "role", "text").mapInArrow(digest, "conv_id long, sha256 string")


def repair_summary(conversations: DataFrame) -> DataFrame:
    """The plan of each conversation that has turns, with the digest of what the repair makes of it."""
    path = new_work_dir(conversations.sparkSession, "repairs") + "/plans"
    plan_repairs(conversations).write.parquet(path)
    plans = conversations.sparkSession.read.parquet(path)
    digests = conversation_digests(apply_repairs(conversations, plans)).withColumnRenamed("conv_id", "_conv")
    joined = plans.join(digests, F.col("conv_id").eqNullSafe(F.col("_conv")), "left")
    return joined.select(*plans.columns, F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
