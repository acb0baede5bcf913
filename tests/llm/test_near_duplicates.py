import random
import re

import numpy as np
import pytest

from ledgerlens.llm.near_duplicates import REGISTERS, band_meetings, likelihood_slope, near_duplicate_documents, near_duplicates, sketch
from ledgerlens.operators.components import smallest_reachable


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows, percent=85):
    sets = {i: shingles(t) for i, t in rows}
    ids = sorted(i for i in sets if sets[i])
    links = [(i, i) for i in sets]
    for n, i in enumerate(ids):
        for j in ids[n + 1:]:
            shared = len(sets[i] & sets[j])
            if 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
                links.append((i, j))
    found = dict(zip(*(x.tolist() for x in smallest_reachable(*np.array(links).T)), strict=True))
    return sorted((i, len(sets[i]), found[i], found[i] == i) for i in sets)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_matches_brute_force(spark, data_dir, size):
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{data_dir}/{size}/documents.parquet").collect()]
    got = sorted(tuple(r) for r in near_duplicate_documents(spark, f"{data_dir}/{size}").collect())
    assert got == brute_force(rows)


def test_large_cluster_in_many_chunks(spark, documents, monkeypatch):
    from ledgerlens.llm import near_duplicates as module

    monkeypatch.setattr(module, "CHUNK_SETS", 10)
    random.seed(3)
    base = [f"w{random.randrange(999)}" for _ in range(150)]
    rows = []
    for i in range(60):
        words = list(base)
        for _ in range(random.randrange(4)):
            words[random.randrange(len(words))] = f"x{random.random()}"
        rows.append((i, " ".join(words)))
    got = sorted(tuple(r) for r in near_duplicates(documents(rows), 85).collect())
    assert got == brute_force(rows)


def test_bands_are_never_broadcast(spark):
    rows = [(i, bytes([i // 2]) * REGISTERS) for i in range(1, 6)]
    met = band_meetings(spark.createDataFrame(rows, "doc_id long, registers binary"))
    assert {tuple(r) for r in met.collect()} == {(3, 2), (5, 4)}
    assert "Broadcast" not in met._jdf.queryExecution().executedPlan().toString()


def test_short_blank_and_missing_texts(documents):
    rows = [(4, "One two"), (2, "one TWO"), (3, None), (1, ""), (5, " \n"), (6, "Éa b"), (7, "éa b"), (8, "one two three")]
    assert sorted(tuple(r) for r in near_duplicates(documents(rows), 85).collect()) == brute_force(rows)


def test_empty_table(documents):
    assert near_duplicates(documents([])).collect() == []


@pytest.mark.parametrize("shared, own, other", [(900, 50, 50), (500, 100, 900), (300, 700, 700)])
def test_likeliest_similarity_is_near_the_true_one(shared, own, other):
    elements = np.random.default_rng(5).integers(0, 1 << 63, shared + own + other).astype(np.uint64)
    a, b = sketch([np.sort(elements[:shared + own]), np.sort(np.delete(elements, np.s_[shared:shared + own]))])
    counts = (a > b).sum(), (a < b).sum()
    true = shared / (shared + own + other)
    slope = lambda s: likelihood_slope(s, *counts, shared + own, shared + other)
    assert slope(true - 0.1) > 0 > slope(true + 0.1)
    assert len(a) == REGISTERS
