import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from ledgerlens.llm import packed_hashes
from ledgerlens.llm.repeated_passages import remove_repeated_passages, without_repeated_passages


def brute_force(rows, size=13):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][k:k + size]), i)
    for i, found in sorted(words.items()):
        gone = set()
        for k in range(len(found) - size + 1):
            if first[tuple(found[k:k + size])] < i:
                gone.update(range(k, k + size))
        yield i, len(found), len(gone), " ".join(w for k, w in enumerate(found) if k not in gone)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_matches_brute_force(spark, data_dir, size):
    folder = f"{data_dir}/{size}"
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    got = sorted(tuple(r) for r in without_repeated_passages(spark, folder).collect())
    assert got == [(*r[:3], hashlib.sha256(r[3].encode()).hexdigest()) for r in brute_force(rows)]


def test_overlaps_ties_and_many_targets(documents, monkeypatch):
    monkeypatch.setattr(packed_hashes, "TARGET_BYTES", 50)
    rows = [
        (9, "a b c d e f"), (3, "x a b c d\te  f y"), (5, "b c d q a b c"), (7, None), (8, " "), (2, "a b"), (1, "b c d\n"),
        (10, "z z z z z"), (11, "z z z"), (-4, "é b c"), (12, "é b c"),
    ]
    got = sorted(tuple(r) for r in remove_repeated_passages(documents(rows), words=3).collect())
    assert got == list(brute_force(rows, 3))


def test_empty_table(documents):
    assert remove_repeated_passages(documents([])).collect() == []


def test_steps_between_ids_do_not_pile_up_documents(documents):
    for step in (1, 7, 64, 1000):
        shares = packed_hashes.share_of(np.arange(0, 6400 * step, step) - 5, 64)
        assert np.bincount(shares, minlength=64).max() < 200
    rows = [(64 * i - 5, "x") for i in range(300)]
    sizes = packed_hashes.by_share(documents(rows), 64).count().collect()
    assert {r["target"]: r["count"] for r in sizes} == dict(Counter(packed_hashes.share_of(np.array([i for i, _ in rows]), 64).tolist()))
