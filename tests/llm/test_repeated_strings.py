import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import packed_hashes, repeated_strings
from ledgerlens.llm.repeated_strings import (
    SORTED_BYTES,
    dealt_pieces,
    remove_repeated_strings,
    without_repeated_strings,
)


def brute_force(rows, size=200):
    texts = {i: (t or "").encode() for i, t in rows}
    seen = Counter(hash(t[k:k + size]) for t in texts.values() for k in range(len(t) - size + 1))
    for i, text in sorted(texts.items()):
        gone = bytearray(len(text))
        reach = 0
        for k in range(len(text) - size + 1):
            if seen[hash(text[k:k + size])] > 1:
                for at in range(max(k, reach), k + size):
                    gone[at] = 1
                reach = k + size
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        yield i, len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone, strict=True) if not g)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_matches_brute_force(spark, data_dir, size):
    folder = f"{data_dir}/{size}"
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    got = sorted(tuple(r) for r in without_repeated_strings(spark, folder).collect())
    assert got == [(*r[:4], hashlib.sha256(r[4]).hexdigest()) for r in brute_force(rows)]


def test_overlaps_within_and_across_texts(documents):
    rows = [
        (1, "abcabcabcabc"), (2, "xyz"), (3, "hello world, hello"), (4, "a hello world"), (5, None), (6, ""), (7, "éé éé"),
        (8, "the same"), (9, "the same"), (10, "qwertyq"), (11, "zzzzzzz"), (12, "\x00\x00hello\x00"), (13, "hell"), (14, "ello"),
    ]
    got = sorted((*r[:4], bytes(r[4])) for r in remove_repeated_strings(documents(rows), size=5).collect())
    assert got == list(brute_force(rows, 5))


def test_no_task_sorts_all_surroundings_of_a_common_passage(documents):
    noise = random.Random(5)
    some = lambda n: "".join(noise.choices("abcdefgh ", k=n))
    passage = some(400)
    rows = [(i, some(150) + passage + some(150)) for i in range(1500)]
    frame = documents(rows)
    dealt = dealt_pieces(packed_hashes.by_share(frame, 3), 3, 200).where("name is not null")
    sizes = dealt.groupBy("anchor").agg(F.sum(F.octet_length("piece")).alias("n")).agg(F.max("n")).first()[0]
    assert (sizes or 0) <= SORTED_BYTES
    got = sorted((*r[:4], bytes(r[4])) for r in remove_repeated_strings(frame).collect())
    assert got == list(brute_force(rows))


@pytest.mark.parametrize("limit", [0, 40])
def test_counted_and_sorted_strings_agree(documents, monkeypatch, limit):
    monkeypatch.setattr(repeated_strings, "SORTED_BYTES", limit)
    monkeypatch.setattr(packed_hashes, "TARGET_BYTES", 300)
    noise = random.Random(6)
    rows = [(i, "".join(noise.choices("ab", k=i % 40))) for i in range(60)]
    got = sorted((*r[:4], bytes(r[4])) for r in remove_repeated_strings(documents(rows), size=8).collect())
    assert got == list(brute_force(rows, 8))


def test_empty_table(documents):
    assert remove_repeated_strings(documents([])).collect() == []
