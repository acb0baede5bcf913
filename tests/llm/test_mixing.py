import re
from collections import defaultdict

import numpy as np
import pytest

from ledgerlens.llm.mixing import apportion, mix_all_documents, mix_sources, mixed_documents, target_words


def by_highest_quotients(votes, seats):
    given = [0] * len(votes)
    for _ in range(seats):
        given[max(range(len(votes)), key=lambda i: (votes[i] / (2 * given[i] + 1), -i))] += 1
    return given


@pytest.mark.parametrize("votes, seats", [
    ([53000, 24000, 23000], 7), ([5, 5, 5], 4), ([1, 0, 3], 10), ([1e9, 1, 1, 1], 50), ([2.5, 7.5, 10], 0), ([0, 0], 3),
])
def test_apportionment(votes, seats):
    expected = by_highest_quotients(votes, seats) if sum(votes) else [0] * len(votes)
    assert apportion(np.array(votes), seats).tolist() == expected


def test_targets_stop_at_the_limit_and_pass_the_rest_on():
    got = target_words(np.array([10, 500, 490]), np.array([5, 2, 1]), 3)
    assert got.tolist() == pytest.approx([30, 970 * 2 / 3, 970 / 3])


def test_mix_comes_near_its_targets(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = mix_all_documents(spark, folder).collect()
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert {r["doc_id"]: r["size"] for r in rows} == {
        i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts.items()
    }
    taken, target = defaultdict(int), {}
    for r in rows:
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in rows))
    for source, words in target.items():
        assert taken[source] == pytest.approx(words, abs=128)
    assert sorted(rows) == sorted(mix_all_documents(spark, folder).collect())


def test_many_shards_share_one_source(spark, documents):
    frame = documents([(i, "w " * (i % 90), "big") for i in range(2000)] + [(-1, "x y z", None), (-2, None, "none")])
    rows = mix_sources(frame, shard_words=3000).collect()
    taken = defaultdict(int)
    for r in rows:
        taken[r["source"]] += r["taken"]
    target = {r["source"]: r["target"] for r in rows}
    assert target["none"] == 0 == taken["none"] and target[None] == 9
    assert taken["big"] == pytest.approx(target["big"], rel=0.01)


def test_small_source_is_mixed_in_full_beside_a_large_one(spark, documents):
    frame = documents([(i, "w " * 90, "big") for i in range(2000)] + [(-i, "a b c d e", "small") for i in range(1, 301)])
    rows = mix_sources(frame, lambda sources: [1, 5], shard_words=2000).where("source = 'small'").collect()
    assert {r["target"] for r in rows} == {3 * 5 * 300}
    assert sum(r["taken"] for r in rows) == pytest.approx(3 * 5 * 300, abs=64)


def test_tiny_sources_get_their_targets(spark, documents):
    frame = documents([(i, "w " * 90, "large") for i in range(500)] + [(-i, "a b c", f"tiny{i}") for i in range(1, 10)])
    rows = mix_sources(frame).where("source != 'large'").collect()
    assert len(rows) == 9
    assert all(r["target"] == 9 == r["taken"] for r in rows)


def test_documents_are_mixed_whole(spark, documents):
    texts = {i: " ".join(f"w{i}_{k}" for k in range(100 + i)) for i in range(90)}
    frame = documents([(i, text, "abc"[i % 3]) for i, text in texts.items()])
    times = defaultdict(int)
    for r in mixed_documents(frame).collect():
        assert r["text"] == texts[r["doc_id"]]
        times[r["doc_id"]] += 1
    rows = mix_sources(frame).collect()
    assert all(abs(times[r["doc_id"]] - r["taken"] / r["size"]) <= 0.5 for r in rows)
    for source in "abc":
        got = sum(times[r["doc_id"]] * r["size"] for r in rows if r["source"] == source)
        assert got == pytest.approx(next(r["target"] for r in rows if r["source"] == source), abs=190)


def test_empty_table(documents):
    assert mix_sources(documents([])).collect() == []
