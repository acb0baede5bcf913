import numpy as np
import pytest

from ledgerlens.llm.near_vectors import near_duplicate_vectors, near_vectors, plan_passes
from ledgerlens.operators.components import smallest_reachable

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, threshold=0.93):
    usable = [r for r in rows if r[2] is not None and r[1] and all(x is not None and np.isfinite(x) for x in r[1]) and any(r[1])]
    links = []
    for label in {(r[2], len(r[1])) for r in usable}:
        own = [r for r in usable if (r[2], len(r[1])) == label]
        ids, vectors = np.array([r[0] for r in own]), np.array([r[1] for r in own], np.float32).astype(float)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        a, b = np.nonzero(np.triu(vectors @ vectors.T >= threshold, 1))
        links += zip(ids[a].tolist(), ids[b].tolist(), strict=True)
    ends = np.array([(r[0], r[0]) for r in rows] + links).T
    component = dict(zip(*(x.tolist() for x in smallest_reachable(*ends)), strict=True))
    count = {r[0]: 0 for r in rows}
    for pair in links:
        for i in pair:
            count[i] += 1
    return sorted((i, count[i], component[i], component[i] == i) for i in count)


@pytest.mark.parametrize("size", ["sf0.1", "odd"])
def test_matches_brute_force(spark, data_dir, size):
    folder = f"{data_dir}/{size}"
    rows = [(r["vec_id"], r["embedding"], r["label"]) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    assert sorted(tuple(r) for r in near_duplicate_vectors(spark, folder).collect()) == brute_force(rows)


def test_many_passes_and_chunks_miss_nothing_and_count_once(spark, data_dir):
    random = np.random.default_rng(4)
    centres = random.standard_normal((40, 24))
    rows = [(i, (centres[i % 40 if i % 3 else 0] + random.standard_normal(24) * 0.2).tolist(), i % 2) for i in range(900)]
    got = near_vectors(spark.createDataFrame(rows, SCHEMA), chunk=64)
    assert plan_passes(900, 0.93, 64)[1] > 5
    assert sorted(tuple(r) for r in got.collect()) == brute_force(rows)


def test_unusable_vectors_and_empty_table(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.0], None), (4, None, 1), (5, [0.0, 0.0], 1), (6, [1.0, None], 1),
            (7, [nan, 1.0], 1), (8, [inf, 0.0], 1), (9, [], 1), (10, [1.0], 1), (11, [3.0, 0.0], 2)]
    got = near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(tuple(r) for r in got) == brute_force(rows)
    assert near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
