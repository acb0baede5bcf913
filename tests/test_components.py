import random

from ledgerlens.operators.components import connected_components


def components(spark, edges, edges_per_task=3):
    frame = spark.createDataFrame(edges, "a long, b long").repartition(5)
    return {r["id"]: r["component"] for r in connected_components(frame, edges_per_task).collect()}


def test_long_shuffled_chain_is_one_component(spark):
    ids = list(range(1000))
    random.Random(1).shuffle(ids)
    assert components(spark, list(zip(ids, ids[1:])), 300) == dict.fromkeys(ids, 0)


def test_stars_loops_repeats_and_missing_ends(spark):
    edges = [(5, 9), (9, 5), (5, 9), (7, 7), (None, 3), (4, None), (20, 21), (21, 9), (30, 31), (31, 31)]
    assert components(spark, edges) == {5: 5, 9: 5, 20: 5, 21: 5, 7: 7, 30: 30, 31: 30}


def test_no_edges(spark):
    assert components(spark, []) == {}
