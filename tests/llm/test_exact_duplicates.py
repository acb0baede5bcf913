import pytest

from ledgerlens.llm import exact_duplicates as module
from ledgerlens.llm.exact_duplicates import EXACT_DUPLICATES_SQL, deduplicate_batch, exact_duplicates, written_buckets


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_matches_sql(spark, data_dir, run_sql, size):
    folder = f"{data_dir}/{size}"
    got = sorted(tuple(r) for r in exact_duplicates(spark, folder).collect())
    assert got == sorted(run_sql(EXACT_DUPLICATES_SQL, folder, "documents"))


def test_second_batch_is_compared_with_the_first(spark, documents, tmp_path):
    index = f"{tmp_path}/index"
    first = documents([(5, "a  b"), (3, "a\n\tb"), (4, None), (6, ""), (7, " ")])
    kept = lambda frame: {r["doc_id"]: r["keep_id"] for r in deduplicate_batch(frame, index).collect()}
    assert kept(first) == {5: 3, 3: 3, 4: 4, 6: 4, 7: 7}
    assert kept(documents([(1, "a b"), (2, "c"), (8, "c")])) == {1: 3, 2: 2, 8: 2}
    assert kept(first) == {5: 3, 3: 3, 4: 4, 6: 4, 7: 7}
    assert spark.read.parquet(index).count() == 4


def test_growing_index_gets_more_buckets(spark, documents, tmp_path, monkeypatch):
    monkeypatch.setattr(module, "INDEX_BUCKETS", 2)
    monkeypatch.setattr(module, "BUCKET_DIGESTS", 5)
    index = f"{tmp_path}/index"
    tables = spark.catalog.listTables()
    buckets = []
    for start in range(0, 40, 8):
        rows = deduplicate_batch(documents([(i, f"text {i % 30}") for i in range(start, start + 16)]), index).collect()
        assert {r["doc_id"]: r["keep_id"] for r in rows} == {i: i % 30 for i in range(start, start + 16)}
        buckets.append(written_buckets(spark, index))
    assert buckets[0] == 7 and buckets[-1] > 7 and buckets == sorted(buckets)
    assert spark.read.parquet(f"{index}/buckets={buckets[-1]}").count() == 30
    assert spark.catalog.listTables() == tables


def test_known_digests_are_found_without_shuffling_the_index(spark, documents, tmp_path):
    from ledgerlens.llm.exact_duplicates import open_index

    index = spark.table(open_index(spark, f"{tmp_path}/index"))
    plan = documents([(1, "a")]).selectExpr("text as digest").join(index.hint("merge"), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_empty_table(spark, documents, tmp_path):
    assert deduplicate_batch(documents([]), f"{tmp_path}/index").collect() == []
