import numpy as np
import pytest

from ledgerlens.llm.quality import FEATURES, fit, score, score_all_documents, train


def area_under_curve(scores, labels):
    order = np.argsort(scores)
    ranks = np.empty(len(scores))
    ranks[order] = np.arange(1, len(scores) + 1)
    good = labels == 1
    return (ranks[good].mean() - (good.sum() + 1) / 2) / (~good).sum()


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    scored = score_all_documents(spark, folder)
    assert scored.count() == 10000
    rows = scored.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").toPandas()
    labels = rows["quality"].to_numpy()
    good = rows["predicted"][labels == 1].mean()
    bad = rows["predicted"][labels == 0].mean()
    area = area_under_curve(rows["score"].to_numpy(), labels)
    assert area > 0.97 and good > 0.98 and bad < 0.15


def test_missing_and_long_texts_get_a_score(spark, data_dir, documents):
    folder = f"{data_dir}/odd"
    model = train(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    rows = score(documents([(1, None), (2, ""), (3, "\n"), (4, "word " * 200_000)]), model).collect()
    assert len(rows) == 4 and all(0 <= r["score"] <= 1 for r in rows)
    assert score(documents([]), model).collect() == []


def test_no_positives_is_an_error(documents):
    labels = documents([(i, "") for i in range(9)]).selectExpr("doc_id", "0 as quality")
    with pytest.raises(ValueError, match="quality 1"):
        train(documents([(1, "a")]), labels)


def test_positives_without_texts_are_an_error(documents):
    labels = documents([(i, "") for i in range(9)]).selectExpr("doc_id", "1 as quality")
    with pytest.raises(ValueError, match="quality 1"):
        train(documents([(i, "a") for i in range(100, 120)]), labels)


def test_unlabelled_positives_do_not_count_as_negatives():
    random = np.random.default_rng(0)
    make = lambda centre, n: np.c_[random.normal(centre, 1, n), np.zeros((n, FEATURES - 1))]
    weights, offset = fit(make(2, 3000), np.r_[make(2, 2400), make(-2, 600)], 0.8)
    at = lambda x: 1 / (1 + np.exp(-(x * weights[0] + offset)))
    assert at(2) > 0.9 and at(-2) < 0.2
