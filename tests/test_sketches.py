"""Approximate queries checked against exact answers with their stated error rules."""

import math

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.balances import claims_by_insurer_quarter
from ledgerlens.operators.ledger import dated_rows, with_quarter
from ledgerlens.operators.sketches import approx_claims_quantiles, approx_distinct_filers_by_quarter
from ledgerlens.plans import search


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_distinct_filers_within_five_percent(spark, folder):
    ledger = spark.read.parquet(f"{folder}/ledger_lines.parquet")
    exact = (
        with_quarter(dated_rows(ledger))
        .filter(F.col("_key").isNotNull() & (F.col("_key") != ""))
        .groupBy("year", "quarter")
        .agg(F.count_distinct("_key").alias("n"))
    )
    exact = {(r["year"], r["quarter"]): r["n"] for r in exact.collect()}
    approx = {(r["year"], r["quarter"]): r["filers"] for r in approx_distinct_filers_by_quarter(ledger).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quartiles_within_rank_error(spark, folder):
    ledger = spark.read.parquet(f"{folder}/ledger_lines.parquet")
    values = {}
    for r in claims_by_insurer_quarter(ledger).filter(F.col("claims").isNotNull()).collect():
        values.setdefault((r["year"], r["quarter"]), []).append(r["claims"])
    got = {(r["year"], r["quarter"]): r for r in approx_claims_quantiles(ledger).collect()}
    assert got.keys() == values.keys()
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        tolerance = max(1, 0.01 * n)
        for pct, column in ((25, "p25"), (50, "p50"), (75, "p75")):
            target = math.ceil(pct / 100 * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[key][column]]
            assert ranks and min(abs(r - target) for r in ranks) <= tolerance, (key, column)


def test_top_terms_within_error(spark, folder):
    freq = {r["term"]: r["requests"] for r in search.search_term_frequency(spark, folder).collect() if r["term"]}
    total = sum(freq.values())
    top = {r["term"]: r["requests"] for r in search.approx_top_search_terms(spark, folder).collect()}
    e = 0.005 * total
    assert len(top) <= 20
    assert all(abs(top[t] - freq[t]) <= e for t in top)
    twentieth = sorted(freq.values(), reverse=True)[min(19, len(freq) - 1)]
    assert all(t in top for t, c in freq.items() if c > twentieth + 2 * e)
