"""Rankings and search on a small hand-written ledger and registry."""

import datetime as dt
from functools import partial

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.periods import previous_quarter, previous_year, trailing_months
from ledgerlens.operators.insurer_ranking import CLAIMS, EXPENSE, full_ranking, rank_insurers
from ledgerlens.operators.search import search_registry

CLAIM = "EVENTOS/ SINISTROS CONHECIDOS OU AVISADOS DE ASSISTÊNCIA MEDICO HOSPITALAR"
ACCENT = "EVENTOS/ SINISTROS CONHECIDOS OU AVISADOS DE ASSISTÊNCIA MÉDICO HOSPITALAR"
AS_OF = dt.date(2025, 1, 15)

LEDGER = [
    ("2024-10-01", "1", CLAIM, "100,50", "40,25"),
    ("2024-10-15", "1", CLAIM, "10,00", "4,00"),
    ("2024-12-31", " 1", CLAIM, "5", "2"),
    ("2025-06-01", "1", CLAIM, "1,00", "0,00"),
    ("2024-11-01", "2", CLAIM, "7,00", "2,00"),
    ("2024-11-01", "3", CLAIM, "9,00", None),
    ("2024-11-01", "9", CLAIM, "8,00", "1,00"),
    ("2024-11-01", "1", ACCENT, "0,00", "500,00"),
    ("2024-09-30", "1", CLAIM, "20,00", "0,00"),
    ("2023-12-31", "1", CLAIM, "1000,00", "0,00"),
]
# Names, including the apostrophe and percent sign, are made up for the test.
REGISTRY = [
    (1, "1", "00000000000191", "Alfa Saúde Ltda", "ALFA"),
    (2, "2 ", None, "Beta D'Ouro", None),
    (3, "2", None, "Beta D'Ouro", None),
    (4, "3", "00000000000353", "Gama 100% Vida", "GAMA SAÚDE"),
]


@pytest.fixture(scope="module")
def ledger(spark):
    return spark.createDataFrame(
        LEDGER, "data string, reg_ans string, descricao string, vl_saldo_inicial string, vl_saldo_final string"
    )


@pytest.fixture(scope="module")
def registry(spark):
    return spark.createDataFrame(
        REGISTRY, "id long, registro_ans string, cnpj string, razao_social string, nome_fantasia string"
    )


def keys_and_totals(df):
    rows = df.collect()
    return [(r[0], r[3]) for r in rows]


def test_trailing_months(ledger, registry):
    out = rank_insurers(ledger, registry, partial(trailing_months, as_of=AS_OF), CLAIMS, 10)
    assert keys_and_totals(out) == [("3", None), ("2", 10.0), ("1", 7.0), ("9", 7.0), (" 1", 3.0)]
    labels = {r["operadora"]: (r["cnpj"], r["razao_social"]) for r in out.collect()}
    assert labels["2"] == ("NÃO INFORMADO", "Beta D'Ouro")
    assert labels["9"] == ("NÃO INFORMADO", "NÃO INFORMADO")


def test_previous_quarter(ledger, registry):
    out = rank_insurers(ledger, registry, partial(previous_quarter, as_of=AS_OF), CLAIMS, 10)
    assert keys_and_totals(out) == [("3", None), ("1", 66.25), ("2", 10.0), ("9", 7.0), (" 1", 3.0)]


def test_previous_year(ledger, registry):
    out = rank_insurers(
        ledger, registry, partial(previous_year, as_of=AS_OF), EXPENSE, 10, key_name="reg_ans", total_name="despesa"
    )
    assert keys_and_totals(out) == [("3", None), ("1", 413.75), (" 1", -3.0), ("9", -7.0), ("2", -10.0)]


def test_top_k_limits(ledger, registry):
    out = rank_insurers(ledger, registry, partial(previous_quarter, as_of=AS_OF), CLAIMS, 2)
    assert keys_and_totals(out) == [("3", None), ("1", 66.25)]


def test_full_ranking_agrees_with_top_k(ledger, registry):
    period = partial(previous_quarter, as_of=AS_OF)
    full = full_ranking(ledger, registry, period, CLAIMS).orderBy("rank").collect()
    top = rank_insurers(ledger, registry, period, CLAIMS, 3).collect()
    assert [r["rank"] for r in full] == list(range(1, len(full) + 1))
    assert [tuple(r)[1:] for r in full[:3]] == [tuple(r) for r in top]


def test_result_does_not_depend_on_partitioning(ledger, registry):
    period = partial(previous_quarter, as_of=AS_OF)
    one = rank_insurers(ledger.coalesce(1), registry, period, CLAIMS, 10).collect()
    many = rank_insurers(ledger.repartition(7), registry.repartition(3), period, CLAIMS, 10).collect()
    assert one == many


@pytest.mark.parametrize(
    "term, literal, ids",
    [
        ("saúde", False, {1, 4}),
        ("SAÚDE", False, {1, 4}),
        ("saude", False, set()),
        ("d'o", False, {2, 3}),
        ("a_f", False, {1}),
        ("%", False, {1, 2, 3, 4}),
        ("%", True, {4}),
        ("", False, {1, 2, 3, 4}),
        (None, False, {1, 2, 3, 4}),
        ("\\", False, set()),
    ],
)
def test_search_registry(registry, term, literal, ids):
    got = {r["id"] for r in search_registry(registry, term, literal).select("id").collect()}
    assert got == ids


def test_search_plan_has_no_shuffle(registry):
    plan = search_registry(registry, "saúde")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_partitioned_ledger_is_pruned_and_agrees(spark, data_dir, tmp_path):
    from ledgerlens.functions.periods import previous_quarter_period
    from ledgerlens.operators.ledger import parse_ledger_values
    from ledgerlens.sources.sinks import write_table

    text = spark.read.parquet(f"{data_dir}/sf0.01/ledger_lines.parquet")
    registry = spark.read.parquet(f"{data_dir}/sf0.01/insurers.parquet")
    typed = parse_ledger_values(text)
    path = str(tmp_path / "typed")
    write_table(typed.withColumns({"year": F.year("data"), "quarter": F.quarter("data")}), path, ["year", "quarter"])
    partitioned = spark.read.parquet(path)
    period = previous_quarter_period(AS_OF)
    pruned = rank_insurers(partitioned, registry, period, CLAIMS, 10)
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan or "PartitionFilters: [isnotnull(quarter" in plan
    assert pruned.collect() == rank_insurers(typed, registry, period, CLAIMS, 10).collect()


def test_command_line_lists_and_runs(data_dir, capsys):
    from ledgerlens.__main__ import jobs, main

    assert "top_claims_previous_quarter" in jobs()
    assert main(["--list"]) == 0
    assert "top_claims_previous_quarter" in capsys.readouterr().out


def test_ranking_plan_shape(spark, data_dir):
    from ledgerlens.plans import rankings

    df = rankings.top_claims_previous_quarter(spark, f"{data_dir}/sf0.01")
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "TakeOrderedAndProject" in plan
    # The account phrases reach the Parquet reader as pushed string filters.
    assert "PushedFilters: [IsNotNull(descricao), StringContains(descricao," in plan
    for python_stage in ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas"):
        assert python_stage not in plan
    # Ledger columns not used by the ranking are not read.
    assert "cd_conta_contabil" not in plan and "row_no" not in plan


def test_aggregate_and_top_k_plans(spark, data_dir):
    from ledgerlens.plans import rankings

    folder = f"{data_dir}/sf0.01"
    claims = rankings.claims_by_insurer_quarter(spark, folder)
    claims.collect()
    final = claims._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "partial_sum" in final and final.count("Exchange hashpartitioning") == 1
    top = rankings.top_claims_each_quarter(spark, folder)
    top.collect()
    final = top._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("WindowGroupLimit") == 2


def test_ranking_layout_gives_the_same_rankings(spark, data_dir, tmp_path):
    from ledgerlens.functions.periods import previous_quarter_period, previous_year_period, trailing_months_period
    from ledgerlens.operators.ledger import ranking_layout
    from ledgerlens.sources.sinks import write_table

    text = spark.read.parquet(f"{data_dir}/sf0.01/ledger_lines.parquet")
    registry = spark.read.parquet(f"{data_dir}/sf0.01/insurers.parquet")
    path = str(tmp_path / "ranking_ledger")
    write_table(ranking_layout(text), path, ["year", "quarter"])
    stored = spark.read.parquet(path)
    for period, kind in ((trailing_months_period(AS_OF), CLAIMS), (previous_quarter_period(AS_OF), CLAIMS),
                         (previous_year_period(AS_OF), EXPENSE)):
        assert rank_insurers(stored, registry, period, kind).collect() == rank_insurers(text, registry, period, kind).collect()
