"""Rejected rows read under wider rules."""

from datetime import date
from decimal import Decimal

import pytest

from ledgerlens.operators.quality import quarantine_ledger_rows
from ledgerlens.plans.repairs import repair_rejected_rows, with_wider_values
from ledgerlens.sources.tables import ledger


@pytest.mark.parametrize("text, value", [
    ("1.234,56", "1234.56"), ("R$ 10,00", "10.00"), ("-R$ 1.000.000", "-1000000.00"), ("R$ 0,005", "0.01"), ("12,5", "12.50"),
    ("1 234,5", "1234.50"), ("", None), ("n/a", None), ("1.234", "1.23"),
])
def test_amounts_that_read(spark, text, value):
    row = with_wider_values(spark.createDataFrame([("2024/10/01", text, "1,00")], "data string, vl_saldo_inicial string, vl_saldo_final string")).first()
    assert row["_repaired"] and row["data"] == date(2024, 10, 1)
    assert row["vl_saldo_inicial"] == (value and Decimal(value))


@pytest.mark.parametrize("day, amount", [
    ("31/02/2024", "1,00"), ("2024/02/31", "1,00"), ("2024-01-01", "R$R$ 1,00"), ("2024-01-01", "12.34,5"), ("2024-01-01", "R$ 1,"),
    ("2024-01-01", "R$ 99.999.999.999.999.999.999,00"), ("2024-01-01", "ten"),
])
def test_rows_that_stay_rejected(spark, day, amount):
    row = with_wider_values(spark.createDataFrame([(day, amount, None)], "data string, vl_saldo_inicial string, vl_saldo_final string")).first()
    assert not row["_repaired"]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_second_run_adds_nothing(spark, data_dir, tmp_path, size):
    folder, typed, rejects = f"{data_dir}/{size}", f"{tmp_path}/typed", f"{tmp_path}/rejects"
    first = sorted(map(repr, repair_rejected_rows(spark, folder, typed, rejects).collect()))
    left = spark.read.parquet(rejects).count()
    assert first == sorted(map(repr, spark.read.parquet(typed).collect()))
    assert len(first) + left >= quarantine_ledger_rows(ledger(spark, folder)).count()
    assert first == sorted(map(repr, repair_rejected_rows(spark, folder, typed, rejects).collect()))
    assert spark.read.parquet(typed).count() == len(first) and spark.read.parquet(rejects).count() == left
