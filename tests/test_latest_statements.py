"""Restated balances replace those filed earlier."""

from ledgerlens.operators.ledger import parse_ledger_values
from ledgerlens.operators.quality import latest_statements

COLUMNS = (
    "data string, reg_ans string, cd_conta_contabil string, descricao string, vl_saldo_inicial string, "
    "vl_saldo_final string, source_file string, row_no long"
)


def test_later_files_replace_earlier_ones(spark):
    rows = [
        ("2024-03-31", "1", "41", "x", "1,00", "2,00", "a.zip/1T2024.csv", 1),
        ("2024-03-31", " 1", "41", "x", "1,00", "3,00", "b.zip/3T2024.csv", 1),
        ("31/03/2024", "1", "41", "x", "", "", "b.zip/3T2024.csv", 2),
        ("2024-03-31", "1", "41", "x", "1,00", "4,00", "c.zip/3T2024_again.csv", 1),
        ("2024-03-31", "1", "41 ", "x", "1,00", "5,00", "a.zip/1T2024.csv", 2),
        ("2024-03-31", None, "41", "x", "1,00", "6,00", "a.zip/1T2024.csv", 3),
        ("2024-03-31", None, "41", "x", "1,00", "7,00", "b.zip/3T2024.csv", 3),
        ("never", "1", "41", "x", "1,00", "8,00", "a.zip/1T2024.csv", 4),
        ("2024-03-31", "1", "41", "x", "1,00", "9,00", "a.zip/other.csv", 1),
        ("2023-12-31", "1", "41", "x", "1,00", "9,00", "a.zip/4T2023.csv", 1),
        ("2023-12-31", "1", "41", "x", "1,00", "8,00", "a.zip/1T2024.csv", 5),
        ("2023-12-31", "1", "41", "x", "1,00", "8,00", "a.zip/1T2024.csv", 5),
    ]
    result = latest_statements(parse_ledger_values(spark.createDataFrame(rows, COLUMNS)))
    kept = sorted((r["source_file"], r["row_no"]) for r in result.collect())
    assert kept == [
        ("a.zip/1T2024.csv", 2), ("a.zip/1T2024.csv", 3), ("a.zip/1T2024.csv", 4), ("a.zip/1T2024.csv", 5),
        ("a.zip/other.csv", 1), ("b.zip/3T2024.csv", 1), ("b.zip/3T2024.csv", 2), ("b.zip/3T2024.csv", 3),
        ("c.zip/3T2024_again.csv", 1),
    ]
    assert sorted(map(repr, latest_statements(result).collect())) == sorted(map(repr, result.collect()))
