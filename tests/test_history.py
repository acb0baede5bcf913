"""Registry histories compared with files applied one after the other."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.history import label_by_date
from ledgerlens.operators.registry import registry_current
from ledgerlens.plans.history import registry_history, update_history
from ledgerlens.plans.ingest import load_registry, read_registry_batches
from tests.test_ingest import deliveries


def brute_force(current, records, columns):
    """Versions as (key, version, first_file, next_file, record), applying record by record."""
    state = {r["registro_ans"]: {c: r.asDict().get(c) for c in columns} for r in current}
    versions = {key: [[1, None, None, dict(record)]] for key, record in state.items()}
    for file in sorted({r["source_file"] for r in records}):
        touched = set()
        for r in sorted((r for r in records if r["source_file"] == file), key=lambda r: r["row_no"]):
            key = r["registro_ans"].strip(" ")
            record = state.setdefault(key, dict.fromkeys(columns))
            record.update({c: r[c] for c in r["supplied"] if c != "registro_ans"})
            touched.add(key)
        for key in touched:
            known = versions.setdefault(key, [])
            if not known or known[-1][3] != state[key]:
                if known:
                    known[-1][2] = file
                known.append([len(known) + 1, file, None, dict(state[key])])
    return sorted(((key, *v[:3], tuple(v[3].values())) for key, all_of in versions.items() for v in all_of), key=str)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.1", "odd"])
def test_history_is_that_of_files_applied_in_turn(spark, data_dir, tmp_path, size):
    folder, path = f"{data_dir}/{size}", str(tmp_path / "history")
    history = registry_history(spark, folder, path)
    columns = history.columns[4:]
    got = [(*r[:4], tuple(r[4:])) for r in history.collect()]
    current = registry_current(spark.read.parquet(f"{folder}/insurers.parquet")).collect()
    assert sorted(got, key=str) == brute_force(current, read_registry_batches(spark, folder).collect(), columns)
    # The last versions are the registry after a load, and a second run adds none.
    loaded = registry_current(load_registry(spark, folder)).select("registro_ans", *columns)
    assert sorted(map(str, (r[:1] + r[4] for r in got if r[3] is None))) == sorted(map(str, map(tuple, loaded.collect())))
    assert sorted(map(str, registry_history(spark, folder, path).collect())) == sorted(str(r) for r in history.collect())


def test_later_files_go_on_from_the_stored_history(spark, tmp_path):
    # Made up for the test.
    stored = spark.createDataFrame([(1, "1 ", "A"), (2, "2", "B")], "id long, registro_ans string, razao_social string")
    files = {
        "a.csv": b"registro_ans;razao_social\n1;A2\n1;A\n3;C\n", "b.csv": b"registro_ans;uf\n1;SP\n3;\n",
        "c.csv": b"registro_ans;razao_social\n1;Z\n4;\n",
    }
    path, rejects = str(tmp_path / "history"), str(tmp_path / "rejects")
    first = update_history(deliveries(spark, {"a.csv": files["a.csv"]}), stored, path, rejects)
    # The first file changes key 1 and changes it back.
    assert sorted(tuple(r)[:4] for r in first.collect()) == [("1", 1, None, None), ("2", 1, None, None), ("3", 1, "a.csv", None)]
    after = update_history(deliveries(spark, files), stored, path, rejects)
    columns = ["registro_ans", "version", "first_file", "next_file", "razao_social", "uf"]
    assert sorted((tuple(r) for r in after.select(columns).collect()), key=str) == sorted([
        ("1", 1, None, "b.csv", "A", None), ("1", 2, "b.csv", "c.csv", "A", "SP"), ("1", 3, "c.csv", None, "Z", "SP"),
        ("2", 1, None, None, "B", None), ("3", 1, "a.csv", None, "C", None), ("4", 1, "c.csv", None, None, None),
    ], key=str)
    dates = spark.createDataFrame([("b.csv", dt.date(2024, 1, 1)), ("c.csv", dt.date(2024, 4, 1))], "file string, date date")
    lines = [("2023-12-31", "1"), ("01/01/2024", " 1 "), ("2024-04-01", "1"), ("2024-03-31", "4"), ("2024-04-01", "4"), ("x", "1"), (None, None), ("2024-01-01", "9")]
    ledger = spark.createDataFrame(
        [(d, k, None, None, None, None, "f", i) for i, (d, k) in enumerate(lines)],
        "data string, reg_ans string, cd_conta_contabil string, descricao string, vl_saldo_inicial string, vl_saldo_final string, source_file string, row_no long",
    )
    got = label_by_date(ledger, after.withColumn("cnpj", F.lit("c")), dates).collect()
    assert sorted((r["row_no"], r["version"]) for r in got) == [(0, 1), (1, 2), (2, 3), (3, None), (4, 1), (5, None), (6, None), (7, None)]
