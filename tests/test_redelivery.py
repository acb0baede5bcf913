"""Loads with a manifest and redelivered archives; the small archives are made up for the test."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.ledger import parse_ledger_values
from ledgerlens.plans.ingest import load_ledger, run_ledger_load
from ledgerlens.plans.redelivery import loaded_archive_manifest, reload_archives, reload_redelivered_archives
from tests.test_ingest import HEADER, deliveries, empty_ledger, zip_bytes


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_manifest(spark, data_dir, tmp_path, size):
    folder, loaded, rejects = f"{data_dir}/{size}", str(tmp_path / "loaded"), str(tmp_path / "rejects")
    stored = spark.read.parquet(f"{folder}/ledger_lines.parquet")
    manifest = rows(loaded_archive_manifest(spark, folder, loaded, rejects))
    accepted = load_ledger(spark, folder)
    name = F.element_at(F.split("source_file", "/"), 1)
    counts = Counter(r[0] for part in (stored, accepted) for r in part.select(name).collect())
    assert {r[0]: r[2] for r in manifest} == counts and len(manifest) == len(counts)
    new = {r[0] for r in accepted.select(name).collect()}
    assert {r[0] for r in manifest if r[1] is not None} == new == {r[0] for r in manifest if r[3] is not None}
    assert len({r[1:2] + r[3:] for r in manifest if r[1] is not None}) == 1
    assert rows(loaded_archive_manifest(spark, folder, loaded, rejects)) == manifest


def test_redelivered_members_replace_their_rows(spark, tmp_path):
    line = "2024-10-0{};{};41;A;{};0\n".format
    files = deliveries(spark, {
        "old/a.zip": zip_bytes({"x.csv": (HEADER + "\n" + line(1, "old", 1)).encode()}),
        "new/a.zip": zip_bytes({
            "x.csv": (HEADER + "\n" + line(1, " 1 ", 5) + line(2, "2", "bad")).encode(),
            "bad.csv": (HEADER + "\n" + line(1, "3", "bad")).encode(),
            "more.csv": (HEADER + ";DT_ENVIO\n2024-10-03;4;41;A;1;0;now\n").encode(),
        }),
        "broken.zip": b"no archive",
        "unknown.zip": zip_bytes({"x.csv": (HEADER + "\n" + line(1, "9", 1)).encode()}),
    }).withColumn("modification_time", F.when(F.col("path") == "old/a.zip", F.lit(dt.datetime(2025, 1, 1))).otherwise(F.col("modification_time")).cast("timestamp_ntz"))
    names = ["a.zip/x.csv", "a.zip/x.csv", "a.zip/bad.csv", "a.zip/bad.csv", "broken.zip/x.csv", "kept.zip/x.csv", None]
    stored = spark.createDataFrame(
        [("1/10/2024", f" {i} ", "41", "A", "1,5", "R$ 1", name, 1) for i, name in enumerate(names)], empty_ledger(spark).schema
    )
    path, rejects = str(tmp_path / "ledger"), str(tmp_path / "rejects")
    after = reload_archives(files, stored, path, rejects)
    day, got = dt.date(2024, 10, 1), {(r["source_file"], r["reg_ans"], r["data"], str(r["vl_saldo_inicial"]), r["dt_envio"]) for r in after.collect()}
    assert got == {
        ("a.zip/x.csv", " 1 ", day, "5.00", None), ("a.zip/more.csv", "4", dt.date(2024, 10, 3), "1.00", "now"),
        *((name, f" {i} ", day, "1.50", None) for i, name in enumerate(names) if i > 1),
    }
    assert {(r["source_file"], r["reason"]) for r in spark.read.parquet(rejects).collect()} == {
        ("a.zip/x.csv", "amount"), ("a.zip/bad.csv", "amount"), ("broken.zip", "corrupt")}
    before = rows(after)
    assert rows(reload_archives(files, after, path, rejects)) == before
    # Nothing is redelivered, so the table stays as it is.
    assert rows(reload_archives(files.where("path = 'unknown.zip'"), spark.read.parquet(path), path, rejects)) == before


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_reload_keeps_the_rest_of_the_ledger(spark, data_dir, tmp_path, size):
    folder, path = f"{data_dir}/{size}", str(tmp_path / "ledger")
    after = reload_redelivered_archives(spark, folder, path)
    stored = spark.read.parquet(f"{folder}/ledger_lines.parquet")
    delivered = [r["path"] for r in spark.read.parquet(f"{folder}/ledger_archives.parquet").select("path").collect()]
    names = {p.rsplit("/", 1)[-1] for p in delivered if p.endswith(".zip")}
    # Loading into an empty ledger shows what the redelivered archives hold.
    everything = run_ledger_load(
        spark, spark.read.parquet(f"{folder}/ledger_archives.parquet"), empty_ledger(spark), str(tmp_path / "all"), str(tmp_path / "r")
    ).accepted
    known = {r[0] for r in stored.select(F.substring_index("source_file", "/", 1)).distinct().collect()} & names
    new = everything.where(F.substring_index("source_file", "/", 1).isin(list(known)))
    replaced = [r[0] for r in new.select("source_file").distinct().collect()]
    assert replaced
    columns = ["data", "cd_conta_contabil", "descricao", "vl_saldo_inicial", "vl_saldo_final", "source_file", "row_no"]
    kept = parse_ledger_values(stored).where(~F.col("source_file").isin(replaced))
    assert rows(after.select(columns)) == rows(kept.select(columns).union(new.select(columns)))
    before = rows(after)
    assert rows(reload_redelivered_archives(spark, folder, path)) == before
