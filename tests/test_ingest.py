"""Ledger and registry loads over small delivered files built in the test.

All file contents here are made up for the test, including the deliberately
broken archive, the colliding header and the malformed values.
"""

import datetime as dt
import io
import zipfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import ingest
from ledgerlens.plans.ingest import (
    decode_text,
    quarantine_files,
    read_loaded_ledger,
    run_ledger_load,
    run_registry_load,
)

HEADER = "DATA;REG_ANS;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_INICIAL;VL_SALDO_FINAL"
CLAIM = "EVENTOS/ SINISTROS CONHECIDOS OU AVISADOS - MEDICO HOSPITALAR"


def zip_bytes(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def deliveries(spark, files: dict[str, bytes]):
    rows = [(p, dt.datetime(2025, 7, 1), len(b), b) for p, b in files.items()]
    return spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length long, content binary")


def empty_ledger(spark):
    return spark.createDataFrame([], "data string, reg_ans string, cd_conta_contabil string, descricao string, "
                                     "vl_saldo_inicial string, vl_saldo_final string, source_file string, row_no long")


UTF8_MEMBER = (
    HEADER + "\n"
    "2024-10-01;1;41;" + CLAIM + ";100,50;40,25\n"
    '"01/10/2024";"2";"41";"SAÚDE; COM ""ASPAS""\nLINHA 2";5;2\n'
    "2024-10-02;3;41;CURTA\n"
    "2024-10-03;4;41;LONGA;1;2;EXTRA\n"
    "2024-10-04;5;41;RUIM;1.234,56;1\n"
    "31/02/2024;6;41;DATA RUIM;1;1\n"
    "2024-10-05;7;41;FALTANDO;NA;nan\n"
).encode("utf-8")
# Same content, reordered headers with padding, a BOM and an extra column.
BOM_MEMBER = (
    "﻿ VL_SALDO_FINAL ;reg_ans;Data ;descricao;cd_conta_contabil;VL_SALDO_INICIAL;DT_ENVIO\n"
    "4,00;8;2024-11-01;SAÚDE;41;10,00;2025-07-01\n"
).encode("utf-8")
LATIN1_MEMBER = (HEADER + "\n2024-12-01;9;41;SAÚDE;3,00;1,00\n").encode("latin-1")
COLLIDING = b"DATA;REG_ANS; reg_ans\n2024-10-01;1;1\n"


@pytest.fixture()
def files(spark):
    return deliveries(
        spark,
        {
            "contabil/2024/4T2024_a.zip": zip_bytes({"4T2024.csv": UTF8_MEMBER, "LEIAME.txt": b"x",
                                                     "antigos/4T2024.csv": UTF8_MEMBER}),
            "contabil/2024/4T2024_b.zip": zip_bytes({"4T2024.csv": BOM_MEMBER}),
            "contabil/2024/4T2024_c.zip": zip_bytes({"4T2024.csv": LATIN1_MEMBER}),
            "contabil/2024/4T2024_d.zip": zip_bytes({"4T2024.csv": COLLIDING}),
            "contabil/2024/4T2024_e.ZIP": zip_bytes({"4T2024.csv": LATIN1_MEMBER}),
            "contabil/2024/broken.zip": b"PK\x03\x04 not really an archive",
            "contabil/2024/empty.zip": b"",
        },
    )


def test_inventory(spark, files):
    inv = {(r["path"].rsplit("/", 1)[-1], r["member"]): (r["encoding"], r["status"])
           for r in ingest.inventory(files).collect()}
    assert inv[("4T2024_a.zip", "4T2024.csv")] == ("UTF-8", "load")
    assert inv[("4T2024_a.zip", "antigos/4T2024.csv")] == ("UTF-8", "ignored")
    assert inv[("4T2024_a.zip", "LEIAME.txt")] == ("UTF-8", "ignored")
    assert inv[("4T2024_c.zip", "4T2024.csv")] == ("ISO-8859-1", "load")
    assert inv[("4T2024_e.ZIP", None)] == (None, "skipped")
    assert inv[("broken.zip", None)] == (None, "corrupt")
    assert inv[("empty.zip", None)] == (None, "corrupt")


def test_decode_law_latin1_equals_utf8(spark):
    text = "SAÚDE ação"
    df = spark.createDataFrame([(text.encode("latin-1"),), (text.encode("utf-8"),), (b"\xef\xbb\xbfabc",)], "b binary")
    enc, decoded = decode_text(F.col("b"))
    rows = df.select(enc.alias("e"), decoded.alias("t")).collect()
    assert [(r["e"], r["t"]) for r in rows] == [("ISO-8859-1", text), ("UTF-8", text), ("UTF-8", "abc")]


def test_ledger_load(spark, files, tmp_path):
    result = run_ledger_load(spark, files, empty_ledger(spark), str(tmp_path / "loaded"), str(tmp_path / "rejects"))
    rows = {(r["source_file"], r["row_no"]): r for r in result.accepted.collect()}
    a = "4T2024_a.zip/4T2024.csv"
    assert rows[(a, 1)]["vl_saldo_inicial"] == Decimal("100.50")
    assert rows[(a, 2)]["descricao"] == 'SAÚDE; COM "ASPAS"\nLINHA 2'
    assert rows[(a, 2)]["data"] == dt.date(2024, 10, 1)
    assert rows[(a, 3)]["vl_saldo_inicial"] is None  # short record padded
    assert (a, 4) not in rows and (a, 5) not in rows and (a, 6) not in rows
    assert rows[(a, 7)]["vl_saldo_inicial"] is None and rows[(a, 7)]["vl_saldo_final"] is None
    b = rows[("4T2024_b.zip/4T2024.csv", 1)]
    assert (b["reg_ans"], b["vl_saldo_inicial"], b["vl_saldo_final"], b["dt_envio"]) == (
        "8", Decimal("10.00"), Decimal("4.00"), "2025-07-01")
    assert rows[("4T2024_c.zip/4T2024.csv", 1)]["descricao"] == "SAÚDE"
    assert not any(k[0].startswith("4T2024_d") or k[0].startswith("4T2024_e") for k in rows)

    rejects = {(r["source_file"], r["row_no"], r["stage"], r["reason"]) for r in result.rejects.collect()}
    assert (a, 4, "row", "fields") in rejects
    assert (a, 5, "row", "amount") in rejects
    assert (a, 6, "row", "date") in rejects
    assert ("contabil/2024/broken.zip", None, "file", "corrupt") in rejects
    assert ("contabil/2024/empty.zip", None, "file", "corrupt") in rejects
    assert ("contabil/2024/4T2024_d.zip/4T2024.csv", None, "file", "header") in rejects

    counts = {r["source_file"]: (r["records"], r["accepted"], r["rejected"]) for r in result.records.collect()}
    assert counts[a] == (7, 4, 3)
    assert all(rec == acc + rej for rec, acc, rej in counts.values())

    # A second run adds nothing.
    again = run_ledger_load(spark, files, empty_ledger(spark), str(tmp_path / "loaded"), str(tmp_path / "rejects"))
    assert again.accepted.count() == 0
    assert read_loaded_ledger(spark, str(tmp_path / "loaded")).count() == len(rows)
    assert again.rejects.count() == result.rejects.count()


def test_skips_archives_already_in_ledger(spark, files, tmp_path):
    stored = empty_ledger(spark).unionByName(
        spark.createDataFrame([("4T2024_a.zip/4T2024.csv", 1)], "source_file string, row_no long"),
        allowMissingColumns=True,
    )
    result = run_ledger_load(spark, files, stored, str(tmp_path / "loaded"), str(tmp_path / "rejects"))
    assert result.accepted.filter(F.col("source_file").startswith("4T2024_a")).count() == 0
    assert result.accepted.count() == 2


REGISTRY_COLUMNS = "id long, registro_ans string, cnpj string, razao_social string, telefone string"


def test_registry_upsert(spark, tmp_path):
    stored = spark.createDataFrame(
        [(1, "100", "00000000000191", "Alfa", "111"), (2, "200 ", None, "Beta", "222"), (3, "200", None, "Beta", None)],
        REGISTRY_COLUMNS,
    )
    first = (
        "Registro_ANS;CNPJ;Razao_Social;Telefone;regiao_de_comercializacao\n"
        "100;;Alfa Nova;123456789012345678;4.0\n"
        "300;00000000000272;Gama;;-4,9\n"
        "300;00000000000272;Gama Final;;x\n"
        ";;Sem chave;;\n"
        "400;1;2;3;4;5\n"
    ).encode("utf-8")
    second = " razao_social ;registro_ans ;Situacao_Cadastral\nBeta Nova;200;ATIVA\n".encode("latin-1")
    files = deliveries(spark, {"cadastro/lote_1.csv": first, "cadastro/lote_2.csv": second,
                               "cadastro/lote_3.csv": b""})
    out = run_registry_load(spark, files, stored, str(tmp_path / "reg"), str(tmp_path / "rej"))
    rows = {r["id"]: r.asDict() for r in out.collect()}
    assert set(rows) == {1, 2, 3, 4}
    assert rows[1]["cnpj"] is None  # a supplied empty cell overwrites
    assert rows[1]["razao_social"] == "Alfa Nova"
    assert rows[1]["telefone"] == "123456789012345"
    assert rows[1]["regiao_de_comercializacao"] == "4"
    assert rows[4]["razao_social"] == "Gama Final" and rows[4]["registro_ans"] == "300"
    assert rows[4]["regiao_de_comercializacao"] is None
    for i in (2, 3):
        assert rows[i]["razao_social"] == "Beta Nova"
        assert rows[i]["situacao_cadastral"] == "ATIVA"
    assert rows[2]["telefone"] == "222"  # absent column keeps its value
    assert rows[1]["situacao_cadastral"] is None
    rejects = {(r["source_file"], r["row_no"], r["reason"]) for r in spark.read.parquet(str(tmp_path / "rej")).collect()}
    assert ("cadastro/lote_1.csv", 4, "key") in rejects
    assert ("cadastro/lote_1.csv", 5, "fields") in rejects
    assert ("cadastro/lote_3.csv", None, "empty") in rejects


def test_quarantine_files_lists_whole_files(spark, files, tmp_path):
    folder = tmp_path / "data"
    files.write.parquet(str(folder / "ledger_archives.parquet"))
    empty_ledger(spark).write.parquet(str(folder / "ledger_lines.parquet"))
    deliveries(spark, {"cadastro/a.csv": b"", "cadastro/b.csv": b"A;a\n1;2\n"}).write.parquet(
        str(folder / "registry_files.parquet"))
    got = {tuple(r) for r in quarantine_files(spark, str(folder), str(tmp_path / "rej")).collect()}
    assert got == {
        ("contabil/2024/broken.zip", "ledger", "corrupt"),
        ("contabil/2024/empty.zip", "ledger", "corrupt"),
        ("contabil/2024/4T2024_d.zip/4T2024.csv", "ledger", "header"),
        ("cadastro/a.csv", "registry", "empty"),
        ("cadastro/b.csv", "registry", "header"),
    }


def test_loads_from_landing_folders(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "4T2024_a.zip").write_bytes(zip_bytes({"4T2024.csv": UTF8_MEMBER}))
    (landing / "empty.zip").write_bytes(b"")
    (landing / "skip.ZIP").write_bytes(zip_bytes({"4T2024.csv": UTF8_MEMBER}))
    nested = landing / "sub"
    nested.mkdir()
    (nested / "4T2024_b.zip").write_bytes(zip_bytes({"4T2024.csv": UTF8_MEMBER}))
    from ledgerlens.plans.ingest import load_ledger_folder, load_registry_folder

    accepted = load_ledger_folder(spark, str(landing), str(tmp_path / "ledger"), str(tmp_path / "loaded"),
                                  str(tmp_path / "rejects"))
    assert {r["source_file"] for r in accepted.collect()} == {"4T2024_a.zip/4T2024.csv"}
    rejects = {(r["source_file"].rsplit("/", 1)[-1], r["reason"]) for r in spark.read.parquet(str(tmp_path / "rejects")).collect()}
    assert ("empty.zip", "corrupt") in rejects
    assert load_ledger_folder(spark, str(tmp_path / "missing"), str(tmp_path / "ledger"), str(tmp_path / "loaded"),
                              str(tmp_path / "rejects")).count() == 0

    batches = tmp_path / "batches"
    batches.mkdir()
    (batches / "lote_1.csv").write_bytes("registro_ans;razao_social\n100;Alfa\n200;Beta\n".encode("utf-8"))
    registry = load_registry_folder(spark, str(batches), str(tmp_path / "no-registry"), str(tmp_path / "reg"),
                                    str(tmp_path / "rej"))
    assert sorted((r["id"], r["registro_ans"], r["razao_social"]) for r in registry.collect()) == [
        (1, "100", "Alfa"), (2, "200", "Beta")]


def test_other_delimiter(spark, tmp_path):
    content = "registro_ans,razao_social\n100,\"Alfa, Ltda\"\n".encode("utf-8")
    files = deliveries(spark, {"cadastro/lote.csv": content})
    stored = spark.createDataFrame([], "id long, registro_ans string, razao_social string")
    out = run_registry_load(spark, files, stored, str(tmp_path / "reg"), str(tmp_path / "rej"), delimiter=",")
    assert [(r["id"], r["razao_social"]) for r in out.collect()] == [(1, "Alfa, Ltda")]


def test_bad_files_do_not_stop_a_load(spark, tmp_path):
    good = (HEADER + ";OBS.;RAW;YEAR;;ROW_NO\n2024-10-01;1;41;A;1;0;o;r;y;u;n\n").encode()
    long_field = (HEADER + "\n2024-10-01;2;41;" + "x" * 200_000 + ";1;0\n").encode()
    quoted = (HEADER + '\n2024-10-01;3;41;"A ""B"";\nC";1;0;"TOO;LONG"\r\n2024-10-02;3;41;D;1;0\n').encode()
    archive = bytearray(zip_bytes({"ok.csv": good, "bad.csv": b"BROKEN" * 50, "long.csv": long_field, "quoted.csv": quoted}))
    with zipfile.ZipFile(io.BytesIO(bytes(archive))) as zf:
        entry = zf.getinfo("bad.csv")
    # The stored checksum of one member is made wrong, in its own header and in the directory.
    for at in (archive.find(b"PK\x03\x04", entry.header_offset) + 14, archive.rfind(b"bad.csv") - 30):
        archive[at] ^= 0xFF
    files = deliveries(spark, {"contabil/2024/4T2024_9.zip": bytes(archive), "contabil/2024/4T2024_8.zip": b"no archive"})
    result = run_ledger_load(spark, files, empty_ledger(spark), str(tmp_path / "loaded"), str(tmp_path / "rejects"))
    rows = {r["reg_ans"]: r.asDict() for r in result.accepted.filter("descricao <> 'D'").collect()}
    assert set(rows) == {"1", "2"} and len(rows["2"]["descricao"]) == 200_000
    extras = {"obs.": "o", "raw": "r", "year": "y", "unnamed": "u", "row_no_": "n", "row_no": 1}
    assert {k: rows["1"][k] for k in extras} == extras
    rejects = {(r["source_file"].rsplit("/", 1)[-1], r["reason"], r["raw"]) for r in result.rejects.collect()}
    assert rejects == {
        ("bad.csv", "corrupt", None), ("4T2024_8.zip", "corrupt", None),
        ("quoted.csv", "fields", '2024-10-01;3;41;"A ""B"";\nC";1;0;"TOO;LONG"'),
    }


def test_odd_registry_headers(spark, tmp_path):
    files = deliveries(spark, {"cadastro/lote.csv": b"registro_ans;razao_social;obs.;width;supplied\n100;Alfa;o;w;s\n"})
    stored = spark.createDataFrame([(1, "100", "Velha")], "id long, registro_ans string, razao_social string")
    rows = run_registry_load(spark, files, stored, str(tmp_path / "reg"), str(tmp_path / "rej")).collect()
    expected = {"id": 1, "registro_ans": "100", "razao_social": "Alfa", "obs.": "o", "width": "w", "supplied_": "s"}
    assert [{k: r[k] for k in expected} for r in rows] == [expected]
    again = run_registry_load(spark, files, spark.read.parquet(str(tmp_path / "reg")), str(tmp_path / "reg"), str(tmp_path / "rej"))
    assert again.collect() == rows


def test_damaged_member_leaves_its_siblings(spark):
    from ledgerlens.sources.delimited import MEMBER_SCHEMA, member_batches

    archive = bytearray(zip_bytes({"a.csv": b"A" * 99, "b.csv": b"B"}))
    archive[archive.rfind(b"a.csv") - 30] ^= 0xFF
    rows = deliveries(spark, {"x.zip": bytes(archive)}).select("path", "content").mapInArrow(member_batches, MEMBER_SCHEMA)
    assert [(r["member"], r["content"], r["error"] is None) for r in rows.collect()] == [
        ("a.csv", None, False), ("b.csv", b"B", True)]


def test_refresh_and_quarantine_give_the_same_answer_again(spark, data_dir, tmp_path):
    from ledgerlens.plans.ingest import quarterly_refresh
    from ledgerlens.plans.ledger_views import quarantine_ledger_rows

    folder = f"{data_dir}/sf0.001"
    refresh = [quarterly_refresh(spark, folder, work_dir=str(tmp_path / "refresh")).collect() for _ in range(2)]
    assert refresh[0] == refresh[1] and len(refresh[0]) == 10
    path = str(tmp_path / "rejects")
    quarantined = [sorted(quarantine_ledger_rows(spark, folder, path).collect()) for _ in range(2)]
    assert quarantined[0] == quarantined[1]
    assert spark.read.parquet(path).count() == len(quarantined[0])


def test_folder_with_pattern_characters(spark, tmp_path):
    from ledgerlens.sources.files import scan_folder

    for name in ("a[1].zip", "b{2}*.zip", "a1.txt"):
        (tmp_path / name).write_bytes(b"x")
    assert {r["path"].rsplit("/", 1)[-1] for r in scan_folder(spark, str(tmp_path), ".zip").collect()} == {"a[1].zip", "b{2}*.zip"}


def test_uncommitted_run_is_ignored(spark, files, tmp_path):
    from ledgerlens.plans.ingest import read_loaded_ledger

    loaded, rejects = str(tmp_path / "loaded"), str(tmp_path / "rejects")
    first = run_ledger_load(spark, files, empty_ledger(spark), loaded, rejects).accepted.count()
    # A run folder without its commit marker, as a crash during commit leaves it.
    broken = tmp_path / "loaded" / "load_run=rbroken"
    spark.read.parquet(str(tmp_path / "loaded")).drop("load_run").write.partitionBy("statement_year", "statement_quarter").parquet(str(broken))
    (broken / "_SUCCESS").unlink()
    assert read_loaded_ledger(spark, loaded).count() == first
    assert run_ledger_load(spark, files, empty_ledger(spark), loaded, rejects).accepted.count() == 0


def test_files_with_hidden_names_are_read(spark, tmp_path):
    from ledgerlens.sources.files import scan_folder

    for name in ("_x.zip", ".y.zip", "plain.zip", "_other.csv"):
        (tmp_path / name).write_bytes(name.encode())
    rows = scan_folder(spark, str(tmp_path), ".zip").collect()
    assert {r["path"].rsplit("/", 1)[-1]: bytes(r["content"]) for r in rows} == {
        "_x.zip": b"_x.zip", ".y.zip": b".y.zip", "plain.zip": b"plain.zip"
    }
