"""Loads, refresh and link discovery compared with plain-Python versions on the data folders."""

import csv
import datetime as dt
import decimal
import io
import re
import tempfile
import zipfile
from html.parser import HTMLParser

import duckdb
import pytest

from ledgerlens.functions.cleaning import MISSING_TOKENS
from ledgerlens.plans import ingest, sql_fragments

TOKENS = set(MISSING_TOKENS)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def rows_of(path, sql="SELECT * FROM t"):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW t AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def decode(data: bytes) -> str:
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        text = data.decode("latin-1")
    return text[1:] if text.startswith("﻿") else text


def records(text):
    return list(csv.reader(io.StringIO(text, newline=""), delimiter=";"))


def amount(s):
    if s is None:
        return None, False
    try:
        v = decimal.Decimal(s.replace(",", ".").strip(" "))
    except decimal.InvalidOperation:
        return None, True
    if not v.is_finite():
        return None, True
    v = v.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    return (None, True) if abs(v) >= decimal.Decimal("1e16") else (v, False)


def date(s):
    if s is None:
        return None, False
    t = s.strip(" ")
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", t):
        fmt = "%Y-%m-%d"
    elif re.fullmatch(r"\d{1,2}/\d{1,2}/\d{4}", t):
        fmt = "%d/%m/%Y"
    else:
        return None, True
    try:
        return dt.datetime.strptime(t, fmt).date(), False
    except ValueError:
        return None, True


def expected_ledger_load(folder):
    loaded = {r[0].split("/")[0] for r in rows_of(f"{folder}/ledger_lines.parquet", "SELECT DISTINCT source_file FROM t")}
    out = []
    for path, content in rows_of(f"{folder}/ledger_archives.parquet", "SELECT path, content FROM t"):
        name = path.rsplit("/", 1)[-1]
        if not path.endswith(".zip") or name in loaded:
            continue
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
            members = archive.namelist()
        except (zipfile.BadZipFile, OSError):
            continue
        for member in members:
            if not member.endswith(".csv") or "/" in member:
                continue
            recs = records(decode(archive.read(member)))
            header = [h.strip().lower() for h in recs[0]]
            if len(set(header)) != len(header):
                continue
            for row_no, fields in enumerate(recs[1:], 1):
                if len(fields) > len(header):
                    continue
                cells = {h: fields[j] if j < len(fields) else None for j, h in enumerate(header)}
                cells = {k: None if v is None or v in TOKENS else v for k, v in cells.items()}
                d, bad_d = date(cells.get("data"))
                o, bad_o = amount(cells.get("vl_saldo_inicial"))
                c, bad_c = amount(cells.get("vl_saldo_final"))
                if bad_d or bad_o or bad_c:
                    continue
                out.append((d, cells.get("reg_ans"), cells.get("cd_conta_contabil"), cells.get("descricao"), o, c,
                            cells.get("dt_envio"), f"{name}/{member}", row_no))
    return out


def bounded_int(s):
    if s is None:
        return None
    try:
        v = decimal.Decimal(s.strip())
    except decimal.InvalidOperation:
        return None
    if not v.is_finite():
        return None
    v = int(v)
    return str(v) if -(2**63) <= v < 2**63 else None


def expected_registry(folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW r AS SELECT * FROM read_parquet('{folder}/insurers.parquet')")
    columns = [c[0] for c in con.execute("DESCRIBE r").fetchall()]
    registry = [dict(zip(columns, r)) for r in con.execute("SELECT * FROM r").fetchall()]
    next_id = max(r["id"] for r in registry)
    for path, content in rows_of(f"{folder}/registry_files.parquet", "SELECT path, content FROM t ORDER BY path"):
        if not path.endswith(".csv"):
            continue
        recs = records(decode(content))
        if not recs:
            continue
        header = [h.strip().lower() for h in recs[0]]
        if len(set(header)) != len(header):
            continue
        columns += [h for h in header if h not in columns]
        for fields in recs[1:]:
            if len(fields) > len(header):
                continue
            cells = {h: fields[j] if j < len(fields) else None for j, h in enumerate(header)}
            cells = {k: None if v is None or v in TOKENS else v for k, v in cells.items()}
            for name, limit in (("telefone", 15), ("fax", 15), ("cep", 10)):
                if cells.get(name) is not None:
                    cells[name] = cells[name][:limit]
            if "regiao_de_comercializacao" in cells:
                cells["regiao_de_comercializacao"] = bounded_int(cells["regiao_de_comercializacao"])
            key = (cells.get("registro_ans") or "").strip(" ")
            if not key:
                continue
            targets = [r for r in registry if (r["registro_ans"] or "").strip(" ") == key]
            if not targets:
                next_id += 1
                targets = [{"id": next_id}]
                registry.append(targets[0])
            for target in targets:
                target.update(cells)
    return columns, sorted(repr(tuple(r.get(c) for c in columns)) for r in registry)


def test_load_ledger(spark, folder):
    got = sorted(map(repr, (tuple(r) for r in ingest.load_ledger(spark, folder).collect())))
    assert got == sorted(map(repr, expected_ledger_load(folder)))


def test_load_registry(spark, folder):
    columns, expected = expected_registry(folder)
    out = ingest.load_registry(spark, folder)
    assert out.columns == columns
    assert sorted(repr(tuple(r)) for r in out.collect()) == expected


def test_quarterly_refresh(spark, folder):
    work = tempfile.mkdtemp(prefix="refresh-")
    got = [tuple(r) for r in ingest.quarterly_refresh(spark, folder, work_dir=work).collect()]
    ingest.read_loaded_ledger(spark, f"{work}/ledger_loaded").write.parquet(f"{work}/flat")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW ledger_lines AS SELECT * FROM read_parquet('{folder}/ledger_lines.parquet')")
    con.execute(f"CREATE VIEW insurers AS SELECT * FROM read_parquet('{work}/insurers/*.parquet')")
    con.execute(f"CREATE VIEW loaded AS SELECT * FROM read_parquet('{work}/flat/*.parquet')")
    sql = f"""
    WITH t AS (SELECT reg_ans, descricao, k, d, o, c FROM ({sql_fragments.TYPED_LEDGER_SQL})
               UNION ALL SELECT reg_ans, descricao, trim(reg_ans, ' '), data, vl_saldo_inicial, vl_saldo_final
               FROM loaded),
    g AS (SELECT t.reg_ans, r.cnpj, r.razao_social, SUM(t.o - t.c) AS total
          FROM t LEFT JOIN insurers r ON t.k = trim(r.registro_ans, ' ')
          WHERE t.d >= DATE '2025-04-01' AND t.d < DATE '2025-07-01' AND {sql_fragments.CLAIMS_FILTER_SQL}
          GROUP BY 1, 2, 3)
    SELECT reg_ans, COALESCE(cnpj, 'NÃO INFORMADO'), COALESCE(razao_social, 'NÃO INFORMADO'),
           CAST(total AS DOUBLE)
    FROM g ORDER BY total DESC NULLS FIRST, reg_ans NULLS LAST, cnpj NULLS LAST, razao_social NULLS LAST LIMIT 10
    """
    assert got == [tuple(r) for r in con.execute(sql).fetchall()]


class _Anchors(HTMLParser):
    def __init__(self):
        super().__init__()
        self.hrefs = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            for key, value in attrs:
                if key == "href":
                    self.hrefs.append(value or "")
                    break
