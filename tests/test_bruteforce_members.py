"""Member listing, decoding, parsing, header drift, registry changes, links and JSON export
compared with plain-Python versions on the data folders."""

import io
import json
import zipfile

import duckdb
import pytest

from ledgerlens.functions.cleaning import MISSING_TOKENS
from ledgerlens.plans import ingest, search
from tests.test_bruteforce import bounded_int, decode, records

CANONICAL = ["data", "reg_ans", "cd_conta_contabil", "descricao", "vl_saldo_inicial", "vl_saldo_final"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def table(folder, name, sql="SELECT * FROM t"):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW t AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


def loadable_members(folder):
    for path, content in table(folder, "ledger_archives", "SELECT path, content FROM t"):
        if not path.endswith(".zip"):
            continue
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
            names = archive.namelist()
        except (zipfile.BadZipFile, OSError):
            yield path, None, None
            continue
        for name in names:
            if name.endswith(".csv") and "/" not in name:
                yield path, name, archive.read(name)


def test_unzip_and_decode(spark, folder):
    expected = sorted((p, m, c) for p, m, c in loadable_members(folder))
    got = sorted((r["archive"], r["member"], r["content"]) for r in ingest.unzip_members(spark, folder).collect())
    assert got == expected
    decoded = sorted(
        (p, m, "UTF-8" if _valid(c) else "ISO-8859-1", decode(c)) for p, m, c in expected if c is not None
    )
    got = sorted(tuple(r) for r in ingest.decode_members(spark, folder).collect())
    assert got == decoded


def _valid(data):
    try:
        data.decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


def test_read_members_and_header_drift(spark, folder):
    rows, drift = [], []
    for path, member, content in loadable_members(folder):
        if content is None:
            continue
        recs = records(decode(content))
        header = [h.strip().lower() for h in recs[0]]
        source = f"{path.rsplit('/', 1)[-1]}/{member}"
        present = list(dict.fromkeys(h for h in header if h in CANONICAL))
        positions = [CANONICAL.index(h) for h in present]
        drift.append((source, "UTF-8" if _valid(content) else "ISO-8859-1", tuple(header),
                      tuple(sorted(set(CANONICAL) - set(header))),
                      tuple(sorted({h for h in header if h not in CANONICAL})), positions != sorted(positions)))
        if len(set(header)) != len(header):
            continue
        for row_no, fields in enumerate(recs[1:], 1):
            if len(fields) > len(header):
                continue
            cells = {h: (fields[j] if j < len(fields) and fields[j] != "" else None) for j, h in enumerate(header)}
            rows.append((*[cells.get(c) for c in CANONICAL], cells.get("dt_envio"), source, row_no))
    got = sorted(map(repr, (tuple(r) for r in ingest.read_ledger_members(spark, folder).collect())))
    assert got == sorted(map(repr, rows))
    got = sorted((r[0], r[1], tuple(r[2]), tuple(r[3]), tuple(r[4]), r[5])
                 for r in ingest.ledger_header_drift(spark, folder).collect())
    assert got == sorted(drift)


def test_registry_changes(spark, folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW r AS SELECT * FROM read_parquet('{folder}/insurers.parquet')")
    columns = [c[0] for c in con.execute("DESCRIBE r").fetchall()]
    stored = [dict(zip(columns, r)) for r in con.execute("SELECT * FROM r").fetchall()]
    expected = set()
    for path, content in table(folder, "registry_files", "SELECT path, content FROM t"):
        if not path.endswith(".csv"):
            continue
        recs = records(decode(content))
        if not recs:
            continue
        header = [h.strip().lower() for h in recs[0]]
        if len(set(header)) != len(header):
            continue
        for row_no, fields in enumerate(recs[1:], 1):
            if len(fields) > len(header):
                continue
            cells = {h: (fields[j] if j < len(fields) else None) for j, h in enumerate(header)}
            cells = {k: None if v is None or v in MISSING_TOKENS else v for k, v in cells.items()}
            for name, limit in (("telefone", 15), ("fax", 15), ("cep", 10)):
                if cells.get(name) is not None:
                    cells[name] = cells[name][:limit]
            if "regiao_de_comercializacao" in cells:
                cells["regiao_de_comercializacao"] = bounded_int(cells["regiao_de_comercializacao"])
            key = (cells.get("registro_ans") or "").strip(" ")
            if not key:
                continue
            for row in stored:
                if (row["registro_ans"] or "").strip(" ") != key:
                    continue
                for column in header:
                    if column in columns and column not in ("registro_ans", "id") and row[column] != cells[column]:
                        expected.add((path, row_no, row["id"], column, row[column], cells[column]))
    got = {tuple(r) for r in ingest.registry_changes(spark, folder).collect()}
    assert got == expected


def test_json_export_round_trip(spark, folder):
    exported = [json.loads(r["json"]) for r in search.export_search_json(spark, folder, "saúde").collect()]
    rows = [r.asDict() for r in search.search_registry(spark, folder, "saúde").collect()]
    assert sorted(map(repr, (sorted(d.items()) for d in exported))) == sorted(
        map(repr, (sorted(d.items()) for d in rows))
    )
    assert all(len(d) == len(rows[0]) for d in exported) and rows
