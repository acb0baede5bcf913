"""Turning delivered files into aligned, typed rows and rejects.

The executor-side steps in :mod:`ledgerlens.sources.delimited` list members
and split them into records.  This module does the rest with Spark
expressions:

* the output columns are the union of all normalized headers, canonical
  columns first, extra columns after in name order.  Only the distinct header
  layouts reach the driver, never data rows;
* cells are aligned by name on the executors, so records of differently
  ordered files line up;
* missing-value tokens become NULL, long records and unreadable values are
  split off as rejects with their reason, and short records are padded.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.cleaning import (
    bounded_int,
    nullify_missing,
    parse_date,
    parse_decimal_comma,
    trim_key,
    truncate_text,
)
from ledgerlens.sources import delimited

LEDGER_COLUMNS = (
    "data",
    "reg_ans",
    "cd_conta_contabil",
    "descricao",
    "vl_saldo_inicial",
    "vl_saldo_final",
)

# Registry columns of a batch file (the stored registry adds the generated id).
REGISTRY_FILE_COLUMNS = (
    "registro_ans",
    "cnpj",
    "razao_social",
    "nome_fantasia",
    "modalidade",
    "logradouro",
    "numero",
    "complemento",
    "bairro",
    "cidade",
    "uf",
    "cep",
    "ddd",
    "telefone",
    "fax",
    "endereco_eletronico",
    "representante",
    "cargo_representante",
    "regiao_de_comercializacao",
    "data_registro_ans",
)

# Cleaning of registry fields: maximum text lengths.
REGISTRY_TEXT_LIMITS = {"telefone": 15, "fax": 15, "cep": 10}
REGISTRY_INTEGER_COLUMNS = ("regiao_de_comercializacao",)


def _files(df: DataFrame) -> DataFrame:
    return df.select("path", "content")


def inventory(files: DataFrame, plain_suffix: str | None = None, delimiter: str = delimited.DELIMITER) -> DataFrame:
    """Members of delivered archives (or plain files) with size, encoding, status and header."""
    body = partial(delimited.inventory_batches, plain_suffix=plain_suffix, delimiter=delimiter)
    return _files(files).mapInArrow(body, delimited.INVENTORY_SCHEMA)


def header_collides(names: Column | str = "names") -> Column:
    c = F.col(names) if isinstance(names, str) else names
    return F.size(F.array_distinct(c)) != F.size(c)


def loadable(inv: DataFrame) -> DataFrame:
    """Members a load reads: status 'load', a header, no repeated header names."""
    return inv.filter((F.col("status") == "load") & F.col("names").isNotNull() & ~header_collides())


def output_columns(inv: DataFrame, canonical: tuple[str, ...]) -> list[str]:
    """Canonical columns, then every other header name of the loadable members, sorted."""
    seen = [r[0] for r in loadable(inv).select(F.explode("names")).distinct().collect()]
    extras = sorted(set(seen) - set(canonical))
    return list(canonical) + extras


def records(files: DataFrame, columns: list[str], plain_suffix: str | None = None,
            delimiter: str = delimited.DELIMITER, inv: DataFrame | None = None) -> DataFrame:
    """Data records of every loadable member, cells aligned to ``columns``.

    With the files' inventory, members are read once, in the encodings found before.
    """
    body = partial(delimited.record_batches, columns=columns, plain_suffix=plain_suffix, delimiter=delimiter)
    files = _files(files)
    if inv is not None:
        member = F.struct(F.coalesce("member", F.lit("")).alias("member"), "encoding")
        found = loadable(inv).groupBy(F.col("path").alias("_path")).agg(F.collect_list(member).alias("encodings"))
        files = files.join(found, F.col("path") == F.col("_path")).drop("_path")
    return files.mapInArrow(body, delimited.RECORD_SCHEMA)


def quoted(name: str) -> str:
    """A column name for use in expressions, whatever characters it has."""
    return f"`{name.replace('`', '``')}`"


def cell(j: int) -> Column:
    return F.element_at(F.col("cells"), j + 1)


def is_long() -> Column:
    return F.col("n_fields") > F.col("width")


def text_rows(recs: DataFrame, columns: list[str]) -> DataFrame:
    """Records as text columns: empty cells NULL, long records left out."""
    cols = {c: F.when(cell(j) != "", cell(j)) for j, c in enumerate(columns)}
    return recs.filter(~is_long()).select(*[v.alias(k) for k, v in cols.items()], "source_file", "row_no")


def typed_ledger_rows(recs: DataFrame, columns: list[str]) -> DataFrame:
    """Ledger records with missing tokens as NULL, typed values and a reject reason.

    ``reason`` is ``fields`` for a record with more fields than its header,
    ``date`` for an unreadable date, ``amount`` for an unreadable or too
    large balance, and NULL for an accepted record.
    """
    text = recs.select(
        "source_file",
        "archive",
        "member",
        "row_no",
        "raw",
        "cells",
        is_long().alias("_long"),
        *[nullify_missing(cell(j)).alias(c) for j, c in enumerate(columns) if c in LEDGER_COLUMNS],
    )
    typed = text.withColumns(
        {
            "_date": parse_date("data"),
            "_opening": parse_decimal_comma("vl_saldo_inicial"),
            "_closing": parse_decimal_comma("vl_saldo_final"),
        }
    )
    bad_date = F.col("data").isNotNull() & F.col("_date").isNull()
    bad_amount = (F.col("vl_saldo_inicial").isNotNull() & F.col("_opening").isNull()) | (
        F.col("vl_saldo_final").isNotNull() & F.col("_closing").isNull()
    )
    reason = F.when(F.col("_long"), F.lit("fields")).when(bad_date, F.lit("date")).when(bad_amount, F.lit("amount"))
    return typed.withColumn("reason", reason)


def accepted_ledger(typed: DataFrame, columns: list[str]) -> DataFrame:
    """Accepted records in the loaded-ledger layout: typed date and balances, text otherwise."""
    extras = [nullify_missing(cell(j)).alias(c) for j, c in enumerate(columns) if c not in LEDGER_COLUMNS]
    return typed.filter(F.col("reason").isNull()).select(
        F.col("_date").alias("data"),
        "reg_ans",
        "cd_conta_contabil",
        "descricao",
        F.col("_opening").alias("vl_saldo_inicial"),
        F.col("_closing").alias("vl_saldo_final"),
        *extras,
        "source_file",
        "row_no",
    )


def rejected_rows(typed: DataFrame) -> DataFrame:
    """Rejected records: source_file, row_no, reason, raw."""
    return typed.filter(F.col("reason").isNotNull()).select("source_file", "row_no", "reason", "raw")


def clean_registry_rows(recs: DataFrame, columns: list[str]) -> DataFrame:
    """Registry batch records: missing tokens NULL, fields cleaned, keyless and long records left out."""
    cols = {c: nullify_missing(cell(j)) for j, c in enumerate(columns)}
    for name, limit in REGISTRY_TEXT_LIMITS.items():
        if name in cols:
            cols[name] = truncate_text(cols[name], limit)
    for name in REGISTRY_INTEGER_COLUMNS:
        if name in cols:
            cols[name] = bounded_int(cols[name])
    key = trim_key(cols["registro_ans"])
    kept = recs.filter(~is_long() & key.isNotNull() & (key != ""))
    return kept.select("source_file", "row_no", *[v.alias(k) for k, v in cols.items()])


def registry_rejects(recs: DataFrame, columns: list[str]) -> DataFrame:
    """Registry records set aside: too many fields, or no registration number."""
    key = trim_key(nullify_missing(cell(columns.index("registro_ans"))))
    reason = F.when(is_long(), F.lit("fields")).when(key.isNull() | (key == ""), F.lit("key"))
    return recs.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "source_file", "row_no", "reason", "raw"
    )
