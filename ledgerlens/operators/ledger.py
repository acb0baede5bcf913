"""Typed views of the stored text ledger.

The stored ledger keeps every cell as the text its file had.  The operators
here add typed columns next to the text ones, with built-in expressions only,
so the parse stays in whole-stage code generation and the Parquet scan only
reads the columns a query needs.

Typed column names used throughout the library:

``_key``      registration number trimmed of spaces
``_date``     statement date
``_opening``  opening balance, decimal(18,2)
``_closing``  closing balance, decimal(18,2)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.cleaning import parse_date, parse_decimal_comma, trim_key
from ledgerlens.functions.periods import quarter_index
from ledgerlens.functions.text import is_claims_account

TEXT_COLUMNS = (
    "data",
    "reg_ans",
    "cd_conta_contabil",
    "descricao",
    "vl_saldo_inicial",
    "vl_saldo_final",
)


def _typed_or_parsed(df: DataFrame, name: str, parser) -> Column:
    kind = dict(df.dtypes)[name]
    return F.col(name) if kind != "string" else parser(F.col(name))


def with_typed_values(ledger: DataFrame) -> DataFrame:
    """Add ``_key``, ``_date``, ``_opening`` and ``_closing``.

    Accepts the stored text ledger or an already typed one (a loaded table
    whose ``data`` is a date and whose balances are decimals).
    """
    return ledger.withColumns(
        {
            "_key": trim_key("reg_ans"),
            "_date": _typed_or_parsed(ledger, "data", parse_date),
            "_opening": _typed_or_parsed(ledger, "vl_saldo_inicial", parse_decimal_comma),
            "_closing": _typed_or_parsed(ledger, "vl_saldo_final", parse_decimal_comma),
        }
    )


def with_quarter(df: DataFrame, date_col: str = "_date") -> DataFrame:
    """Add ``year``, ``quarter`` and ``_qidx`` (a consecutive quarter number)."""
    d = F.col(date_col)
    return df.withColumns({"year": F.year(d), "quarter": F.quarter(d)}).withColumn(
        "_qidx", quarter_index(F.col("year"), F.col("quarter"))
    )


def claims_rows(ledger: DataFrame) -> DataFrame:
    """Ledger rows on medical-hospital claims accounts with a readable date."""
    typed = with_typed_values(ledger.filter(is_claims_account("descricao")))
    return typed.filter(F.col("_date").isNotNull())


def dated_rows(ledger: DataFrame) -> DataFrame:
    """Ledger rows of any account with a readable date."""
    return with_typed_values(ledger).filter(F.col("_date").isNotNull())


def opening_minus_closing() -> Column:
    """Claims expense of one row; NULL when either balance is missing."""
    return F.col("_opening") - F.col("_closing")


def closing_minus_opening() -> Column:
    """Balance increase of one row; NULL when either balance is missing."""
    return F.col("_closing") - F.col("_opening")


def parse_ledger_values(ledger: DataFrame) -> DataFrame:
    """The stored ledger with typed date and balances and trimmed keys.

    One row per input row, repeats kept.  Unreadable dates and balances, and
    missing-value tokens, become NULL.
    """
    typed = with_typed_values(ledger)
    return typed.select(
        F.col("_date").alias("data"),
        F.col("_key").alias("reg_ans"),
        "cd_conta_contabil",
        "descricao",
        F.col("_opening").alias("vl_saldo_inicial"),
        F.col("_closing").alias("vl_saldo_final"),
        "source_file",
        "row_no",
    )


def by_record(ledger: DataFrame) -> DataFrame:
    """The same rows with all copies of a record (source_file, row_no) in one partition.

    Records rarely repeat, so grouping them before the shuffle saves nothing
    and makes each task hold its whole input split.
    """
    return ledger.repartition("source_file", "row_no")


def dedupe_reloaded(ledger: DataFrame) -> DataFrame:
    """One row per (source_file, row_no).

    Loading a file twice leaves identical copies under the same file and
    record number; lines a file itself repeats have other record numbers and
    are all kept.  Idempotent.
    """
    return by_record(ledger).dropDuplicates(["source_file", "row_no"])


def ranking_layout(ledger: DataFrame) -> DataFrame:
    """The ledger typed for the rankings: raw key kept, with year and quarter columns.

    Dates and balances are typed once; ``reg_ans`` stays as stored, so a
    ranking over this layout groups padded keys apart exactly as over the
    text ledger.  Written partitioned by year and quarter, it lets a period
    ranking read only the partitions its period touches.
    """
    typed = with_typed_values(ledger)
    return typed.select(
        F.col("_date").alias("data"),
        "reg_ans",
        "cd_conta_contabil",
        "descricao",
        F.col("_opening").alias("vl_saldo_inicial"),
        F.col("_closing").alias("vl_saldo_final"),
        "source_file",
        "row_no",
        F.year("_date").alias("year"),
        F.quarter("_date").alias("quarter"),
    )
