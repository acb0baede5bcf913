"""Recovering rejected ledger rows whose dates and balances are readable under wider rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.cleaning import DATE_FORMATS, is_missing, parse_date, parse_decimal_comma, parse_written_amount
from ledgerlens.operators.ledger import TEXT_COLUMNS
from ledgerlens.operators.quality import raw_line, row_defects
from ledgerlens.plans.ingest import append_new_rejects, loaded_archive_names, new_archives, parse_archives
from ledgerlens.session import new_work_dir
from ledgerlens.sources.sinks import append_new_rows, as_rejects
from ledgerlens.sources.tables import LEDGER_ARCHIVES, ledger, read_table

ROW = [*TEXT_COLUMNS, "source_file", "row_no"]


def with_wider_values(rejected: DataFrame) -> DataFrame:
    """Rejected text rows with typed date and balances, and ``_repaired``: whether all three now read or are missing.

    What the usual rules read stays as they read it.
    """
    values = {"data": parse_date("data", (*DATE_FORMATS, "yyyy/M/d"))} | {
        c: F.coalesce(parse_decimal_comma(c), F.when(~is_missing(c), parse_written_amount(c)))
        for c in ("vl_saldo_inicial", "vl_saldo_final")
    }
    reads = [is_missing(c) | value.isNotNull() for c, value in values.items()]
    return rejected.withColumns(values | {"_repaired": reads[0] & reads[1] & reads[2]})


def repair_rejected_rows(
    spark: SparkSession, folder: str, typed_path: str | None = None, rejects_path: str | None = None
) -> DataFrame:
    """Rejected rows of the stored ledger, and of archives still to load, that wider rules can read.

    They are added to the typed ledger at ``typed_path``; the others go to the
    rejects table.  Rows that are there already are not added again.
    """
    work = new_work_dir(spark, "repairs")
    stored = ledger(spark, folder)
    archives = new_archives(read_table(spark, folder, LEDGER_ARCHIVES), loaded_archive_names(stored))
    parsed = parse_archives(archives)
    rejected = row_defects(stored).where("reason is not null").select(*ROW, "reason", raw_line().alias("raw")).unionByName(
        parsed.typed.where("reason in ('date', 'amount')").select(*ROW, "reason", "raw")
    )
    with_wider_values(rejected).write.parquet(f"{work}/rows")
    parsed.typed.unpersist()
    parsed.inventory.unpersist()
    rows = spark.read.parquet(f"{work}/rows")
    repaired = rows.where("_repaired").select(*ROW)
    append_new_rows(repaired, typed_path or f"{work}/ledger", key=["source_file", "row_no"], keep_repeats=True)
    left = rows.where("not _repaired").select("source_file", "row_no", "reason", "raw")
    append_new_rejects(as_rejects(left, "row"), rejects_path or f"{work}/rejects")
    return repaired
