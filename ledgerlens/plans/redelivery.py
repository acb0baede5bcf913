"""Archives that are delivered again: replacing what the ledger has of them.

A load skips an archive whose name the ledger knows.  The jobs here take just
those, so that a corrected filing replaces the rows of the one before it,
member by member.  A redelivery that cannot be read replaces nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import ingest
from ledgerlens.operators.ledger import with_typed_values
from ledgerlens.plans.ingest import (
    append_new_rejects,
    archive_file_name,
    loaded_archive_names,
    parse_archives,
    run_ledger_load,
)
from ledgerlens.plans.manifest import update_manifest
from ledgerlens.session import new_work_dir
from ledgerlens.sources.sinks import replace_table
from ledgerlens.sources.tables import LEDGER_ARCHIVES, ledger, read_if_exists, read_table

#: The column that some statement files add to the ledger's own.
SENT_AT = "dt_envio"


def loaded_archive_manifest(spark: SparkSession, folder: str, loaded_path: str | None = None,
                            rejects_path: str | None = None) -> DataFrame:
    """Load the new archives, skipping those in the manifest, and return the manifest afterwards."""
    work = new_work_dir(spark, "manifest")
    loaded_path = loaded_path or f"{work}/ledger_loaded"
    stored = ledger(spark, folder)
    run_ledger_load(spark, read_table(spark, folder, LEDGER_ARCHIVES), stored, loaded_path, rejects_path or f"{work}/rejects")
    return update_manifest(spark, stored, loaded_path).select("archive", "run", "rows", "loaded_at")


def latest_deliveries(archives: DataFrame) -> DataFrame:
    """The ``path`` and ``_archive`` name of each ZIP archive's latest delivery; of equally late ones, the largest path."""
    zips = archives.where(F.col("path").endswith(".zip"))
    latest = F.max_by("path", F.struct("modification_time", "path")).alias("path")
    return zips.groupBy(archive_file_name(F.col("path")).alias("_archive")).agg(latest)


def redelivered_archives(archives: DataFrame, loaded_names: DataFrame) -> DataFrame:
    """The latest delivery of each archive whose name is among the ``_archive`` names."""
    paths = latest_deliveries(archives).join(loaded_names, "_archive", "left_semi").select("path")
    # Kept so that Spark knows how few they are, and leaves the archives' contents where they are.
    paths = paths.persist(StorageLevel.MEMORY_AND_DISK)
    paths.count()
    return archives.join(paths, "path", "left_semi")


def typed_ledger(stored: DataFrame) -> DataFrame:
    """The ledger with typed date and balances, and every other cell as it is stored."""
    typed = with_typed_values(stored)
    values = {"data": "_date", "vl_saldo_inicial": "_opening", "vl_saldo_final": "_closing"}
    return typed.select(*[F.col(values.get(c, ingest.quoted(c))).alias(c) for c in stored.columns])


def reload_archives(archives: DataFrame, stored: DataFrame, ledger_path: str, rejects_path: str) -> DataFrame:
    """Replace the ledger rows of redelivered members, and make the result the table at ``ledger_path``.

    A member with an accepted record replaces all rows with its
    ``source_file``.  The ledger is read and written once, without a shuffle,
    and only if something is replaced or the table is not there yet.  The
    table that it replaces may be the one that ``stored`` reads.
    """
    parsed = parse_archives(redelivered_archives(archives, loaded_archive_names(stored)))
    append_new_rejects(parsed.rejects, rejects_path)
    members = parsed.accepted.select("source_file").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    current = read_if_exists(stored.sparkSession, ledger_path)
    if members.count() or current is None:
        kept = typed_ledger(stored).join(members, "source_file", "left_anti")
        after = kept.unionByName(parsed.accepted, allowMissingColumns=True)
        if SENT_AT not in after.columns:
            after = after.withColumn(SENT_AT, F.lit(None).cast("string"))
        others = [ingest.quoted(c) for c in after.columns if c not in (*ingest.LEDGER_COLUMNS, "source_file", "row_no")]
        current = replace_table(after.select(*ingest.LEDGER_COLUMNS, *others, "source_file", "row_no"), ledger_path)
    for kept_table in (members, parsed.typed, parsed.inventory):
        kept_table.unpersist()
    return current


def reload_redelivered_archives(spark: SparkSession, folder: str, ledger_path: str | None = None,
                                rejects_path: str | None = None) -> DataFrame:
    """The whole ledger after corrected archives replaced what it had of them.

    ``ledger_path`` is the ledger that is replaced; where there is none yet, it is made from the folder's.
    """
    work = new_work_dir(spark, "reload")
    ledger_path = ledger_path or f"{work}/ledger"
    stored = read_if_exists(spark, ledger_path)
    return reload_archives(
        read_table(spark, folder, LEDGER_ARCHIVES), ledger(spark, folder) if stored is None else stored,
        ledger_path, rejects_path or f"{work}/rejects",
    )
