"""Claims totals kept current from changed archives alone.

The state folder has three logs with one entry per update: the ledger rows
that it read, the archives that it took, and the totals after it.  An update
counts once its totals are written.  Of a statement file, the rows of the
latest update that read it are in force, so replacing rows never rewrites the
ledger.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.ledger import claims_rows, opening_minus_closing, with_quarter
from ledgerlens.plans.ingest import append_new_rejects, parse_archives
from ledgerlens.plans.redelivery import latest_deliveries, typed_ledger
from ledgerlens.session import new_work_dir
from ledgerlens.sources.tables import LEDGER_ARCHIVES, ledger, read_table
from ledgerlens.streaming.versions import committed_epochs, version_path, write_version

KEY = ["reg_ans", "year", "quarter"]
DELIVERY = ["path", "modification_time", "length"]


def claims_sums(rows: DataFrame, sign: int = 1) -> DataFrame:
    """Claims, lines and amounts (lines that add something) per insurer and quarter, as exact numbers."""
    difference = opening_minus_closing()
    claims = (F.coalesce(F.sum(difference), F.lit(0)) * sign).cast("decimal(38,2)")
    return with_quarter(claims_rows(rows)).groupBy(F.col("_key").alias("reg_ans"), "year", "quarter").agg(
        claims.alias("claims"), (F.count(F.lit(1)) * sign).alias("lines"), (F.count(difference) * sign).alias("amounts")
    )


def _log(spark: SparkSession, state: str, name: str) -> DataFrame | None:
    """All entries of a log that belong to finished updates, with their ``_update``."""
    done = committed_epochs(spark, f"{state}/totals")
    if not done:
        return None
    number: Column = F.regexp_extract(F.input_file_name(), r"/epoch=([0-9]+)/", 1).cast("long")
    paths = [version_path(f"{state}/{name}", n) for n in done]
    return spark.read.option("mergeSchema", "true").parquet(*paths).withColumn("_update", number)


def current_ledger(stored: DataFrame, state: str) -> DataFrame:
    """The stored ledger after all finished updates."""
    base, changes = typed_ledger(stored), _log(stored.sparkSession, state, "rows")
    if changes is None:
        return base
    # One row per statement file that an update read.
    latest = changes.groupBy("source_file").agg(F.max("_update").alias("_update"))
    kept = changes.join(latest, ["source_file", "_update"], "left_semi").drop("_update")
    return base.join(latest, "source_file", "left_anti").unionByName(kept, allowMissingColumns=True)


def update_totals(archives: DataFrame, stored: DataFrame, state: str, rejects_path: str) -> DataFrame:
    """Bring the totals in ``state`` up to date with the archives not taken yet, and return them.

    Of archives with one name only the latest delivery counts.  Its members
    are added to the ledger, or replace their rows there.  Only those rows
    are summed, the new ones added and the old ones taken off; the first
    update sums the stored ledger.
    """
    spark = archives.sparkSession
    done = committed_epochs(spark, f"{state}/totals")
    number = done[-1] + 1 if done else 0
    if not done:
        for name, frame in (
            ("rows", typed_ledger(stored).limit(0)), ("archives", archives.select(*DELIVERY).limit(0)), ("totals", claims_sums(stored)),
        ):
            write_version(frame, f"{state}/{name}", number)
        number += 1
    latest = archives.select(*DELIVERY).join(latest_deliveries(archives), "path", "left_semi")
    todo = latest.join(_log(spark, state, "archives"), DELIVERY, "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
    totals = spark.read.parquet(version_path(f"{state}/totals", number - 1))
    if todo.count():
        parsed = parse_archives(archives.join(todo.select("path"), "path", "left_semi"))
        accepted = parsed.accepted
        members = accepted.select("source_file").distinct().persist(StorageLevel.MEMORY_AND_DISK)
        members.count()
        replaced = current_ledger(stored, state).join(members, "source_file", "left_semi")
        changed = totals.unionByName(claims_sums(accepted)).unionByName(claims_sums(replaced, -1))
        sums = changed.groupBy(*KEY).agg(*[F.sum(c).alias(c) for c in ("claims", "lines", "amounts")]).where("lines > 0")
        write_version(accepted, f"{state}/rows", number)
        write_version(todo, f"{state}/archives", number)
        append_new_rejects(parsed.rejects, rejects_path)
        totals = spark.read.parquet(write_version(
            sums.withColumn("claims", F.col("claims").cast("decimal(38,2)")), f"{state}/totals", number
        ))
        for kept in (members, parsed.typed, parsed.inventory):
            kept.unpersist()
    todo.unpersist()
    claims = F.when(F.col("amounts") > 0, F.col("claims").cast("double"))
    return totals.select(*KEY, claims.alias("claims"), "lines")


def update_claims_totals(spark: SparkSession, folder: str, state: str | None = None, rejects_path: str | None = None) -> DataFrame:
    """Claims per insurer and quarter after new and corrected archives, from the changed rows alone."""
    work = new_work_dir(spark, "claims-totals")
    return update_totals(
        read_table(spark, folder, LEDGER_ARCHIVES), ledger(spark, folder), state or f"{work}/state", rejects_path or f"{work}/rejects"
    )
