"""Keeping the history of the registry across deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.history import extend_history, first_versions
from ledgerlens.plans.ingest import REGISTRY_SUFFIX, append_new_rejects, read_registry_batch
from ledgerlens.session import new_work_dir
from ledgerlens.sources.sinks import replace_table
from ledgerlens.sources.tables import REGISTRY_FILES, read_if_exists, read_table, registry


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The versions in a history table, without the rows that name the files it has taken in."""
    return spark.read.parquet(path).where("version > 0")


def update_history(files: DataFrame, stored: DataFrame, history_path: str, rejects_path: str) -> DataFrame:
    """Add what the batch files change to the history at ``history_path``, and return it.

    A history that is not there yet starts with the ``stored`` registry.  The
    table also has a row of version 0 for each file taken in, so the versions
    and the list of files always change together, and no file counts twice.
    """
    spark = files.sparkSession
    before = read_if_exists(spark, history_path)
    files = files.where(F.col("path").endswith(REGISTRY_SUFFIX))
    if before is not None:
        files = files.join(before.where("version = 0").select(F.col("first_file").alias("path")), "path", "left_anti")
        if files.select("path").isEmpty():
            return read_history(spark, history_path)
    history = first_versions(stored) if before is None else before.where("version > 0")
    batch = read_registry_batch(files)
    taken = files.select(F.col("path").alias("first_file"), F.lit(0).alias("version"))
    after = extend_history(history, batch.rows, batch.columns).unionByName(taken, allowMissingColumns=True)
    if before is not None:
        after = after.unionByName(before.where("version = 0"), allowMissingColumns=True)
    replace_table(after, history_path)
    append_new_rejects(batch.rejects, rejects_path)
    batch.inventory.unpersist()
    return read_history(spark, history_path)


def registry_history(spark: SparkSession, folder: str, history_path: str | None = None,
                     rejects_path: str | None = None) -> DataFrame:
    """Every version of each insurer's registry record, with the files that began and ended it."""
    work = new_work_dir(spark, "registry-history")
    return update_history(
        read_table(spark, folder, REGISTRY_FILES), registry(spark, folder),
        history_path or f"{work}/history", rejects_path or f"{work}/rejects",
    )
