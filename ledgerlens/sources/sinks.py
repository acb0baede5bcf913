"""Writing tables: rejects, replaced tables and partitioned tables.

Tables are Parquet folders.  Without a transactional table format, a
replacement is written to a new folder and becomes current once the write
has finished; readers of the old folder are never disturbed, and a failed
write leaves the old folder current.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.tables import read_if_exists

REJECTS_SCHEMA = "source_file string, row_no long, stage string, reason string, raw string"


def as_rejects(df: DataFrame, stage: str) -> DataFrame:
    """Rows in the rejects layout: source_file, row_no, stage, reason, raw."""
    cols = set(df.columns)
    return df.select(
        F.col("source_file").cast("string"),
        (F.col("row_no") if "row_no" in cols else F.lit(None)).cast("long").alias("row_no"),
        F.lit(stage).alias("stage"),
        F.col("reason").cast("string"),
        (F.col("raw") if "raw" in cols else F.lit(None)).cast("string").alias("raw"),
    )


def append_rejects(df: DataFrame, path: str, stage: str) -> None:
    """Append rejected files or rows to the rejects table at ``path``."""
    as_rejects(df, stage).write.mode("append").parquet(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite",
                rebalance: bool = False, spread_by: list[str] | None = None) -> None:
    """Write a Parquet table, optionally partitioned.

    Rows are written from the partitions they are in: each task sorts its
    rows by the partition columns and writes one file per table partition it
    holds, with no shuffle.  Ledger input splits each hold one statement
    file, which is one quarter plus a few restated lines, so this gives few
    files per partition.  ``rebalance=True`` asks adaptive execution to
    regroup rows by the partition columns first (one shuffle of the written
    rows; a partition holding most rows is split across tasks), for inputs
    whose splits mix many partitions.

    Either way a task may hold a whole input split.  With ``spread_by``, columns that tell rows apart, rows are first dealt out in
    ranges of the partition columns and these: tasks get even shares however
    large a split or a table partition is, and few files come of each.
    """
    if partition_by and spread_by:
        df = df.repartitionByRange(*partition_by, *spread_by)
    writer_df = df.hint("rebalance", *partition_by) if (partition_by and rebalance) else df
    writer = writer_df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def create_text_table(spark, path: str, text_columns: list[str], typed: dict[str, str] | None = None) -> DataFrame:
    """The table at ``path``, created empty first when absent.

    A new table has the typed columns (name to SQL type) followed by one
    nullable text column per name; an existing one is returned as it is.
    """
    existing = read_if_exists(spark, path)
    if existing is not None:
        return existing
    fields = [f"`{name}` {kind}" for name, kind in (typed or {}).items()]
    fields += [f"`{name}` string" for name in text_columns if name not in (typed or {})]
    spark.createDataFrame([], ", ".join(fields)).write.mode("ignore").parquet(path)
    return spark.read.parquet(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Make ``df`` the table at ``path`` and return it; ``df`` may read the table that it replaces.

    The new table is written beside the old one and takes its name once it is
    complete.  The old one stays, named ``<path>.replaced-<id>``.
    """
    spark = df.sparkSession
    path, run = path.rstrip("/"), uuid.uuid4().hex[:12]
    df.write.parquet(f"{path}.new-{run}")
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = at(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(at(path)) and not files.rename(at(path), at(f"{path}.replaced-{run}")):
        raise RuntimeError(f"{path} could not be renamed; the new table is in {path}.new-{run}")
    if not files.rename(at(f"{path}.new-{run}"), at(path)):
        raise RuntimeError(f"{path}.new-{run} could not be renamed to {path}")
    spark.catalog.refreshByPath(path)
    return spark.read.parquet(path)


def append_new_rows(df: DataFrame, path: str, key: list[str] | None = None, keep_repeats: bool = False) -> None:
    """Append ``df`` to the table at ``path``, by column name.

    Without ``key`` it is a plain append.  With ``key``, only the first row
    per key is kept and keys already in the table are left out (NULL keys
    compare equal), so appending the same rows twice adds them once.
    ``keep_repeats`` keeps all rows of a key that the table does not have.
    """
    spark = df.sparkSession
    out = df
    if key:
        if not keep_repeats:
            out = out.dropDuplicates(key)
        existing = read_if_exists(spark, path)
        if existing is not None:
            cond = None
            for k in key:
                term = out[k].eqNullSafe(existing[k])
                cond = term if cond is None else cond & term
            out = out.join(existing.select(*key), cond, "left_anti")
    out.write.mode("append").parquet(path)
