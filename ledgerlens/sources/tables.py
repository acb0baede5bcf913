"""Reading the stored tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

LEDGER = "ledger_lines"
REGISTRY = "insurers"
LEDGER_ARCHIVES = "ledger_archives"
REGISTRY_FILES = "registry_files"
INDEX_PAGES = "index_pages"
LANDED_FILES = "landed_files"
SEARCH_REQUESTS = "search_requests"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """All rows and columns of a stored table; Spark prunes what a plan does not use."""
    return spark.read.parquet(table_path(folder, name))


def ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LEDGER)


def registry(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REGISTRY)


def read_if_exists(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def committed_runs(spark: SparkSession, loaded_path: str) -> dict[str, int]:
    """Run folders of the loaded-ledger table whose write finished, with the time in milliseconds.

    A run that failed while committing may have left some files; it is
    ignored, so its archives count as not loaded and are loaded again.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(loaded_path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return {}
    runs = {}
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("load_run="):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                runs[status.getPath().toString()] = fs.getFileStatus(marker).getModificationTime()
    return dict(sorted(runs.items()))


def read_committed_runs(spark: SparkSession, loaded_path: str, runs: list[str] | None = None) -> DataFrame | None:
    """Committed runs of the loaded-ledger table (all, or some run folders), with ``load_run``, ``statement_year`` and ``statement_quarter`` columns."""
    runs = list(committed_runs(spark, loaded_path)) if runs is None else runs
    if not runs:
        return None
    try:
        return spark.read.option("mergeSchema", "true").option("basePath", loaded_path).parquet(*runs)
    except AnalysisException as exc:
        if "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
