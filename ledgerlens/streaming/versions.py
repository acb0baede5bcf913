"""Versioned result tables and change logs written once per micro-batch.

``foreachBatch`` runs at least once per epoch: after a failure the same epoch
may run again.  Writing each epoch's full result to its own folder,
``<base>/epoch=<n>``, with overwrite makes a re-run replace its own output,
so the table is never counted twice.  The current version is the committed
folder (one with a ``_SUCCESS`` marker) with the highest epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def committed_epochs(spark: SparkSession, base: str) -> list[int]:
    """Epochs with a committed version under ``base``, ascending."""
    fs, root = _fs(spark, base)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("epoch="):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def version_path(base: str, epoch: int) -> str:
    return f"{base.rstrip('/')}/epoch={epoch}"


def latest_before(spark: SparkSession, base: str, epoch: int | None = None) -> str | None:
    """Path of the newest committed version older than ``epoch`` (any, when None)."""
    epochs = [e for e in committed_epochs(spark, base) if epoch is None or e < epoch]
    return version_path(base, epochs[-1]) if epochs else None


def write_version(df: DataFrame, base: str, epoch: int) -> str:
    path = version_path(base, epoch)
    df.write.mode("overwrite").parquet(path)
    return path


def read_current(spark: SparkSession, base: str) -> DataFrame | None:
    path = latest_before(spark, base)
    return None if path is None else spark.read.parquet(path)


def read_latest(spark: SparkSession, base: str, keys: list[str]) -> DataFrame | None:
    """Current rows of a change log: for each key, the row of the highest epoch.

    A change log holds, per epoch, only the rows that changed in that
    micro-batch (``<base>/epoch=<n>``).  Keys compare NULL-safely.
    """
    from pyspark.sql import functions as F

    epochs = committed_epochs(spark, base)
    if not epochs:
        return None
    changes = spark.read.parquet(*[version_path(base, e) for e in epochs]).withColumn(
        "_epoch", F.regexp_extract(F.input_file_name(), r"/epoch=([0-9]+)/", 1).cast("long")
    )
    values = [c for c in changes.columns if c not in keys and c != "_epoch"]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "_epoch").alias("_row"))
    return latest.select(*keys, "_row.*")
