"""Delivered files in a landing folder, as a binary-file listing.

``scan_folder`` returns the same layout as the stored delivery tables
(``path``, ``modification_time``, ``length``, ``content``), so the loads run
unchanged on a folder of files.  File contents are read by Spark's
``binaryFile`` source on the executors; only file names reach the driver,
as with any file scan.  Zero-byte files, which ``binaryFile`` skips, are
added back with empty content so that an empty archive is reported instead
of silently ignored.  So are files whose name starts with an underscore or a
dot: Spark takes those for hidden, so they are read from copies with plain
names.  A missing folder, or one without matching files, gives
an empty listing.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import new_work_dir

HIDDEN = ("_", ".")
LISTING_SCHEMA = "path string, modification_time timestamp_ntz, length long, content binary"


def _list(spark: SparkSession, folder: str, suffix: str) -> list[tuple[str, int, int]]:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isFile() and name.endswith(suffix):
            out.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return out


def _literal(path: str) -> str:
    """A pattern that matches only this path."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def _read_hidden(spark: SparkSession, entries: list[tuple[str, int, int]]) -> DataFrame:
    """Files that Spark would pass over, by way of numbered copies in the shared work folder."""
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    copies = new_work_dir(spark, "hidden-files")
    for number, (path, _, _) in enumerate(entries):
        source, target = hadoop.Path(path), hadoop.Path(f"{copies}/{number}")
        hadoop.FileUtil.copy(source.getFileSystem(conf), source, target.getFileSystem(conf), target, False, conf)
    names = spark.createDataFrame([(n, p, m) for n, (p, _, m) in enumerate(entries)], "number int, original string, millis long")
    number = F.element_at(F.split("path", "/"), -1).cast("int")
    read = spark.read.format("binaryFile").load(copies).withColumn("number", number)
    return read.join(F.broadcast(names), "number").select(
        F.col("original").alias("path"), F.timestamp_millis("millis").cast("timestamp_ntz").alias("modification_time"),
        "length", "content",
    )


def scan_folder(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Files directly in ``folder`` whose name ends with ``suffix`` (case-sensitive)."""
    entries = _list(spark, folder, suffix)
    empty = spark.createDataFrame([], LISTING_SCHEMA)
    hidden = [e for e in entries if e[1] > 0 and e[0].rsplit("/", 1)[-1].startswith(HIDDEN)]
    readable = [p for p, n, _ in entries if n > 0 and not p.rsplit("/", 1)[-1].startswith(HIDDEN)]
    parts = [_read_hidden(spark, hidden)] if hidden else []
    if readable:
        read = spark.read.format("binaryFile").load([_literal(p) for p in readable])
        parts.append(
            read.select(
                "path",
                F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
                "length",
                "content",
            )
        )
    zero = [(p, m) for p, n, m in entries if n == 0]
    if zero:
        rows = spark.createDataFrame(zero, "path string, millis long")
        parts.append(
            rows.select(
                "path",
                F.timestamp_millis("millis").cast("timestamp_ntz").alias("modification_time"),
                F.lit(0).cast("long").alias("length"),
                F.lit(b"").cast("binary").alias("content"),
            )
        )
    out = empty
    for part in parts:
        out = out.unionByName(part)
    return out
