"""Ordering helpers: top-k, ranks within groups and a distributed global rank."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_desc_then_keys(value: str, keys: list[str]) -> list[Column]:
    """Value descending with NULL first, then the keys ascending with NULL last."""
    return [F.col(value).desc_nulls_first()] + [F.col(k).asc_nulls_last() for k in keys]


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``.

    ``orderBy`` followed by ``limit`` plans as ``TakeOrderedAndProject``: each
    partition keeps its own k best rows and only those reach the final merge,
    so no full sort or single-task shuffle of the input happens.
    """
    return df.orderBy(*order).limit(k)


def rank_within(df: DataFrame, partition: list[str], order: list[Column], name: str = "rank",
                k: int | None = None) -> DataFrame:
    """1-based position within each partition group; optionally only the first ``k``.

    ``row_number() <= k`` is planned with a partial window group limit before
    the shuffle, so each map task sends at most ``k`` rows per group.
    """
    window = Window.partitionBy(*partition).orderBy(*order)
    ranked = df.withColumn(name, F.row_number().over(window))
    if k is not None:
        ranked = ranked.filter(F.col(name) <= k)
    return ranked


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """1-based position of every row in one total order, computed in parallel.

    A window with no partition would pull every row into one task.  Instead
    the rows are range-partitioned and sorted (``orderBy``), each partition
    counts its rows, and a row's rank is the number of rows in earlier
    partitions plus its place inside its own partition.  Only one count per
    partition is broadcast back.  ``order`` must be a total order (unique
    keys as tie-breakers): the sort is then deterministic, so a recomputed
    partition gets the same rows and positions, and the sorted frame is only
    kept (memory, spilling to disk) to avoid sorting twice.
    """
    sorted_df = (
        df.orderBy(*order)
        .withColumns({"_pid": F.spark_partition_id(), "_mono": F.monotonically_increasing_id()})
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_pid", "_offset")
    # one row per partition of the sorted frame: bounded by the partition count
    ranked = sorted_df.join(F.broadcast(offsets), "_pid").withColumn(
        name,
        (F.col("_offset") + (F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33)) + 1).cast("int"),
    )
    return ranked.drop("_pid", "_mono", "_offset")
