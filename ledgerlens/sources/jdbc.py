"""Copying a table to a relational database and reading it back in parallel.

The registry service historically kept its tables in a relational database.
``export_table`` replaces a database table with a DataFrame's rows through
Spark's JDBC writer (every executor writes its own partition in batches), and
``read_table_by_range`` reads it back split into ranges of a numeric key, one
query per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def export_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                 batch_size: int = 10000) -> None:
    """Replace ``table`` with the rows of ``df``; text columns stay text, NULL stays NULL."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode="overwrite", properties=props)


def read_table_by_range(spark: SparkSession, url: str, table: str, key: str, partitions: int,
                        bounds: tuple[int, int], properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel queries over ranges of ``key``."""
    low, high = bounds
    return spark.read.jdbc(
        url, table, column=key, lowerBound=low, upperBound=max(high, low + 1), numPartitions=partitions,
        properties=dict(properties or {}),
    )


def round_trip(df: DataFrame, url: str, table: str, key: str = "id", partitions: int = 8,
               properties: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` to the database table and return it as read back by key ranges."""
    bounds_row = df.agg(F.min(key), F.max(key)).first()
    bounds = (int(bounds_row[0] or 0), int(bounds_row[1] or 0))
    export_table(df, url, table, properties)
    back = read_table_by_range(df.sparkSession, url, table, key, partitions, bounds, properties)
    return back.select(*df.columns)
