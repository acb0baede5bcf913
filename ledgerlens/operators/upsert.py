"""Keyed upsert of registry batches, expressed as one aggregation and one join.

Applying records one after another, in file order, has a simple end state:
for every key and column, the value of the last record with that key whose
file supplied the column; columns no record supplied keep their stored value
(or NULL in a row the batch created).  That end state is computed in
parallel:

* records get a sequence (source_file, row_no); per key and column the value
  of the highest sequence among records supplying the column is taken with
  ``max_by`` (a map-side partial aggregate, so a key repeated across many
  records costs one row per map task);
* the per-key updates are outer-joined to the stored rows on the trimmed
  key: matched rows take the supplied columns, and keys the registry did not
  have become new rows, with consecutive ids above the previous maximum in
  order of their first record.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.cleaning import trim_key


def _named(name: str, prefix: str = "") -> F.Column:
    """The column of that name, whatever characters a file's header gave it."""
    return F.col(f"`{prefix}{name.replace('`', '``')}`")


def _order_key() -> F.Column:
    return F.struct(F.col("source_file"), F.col("row_no"))


def per_key_updates(batch: DataFrame, columns: list[str]) -> DataFrame:
    """One row per trimmed key: for each column, a struct holding the last supplied value.

    The struct is NULL when no record of the key supplied the column, and
    holds NULL when the last supplier gave NULL.
    """
    seq = _order_key()
    aggs = [F.min(seq).alias("_first")]
    for c in columns:
        supplied_seq = F.when(F.array_contains("supplied", c), seq)
        aggs.append(F.max_by(F.struct(_named(c).alias("v")), supplied_seq).alias(f"_u_{c}"))
    return batch.groupBy(trim_key("registro_ans").alias("_key")).agg(*aggs)


def upsert_registry(registry: DataFrame, batch: DataFrame, columns: list[str]) -> DataFrame:
    """The registry after applying ``batch`` (cleaned records with ``supplied``).

    ``columns`` are the batch's data columns; the result has the registry's
    columns followed by new ones, with NULL where a row never had them.
    """
    return upsert_plan(registry, batch, columns)[0]


def upsert_plan(registry: DataFrame, batch: DataFrame, columns: list[str],
                keep_join: bool = False) -> tuple[DataFrame, DataFrame | None]:
    """:func:`upsert_registry`, optionally keeping the stored-to-update join.

    With ``keep_join`` the outer join feeding both the updated and the new
    rows is persisted and returned, so the caller computes it once and
    unpersists it after writing the result.
    """
    updates = per_key_updates(batch, columns)
    out_columns = list(registry.columns) + [c for c in columns if c not in registry.columns]

    def merged(c: str) -> F.Column:
        old = _named(c) if c in registry.columns else F.lit(None).cast("string")
        if c not in columns:
            return old
        upd = _named(c, "_u_")
        return F.when(upd.isNotNull(), upd["v"]).otherwise(old)

    keyed = registry.withColumn("_rkey", trim_key("registro_ans")).withColumn("_stored", F.lit(True))
    # One outer join: stored rows with their key's update (if any), plus one
    # row for each updated key the registry does not have yet.
    both = keyed.join(updates, keyed["_rkey"] == updates["_key"], "full_outer")
    if keep_join:
        both = both.persist(StorageLevel.MEMORY_AND_DISK)
    existing = both.filter(F.col("_stored").isNotNull()).select(
        *[merged(c).alias(c) if c != "id" else F.col("id") for c in out_columns]
    )
    fresh = both.filter(F.col("_stored").isNull()).select("_key", "_first", *[_named(c, "_u_") for c in columns])
    max_id = registry.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    numbered = number_in_load_order(fresh)
    new_rows = numbered.select(
        *[
            (max_id + F.col("_n")).cast("long").alias("id")
            if c == "id"
            else _named(c, "_u_")["v"].alias(c)
            if c in columns
            else F.lit(None).cast("string").alias(c)
            for c in out_columns
        ]
    )
    return existing.unionByName(new_rows), (both if keep_join else None)


def number_in_load_order(fresh: DataFrame) -> DataFrame:
    """Number new keys 1, 2, ... in the order of their first record (file, then record).

    Keys are counted per file (one row per file), the files' offsets are
    summed in path order over that small per-file table, and keys are
    numbered inside their own file with a window partitioned by file, so no
    step gathers every new key into one task.
    """
    first = fresh.withColumns({"_file": F.col("_first.source_file"), "_row": F.col("_first.row_no")})
    per_file = first.groupBy("_file").agg(F.count(F.lit(1)).alias("_keys"))
    # One row per delivered file of the batch.
    offsets = per_file.select(
        "_file",
        F.coalesce(
            F.sum("_keys").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    within = F.row_number().over(Window.partitionBy("_file").orderBy("_row", "_key"))
    return first.join(offsets, "_file").withColumn("_n", F.col("_offset") + within)


def registry_changes(registry: DataFrame, batch: DataFrame, columns: list[str]) -> DataFrame:
    """Stored values each incoming record would change, compared with the registry as given."""
    compared = [c for c in columns if c in registry.columns and c != "registro_ans"]
    stored = registry.select(
        "id", trim_key("registro_ans").alias("_rkey"), *[_named(c).alias(f"_old_{c}") for c in compared]
    )
    incoming = batch.withColumn("_key", trim_key("registro_ans"))
    pairs = incoming.join(stored, incoming["_key"] == stored["_rkey"])
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                _named(c, "_old_").cast("string").alias("old_value"),
                _named(c).cast("string").alias("new_value"),
                F.array_contains("supplied", c).alias("_supplied"),
            )
            for c in compared
        ]
    )
    exploded = pairs.select("source_file", "row_no", "id", F.explode(cells).alias("_c")).select(
        "source_file", "row_no", "id", "_c.*"
    )
    changed = exploded.filter(F.col("_supplied") & ~F.col("old_value").eqNullSafe(F.col("new_value")))
    return changed.drop("_supplied")
