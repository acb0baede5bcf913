"""Every version of each insurer's registry record, and the one valid at a date.

A file's records change a key's record once: each column takes the last value
that the file supplies for it, and columns it does not supply are carried
forward.  A key gets a new version only when something differs afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.cleaning import trim_key
from ledgerlens.operators.ingest import quoted
from ledgerlens.operators.ledger import with_typed_values
from ledgerlens.operators.registry import registry_current

HISTORY_COLUMNS = ("registro_ans", "version", "first_file", "next_file")


def first_versions(registry: DataFrame) -> DataFrame:
    """The history of a registry before any file: its current rows, each as version 1."""
    none = F.lit(None).cast("string")
    start = {"version": F.lit(1), "first_file": none, "next_file": none}
    current = registry_current(registry).drop("id").withColumns(start)
    return current.select(*HISTORY_COLUMNS, *[quoted(c) for c in current.columns if c not in HISTORY_COLUMNS])


def extend_history(history: DataFrame, batch: DataFrame, columns: list[str]) -> DataFrame:
    """The history after the files of a batch, applied in path order.

    ``batch`` has cleaned records with ``source_file``, ``row_no`` and the
    names of the ``supplied`` columns; ``columns`` are its data columns.  At
    most one row per key and file is compared, whatever number of records a
    file has for a key.
    """
    known = [c for c in history.columns if c not in HISTORY_COLUMNS]
    values = known + [c for c in columns if c not in known and c != "registro_ans"]

    def given(name: str) -> Column:
        """The last value that a file supplies, in a struct; NULL if it supplies none."""
        if name not in columns:
            return F.max(F.lit(None).cast("struct<v: string>"))
        row = F.when(F.array_contains("supplied", name), F.col("row_no"))
        return F.max_by(F.struct(F.col(quoted(name)).alias("v")), row)

    changes = batch.groupBy(trim_key("registro_ans").alias("registro_ans"), F.col("source_file").alias("first_file")).agg(
        *[given(c).alias(f"_{i}") for i, c in enumerate(values)]
    ).withColumn("version", F.lit(None).cast("int"))
    old = [F.struct((F.col(quoted(c)) if c in known else F.lit(None).cast("string")).alias("v")) for c in values]
    current = history.where("next_file is null").select(
        "registro_ans", "first_file", *[v.alias(f"_{i}") for i, v in enumerate(old)], "version"
    )
    # The version that a key has comes first, whichever file began it.
    order = [F.col("version").isNull(), F.col("first_file")]
    so_far = Window.partitionBy("registro_ans").orderBy(*order)
    record = F.struct(*[F.last(f"_{i}", ignorenulls=True).over(so_far)["v"].alias(f"_{i}") for i in range(len(values))])
    states = current.unionByName(changes).select("registro_ans", "first_file", "version", record.alias("record"))
    before = F.lag(F.struct("record")).over(so_far)
    changed = states.withColumn("new", before.isNull() | ~F.col("record").eqNullSafe(before["record"])).where("new")
    numbered = changed.select(
        "registro_ans",
        (F.coalesce(F.first("version").over(so_far), F.lit(1)) + F.row_number().over(so_far) - 1).cast("int").alias("version"),
        "first_file", F.lead("first_file").over(so_far).alias("next_file"),
        *[F.col(f"record._{i}").alias(c) for i, c in enumerate(values)],
    )
    return history.where("next_file is not null").unionByName(numbered, allowMissingColumns=True)


def label_by_date(ledger: DataFrame, history: DataFrame, effective: DataFrame) -> DataFrame:
    """Every ledger line with the version, cnpj and razao_social that were valid at its statement date.

    ``effective`` gives the date from which each ``file`` of the history holds.
    A version holds from the date of the file that began it (always before, if
    none did) up to the day before the next one's.  Versions do not overlap,
    so each line meets one at most and is kept once, also without a date or key.
    """
    begins = effective.select(F.col("file").alias("first_file"), F.col("date").alias("_from"))
    ends = effective.select(F.col("file").alias("next_file"), F.col("date").alias("_until"))
    versions = history.join(begins, "first_file", "left").join(ends, "next_file", "left").select(
        trim_key("registro_ans").alias("_version_key"), "_from", "_until", "version", "cnpj", "razao_social"
    )
    holds = (F.col("_from").isNull() | (F.col("_date") >= F.col("_from"))) & (
        F.col("_until").isNull() | (F.col("_date") < F.col("_until"))
    )
    lines = with_typed_values(ledger).select("source_file", "row_no", F.col("_date"), "reg_ans", "_key")
    same = (F.col("_key") == F.col("_version_key")) & F.col("_date").isNotNull() & holds
    return lines.join(versions, same, "left").select(
        "source_file", "row_no", F.col("_date").alias("data"), "reg_ans", "version", "cnpj", "razao_social"
    )
