"""Insurer rankings by balance movement, labelled from the registry.

One function serves the three published rankings: the claims rankings
(opening minus closing on claims accounts, over the trailing months or the
previous quarter) and the expense ranking (closing minus opening on all
accounts, over the previous year).  Direction, account rule, period and k
are parameters.

Plan shape, designed for a ledger far larger than the registry:

1. scan only the needed ledger columns; the account phrases are pushed to the
   Parquet reader as string predicates;
2. sum the per-row differences by the raw registration number (partial
   aggregation on each map task, so a dominant insurer costs one row per
   task);
3. join those per-key sums, not ledger lines, to the registry on trimmed
   keys.  A registry row matching a key contributes that key's whole sum, so
   duplicate registry rows still multiply the total exactly as a row-level
   join would;
4. sum again by (key, cnpj, razao_social), then take the top k.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.cleaning import fill_label, trim_key
from ledgerlens.functions.periods import Period
from ledgerlens.operators.ledger import (
    closing_minus_opening,
    opening_minus_closing,
    with_typed_values,
)
from ledgerlens.operators.ranking import global_rank, order_desc_then_keys, top_k
from ledgerlens.operators.registry import join_registry
from ledgerlens.functions.text import is_claims_account

CLAIMS = "claims"
EXPENSE = "expense"


def grouped_totals(
    ledger: DataFrame,
    registry: DataFrame,
    period: Callable[[Column], Column],
    kind: str = CLAIMS,
) -> DataFrame:
    """(reg_ans raw, _key, cnpj, razao_social, total decimal) per ranking group.

    ``period`` maps the typed date column to a predicate.  A
    :class:`~ledgerlens.functions.periods.Period` also prunes a ledger
    partitioned by year and quarter to the partitions it touches.  ``kind`` is
    ``"claims"`` (claims accounts, opening minus closing) or ``"expense"``
    (all accounts, closing minus opening).
    """
    rows = ledger
    if kind == CLAIMS:
        rows = rows.filter(is_claims_account("descricao"))
        diff = opening_minus_closing()
    elif kind == EXPENSE:
        diff = closing_minus_opening()
    else:
        raise ValueError(f"unknown ranking kind {kind!r}")
    if isinstance(period, Period):
        rows = period.prune(rows)
    typed = with_typed_values(rows).filter(period(F.col("_date")))
    # Grouping by the raw key alone leaves the sums hash-partitioned by it;
    # with the registry broadcast, the second grouping (which starts with the
    # raw key) then needs no further shuffle.
    per_key = typed.groupBy("reg_ans").agg(F.sum(diff).alias("_sum")).withColumn("_key", trim_key("reg_ans"))
    labelled = join_registry(per_key, registry, ["cnpj", "razao_social"])
    return labelled.groupBy("reg_ans", "cnpj", "razao_social").agg(F.sum("_sum").alias("total"))


def _present(df: DataFrame, key_name: str, total_name: str) -> DataFrame:
    return df.select(
        F.col("reg_ans").alias(key_name),
        fill_label("cnpj").alias("cnpj"),
        fill_label("razao_social").alias("razao_social"),
        F.col("total").cast("double").alias(total_name),
    )


def _order() -> list[Column]:
    return order_desc_then_keys("total", ["reg_ans", "cnpj", "razao_social"])


def rank_insurers(
    ledger: DataFrame,
    registry: DataFrame,
    period: Callable[[Column], Column],
    kind: str = CLAIMS,
    k: int = 10,
    key_name: str = "operadora",
    total_name: str = "total_despesa",
) -> DataFrame:
    """Top ``k`` groups by total, descending with NULL first.

    Ties break on key, cnpj and razao_social ascending with NULL last,
    compared before the NULL labels are replaced by the placeholder.
    """
    totals = grouped_totals(ledger, registry, period, kind)
    return _present(top_k(totals, _order(), k), key_name, total_name)


def full_ranking(
    ledger: DataFrame,
    registry: DataFrame,
    period: Callable[[Column], Column],
    kind: str = CLAIMS,
    key_name: str = "operadora",
    total_name: str = "total_despesa",
) -> DataFrame:
    """Every group with its 1-based rank in the ranking order."""
    totals = grouped_totals(ledger, registry, period, kind)
    ranked = global_rank(totals, _order())
    return ranked.select(
        "rank",
        F.col("reg_ans").alias(key_name),
        fill_label("cnpj").alias("cnpj"),
        fill_label("razao_social").alias("razao_social"),
        F.col("total").cast("double").alias(total_name),
    )
