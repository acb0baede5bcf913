"""Balance aggregates per insurer and calendar period.

Each aggregate sums per-row differences of the two balances as exact
decimals and casts the total to double at the end, so totals do not depend on
row order.  A row whose difference is NULL (a balance missing or unreadable)
adds nothing but still counts as a line; a total with nothing to add is NULL.

Aggregations are planned as a partial hash aggregate on each map task and a
final one after the shuffle, so a key holding a large share of the rows
costs one row per map task in the shuffle, not one per ledger line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.periods import quarter_index
from ledgerlens.functions.text import is_claims_account
from ledgerlens.operators.ledger import (
    claims_rows,
    closing_minus_opening,
    dated_rows,
    dedupe_reloaded,
    opening_minus_closing,
    with_quarter,
)
from ledgerlens.operators.ranking import order_desc_then_keys, rank_within

# The number of calendar quarters a date column can hold (years 1..9999).
# Tables keyed by quarter alone are therefore small enough to broadcast.
MAX_QUARTERS = 4 * 9999


def claims_by_quarter_exact(ledger: DataFrame) -> DataFrame:
    """(reg_ans, year, quarter, _qidx, claims decimal, lines) per trimmed key and quarter."""
    rows = with_quarter(claims_rows(ledger))
    return rows.groupBy(F.col("_key").alias("reg_ans"), "year", "quarter", "_qidx").agg(
        F.sum(opening_minus_closing()).alias("claims"),
        F.count(F.lit(1)).alias("lines"),
    )


def claims_by_insurer_quarter(ledger: DataFrame) -> DataFrame:
    """Medical-hospital claims expense per trimmed key and calendar quarter."""
    exact = claims_by_quarter_exact(ledger)
    return exact.select(
        "reg_ans", "year", "quarter", F.col("claims").cast("double").alias("claims"), "lines"
    )


def expense_by_insurer_year(ledger: DataFrame) -> DataFrame:
    """Balance increase over all accounts per trimmed key and calendar year."""
    rows = dated_rows(ledger)
    return rows.groupBy(F.col("_key").alias("reg_ans"), F.year("_date").alias("year")).agg(
        F.sum(closing_minus_opening()).cast("double").alias("despesa"),
        F.count(F.lit(1)).alias("lines"),
    )


def balance_by_account_quarter(ledger: DataFrame) -> DataFrame:
    """Opening and closing totals per account code and calendar quarter."""
    rows = with_quarter(dated_rows(ledger))
    return rows.groupBy("cd_conta_contabil", "year", "quarter").agg(
        F.sum("_opening").cast("double").alias("opening"),
        F.sum("_closing").cast("double").alias("closing"),
        F.count(F.lit(1)).alias("lines"),
    )


def top_claims_each_quarter(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The k largest claims per calendar quarter, ranked."""
    base = claims_by_insurer_quarter(ledger)
    ranked = rank_within(base, ["year", "quarter"], order_desc_then_keys("claims", ["reg_ans"]), k=k)
    return ranked.select("year", "quarter", "rank", "reg_ans", "claims")


def top_expense_each_year(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The k largest all-account balance increases per calendar year, ranked."""
    base = expense_by_insurer_year(ledger)
    ranked = rank_within(base, ["year"], order_desc_then_keys("despesa", ["reg_ans"]), k=k)
    return ranked.select("year", "rank", "reg_ans", "despesa")


def claims_market_share(ledger: DataFrame) -> DataFrame:
    """Each key's share of the quarter's total claims.

    The quarter totals have at most one row per calendar quarter, a bounded
    size, so they are broadcast back to the per-key rows instead of putting
    every key of a quarter into one window task.
    """
    exact = claims_by_quarter_exact(ledger)
    totals = exact.groupBy("_qidx").agg(F.sum("claims").alias("_total"))
    joined = exact.join(F.broadcast(totals), "_qidx")
    share = F.when(F.col("_total") != 0, F.col("claims").cast("double") / F.col("_total").cast("double"))
    return joined.select(
        "reg_ans", "year", "quarter", F.col("claims").cast("double").alias("claims"), share.alias("share")
    )


def claims_quarter_over_quarter(ledger: DataFrame) -> DataFrame:
    """Claims next to the same key's claims in the calendar quarter before."""
    exact = claims_by_quarter_exact(ledger)
    # A key's history has at most one row per calendar quarter.
    w = Window.partitionBy("reg_ans").orderBy("_qidx")
    prev_idx = F.lag("_qidx").over(w)
    prev_claims = F.lag("claims").over(w)
    out = exact.withColumns({"_prev_idx": prev_idx, "_prev": prev_claims})
    prev = F.when(F.col("_prev_idx") == F.col("_qidx") - 1, F.col("_prev"))
    return out.select(
        "reg_ans",
        "year",
        "quarter",
        F.col("claims").cast("double").alias("claims"),
        prev.cast("double").alias("prev_claims"),
        (F.col("claims") - prev).cast("double").alias("change"),
    )


def claims_trailing_four_quarters(ledger: DataFrame) -> DataFrame:
    """Claims of each quarter plus the three calendar quarters before it."""
    exact = claims_by_quarter_exact(ledger)
    w = Window.partitionBy("reg_ans").orderBy("_qidx").rangeBetween(-3, 0)
    return exact.select(
        "reg_ans",
        "year",
        "quarter",
        F.sum("claims").over(w).cast("double").alias("claims_4q"),
        F.count(F.lit(1)).over(w).cast("int").alias("quarters_present"),
    )


def claims_by_insurer_quarter_between(ledger: DataFrame, start, end) -> DataFrame:
    """:func:`claims_by_insurer_quarter` restricted to dates in [start, end)."""
    from ledgerlens.functions.periods import Period

    period = Period(start, end)
    rows = with_quarter(claims_rows(period.prune(ledger)).filter(period.contains("_date")))
    return rows.groupBy(F.col("_key").alias("reg_ans"), "year", "quarter").agg(
        F.sum(opening_minus_closing()).cast("double").alias("claims"),
        F.count(F.lit(1)).alias("lines"),
    )


def claims_development(ledger: DataFrame) -> DataFrame:
    """How each statement quarter's claims grew with the files of later quarters.

    ``lag`` counts the quarters from the statement date to the file, whose
    quarter its member name starts with; rows of other files are left out.
    Copies that loading a file twice has left count once.
    """
    file_quarter = lambda group: F.regexp_extract("source_file", r"^[^/]*/([1-4])T([0-9]{4})", group).try_cast("int")
    rows = with_quarter(dedupe_reloaded(claims_rows(ledger))).withColumn(
        "lag", quarter_index(file_quarter(2), file_quarter(1)) - F.col("_qidx")
    )
    steps = rows.filter(F.col("lag").isNotNull()).groupBy("year", "quarter", F.col("lag").cast("int").alias("lag")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(opening_minus_closing()).alias("claims")
    )
    so_far = Window.partitionBy("year", "quarter").orderBy("lag").rowsBetween(Window.unboundedPreceding, 0)
    return steps.select(
        "year", "quarter", "lag", "lines", F.col("claims").cast("double").alias("claims"),
        F.sum("claims").over(so_far).cast("double").alias("claims_to_date"),
    )


def claims_ratio_by_insurer_quarter(ledger: DataFrame, premium_account: str) -> DataFrame:
    """Claims relative to premiums billed, per trimmed key and quarter with rows of either."""
    is_claim = F.coalesce(is_claims_account("descricao"), F.lit(False))
    is_premium = F.coalesce(F.col("cd_conta_contabil") == premium_account, F.lit(False))
    rows = with_quarter(dated_rows(ledger.filter(is_claim | is_premium)))
    sums = rows.groupBy(F.col("_key").alias("reg_ans"), "year", "quarter").agg(
        F.sum(F.when(is_claim, opening_minus_closing())).cast("double").alias("claims"),
        F.sum(F.when(is_premium, opening_minus_closing())).cast("double").alias("premiums"),
    )
    return sums.withColumn("ratio", F.when(F.col("premiums") != 0, F.col("claims") / F.col("premiums")))


def claims_outliers(ledger: DataFrame, threshold: float, min_quarters: int) -> DataFrame:
    """Quarters whose claims lie far from the insurer's median, measured by its median deviation.

    The windows hold one insurer's quarterly totals each.
    """
    insurer = Window.partitionBy("reg_ans")
    values = claims_by_insurer_quarter(ledger).filter("reg_ans is not null and claims is not null").withColumns(
        {"typical": F.median("claims").over(insurer), "_quarters": F.count(F.lit(1)).over(insurer)}
    )
    away = F.abs(F.col("claims") - F.col("typical"))
    judged = values.withColumn("spread", F.median(away).over(insurer))
    return judged.filter((F.col("_quarters") >= min_quarters) & (away > threshold * F.col("spread"))).select(
        "reg_ans", "year", "quarter", "claims", "typical", "spread",
        F.when(F.col("spread") != 0, away / F.col("spread")).alias("score"),
    )
