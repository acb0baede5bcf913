"""Insurer rankings by claims and by balance increase.

Each job reads the stored ledger (and the registry where labels are shown)
from a data folder and returns a lazy DataFrame.  ``as_of`` is the reference
date the periods are computed from; it defaults to a fixed date of the data
set so results are reproducible, and ``None`` means today.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.periods import (
    previous_quarter_bounds,
    previous_quarter_period,
    previous_year_period,
    quarter_of,
    trailing_months_period,
)
from ledgerlens.operators import balances
from ledgerlens.operators.insurer_ranking import CLAIMS, EXPENSE, full_ranking, rank_insurers
from ledgerlens.operators.ranking import global_rank, order_desc_then_keys
from ledgerlens.plans.sql_fragments import (
    CLAIMS_EXACT_SQL,
    CLAIMS_FILTER_SQL,
    QUARTER_ROWS_SQL,
    TYPED_LEDGER_SQL,
    ranking_sql,
)
from ledgerlens.sources.tables import ledger, registry

DEFAULT_AS_OF = dt.date(2025, 1, 15)


def top_claims_trailing_months(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, k: int = 10,
                               months: int = 3) -> DataFrame:
    """Ten insurers with the largest claims expense since as_of minus three months."""
    period = trailing_months_period(as_of, months)
    return rank_insurers(ledger(spark, folder), registry(spark, folder), period, CLAIMS, k)


def top_claims_previous_quarter(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """Ten insurers with the largest claims expense in the previous calendar quarter."""
    period = previous_quarter_period(as_of)
    return rank_insurers(ledger(spark, folder), registry(spark, folder), period, CLAIMS, k)


def top_expense_previous_year(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """Ten insurers with the largest all-account balance increase in the previous year."""
    period = previous_year_period(as_of)
    return rank_insurers(
        ledger(spark, folder), registry(spark, folder), period, EXPENSE, k, key_name="reg_ans", total_name="despesa"
    )


def claims_rank_previous_quarter(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The whole claims ranking of the previous calendar quarter, with ranks."""
    period = previous_quarter_period(as_of)
    return full_ranking(ledger(spark, folder), registry(spark, folder), period, CLAIMS)


def claims_by_insurer_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Claims expense for every insurer and calendar quarter of the history."""
    return balances.claims_by_insurer_quarter(ledger(spark, folder))


def expense_by_insurer_year(spark: SparkSession, folder: str) -> DataFrame:
    """All-account balance increase for every insurer and calendar year."""
    return balances.expense_by_insurer_year(ledger(spark, folder))


def top_claims_each_quarter(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten largest claims in every calendar quarter, ranked."""
    return balances.top_claims_each_quarter(ledger(spark, folder), k)


def top_expense_each_year(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten largest balance increases in every calendar year, ranked."""
    return balances.top_expense_each_year(ledger(spark, folder), k)


def claims_market_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each insurer's share of a quarter's claims."""
    return balances.claims_market_share(ledger(spark, folder))


def claims_quarter_over_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Claims next to the previous quarter's, with the change."""
    return balances.claims_quarter_over_quarter(ledger(spark, folder))


def claims_trailing_four_quarters(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling twelve-month claims per insurer and quarter."""
    return balances.claims_trailing_four_quarters(ledger(spark, folder))


def balance_by_account_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Opening and closing totals per account code and quarter."""
    return balances.balance_by_account_quarter(ledger(spark, folder))


def claims_rank_movement(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How each insurer's claims rank moved between the two latest closed quarters.

    Only the two quarters are aggregated (the date range is applied before
    the grouping), and each quarter is ranked with the distributed global
    rank, so no task holds every insurer of a quarter.
    """
    start, end = previous_quarter_bounds(as_of)
    before, _ = previous_quarter_bounds(start)
    base = balances.claims_by_insurer_quarter_between(ledger(spark, folder), before, end)
    order = order_desc_then_keys("claims", ["reg_ans"])

    def ranked(d):
        quarter = base.filter((F.col("year") == d.year) & (F.col("quarter") == quarter_of(d)))
        return global_rank(quarter, order)

    now = ranked(start).select("reg_ans", F.col("claims").alias("claims_now"), F.col("rank").alias("rank_now"))
    then = ranked(before).select(F.col("reg_ans").alias("_k"), F.col("rank").alias("rank_before"))
    joined = now.join(then, now["reg_ans"].eqNullSafe(then["_k"]), "left")
    return joined.select(
        "reg_ans",
        "claims_now",
        F.col("rank_now").cast("int"),
        F.col("rank_before").cast("int"),
        (F.col("rank_before") - F.col("rank_now")).cast("int").alias("moved"),
    )


def claims_development(spark: SparkSession, folder: str) -> DataFrame:
    """How final each quarter's claims total is: its growth with later restatements."""
    return balances.claims_development(ledger(spark, folder))


def claims_ratio_by_insurer_quarter(spark: SparkSession, folder: str, premium_account: str = "311") -> DataFrame:
    """Whether premiums cover care: claims relative to premiums billed."""
    return balances.claims_ratio_by_insurer_quarter(ledger(spark, folder), premium_account)


def claims_outliers(spark: SparkSession, folder: str, threshold: float = 5, min_quarters: int = 8) -> DataFrame:
    """Quarterly claims to check before publishing a ranking: far outside the insurer's own history."""
    return balances.claims_outliers(ledger(spark, folder), threshold, min_quarters)


# DuckDB SQL stating what the jobs above return, used by the tests.

CLAIMS_DEVELOPMENT_SQL = f"""
WITH f AS (
  SELECT DISTINCT ON (source_file, row_no) *,
    regexp_extract(source_file, '^[^/]*/([1-4])T([0-9]{{4}})', ['q', 'y']) AS part
  FROM ({QUARTER_ROWS_SQL}) WHERE {CLAIMS_FILTER_SQL}),
g AS (
  SELECT y AS year, q AS quarter, CAST(part.y AS INTEGER) * 4 + CAST(part.q AS INTEGER) - 1 - qi AS lag,
         COUNT(*) AS lines, SUM(o - c) AS total
  FROM f WHERE part.q <> '' GROUP BY ALL)
SELECT year, quarter, lag, lines, CAST(total AS DOUBLE) AS claims,
       CAST(SUM(total) OVER (PARTITION BY year, quarter ORDER BY lag) AS DOUBLE) AS claims_to_date
FROM g
"""

CLAIMS_RATIO_BY_INSURER_QUARTER_SQL = f"""
SELECT *, CASE WHEN premiums <> 0 THEN claims / premiums END AS ratio FROM (
  SELECT k AS reg_ans, y AS year, q AS quarter,
         CAST(SUM(o - c) FILTER ({CLAIMS_FILTER_SQL}) AS DOUBLE) AS claims,
         CAST(SUM(o - c) FILTER (cd_conta_contabil = '311') AS DOUBLE) AS premiums
  FROM ({QUARTER_ROWS_SQL}) WHERE ({CLAIMS_FILTER_SQL}) OR cd_conta_contabil = '311' GROUP BY k, y, q)
"""

TOP_CLAIMS_TRAILING_MONTHS_SQL = ranking_sql(
    "t.d >= DATE '2024-10-15'", "t.o - t.c", "operadora", "total_despesa", True
)

TOP_CLAIMS_PREVIOUS_QUARTER_SQL = ranking_sql(
    "t.d >= DATE '2024-10-01' AND t.d < DATE '2025-01-01'", "t.o - t.c", "operadora", "total_despesa", True
)

TOP_EXPENSE_PREVIOUS_YEAR_SQL = ranking_sql(
    "t.d >= DATE '2024-01-01' AND t.d < DATE '2025-01-01'", "t.c - t.o", "reg_ans", "despesa", False
)

CLAIMS_BY_INSURER_QUARTER_SQL = f"""
SELECT k AS reg_ans, y AS year, q AS quarter, CAST(SUM(o - c) AS DOUBLE) AS claims, COUNT(*) AS lines
FROM ({QUARTER_ROWS_SQL}) WHERE {CLAIMS_FILTER_SQL}
GROUP BY k, y, q
"""

CLAIMS_OUTLIERS_SQL = f"""
WITH v AS (SELECT * FROM ({CLAIMS_BY_INSURER_QUARTER_SQL}) WHERE reg_ans IS NOT NULL AND claims IS NOT NULL),
m AS (SELECT reg_ans, median(claims) AS typical FROM v GROUP BY reg_ans HAVING COUNT(*) >= 8),
s AS (SELECT reg_ans, median(abs(claims - typical)) AS spread FROM v JOIN m USING (reg_ans) GROUP BY reg_ans)
SELECT reg_ans, year, quarter, claims, typical, spread,
       CASE WHEN spread <> 0 THEN abs(claims - typical) / spread END AS score
FROM v JOIN m USING (reg_ans) JOIN s USING (reg_ans) WHERE abs(claims - typical) > 5 * spread
"""

EXPENSE_BY_INSURER_YEAR_SQL = f"""
SELECT k AS reg_ans, year(d) AS year, CAST(SUM(c - o) AS DOUBLE) AS despesa, COUNT(*) AS lines
FROM ({TYPED_LEDGER_SQL}) WHERE d IS NOT NULL
GROUP BY k, year(d)
"""

BALANCE_BY_ACCOUNT_QUARTER_SQL = f"""
SELECT cd_conta_contabil, y AS year, q AS quarter, CAST(SUM(o) AS DOUBLE) AS opening,
       CAST(SUM(c) AS DOUBLE) AS closing, COUNT(*) AS lines
FROM ({QUARTER_ROWS_SQL}) GROUP BY cd_conta_contabil, y, q
"""

TOP_CLAIMS_EACH_QUARTER_SQL = f"""
SELECT year, quarter, rank, reg_ans, claims FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY year, quarter
         ORDER BY claims DESC NULLS FIRST, reg_ans ASC NULLS LAST) AS INTEGER) AS rank
  FROM ({CLAIMS_BY_INSURER_QUARTER_SQL})) WHERE rank <= 10
"""

TOP_EXPENSE_EACH_YEAR_SQL = f"""
SELECT year, rank, reg_ans, despesa FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY year
         ORDER BY despesa DESC NULLS FIRST, reg_ans ASC NULLS LAST) AS INTEGER) AS rank
  FROM ({EXPENSE_BY_INSURER_YEAR_SQL})) WHERE rank <= 10
"""

CLAIMS_MARKET_SHARE_SQL = f"""
SELECT reg_ans, year, quarter, CAST(claims AS DOUBLE) AS claims,
  CASE WHEN SUM(claims) OVER (PARTITION BY year, quarter) <> 0
       THEN CAST(claims AS DOUBLE) / CAST(SUM(claims) OVER (PARTITION BY year, quarter) AS DOUBLE) END AS share
FROM ({CLAIMS_EXACT_SQL})
"""

CLAIMS_QUARTER_OVER_QUARTER_SQL = f"""
SELECT a.reg_ans, a.year, a.quarter, CAST(a.claims AS DOUBLE) AS claims, CAST(b.claims AS DOUBLE) AS prev_claims,
       CAST(a.claims - b.claims AS DOUBLE) AS change
FROM ({CLAIMS_EXACT_SQL}) a LEFT JOIN ({CLAIMS_EXACT_SQL}) b
  ON a.reg_ans IS NOT DISTINCT FROM b.reg_ans AND b.qi = a.qi - 1
"""

CLAIMS_TRAILING_FOUR_QUARTERS_SQL = f"""
SELECT a.reg_ans, a.year, a.quarter, CAST(SUM(b.claims) AS DOUBLE) AS claims_4q,
       CAST(COUNT(*) AS INTEGER) AS quarters_present
FROM ({CLAIMS_EXACT_SQL}) a JOIN ({CLAIMS_EXACT_SQL}) b
  ON a.reg_ans IS NOT DISTINCT FROM b.reg_ans AND b.qi BETWEEN a.qi - 3 AND a.qi
GROUP BY a.reg_ans, a.year, a.quarter
"""

CLAIMS_RANK_PREVIOUS_QUARTER_SQL = ranking_sql(
    "t.d >= DATE '2024-10-01' AND t.d < DATE '2025-01-01'", "t.o - t.c", "operadora", "total_despesa", True,
    k=1000000000,
).replace(
    "SELECT reg_ans AS operadora,",
    "SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS FIRST, reg_ans ASC NULLS LAST, "
    "g.cnpj ASC NULLS LAST, g.razao_social ASC NULLS LAST) AS INTEGER) AS rank, reg_ans AS operadora,",
)

CLAIMS_RANK_MOVEMENT_SQL = f"""
WITH r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year, quarter
         ORDER BY claims DESC NULLS FIRST, reg_ans ASC NULLS LAST) AS INTEGER) AS rk
  FROM ({CLAIMS_BY_INSURER_QUARTER_SQL}))
SELECT a.reg_ans, a.claims AS claims_now, a.rk AS rank_now, b.rk AS rank_before, b.rk - a.rk AS moved
FROM r a LEFT JOIN r b ON a.reg_ans IS NOT DISTINCT FROM b.reg_ans AND b.year = 2024 AND b.quarter = 3
WHERE a.year = 2024 AND a.quarter = 4
"""
