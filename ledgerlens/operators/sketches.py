"""Approximate aggregates: distinct counts, quantiles and frequent terms.

Sketch aggregates merge map-side partial states, so each map task ships one
small state per group through the shuffle, whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.balances import claims_by_insurer_quarter
from ledgerlens.operators.ledger import with_quarter, with_typed_values


def approx_distinct_filers_by_quarter(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct trimmed keys per calendar quarter.

    ``rsd`` is the relative standard deviation of the estimate; at 0.01 a 5%
    error bound is five standard deviations, and small counts are exact.
    """
    rows = with_quarter(with_typed_values(ledger).filter(F.col("_date").isNotNull()))
    rows = rows.filter(F.col("_key").isNotNull() & (F.col("_key") != ""))
    return rows.groupBy("year", "quarter").agg(
        F.approx_count_distinct("_key", rsd).cast("double").alias("filers")
    )


def approx_claims_quantiles(ledger: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles of per-insurer quarterly claims, per quarter, by rank sketch.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per group; its
    rank error is at most n / accuracy.
    """
    claims = claims_by_insurer_quarter(ledger).filter(F.col("claims").isNotNull())
    q = F.percentile_approx("claims", [0.25, 0.5, 0.75], accuracy)
    out = claims.groupBy("year", "quarter").agg(q.alias("_q"))
    return out.select(
        "year",
        "quarter",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
    )
