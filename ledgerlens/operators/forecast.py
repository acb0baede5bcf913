"""Next-quarter claims forecast per insurer from its quarterly history.

The forecast is the weighted mean of all of the insurer's quarters before the
target, where each quarter back counts a tenth less.  On the history itself
this comes closer than repeating the last value.  It needs two sums per
insurer, so the whole forecast is one aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.balances import claims_by_quarter_exact

DECAY = 0.9


def claims_history(ledger: DataFrame) -> DataFrame:
    """(reg_ans, _qidx, y) quarterly claims as doubles, NULL totals left out."""
    exact = claims_by_quarter_exact(ledger)
    return exact.select("reg_ans", "_qidx", F.col("claims").cast("double").alias("y")).filter(F.col("y").isNotNull())


def _forecast(age: Column, decay: float) -> list[Column]:
    """Aggregates over the quarters before a target, ``age`` quarters back."""
    weight = F.pow(F.lit(decay), age)
    return [
        (F.sum(weight * F.col("y")) / F.sum(weight)).alias("forecast"),
        F.count(F.lit(1)).cast("int").alias("history_quarters"),
        F.max_by("y", -age).alias("last_claims"),
    ]


def _quarter(index: Column) -> list[Column]:
    return [F.floor(index / 4).cast("int").alias("year"), (index % 4 + 1).cast("int").alias("quarter")]


def forecast_quarter(history: DataFrame, target: int, decay: float = DECAY) -> DataFrame:
    """Forecast for every insurer with a quarter before ``target``; later quarters are not looked at."""
    past = history.filter(F.col("_qidx") < target)
    forecasts = past.groupBy("reg_ans").agg(*_forecast(target - F.col("_qidx"), decay))
    return forecasts.select("reg_ans", *_quarter(F.lit(target)), "forecast", "history_quarters", "last_claims")


def backtest_each_quarter(ledger: DataFrame, decay: float = DECAY) -> DataFrame:
    """Forecast error on every quarter of the history, each forecast only from the quarters before it.

    Each insurer's quarter is paired with its earlier ones: an equi-join on
    the insurer, with as many pairs per row as the insurer has quarters.
    Next to the mean absolute error stands that of repeating the last value.
    """
    history = claims_history(ledger)
    targets = history.select(F.col("reg_ans").alias("_r"), F.col("_qidx").alias("_target"), F.col("y").alias("actual"))
    pairs = targets.join(history, F.col("reg_ans").eqNullSafe(F.col("_r")) & (F.col("_qidx") < F.col("_target")))
    scored = pairs.groupBy("reg_ans", "_target", "actual").agg(*_forecast(F.col("_target") - F.col("_qidx"), decay))
    return scored.groupBy(*_quarter(F.col("_target"))).agg(
        F.count(F.lit(1)).alias("insurers"),
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mae_model"),
        F.avg(F.abs(F.col("last_claims") - F.col("actual"))).alias("mae_last_value"),
    )
