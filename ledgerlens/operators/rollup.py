"""Accounts whose closing balance is not the sum of their sub-accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ledger import dated_rows, dedupe_reloaded, with_quarter


def account_rollup_breaks(ledger: DataFrame) -> DataFrame:
    """Parent accounts that differ from their children, per insurer and quarter.

    An account's parent is the one with the longest code that its own code
    starts with, among those that the insurer reports in the quarter, so a
    grandchild counts through its own parent.  Balances are summed first;
    after that there is one row per insurer, quarter and account.
    """
    code = F.col("cd_conta_contabil")
    rows = with_quarter(dated_rows(dedupe_reloaded(ledger))).where(F.col("_key").isNotNull() & (code != ""))
    place = [F.col("_key").alias("reg_ans"), "year", "quarter"]
    accounts = rows.groupBy(*place, "cd_conta_contabil").agg(F.sum("_closing").cast("decimal(38,2)").alias("closing"))
    shorter = F.transform(F.sequence(F.lit(1), F.length(code) - 1), lambda n: F.substring(code, F.lit(1), n))
    above = accounts.where(F.length(code) > 1).select(
        "reg_ans", "year", "quarter", code.alias("child"), F.col("closing").alias("child_closing"), F.explode(shorter).alias("cd_conta_contabil")
    )
    key = ["reg_ans", "year", "quarter", "cd_conta_contabil"]
    children = above.join(accounts.select(*key), key).groupBy("reg_ans", "year", "quarter", "child").agg(
        F.max_by("cd_conta_contabil", F.length(code)).alias("cd_conta_contabil"), F.first("child_closing").alias("child_closing")
    )
    sums = children.groupBy(*key).agg(
        F.count(F.lit(1)).alias("children"), F.sum("child_closing").cast("decimal(38,2)").alias("children_closing")
    )
    difference = (F.col("closing") - F.col("children_closing")).cast("decimal(38,2)")
    return accounts.join(sums, key).where("closing <> children_closing").select(
        *key, "closing", "children", "children_closing", difference.alias("difference")
    )
