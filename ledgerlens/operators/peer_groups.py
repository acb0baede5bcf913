"""Groups of insurers with a similar mix of accounts, found by k-means.

Several restarts run side by side: each pass over the profiles serves all of
them, and brings back one short row per restart, group and task.  Every
restart is seeded with profiles chosen by their squared distance from the ones
chosen before, and a group that loses its last member starts again at the
profile farthest from its group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ledger import with_typed_values

GROUPS = 8
RESTARTS = 24
PASSES = 200
PROFILES_PER_TASK = 50_000


def account_profiles(ledger: DataFrame) -> DataFrame:
    """reg_ans and profile: the share of each account in an insurer's absolute closing balances.

    Shares are in the order of the account codes.  Insurers without balances are left out.
    """
    rows = with_typed_values(ledger).where("_key is not null and cd_conta_contabil is not null")
    sums = rows.groupBy("_key", "cd_conta_contabil").agg(F.sum(F.abs("_closing")).cast("double").alias("sum"))
    sums = sums.where("sum > 0").persist(StorageLevel.MEMORY_AND_DISK)
    # One text for each account of the chart of accounts.
    codes = sorted(r[0] for r in sums.select("cd_conta_contabil").distinct().collect())
    entries = F.collect_list(F.struct("cd_conta_contabil", "sum"))
    insurers = sums.groupBy(F.col("_key").alias("reg_ans")).agg(F.sum("sum").alias("total"), entries.alias("accounts"))
    place = {code: i for i, code in enumerate(codes)}

    def profiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shares = np.zeros((len(batch), len(codes)))
            for i, (total, accounts) in enumerate(zip(batch["total"], batch["accounts"], strict=True)):
                for account in accounts:
                    shares[i, place[account["cd_conta_contabil"]]] = account["sum"] / total
            yield pd.DataFrame({"reg_ans": batch["reg_ans"], "profile": list(shares)})

    return insurers.mapInPandas(profiles, "reg_ans string, profile array<double>")


def _squares(profiles: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of each profile from each centre."""
    return np.stack([((profiles - centre) ** 2).sum(1) for centre in centres], 1)


def _pass(profiles: DataFrame, row_of: Callable[[int, np.ndarray, np.ndarray], list[tuple]]) -> pd.DataFrame:
    """One pass over all profiles for all restarts; ``row_of`` gives a batch's (group, weight, value, vector) rows."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shares, seeds = np.stack(batch["profile"]), batch["seed"].to_numpy()
            rows = [(restart, *row) for restart in range(RESTARTS) for row in row_of(restart, shares, seeds)]
            yield pd.DataFrame(rows, columns=["restart", "group", "weight", "value", "vector"])

    return profiles.mapInPandas(run, "restart int, group int, weight double, value double, vector array<double>").toPandas()


def _seeded(profiles: DataFrame, groups: int) -> list[np.ndarray]:
    """For each restart, different profiles to start from."""
    centres: list[list[np.ndarray]] = [[] for _ in range(RESTARTS)]
    for step in range(groups):

        def candidate(restart: int, shares: np.ndarray, seeds: np.ndarray) -> list[tuple]:
            # The smallest of exponential numbers divided by weights picks a row with a chance by its weight.
            weights = _squares(shares, np.array(centres[restart])).min(1) if step else np.ones(len(shares))
            mixed = pd.util.hash_array(seeds.astype(np.uint64) + np.uint64(restart * groups + step))
            with np.errstate(divide="ignore"):
                waits = -np.log((mixed + 1.0) / 2.0**64) / weights
            best = int(np.argmin(np.where(weights > 0, waits, np.inf)))
            return [(0, 1.0, float(waits[best]), shares[best])] if weights[best] > 0 else []

        found = _pass(profiles, candidate).sort_values(["restart", "value"]).drop_duplicates("restart")
        for restart, vector in zip(found["restart"], found["vector"], strict=True):
            centres[restart].append(np.array(vector))
    return [np.array(c) for c in centres]


def peer_groups(ledger: DataFrame, groups: int = GROUPS) -> DataFrame:
    """reg_ans, peer_group and the distance of each insurer's profile from its group's mean.

    There are fewer groups only if there are fewer different profiles.  The
    result is the restart with the smallest sum of squared distances.
    """
    found = account_profiles(ledger).withColumn("seed", F.xxhash64("reg_ans")).persist(StorageLevel.MEMORY_AND_DISK)
    profiles = found.coalesce(-(-found.count() // PROFILES_PER_TASK) or 1).persist(StorageLevel.MEMORY_AND_DISK)
    different = profiles.select("profile").distinct().limit(groups).count()
    centres = _seeded(profiles, different)

    def members(restart: int, shares: np.ndarray, _: np.ndarray) -> list[tuple]:
        squares = _squares(shares, centres[restart])
        nearest = squares.argmin(1)
        away = squares[np.arange(len(shares)), nearest]
        rows = [(g, float((nearest == g).sum()), float(away[nearest == g].sum()), shares[nearest == g].sum(0)) for g in np.unique(nearest)]
        # Group -1 is the profile farthest from its group.
        return [*rows, (-1, 1.0, float(away.max()), shares[away.argmax()])]

    costs = np.zeros(RESTARTS)
    for _ in range(PASSES if different else 0):
        rows, moved = _pass(profiles, members), 0.0
        for restart, part in rows.groupby("restart"):
            grouped, after = part[part["group"] >= 0], centres[restart].copy()
            costs[restart] = grouped["value"].sum()
            for group, same in grouped.groupby("group"):
                after[group] = np.sum([*same["vector"]], 0) / same["weight"].sum()
            empty = np.setdiff1d(np.arange(different), grouped["group"])
            if len(empty):
                farthest = part[part["group"] < 0].sort_values("value").iloc[-1]
                after[empty[0]], costs[restart] = farthest["vector"], np.inf
            moved = max(moved, float(np.abs(after - centres[restart]).max()))
            centres[restart] = after
        if moved < 1e-12:
            break
    best = centres[int(costs.argmin())]

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            squares = _squares(np.stack(batch["profile"]), best)
            yield pd.DataFrame({"reg_ans": batch["reg_ans"], "peer_group": squares.argmin(1), "distance": np.sqrt(squares.min(1))})

    return profiles.select("reg_ans", "profile").mapInPandas(assign, "reg_ans string, peer_group int, distance double")
