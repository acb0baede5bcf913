"""Mixing sources to target weights.

Each source has a target number of words: its share by weight of all words,
but at most ``max_repeats`` times what it has; what a source cannot use is
shared among the others by weight.  Words are given out in blocks of equal
size.  Sainte-Laguë apportionment deals the blocks to the sources, by the
highest quotients of target and odd numbers, and deals each source's blocks
to its shards in the same way, which gives every shard a whole number.  A
source has as many shards as its own words need, so that each holds many
blocks, however large the other sources are.
Within a shard a seeded order of the documents makes a stream of words; the
shard takes it as often as its quota holds it, and for the rest takes it from
its start up to the quota's edge.  The document at the edge counts with its
words before the edge; the mixed texts hold it whole or not at all, whichever
is nearer.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.session import new_work_dir
from ledgerlens.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHT_CYCLE = (5, 2, 1)
BLOCK_WORDS = 64
#: The smallest target is worth this many blocks at least, so that no source is rounded away.
LEAST_BLOCKS = 16
SHARD_WORDS = 2_000_000


def apportion(votes: np.ndarray, seats: int) -> np.ndarray:
    """Seats per party by Sainte-Laguë: each next seat goes to the highest votes / (2 * seats + 1).

    Ties go to the earlier party; parties without votes get none.
    """
    votes = np.asarray(votes, dtype=float)
    given = np.zeros(len(votes), dtype=np.int64)
    if seats <= 0 or not votes.sum() > 0:
        return given
    # votes / price, rounded, is the result for the right price; the highest price that is not too low comes close.
    low, high = 0.0, 2 * votes.max() + 1
    for _ in range(100):
        price = (low + high) / 2
        counts = np.floor(votes / price + 0.5) if price else np.full(len(votes), np.inf)
        if counts.sum() <= seats:
            high, given = price, counts.astype(np.int64)
        else:
            low = price
    queue = [(-v / (2 * k + 1), i) for i, (v, k) in enumerate(zip(votes, given, strict=True)) if v > 0]
    heapq.heapify(queue)
    for _ in range(seats - int(given.sum())):
        i = queue[0][1]
        given[i] += 1
        heapq.heapreplace(queue, (-votes[i] / (2 * given[i] + 1), i))
    return given


def target_words(sizes: np.ndarray, weights: np.ndarray, max_repeats: float) -> np.ndarray:
    """Each source's share of all words by weight, at most ``max_repeats`` times its size."""
    limit = np.asarray(sizes, dtype=float) * max_repeats
    weights = np.asarray(weights, dtype=float)
    targets, free, rest = np.zeros(len(limit)), np.ones(len(limit), dtype=bool), float(np.sum(sizes))
    while free.any():
        share = rest * weights / weights[free].sum()
        full = free & (share > limit)
        if not full.any():
            targets[free] = share[free]
            break
        targets[full] = limit[full]
        free &= ~full
        rest -= limit[full].sum()
    return targets


def cyclic_weights(sources: list[str | None]) -> list[float]:
    """Weights 5, 2, 1, repeating, over the sources in the order given."""
    return [WEIGHT_CYCLE[i % len(WEIGHT_CYCLE)] for i in range(len(sources))]


def mix_sources(
    documents: DataFrame,
    weigh: Callable[[list[str | None]], list[float]] = cyclic_weights,
    max_repeats: int = 3,
    seed: int = 0,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """How many words the mix takes of each document.

    Returns doc_id, source, size, source_size, target (its source's) and
    taken, with repeats counted; no document is taken more than
    ``max_repeats`` times.  ``weigh`` gets the sources by code point, NULL
    last, and returns a weight above 0 for each.  The weights are
    configuration: one number per source is all that the driver holds.
    NULL and blank texts have no words; an empty table gives no rows.  The
    same seed gives the same mix.
    """
    spark = documents.sparkSession
    path = new_work_dir(spark, "mixing") + "/sizes"
    documents.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    ).write.parquet(path)
    sized = spark.read.parquet(path)

    totals = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = np.array([r["size"] for r in totals], dtype=np.int64)
    targets = target_words(sizes, np.array(weigh([r["source"] for r in totals])), max_repeats)
    block_words = max(1, min(block_words, int(min(targets[targets > 0], default=0)) // LEAST_BLOCKS))
    blocks = apportion(targets, round(sizes.sum() / block_words))
    mix = spark.createDataFrame(
        [
            (i, r["source"], r["size"], float(targets[i]), int(blocks[i]), max(1, -(-r["size"] // shard_words)))
            for i, r in enumerate(totals)
        ],
        "source_no int, name string, source_size long, target double, source_blocks long, shards long",
    )
    order = F.xxhash64(F.lit(seed), "doc_id")
    dealt = sized.join(F.broadcast(mix), F.col("source").eqNullSafe(F.col("name"))).withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("shards")).cast("int")
    )

    def deal(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("shard")
        return rows.assign(blocks=apportion(rows["words"].to_numpy(), int(rows["source_blocks"].iloc[0])))

    quotas = (
        dealt.groupBy("source_no", "shard", "source_blocks").agg(F.sum("size").alias("words"))
        .groupBy("source_no").applyInPandas(
            deal, "source_no int, shard int, source_blocks long, words long, blocks long"
        ).drop("source_blocks")
    )

    stream = Window.partitionBy("source_no", "shard").orderBy(order, "doc_id")
    placed = dealt.withColumn("end", F.sum("size").over(stream.rowsBetween(Window.unboundedPreceding, 0)))
    passes = f"least({max_repeats}, blocks * {block_words} div greatest(words, 1))"
    rest = f"if(passes = {max_repeats}, 0, blocks * {block_words} - passes * words)"
    quotas = quotas.withColumn("passes", F.expr(passes).cast("long")).withColumn("rest", F.expr(rest).cast("long"))
    taken = "passes * size + greatest(0, least(size, rest - (end - size)))"
    return placed.join(quotas, ["source_no", "shard"]).select(
        "doc_id", "source", "size", "source_size", "target", F.expr(taken).cast("long").alias("taken")
    )


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself, with the columns of ``documents``.

    A document appears once for each time that it is taken, always with its
    whole text; of one that is taken in part, half or more counts as taken.
    """
    times = F.expr("int((2 * taken + size) div (2 * size))")
    taken = mix_sources(documents, **options).where("taken > 0").select("doc_id", F.explode(F.array_repeat(F.lit(0), times)))
    return documents.join(taken, "doc_id").select(*documents.columns)


def mix_all_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mix over all documents of a data folder, with weights 5, 2, 1 repeating."""
    return mix_sources(read_table(spark, folder, "documents"))
