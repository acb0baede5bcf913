"""Finding words that repeat periodically, and dropping all but the first period.

A run is a stretch of words with a period, as long as it can be.  One of at
least four periods ``q`` holds two places ``i`` and ``i + q`` of a grid with
steps of ``3 * q``, so few pairs of places are tried for each period.  How far
the words at two places agree, forwards and backwards, is read off a grammar of
the words made by recompression.

Every document is searched by itself, within its task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import gather_runs, joined_words, mixed, text_slices, word_bounds, word_hashes

FEWEST_WORDS = 6
FEWEST_PERIODS = 4
#: Pairs of places tried at a time.
CANDIDATES = 1 << 20

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _named(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Numbers from 0 on, equal where both values are."""
    return np.unique(first * (int(second.max()) + 1) + second, return_inverse=True)[1]


class Grammar:
    """A sequence compressed to one symbol, in levels that can be compared from any two places.

    Steps alternate: one makes a symbol of each block of equal symbols, the
    next one of each pair whose symbols are on the left and on the right side
    of a random division.  Where symbols are joined depends on the symbols
    alone, so equal stretches have equal symbols on all levels, up to their
    edges.  The last value of the sequence must not occur elsewhere.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels, self.firsts, self.parents, self.blocks = [symbols], [], [], []
        step = 0
        while len(symbols) > 1:
            blocks = step % 2 == 0
            if blocks:
                begins = np.append(True, symbols[1:] != symbols[:-1])
            else:
                side = mixed(symbols.astype(np.uint64) + np.uint64(step << 40)) >> np.uint64(63)
                begins = np.append(True, (side[:-1] == 1) | (side[1:] == 0))
            step += 1
            if begins.all():
                continue
            first = np.flatnonzero(begins)
            ends = np.append(first[1:], len(symbols))
            last = ends - first if blocks else np.where(ends - first == 2, symbols[ends - 1] + 1, 0)
            symbols = _named(symbols[first], last)
            self.levels.append(symbols)
            self.firsts.append(np.append(first, len(begins)))
            self.parents.append(np.cumsum(begins) - 1)
            self.blocks.append(blocks)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols agree from each place a and b on; the places of a pair differ."""
        start, a, b = a, a.copy(), b.copy()
        level = np.full(len(a), len(self.firsts))
        live = np.arange(len(a))
        for height, (first, parent, blocks) in enumerate(zip(self.firsts, self.parents, self.blocks, strict=True)):
            symbols, x, y = self.levels[height], a[live], b[live]
            if blocks:
                same = symbols[x] == symbols[y]
                left, right = first[parent[x] + 1] - x, first[parent[y] + 1] - y
                shared = np.where(same, np.minimum(left, right), 0)
                x, y, go = x + shared, y + shared, same & (left == right)
            else:
                go = np.ones(len(x), bool)
                # The first symbols may end a pair, and so may the ones after them.
                for _ in range(2):
                    inside = go & ((first[parent[x]] != x) | (first[parent[y]] != y))
                    same = symbols[x] == symbols[y]
                    go &= ~inside | same
                    x, y = x + (inside & same), y + (inside & same)
            a[live], b[live] = x, y
            level[live[~go]] = height
            live, x, y = live[go], x[go], y[go]
            a[live], b[live] = parent[x], parent[y]
        # From the level where they differ, down to the first single symbols that do.
        for height in range(len(self.firsts), 0, -1):
            live = np.flatnonzero(level >= height)
            first, symbols = self.firsts[height - 1], self.levels[height - 1]
            x, y = a[live], b[live]
            size = np.minimum(first[x + 1] - first[x], first[y + 1] - first[y]) if self.blocks[height - 1] else 1
            x, y = first[x], first[y]
            shared = (symbols[x] == symbols[y]) * size
            a[live], b[live] = x + shared, y + shared
        return a - start


def _grid(words: np.ndarray, before: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts, places and periods where a long enough run may be, judging by four words a period apart."""
    sizes = np.diff(before)
    periods = np.where(sizes >= FEWEST_WORDS, sizes // FEWEST_PERIODS, 0)
    text = np.repeat(np.arange(len(sizes)), periods)
    period = gather_runs(np.arange(1, int(periods.max(initial=0)) + 1), np.zeros(len(periods), np.int64), periods)
    points = -(-(sizes[text] - period) // (3 * period))
    groups = np.cumsum(points) // CANDIDATES
    edges = [*np.flatnonzero(np.diff(groups, prepend=-1)), len(groups)]
    for low, high in zip(edges[:-1], edges[1:], strict=True):
        count = points[low:high]
        order = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
        q, t = np.repeat(period[low:high], count), np.repeat(text[low:high], count)
        at = before[t] + 3 * q * order
        hit = words[at] == words[at + q]
        at, q, t = at[hit], q[hit], t[hit]

        def equal(steps: int) -> np.ndarray:
            place = at + steps * q
            inside = (place >= before[t]) & (place < before[t + 1])
            return inside & (words[np.where(inside, place, at)] == words[at])

        back, on = equal(-1), equal(2)
        hit = back & on | back & equal(-2) | on & equal(3)
        yield t[hit], at[hit], q[hit]


def find_runs(words: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start in the text, length and smallest period of every run, in this order.

    ``words`` has a number for each word, and ``before`` the words before each text and in all.
    """
    none = (np.zeros(0, np.int64),) * 4
    text, at, period = (np.concatenate(parts) for parts in zip(none[:3], *_grid(words, before), strict=True))
    if not len(text):
        return none
    # The texts with candidates, each ended by a value of its own.
    used = np.unique(text, return_index=True)[0]
    sizes = before[used + 1] - before[used]
    ends = np.cumsum(sizes + 1)
    kept = np.unique(gather_runs(words, before[used], sizes), return_inverse=True)[1]
    symbols = np.insert(kept, np.cumsum(sizes), len(words) + np.arange(len(used)))
    # One more such value in front, where the reversed sequence ends.
    symbols = np.append(len(words) + len(used), symbols)
    place = np.searchsorted(used, text)
    offset = 1 + (ends - sizes - 1)[place] - before[text]
    a, b = at + offset, at + offset + period
    forward = Grammar(symbols).common(a, b)
    backward = Grammar(symbols[::-1].copy()).common(len(symbols) - a, len(symbols) - b)
    start, length = at - backward - before[text], backward + forward + period
    long = length >= np.maximum(FEWEST_WORDS, FEWEST_PERIODS * period)
    text, start, length, period = text[long], start[long], length[long], period[long]
    order = np.lexsort((period, length, start, text))
    text, start, length, period = text[order], start[order], length[order], period[order]
    new = np.ones(len(text), bool)
    new[1:] = (np.diff(text) != 0) | (np.diff(start) != 0) | (np.diff(length) != 0)
    text, start, length, period = text[new], start[new], length[new], period[new]
    order = np.lexsort((period, start, text))
    return text[order], start[order], length[order], period[order]


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in text_slices(batches):
        bounds = starts, ends, before = word_bounds(data, offsets)
        text, start, length, period = find_runs(word_hashes(data, starts, ends), before)
        change = np.zeros(len(starts) + 1, np.int64)
        np.add.at(change, before[text] + start + period, 1)
        np.add.at(change, before[text] + start + length, -1)
        runs = pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(period)], fields=list(RUN))
        counts = np.searchsorted(text, np.arange(len(batch) + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(counts), runs),
            pa.array(joined_words(data, bounds, np.cumsum(change[:-1]) == 0), pa.string()),
        ], names=["doc_id", "runs", "text"])


def collapse_runs(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, its runs, and text, the words that stay, joined by one space.

    A run is a stretch of words in which those ``period`` apart are equal, at
    least ``FEWEST_WORDS`` words and ``FEWEST_PERIODS`` periods long, that no
    neighbouring word extends; ``period`` is its smallest.  Runs come by start
    and period.  A word stays unless a run has it after its first period.

    NULL, blank and short texts have no runs.  Repeated rows and rows without
    doc_id are each searched by themselves, and other columns are ignored.
    """
    return documents.select("doc_id", "text").mapInArrow(
        _collapse, "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string"
    )


def strongest_run(runs: Column) -> Column:
    """The run with the most periods; of equal ones the first.  NULL without runs."""
    return F.reduce(
        runs, runs[0], lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)
    )


def run_summary(documents: DataFrame) -> DataFrame:
    """The number of runs of each document, its strongest run, and digests of all runs and of the text that stays."""
    found = collapse_runs(documents)
    best = F.when(F.size("runs") > 0, strongest_run(F.col("runs")))
    lines = F.transform("runs", lambda run: F.format_string("%d,%d,%d\n", run["start"], run["length"], run["period"]))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )
