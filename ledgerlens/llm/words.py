"""Words and rolling hashes of many texts at once, as arrays.

Tasks get texts as Arrow columns and handle them in slices of a few
megabytes, so that what they hold does not depend on how many rows a batch
has.  A single text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: A random odd multiplier and its inverse modulo 2**64.
BASE = 0x9E6C63D0876A9A35
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 64, 256, np.uint64)
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[ord("A"):ord("Z") + 1] = BYTE_VALUES[ord("a"):ord("z") + 1]


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches, each with the bytes of its texts and where each text starts and the last ends.

    NULL counts as the empty text.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        row = 0
        while row < len(texts):
            stop = max(row + 1, int(np.searchsorted(ends, ends[row] + size, "right")) - 1)
            yield batch.slice(row, stop - row), data[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row]
            row = stop


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the number of words before each text and in all."""
    solid = ~SPACE[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    filled = offsets[:-1] < offsets[1:]
    starts, ends = offsets[:-1][filled], offsets[1:][filled] - 1
    first[starts], last[ends] = solid[starts], solid[ends]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


_powers = {n: np.ones(1, np.uint64) for n in (BASE, INVERSE)}


def powers(base: int, count: int) -> np.ndarray:
    """The first powers of ``base`` modulo 2**64; the longest array asked for is kept."""
    if len(_powers[base]) < count:
        factors = np.full(count, base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors)
    return _powers[base][:count]


def mixed(values: np.ndarray) -> np.ndarray:
    """The values with their bits mixed, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class RollingHash:
    """Rabin-Karp hashes, modulo 2**64, of any runs of a sequence of 64-bit symbols."""

    def __init__(self, symbols: np.ndarray):
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * powers(BASE, len(symbols)), out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * powers(INVERSE, len(self.sums))[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A hash of each word; with ``lower``, A to Z count as a to z."""
    return RollingHash((LOWER_VALUES if lower else BYTE_VALUES)[data]).of(starts, ends)


def gather_runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs values[start:start + length], one after the other."""
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]


def joined_words(
    data: np.ndarray, bounds: tuple[np.ndarray, np.ndarray, np.ndarray], kept: np.ndarray
) -> list[str]:
    """The kept words of each text, joined by one space."""
    starts, ends, before = bounds
    # Each kept word with the byte after it, which is made a space.
    lengths = (ends - starts + 1) * kept
    cuts = np.concatenate([[0], np.cumsum(lengths)])[before]
    whole = gather_runs(np.append(data, np.uint8(0)), starts[kept], lengths[kept])
    whole[np.cumsum(lengths[kept]) - 1] = 0x20
    whole = whole.tobytes()
    return [whole[a:b].decode("utf-8", "replace")[:-1] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
