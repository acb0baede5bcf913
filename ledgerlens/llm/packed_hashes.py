"""Exchanging hashes between documents and the tasks that compare them.

A row holds all hashes that one task has for one target, by document, which
takes little more room than the hashes themselves.  Rows go out to the target
that a hash's value picks, and come back to the share of the documents that
a hash of doc_id picks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import mixed

#: Bytes of text whose hashes are compared, and that are worked on, at a time.
TARGET_BYTES = 12 << 20
#: Documents are dealt out by doc_id times the factor, modulo this prime, so that no step between ids piles them up.
PRIME, FACTOR = (1 << 31) - 1, 1_103_515_245
HASHES = "target int, settled boolean, doc_ids array<long>, counts array<int>, hashes binary"


def count_targets(documents: DataFrame) -> int:
    """How many targets the hashes of all texts, and how many shares the texts, are dealt to."""
    return -(-(documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // TARGET_BYTES) or 1


def by_share(documents: DataFrame, targets: int):
    """doc_id and text, grouped into shares of the documents."""
    share = F.pmod(F.col("doc_id"), F.lit(PRIME)) * FACTOR % PRIME % targets
    return documents.select("doc_id", "text", share.cast("int").alias("target")).groupBy("target")


def share_of(docs: np.ndarray, targets: int) -> np.ndarray:
    """The share that each document is in."""
    return docs % PRIME * FACTOR % PRIME % targets


def target_of(hashes: np.ndarray, targets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(targets) >> np.uint64(32)).astype(np.int64)


def packed(groups: np.ndarray, docs: np.ndarray, hashes: np.ndarray) -> Iterator[tuple]:
    """(group, documents, how many hashes each has, hashes) for each group."""
    if not len(groups):
        return
    order = np.lexsort((docs, groups))
    groups, docs, hashes = groups[order], docs[order], hashes[order]
    runs = np.flatnonzero((np.diff(groups, prepend=-1) != 0) | (np.diff(docs, prepend=docs[:1]) != 0))
    counts = np.diff(np.append(runs, len(docs)))
    splits = np.flatnonzero(np.diff(groups[runs], prepend=-1) != 0)
    for low, high in zip(splits, np.append(splits[1:], len(runs)), strict=True):
        end = runs[high] if high < len(runs) else len(docs)
        yield groups[runs[low]], docs[runs[low:high]], counts[low:high], hashes[runs[low]:end].tobytes()


def packed_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = pa.int32(), pa.bool_(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()
    columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
    return pa.RecordBatch.from_arrays(columns, names=["target", "settled", "doc_ids", "counts", "hashes"])


def unpacked(rows: pa.Table | pa.RecordBatch, row: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and documents of one row."""
    docs, counts, hashes = (rows[name][row] for name in ("doc_ids", "counts", "hashes"))
    return np.frombuffer(hashes.as_py(), np.uint64), np.repeat(docs.values.to_numpy(), counts.values.to_numpy())


def own_keys(docs: np.ndarray) -> np.ndarray:
    """What to add to a hash to make it count for its own document only."""
    return mixed(docs.astype(np.uint64))


def keys_of(rows: pa.Table) -> np.ndarray:
    """The sorted keys of all hashes in the rows, each for its own document."""
    keys = [hashes + own_keys(docs) for hashes, docs in (unpacked(rows, row) for row in range(len(rows)))]
    return np.sort(np.concatenate([np.zeros(0, np.uint64), *keys]))


def find(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Where each value is in a sorted array, or -1."""
    place = np.searchsorted(among, values)
    found = np.append(among, np.uint64(0))[place] == values
    return np.where(found & (place < len(among)), place, -1)
