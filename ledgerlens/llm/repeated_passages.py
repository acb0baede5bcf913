"""Removing passages that repeat an earlier document.

Every run of 13 words is hashed (Rabin-Karp, modulo 2**64).  The hashes are
dealt out by value, which brings equal windows together, and each window that
also starts in a document with a smaller doc_id is sent back to its own.
There, neighbouring windows merge into the intervals of words to remove.

A slice sends each window only for its first document; what repeats
within the slice is settled there, so a passage that very many documents
share costs one hash per slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.packed_hashes import (
    HASHES,
    by_share,
    count_targets,
    find,
    keys_of,
    own_keys,
    packed,
    packed_batch,
    share_of,
    target_of,
    unpacked,
)
from ledgerlens.llm.words import BYTE_VALUES, RollingHash, joined_words, text_slices, word_bounds
from ledgerlens.sources.tables import read_table

WINDOW_WORDS = 13
REMOVED = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])


def window_hashes(data: np.ndarray, bounds: tuple[np.ndarray, np.ndarray, np.ndarray], words: int):
    """The first word, the text's row and the hash of each window; shorter texts have none."""
    starts, ends, before = bounds
    counts = np.maximum(np.diff(before) - words + 1, 0)
    first = np.repeat(before[:-1] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    hashes = RollingHash(RollingHash(BYTE_VALUES[data]).of(starts, ends)).of(first, first + words)
    return first, np.repeat(np.arange(len(counts)), counts), hashes


def first_of_each(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each hash with its smallest document, then all others with theirs; one row for a hash and document."""
    order = np.lexsort((docs, hashes))
    hashes, docs = hashes[order], docs[order]
    new = np.diff(hashes, prepend=~hashes[:1]) != 0
    other = ~new & (np.diff(docs, prepend=docs[:1]) != 0)
    return hashes[new], docs[new], hashes[other], docs[other]


def _send(targets: int, words: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_slices(batches):
            _, rows, hashes = window_hashes(data, word_bounds(data, offsets), words)
            if not len(hashes):
                continue
            docs = batch.column("doc_id").to_numpy()[rows]
            firsts, first_docs, others, other_docs = first_of_each(hashes, docs)
            # Settled windows are on their way back already; they go along to any target, in even shares.
            found = [(t, False, *r) for t, *r in packed(target_of(firsts, targets), first_docs, firsts)]
            found += [(t, True, *r) for t, *r in packed(share_of(other_docs, targets), other_docs, others)]
            yield packed_batch(found)

    return send


def _compare(targets: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Windows that a document with a smaller id has as well, by the share their own document is in."""
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        settled = []
        for batch in batches:
            for row, (target, known) in enumerate(zip(batch["target"].to_pylist(), batch["settled"].to_pylist(), strict=True)):
                (settled if known else held.setdefault(target, [])).append(unpacked(batch, row))
        while held or settled:
            if held:
                _, parts = held.popitem()
                _, _, hashes, docs = first_of_each(*(np.concatenate(x) for x in zip(*parts, strict=True)))
            else:
                hashes, docs = (np.concatenate(x) for x in zip(*settled, strict=True))
                settled = []
            if len(docs):
                yield packed_batch([(t, True, *r) for t, *r in packed(share_of(docs, targets), docs, hashes)])

    return compare


def _remove(words: int):
    def remove(texts: pa.Table, repeated: pa.Table) -> pa.Table:
        wanted = keys_of(repeated)
        found = []
        for batch, data, offsets in text_slices(texts.to_batches()):
            bounds = starts, _, before = word_bounds(data, offsets)
            first, rows, hashes = window_hashes(data, bounds, words)
            hit = first[find(hashes + own_keys(batch["doc_id"].to_numpy())[rows], wanted) >= 0]
            change = np.zeros(len(starts) + 1, np.int64)
            np.add.at(change, hit, 1)
            np.add.at(change, hit + words, -1)
            kept = np.cumsum(change[:-1]) == 0
            counts = np.concatenate([[0], np.cumsum(kept)])[before]
            found.append(pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(np.diff(before)), pa.array(np.diff(before) - np.diff(counts)),
                pa.array(joined_words(data, bounds, kept), pa.string()),
            ], schema=REMOVED))
        return pa.Table.from_batches(found, REMOVED)

    return remove


def remove_repeated_passages(documents: DataFrame, words: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and text, the kept words joined by one space.

    A word goes when it is part of ``words`` consecutive words that also
    start in a document with a smaller doc_id, as the documents were given.
    NULL, blank and short texts lose nothing.  Rows without doc_id are left
    out, and other columns are ignored; an empty table gives no rows.
    """
    documents = documents.where("doc_id is not null")
    targets = count_targets(documents)
    windows = documents.select("doc_id", "text").mapInArrow(_send(targets, words), HASHES).repartition(targets, "target")
    repeated = windows.mapInArrow(_compare(targets), HASHES)
    return by_share(documents, targets).cogroup(repeated.groupBy("target")).applyInArrow(
        _remove(words), "doc_id long, n_words long, n_removed long, text string"
    )


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, n_words, n_removed and kept_sha256 of all documents of a data folder, without repeated passages."""
    kept = remove_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
