"""Files of token ids in a canonical, length-limited Huffman code.

The code is made from the counts of all ids.  A file set is a folder with

* ``code``: id and code length of each id that occurs, which fix the
  canonical code;
* ``blocks``: Parquet files of blocks of whole documents in ascending doc_id
  order.  A block has the position of its first id among all ids, its
  doc_ids, their numbers of ids, the bits of the ids, and the bit offset of
  every ``CHECKPOINT``-th id.

Blocks are decoded by themselves, and within a block all checkpoints at once,
each step looking up one id per checkpoint in a table of all bit patterns.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.packed_hashes import find
from ledgerlens.llm.words import BYTE_VALUES, RollingHash, gather_runs, text_slices
from ledgerlens.session import new_work_dir
from ledgerlens.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
LONGEST_CODE = 20
BLOCK_IDS = 1 << 19
CHECKPOINT = 128
PARTITION_BYTES = 32 << 20
#: Different words whose ids a worker remembers, in about 30 bytes each.
REMEMBERED = 3_000_000

LETTER = np.zeros(256, bool)
LETTER[[b for b in range(128) if chr(b).isalpha()]] = True
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[[b for b in range(0x21, 0x7F) if not chr(b).isalnum() and chr(b) != "'"]] = True


def distinct_sorted(*parts: np.ndarray) -> np.ndarray:
    """The different values of some arrays, ascending."""
    values = np.sort(np.concatenate(parts))
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def safe_cuts(data: np.ndarray) -> np.ndarray:
    """Positions where a byte-level tokenizer always starts a new word.

    These are single spaces between visible characters, and punctuation
    after a letter, leaving out what could be part of a contraction or next
    to white space outside ASCII.
    """
    at = np.flatnonzero((data[1:-1] == 0x20) & (data[:-2] > 0x20) & (data[2:] > 0x20)) + 1
    back = data[np.maximum(at - 2, 0)], data[np.maximum(at - 3, 0)]
    wide = lambda lead: (lead == 0xE1) | (lead == 0xE2) | (lead == 0xE3)
    odd = (data[at - 1] >= 0x80) & ((back[0] == 0xC2) | wide(back[1])) | (data[at + 1] == 0xC2) | wide(data[at + 1])
    marks = np.flatnonzero(LETTER[data[:-1]] & PUNCTUATION[data[1:]]) + 1
    return distinct_sorted(at[~odd], marks)


def clear_of(cuts: np.ndarray, raw: bytes, tokens: list[bytes]) -> np.ndarray:
    """The cuts that are neither inside nor next to one of the tokens, which may take in white space around them."""
    for token in tokens:
        found, at = [], raw.find(token)
        while at >= 0:
            found.append(at)
            at = raw.find(token, at + 1)
        if found:
            before = np.searchsorted(found, cuts + 1, "right") - 1
            cuts = cuts[(before < 0) | (cuts > np.array(found)[before] + len(token))]
    return cuts


class CachedTokenizer:
    """Encodes each different word once, as long as it is remembered.

    Added tokens of the definition, such as the end of a text, get their own
    ids where a text has their strings, as the tokenizer does by itself.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [t["content"].encode() for t in json.loads(definition).get("added_tokens") or () if t["content"]]
        self._forget()

    def _forget(self) -> None:
        # Sorted hashes of the words, and where in ``ids`` each word's run is.
        self.hashes = np.zeros(0, np.uint64)
        self.starts, self.counts, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        runs = [
            np.array(found.ids, np.uint32)
            for low in range(0, len(words), 1000)
            for found in self.tokenizer.encode_batch(words[low:low + 1000], add_special_tokens=False)
        ]
        counts = np.array([len(run) for run in runs], np.int32)
        starts = len(self.ids) + np.cumsum(counts) - counts
        self.ids = np.concatenate([self.ids, *runs])
        place = np.searchsorted(self.hashes, hashes)
        self.hashes, self.starts, self.counts = (
            np.insert(old, place, new)
            for old, new in ((self.hashes, hashes), (self.starts, starts), (self.counts, counts))
        )

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and how many each text has."""
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        raw = data.tobytes()
        edges = distinct_sorted(clear_of(safe_cuts(data), raw, self.added), offsets)
        starts, ends = edges[:-1], edges[1:]
        hashes, sample, which = np.unique(
            RollingHash(BYTE_VALUES[data]).of(starts, ends), return_index=True, return_inverse=True
        )
        if len(self.hashes) > REMEMBERED:
            self._forget()
        new = np.flatnonzero(find(hashes, self.hashes) < 0)
        if len(new):
            words = [raw[starts[i]:ends[i]].decode("utf-8", "replace") for i in sample[new]]
            self._learn(hashes[new], words)
        at = find(hashes, self.hashes)[which]
        counts = self.counts[at].astype(np.int64)
        before = np.concatenate([[0], np.cumsum(counts)])
        return gather_runs(self.ids, self.starts[at], counts), np.diff(before[np.searchsorted(edges, offsets)])


_tokenizers: dict[int, CachedTokenizer] = {}


def _tokenizer(definition: str) -> CachedTokenizer:
    """The worker's tokenizer for a definition, kept from task to task."""
    key = zlib.crc32(definition.encode())
    if key not in _tokenizers:
        _tokenizers[key] = CachedTokenizer(definition)
    return _tokenizers[key]


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Lengths of an optimal prefix code with none above ``longest``, by merging packages."""
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)
    if len(counts) > 1 << longest:
        raise ValueError(f"{len(counts)} symbols need codes of more than {longest} bits")
    order = np.argsort(counts, kind="stable")
    leaves = np.asarray(counts, np.int64)[order]
    level, is_leaf = leaves, [np.ones(len(leaves), bool)]
    for _ in range(longest - 1):
        packages = level[:len(level) // 2 * 2].reshape(-1, 2).sum(1)
        merged = np.concatenate([leaves, packages])
        by_weight = np.argsort(merged, kind="stable")
        level = merged[by_weight]
        is_leaf.append(by_weight < len(leaves))
    lengths, take = np.zeros(len(leaves), np.int64), 2 * len(leaves) - 2
    for flags in reversed(is_leaf):
        used = int(flags[:take].sum())
        lengths[:used] += 1
        take = 2 * (take - used)
    result = np.empty_like(lengths)
    result[order] = lengths
    return result


class CanonicalCode:
    """The canonical Huffman code for ids with given code lengths."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order], lengths[order]
        longest = int(lengths.max(initial=1))
        # In canonical order, codes padded to the longest length follow each other without gaps.
        widths = 1 << (longest - lengths)
        padded = np.cumsum(widths) - widths
        self.longest = longest
        self.lengths = np.zeros(int(ids.max(initial=0)) + 1, np.uint64)
        self.lengths[ids] = lengths
        self.codes = np.zeros(len(self.lengths), np.uint64)
        self.codes[ids] = padded.astype(np.uint64) << np.uint64(64 - longest)
        self.ids = np.repeat(ids, widths).astype(np.uint32)
        self.widths = np.repeat(lengths, widths).astype(np.int64)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of the ids, and the bit offset of every ``CHECKPOINT``-th id."""
        lengths, codes = self.lengths[ids], self.codes[ids]
        at = np.cumsum(lengths) - lengths
        word, bit = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        words = np.zeros(int(word[-1]) + 2, np.uint64)
        words[word[first]] = np.bitwise_or.reduceat(codes >> bit, first)
        # Only the last code that starts in a word can go on in the next one.
        last = np.append(first[1:], len(ids)) - 1
        words[word[last] + 1] |= codes[last] << np.uint64(1) << (np.uint64(63) - bit[last])
        return words.astype(">u8").tobytes(), at[::CHECKPOINT].astype(np.int64)

    def decode(self, bits: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        words = np.append(np.frombuffer(bits, ">u8").astype(np.uint64), np.uint64(0))
        ids = np.zeros((CHECKPOINT, len(checkpoints)), np.uint32)
        at = np.array(checkpoints)
        rest = count - (len(at) - 1) * CHECKPOINT
        for step in range(min(CHECKPOINT, count)):
            if step == rest:
                at = at[:-1]
            word, bit = at >> 6, (at & 63).astype(np.uint64)
            window = words[word] << bit | words[word + 1] >> np.uint64(1) >> (np.uint64(63) - bit)
            pattern = (window >> np.uint64(64 - self.longest)).astype(np.int64)
            ids[step, :len(at)] = self.ids[pattern]
            at = at + self.widths[pattern]
        return ids.T.ravel()[:count]


def tokenize(documents: DataFrame, definition: str) -> DataFrame:
    """doc_id, part, place, n_tokens and ids of each document, in partitions by ascending doc_id.

    ``part`` numbers the partitions and ``place`` counts the ids before the
    document in its own.  ``END_ID`` ends each document.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, tokenizer = 0, _tokenizer(shared.value)
        for batch, data, offsets in text_slices(batches):
            ids, counts = tokenizer.encode(data, offsets)
            ids = np.insert(ids, np.cumsum(counts), END_ID)
            counts = counts + 1
            ends = np.cumsum(counts)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("part"), pa.array(place + ends - counts), pa.array(counts),
                pa.array([ids[e - n:e].tobytes() for e, n in zip(ends, counts, strict=True)], pa.binary()),
            ], names=["doc_id", "part", "place", "n_tokens", "ids"])
            place += int(ends[-1])

    partitions = -(-(documents.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0) // PARTITION_BYTES) or 1
    ordered = documents.select("doc_id", "text").repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id")
    return ordered.select("doc_id", "text", F.spark_partition_id().alias("part")).mapInArrow(
        encode, "doc_id long, part int, place long, n_tokens long, ids binary"
    )


def write_token_files(documents: DataFrame, path: str, definition: str) -> None:
    """Encode all texts and write their ids to a file set at ``path``.

    ``definition`` is a tokenizer of the tokenizers library as JSON.  NULL
    counts as the empty text, which has the end id alone.  Other columns are
    ignored; an empty table gives a file set without blocks.
    """
    spark = documents.sparkSession
    work = new_work_dir(spark, "tokens")
    tokenize(documents, definition).write.option("compression", "zstd").parquet(f"{work}/ids")
    tokens = spark.read.parquet(f"{work}/ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                found = np.bincount(np.frombuffer(ids.as_buffer(), np.uint32), minlength=len(total))
                found[:len(total)] += total
                total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    # One row for each id of the vocabulary, and one for each partition.
    counts = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    parts = tokens.groupBy("part").agg(F.sum("n_tokens").alias("n")).toPandas().sort_values("part")
    starts = dict(zip(parts["part"], parts["n"].cumsum() - parts["n"], strict=True))
    lengths = code_lengths(counts["n"].to_numpy())
    table = pd.DataFrame({"id": counts["id"].astype("int64"), "length": lengths})
    spark.createDataFrame(table, "id long, length long").coalesce(1).write.parquet(f"{path}/code")
    code = spark.sparkContext.broadcast(CanonicalCode(table["id"].to_numpy(), lengths))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block() -> pa.RecordBatch:
            bits, checkpoints = code.value.encode(np.frombuffer(b"".join(r[3] for r in held), np.uint32))
            return pa.RecordBatch.from_arrays([
                pa.array([held[0][0]]), pa.array([[r[1] for r in held]], pa.list_(pa.int64())),
                pa.array([[r[2] for r in held]], pa.list_(pa.int64())), pa.array([checkpoints]), pa.array([bits]),
            ], names=["start", "doc_ids", "n_tokens", "checkpoints", "bits"])

        held: list[tuple[int, int, int, bytes]] = []
        size = 0
        for batch in batches:
            for doc, part, place, n, ids in zip(*batch.columns, strict=True):
                start = int(starts[part.as_py()]) + place.as_py()
                if held and (size >= BLOCK_IDS or start != held[0][0] + size):
                    yield block()
                    held, size = [], 0
                held.append((start, doc.as_py(), n.as_py(), ids.as_py()))
                size += n.as_py()
        if held:
            yield block()

    tokens.mapInArrow(
        encode, "start long, doc_ids array<long>, n_tokens array<long>, checkpoints array<long>, bits binary"
    ).write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a file set: doc_id, start, n_tokens and ids (32-bit little-endian).

    ``start`` counts the ids of all documents before it.
    """
    # One row for each id of the vocabulary.
    table = spark.read.parquet(f"{path}/code").toPandas()
    code = spark.sparkContext.broadcast(CanonicalCode(table["id"].to_numpy(), table["length"].to_numpy()))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in range(len(batch)):
                start, docs, counts, checkpoints, bits = (c[block] for c in batch.columns)
                counts = counts.values.to_numpy()
                ends = np.cumsum(counts)
                ids = code.value.decode(bits.as_buffer(), checkpoints.values.to_numpy(), int(ends[-1]))
                yield pa.RecordBatch.from_arrays([
                    docs.values, pa.array(start.as_py() + ends - counts), pa.array(counts),
                    pa.array([ids[e - n:e].tobytes() for e, n in zip(ends, counts, strict=True)], pa.binary()),
                ], names=["doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.parquet(f"{path}/blocks").select("start", "doc_ids", "n_tokens", "checkpoints", "bits")
    return blocks.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def tokenize_all_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents of a data folder to files and describe what the files hold.

    Returns doc_id, start, n_tokens and ids_crc32, the CRC-32 of the ids.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        definition = file.read()
    path = new_work_dir(spark, "token-files") + "/tokens"
    write_token_files(read_table(spark, folder, "documents"), path, definition)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
