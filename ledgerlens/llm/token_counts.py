"""How many tokens each text has, without keeping the tokens.

Tasks cut the texts into words at places where the tokenizer always starts a
new one, so even the longest text is handled in small parts.  Each different
word is encoded once, in batches of about the same number of bytes, and only
its length is remembered; a text's count is the sum over its words.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.packed_hashes import find
from ledgerlens.llm.token_files import clear_of, distinct_sorted, safe_cuts
from ledgerlens.llm.words import BYTE_VALUES, RollingHash, text_slices
from ledgerlens.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
#: Bytes of new words that the tokenizer gets at a time.
BATCH_BYTES = 64 << 10
#: Different words whose lengths a worker remembers, in 12 bytes each.
REMEMBERED = 4_000_000


class TokenCounter:
    """Counts tokens as a tokenizer does that is defined in JSON, without truncation or padding.

    Strings of added tokens in a text count as those tokens.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [t["content"].encode() for t in json.loads(definition).get("added_tokens") or () if t["content"]]
        self.hashes, self.lengths = np.zeros(0, np.uint64), np.zeros(0, np.int32)

    def _lengths_of(self, raw: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of tokens of each of the words, encoded in batches balanced by bytes."""
        batches = np.cumsum(ends - starts) // BATCH_BYTES
        edges = [*np.flatnonzero(np.diff(batches, prepend=-1)), len(starts)]
        lengths = [
            len(found)
            for low, high in zip(edges[:-1], edges[1:], strict=True)
            for found in self.tokenizer.encode_batch_fast(
                [raw[starts[i]:ends[i]].decode("utf-8", "replace") for i in range(low, high)], add_special_tokens=False
            )
        ]
        return np.array(lengths, np.int32)

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The number of tokens of each text."""
        if not len(data):
            return np.zeros(len(offsets) - 1, np.int64)
        raw = data.tobytes()
        edges = distinct_sorted(clear_of(safe_cuts(data), raw, self.added), offsets)
        starts, ends = edges[:-1], edges[1:]
        hashes, sample, which = np.unique(
            RollingHash(BYTE_VALUES[data]).of(starts, ends), return_index=True, return_inverse=True
        )
        if len(self.hashes) > REMEMBERED:
            self.hashes, self.lengths = self.hashes[:0], self.lengths[:0]
        new = np.flatnonzero(find(hashes, self.hashes) < 0)
        if len(new):
            place = np.searchsorted(self.hashes, hashes[new])
            lengths = self._lengths_of(raw, starts[sample[new]], ends[sample[new]])
            self.hashes = np.insert(self.hashes, place, hashes[new])
            self.lengths = np.insert(self.lengths, place, lengths)
        counts = self.lengths[find(hashes, self.hashes)][which]
        before = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
        return np.diff(before[np.searchsorted(edges, offsets)])


_counters: dict[int, TokenCounter] = {}


def _counter(definition: str) -> TokenCounter:
    """The worker's counter for a definition, kept from task to task."""
    key = zlib.crc32(definition.encode())
    if key not in _counters:
        _counters[key] = TokenCounter(definition)
    return _counters[key]


def count_tokens(documents: DataFrame, definition: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) of each document.

    ``definition`` is a tokenizer of the tokenizers library as JSON, one that
    keeps words apart at spaces and before punctuation.  NULL counts as the
    empty text, which has no tokens.  Repeated rows and rows without doc_id
    are counted each by itself, and other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch, data, offsets in text_slices(batches):
            columns = [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(counter.count(data, offsets))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_tokens"])

    counts = documents.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def count_all_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents of a data folder, to see which exceed a model's context."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return count_tokens(read_table(spark, folder, "documents"), file.read())
