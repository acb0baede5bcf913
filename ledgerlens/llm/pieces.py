"""SentencePiece encoding and decoding with a unigram model.

A text is cut into the pieces whose log scores have the largest sum, found by
the Viterbi algorithm over a double-array trie of the vocabulary.  Characters
that no piece covers become byte pieces.  Spaces are part of the pieces, shown
by a marker; a text is encoded with one more space in front, which decoding
takes off again, so decoding gives back every text unchanged.

No piece goes on past the last character before a space, so each word with
the spaces before it can be solved by itself.  A task solves each different
word of a slice once, all of them together, and gathers the results.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.words import BYTE_VALUES, RollingHash, gather_runs, text_slices
from ledgerlens.sources.tables import read_table

MARKER = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: How far a character that no piece covers scores below the worst piece.
UNKNOWN_PENALTY = 10.0
#: Bytes of a character by its first byte; stray bytes count as one.
CHARACTER_BYTES = np.repeat(np.array([1, 2, 3, 4, 1]), [0xC2, 0x1E, 0x10, 0x05, 0x0B])


def double_array(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """base, check and the word ending at each state (-1: none) of a trie over bytes.

    The byte ``c`` leads from state ``s`` to ``t = base[s] + c`` if check[t]
    is s.  State 0 is the root.
    """
    children: list[dict[int, int]] = [{}]
    ending = {}
    for number, word in enumerate(words):
        node = 0
        for byte in word:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
            node = children[node][byte]
        ending[node] = number
    size = 2 * len(children) + 512
    base, check, word_at = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    taken = bytearray(size)
    taken[0], free, last, queue = 1, 1, 1, deque([(0, 0)])
    while queue:
        node, state = queue.popleft()
        word_at[state] = ending.get(node, -1)
        if not children[node]:
            # Leads only to states whose check names another parent.
            continue
        offsets = sorted(children[node])
        # Single children fill the gaps; larger families go on from where the last one fitted.
        if len(offsets) == 1:
            least = max(free, offsets[0] + 1)
            free = taken.find(0, least)
            free = max(least, len(taken)) if free < 0 else free
            start = free - offsets[0]
        else:
            start = last
            while any(taken[start + c] for c in offsets if start + c < len(taken)):
                start += 1
            last = start
        if start + 512 >= len(taken):
            taken.extend(bytes(size))
            base = np.append(base, np.zeros(size, np.int32))
            check, word_at = (np.append(x, np.full(size, -1, np.int32)) for x in (check, word_at))
        base[state] = start
        for c in offsets:
            taken[start + c] = 1
            check[start + c] = state
            queue.append((children[node][c], start + c))
    return np.append(base, np.zeros(256, np.int32)), np.append(check, np.full(256, -1, np.int32)), word_at


@dataclass
class UnigramModel:
    """A vocabulary for ``encode`` and ``decode``; ids are those of the model file."""

    pieces: list[bytes]
    """What each id stands for, with plain spaces; empty for control pieces."""
    scores: np.ndarray
    """Log score of each id; NaN for pieces that only stand for a byte, or for nothing."""
    byte_ids: np.ndarray

    def __post_init__(self) -> None:
        self.ids = np.flatnonzero(~np.isnan(self.scores))
        words = [self.pieces[i] for i in self.ids]
        if bad := [w for w in words if b" " in w.lstrip(b" ")]:
            raise ValueError(f"a piece has a space after other characters: {bad[0]!r}")
        self.base, self.check, self.word_at = double_array(words)
        self.unknown_score = float(np.nanmin(self.scores)) - UNKNOWN_PENALTY
        self.lengths = np.array([len(p) for p in self.pieces])
        self.data = np.frombuffer(b"".join(self.pieces), np.uint8)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def _solve(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each byte of the words data[start:end], the id of the piece that starts there, or -1."""
        limit = np.repeat(ends, ends - starts)
        offset = np.arange(len(data)) - np.repeat(starts, ends - starts)
        # All pieces that start at any byte: walk down the trie from every byte at once.
        at, state, found = np.arange(len(data)), np.zeros(len(data), np.int32), []
        covered = np.zeros(len(data), bool)
        character = np.minimum(CHARACTER_BYTES[data], limit - np.arange(len(data)))
        depth = 0
        while len(at):
            onward = self.base[state] + data[at + depth]
            stays = self.check[onward] == state
            at, state, depth = at[stays], onward[stays], depth + 1
            word = self.word_at[state]
            hit = word >= 0
            found.append((at[hit], np.full(hit.sum(), depth), self.ids[word[hit]]))
            covered[at[hit & (character[at] == depth)]] = True
            inside = at + depth < limit[at]
            at, state = at[inside], state[inside]
        lone = np.flatnonzero(~covered)
        found.append((lone, character[lone], np.full(len(lone), -1)))
        start, length, piece = (np.concatenate(x) for x in zip(*found, strict=True))
        score = np.where(piece < 0, self.unknown_score, self.scores[piece])

        # Best way to each position, by distance from its word's start, for all words together.  Words are
        # one position apart here, so that a word's end is not the next one's start.
        shift = np.repeat(np.arange(len(starts)), ends - starts)
        order = np.argsort(offset[start], kind="stable")
        start, length, piece, score = start[order], length[order], piece[order], score[order]
        best = np.full(len(data) + len(starts), -np.inf)
        best[starts + np.arange(len(starts))] = 0
        back, chosen = np.zeros(len(best), np.int64), np.full(len(best), -1)
        begin = start + shift[start]
        steps = np.searchsorted(offset[start], np.arange(offset.max(initial=-1) + 2))
        for low, high in zip(steps[:-1], steps[1:], strict=True):
            to = begin[low:high] + length[low:high]
            sums = best[begin[low:high]] + score[low:high]
            better = sums > best[to]
            to = to[better]
            best[to] = sums[better]
            back[to] = length[low:high][better]
            chosen[to] = piece[low:high][better]

        result, places = np.full(len(data), -1), np.arange(len(data))
        at, word = ends + np.arange(len(starts)), np.arange(len(starts))
        while len(at):
            width, piece = back[at], chosen[at]
            at = at - width
            known = piece >= 0
            result[at[known] - word[known]] = piece[known]
            lost = gather_runs(places, (at - word)[~known], width[~known])
            result[lost] = self.byte_ids[data[lost]]
            more = at > starts[word] + word
            at, word = at[more], word[more]
        return result

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and how many each text has; an empty text has none."""
        filled = offsets[:-1] < offsets[1:]
        if not filled.any():
            return np.empty(0, np.int32), np.zeros(len(filled), np.int64)
        fronts = offsets[:-1][filled]
        data = np.insert(data, fronts, 0x20)
        fronts = fronts + np.arange(len(fronts))
        space = data == 0x20
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        begins[fronts] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        _, sample, which = np.unique(RollingHash(BYTE_VALUES[data]).of(starts, ends), return_index=True, return_inverse=True)
        lengths = (ends - starts)[sample]
        words = gather_runs(data, starts[sample], lengths)
        stops = np.cumsum(lengths)
        solved = self._solve(words, stops - lengths, stops)
        has = solved >= 0
        before = np.concatenate([[0], np.cumsum(has)])
        counts = before[stops] - before[stops - lengths]
        ids = gather_runs(solved[has].astype(np.int32), before[stops - lengths][which], counts[which])
        totals = np.zeros(len(filled), np.int64)
        totals[filled] = np.add.reduceat(counts[which], np.searchsorted(starts, fronts))
        return ids, totals

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all texts, and where each text starts and the last ends."""
        data = gather_runs(self.data, self.starts[ids], self.lengths[ids])
        reached = np.concatenate([[0], np.cumsum(self.lengths[ids])])[np.concatenate([[0], np.cumsum(counts)])]
        filled = counts > 0
        data = np.delete(data, reached[:-1][filled])
        return data, reached - np.concatenate([[0], np.cumsum(filled)])


def load_model(path: str) -> UnigramModel:
    """The vocabulary of a SentencePiece model with byte pieces, as a unigram model.

    A vocabulary that was made by merging has ranks for scores; by Zipf's law
    the log of the rank stands for the log of a piece's frequency.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
    if len(set(byte_ids)) < 256:
        raise ValueError(f"{path} has no piece for every byte")
    pieces, scores, rank = [b""] * size, np.full(size, np.nan), 1
    for i in range(size):
        if model.is_byte(i):
            pieces[i] = bytes([int(model.id_to_piece(i)[1:-1], 16)])
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            pieces[i] = model.id_to_piece(i).replace(MARKER, " ").encode()
            scores[i] = -np.log(rank)
            rank += 1
    return UnigramModel(pieces, scores, byte_ids)


def _string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def encode_documents(documents: DataFrame, model: UnigramModel) -> DataFrame:
    """One row per document: doc_id, n_pieces and piece_ids.

    NULL and empty texts have no pieces.  Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_slices(batches):
            ids, counts = shared.value.encode(data, offsets)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), ids)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts), lists],
                                             names=["doc_id", "n_pieces", "piece_ids"])

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_pieces long, piece_ids array<int>")


def decode_documents(encoded: DataFrame, model: UnigramModel) -> DataFrame:
    """``encoded`` with the text that its piece_ids stand for; no ids give the empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    names = encoded.columns

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for row in range(0, len(whole), 512):
                batch = whole.slice(row, 512)
                lists = batch.column("piece_ids")
                counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
                data, offsets = shared.value.decode(lists.flatten().to_numpy(), counts)
                yield pa.RecordBatch.from_arrays([*batch.columns, _string_array(data, offsets)], names=[*names, "text"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in encoded.dtypes)
    return encoded.mapInArrow(decode, f"{schema}, text string")


def default_model() -> UnigramModel:
    """The model in the folder that the environment variable TOKENIZER_DIR names."""
    return load_model(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def encode_all_documents(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, n_pieces and piece_ids of all documents of a data folder, and the text decoded from them."""
    model = default_model()
    return decode_documents(encode_documents(read_table(spark, folder, "documents"), model), model)
