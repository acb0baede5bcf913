"""Removing long byte strings that occur more than once.

A byte goes when a string of 200 bytes that covers it also starts anywhere
else, in the same text or another.

1. Every such string is named by one short gram in it, the one with the
   smallest hash, so equal strings have equal anchors.  Neighbouring strings
   mostly share theirs, and only grams that occur more than once matter.
2. Text around those anchors is cut into pieces, which hold all strings with
   that anchor, and brought together by anchor; equal pieces travel as one.
3. Where an anchor has different pieces, their suffixes are sorted.  Strings
   that start with the same 200 bytes are neighbours in that order.
   An anchor that occurs too often for one task has its suffixes dealt out by
   all of their first 200 bytes instead, where equal ones need only be counted.
4. The repeated strings go back to their texts and merge into maximal spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.packed_hashes import by_share, count_targets, find, target_of
from ledgerlens.llm.suffix_array import suffix_array
from ledgerlens.llm.words import BYTE_VALUES, RollingHash, gather_runs, text_slices
from ledgerlens.sources.tables import read_table

STRING_BYTES = 200
#: Text worked on at a time; each byte of it takes more than a hundred.
SLICE_BYTES = 1 << 19
#: Pieces are sorted together up to this size, whole anchors at a time; anchors whose pieces can be larger are not sorted.
SORTED_BYTES = 1 << 18
#: Groups of strings to count for each share of the texts, which can have a hash of 8 bytes for every byte.
STRING_GROUPS = 8
ANCHORS = pa.schema([("target", pa.int32()), ("share", pa.int32()), ("hashes", pa.binary()), ("counts", pa.binary())])
COMMON = pa.schema([("target", pa.int32()), ("common", pa.binary()), ("frequent", pa.binary())])
PIECES = pa.schema([
    ("anchor", pa.int64()), ("name", pa.int64()), ("share", pa.int32()), ("copies", pa.int64()), ("piece", pa.binary())
])
REMOVED = pa.schema([
    ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())
])


def string_starts(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where all strings of ``size`` bytes start that lie within one text, and the text of each."""
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    starts = np.repeat(offsets[:-1] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    return starts, np.repeat(np.arange(len(counts)), counts)


def anchor_runs(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings with the same anchor: row, first and last start in the text, hash of the gram."""
    gram = max(1, size // 3)
    starts, rows = string_starts(offsets, size)
    if not len(starts):
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    hashes = RollingHash(BYTE_VALUES[data])
    hashes = hashes.of(np.arange(len(data) - gram + 1), np.arange(gram, len(data) + 1))
    # The low bits hold the place, so that the first of equal grams is the smallest.
    place = np.uint64((1 << int(len(data)).bit_length()) - 1)
    ranked = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64)
    width = size - gram + 1
    blocks = np.pad(ranked, (0, -len(ranked) % width), constant_values=~np.uint64(0)).reshape(-1, width)
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(blocks, axis=1).ravel()
    anchor = (np.minimum(to_end[starts], from_start[starts + width - 1]) & place).astype(np.int64)
    new = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(rows, prepend=-1) != 0))
    last = np.append(new[1:], len(starts)) - 1
    return rows[new], starts[new] - offsets[rows[new]], starts[last] - offsets[rows[new]], hashes[anchor[new]]


def runs_of(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Anchor, begin, length and name of each run's piece: the text that all its strings cover."""
    rows, first, last, anchors = anchor_runs(data, offsets, size)
    begin, length = first + offsets[rows], last - first + size
    return anchors, begin, length, anchors ^ RollingHash(BYTE_VALUES[data]).of(begin, begin + length)


def occurs_twice(values: np.ndarray) -> np.ndarray:
    """Whether each value is in the array more than once."""
    order = np.argsort(values)
    same = np.diff(values[order]) == 0
    result = np.zeros(len(values), bool)
    result[order[1:][same]] = result[order[:-1][same]] = True
    return result


def equal_runs(groups: np.ndarray) -> list[tuple[int, slice]]:
    """Each number in a sorted array, and where it is."""
    first = np.flatnonzero(np.diff(groups, prepend=-1))
    return [(int(groups[a]), slice(a, b)) for a, b in zip(first, [*first[1:], len(groups)], strict=False)]


def hashes_in(column: pa.ChunkedArray) -> np.ndarray:
    """The sorted hashes of all rows."""
    return np.sort(np.frombuffer(b"".join(column.to_pylist()), np.uint64))


def _send(targets: int, size: int):
    def send(texts: pa.Table) -> pa.Table:
        """The anchors in a share of the texts and how often each occurs there, one row for each target."""
        share = texts["target"][0].as_py()
        found = [anchor_runs(data, offsets, size)[3] for _, data, offsets in text_slices(texts.to_batches(), size=SLICE_BYTES)]
        anchors, counts = np.unique(np.concatenate(found), return_counts=True)
        return pa.Table.from_pylist([
            {"target": target, "share": share, "hashes": anchors[part].tobytes(), "counts": counts[part].tobytes()}
            for target, part in equal_runs(target_of(anchors, targets))
        ], ANCHORS)

    return send


def _compare(most: int):
    def compare(rows: pa.Table) -> pa.Table:
        """For each share, which of its anchors occur more than once in all texts, and which more than ``most`` times."""
        hashes = [np.frombuffer(h, np.uint64) for h in rows["hashes"].to_pylist()]
        counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.int64)
        _, which = np.unique(np.concatenate(hashes), return_inverse=True)
        counts = np.split(np.bincount(which, counts)[which], np.cumsum([len(h) for h in hashes])[:-1])
        return pa.Table.from_pylist([
            {"target": share, "common": h[n > 1].tobytes(), "frequent": h[n > most].tobytes()}
            for share, h, n in zip(rows["share"].to_pylist(), hashes, counts, strict=True) if n.max() > 1
        ], COMMON)

    return compare


def once_or_more(hashes: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each hash once, in order, and 1 or 2 for how often it occurs: once or more."""
    order = np.argsort(hashes)
    hashes = hashes[order]
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)])
    return hashes[first], np.minimum(np.add.reduceat(copies[order], first), 2) if len(first) else copies


def _cut(size: int, groups: int):
    def cut(texts: pa.Table, anchors: pa.Table) -> pa.Table:
        """The pieces at common anchors, one of each in a slice with the number of its copies.

        Of pieces at frequent anchors, rows without a name have the hashes of
        all strings, by group and whether they occur once or more here.
        """
        share = texts["target"][0].as_py()
        common, frequent = hashes_in(anchors["common"]), hashes_in(anchors["frequent"])
        found, strings = [], [(np.empty(0, np.uint64), np.empty(0, np.int64))]
        for _, data, offsets in text_slices(texts.to_batches(), size=SLICE_BYTES):
            anchor, begin, length, names = runs_of(data, offsets, size)
            here = np.flatnonzero(find(anchor, common) >= 0)
            names, sample, copies = np.unique(names[here], return_index=True, return_counts=True)
            here = here[sample]
            often = find(anchor[here], frequent) >= 0
            if often.any():
                count = length[here[often]] - size + 1
                starts = gather_runs(np.arange(len(data)), begin[here[often]], count)
                hashes = RollingHash(BYTE_VALUES[data]).of(starts, starts + size)
                strings.append(once_or_more(hashes, np.repeat(copies[often], count)))
            here, names, copies = here[~often], names[~often], copies[~often]
            ends = np.cumsum(length[here])
            text = gather_runs(data, begin[here], length[here]).tobytes()
            found.append(pa.RecordBatch.from_arrays([
                pa.array(anchor[here].view(np.int64)), pa.array(names.view(np.int64)),
                pa.array(np.full(len(here), share), pa.int32()), pa.array(copies),
                pa.array([text[e - n:e] for e, n in zip(ends, length[here], strict=True)], pa.binary()),
            ], schema=PIECES))
        hashes, copies = once_or_more(*(np.concatenate(x) for x in zip(*strings, strict=True)))
        found += pa.Table.from_pylist([
            {"anchor": group, "share": share, "copies": n, "piece": some[part].tobytes()}
            for n, some in ((n, hashes[copies == n]) for n in (1, 2)) for group, part in equal_runs(target_of(some, groups))
        ], PIECES).to_batches()
        return pa.Table.from_batches(found, PIECES)

    return cut


def repeated_strings(found: list[tuple[int, int, bytes]]) -> Iterator[tuple[int, np.ndarray]]:
    """Each share's strings that occur more than once, from (share, copies, hashes) of one group."""
    parts = [np.frombuffer(hashes, np.uint64) for _, _, hashes in found]
    lengths = [len(p) for p in parts]
    hashes = np.concatenate(parts)
    shares, copies = (np.repeat([f[i] for f in found], lengths) for i in (0, 1))
    repeated = occurs_twice(hashes) | (copies > 1)
    hashes, shares = hashes[repeated], shares[repeated]
    order = np.argsort(shares, kind="stable")
    one, first = np.unique(shares[order], return_index=True)
    if len(one):
        yield from zip(one.tolist(), map(np.unique, np.split(hashes[order], first[1:])), strict=True)


def repeated_starts(pieces: list[bytes], copies: np.ndarray, size: int) -> list[np.ndarray]:
    """For each of some different pieces, where the strings start that occur more than once among all copies.

    Only the stretches made of strings whose hash occurs twice are sorted.
    """
    data = np.frombuffer(b"".join(pieces), np.uint8)
    begins = np.cumsum([0, *map(len, pieces)])
    starts, piece = string_starts(begins, size)
    repeated = copies[piece] > 1
    likely = np.flatnonzero(occurs_twice(RollingHash(BYTE_VALUES[data]).of(starts, starts + size)))
    if len(likely):
        first = np.flatnonzero((np.diff(likely, prepend=-2) != 1) | (np.diff(piece[likely], prepend=-1) != 0))
        counts = np.diff(np.append(first, len(likely)))
        # A byte after each stretch, which no string that counts has in it, keeps it from the next one.
        text = gather_runs(np.append(data, np.uint8(0)), starts[likely[first]], counts + size)
        stretch = np.cumsum(counts + size) - counts - size
        text[stretch[1:] - 1] = text[-1] = 0
        order = np.array(suffix_array(text.tolist()))
        row = np.repeat(np.arange(len(first)), counts + size)[order]
        place = order - stretch[row]
        whole = place < counts[row]
        order, string = order[whole], likely[first[row[whole]] + place[whole]]
        hashes = RollingHash(BYTE_VALUES[text]).of(order, order + size)
        same = np.flatnonzero(hashes[1:] == hashes[:-1])
        repeated[string[same]] = repeated[string[same + 1]] = True
    found = starts[repeated]
    return [part - begin for part, begin in zip(np.split(found, np.searchsorted(found, begins[1:-1])), begins, strict=False)]


def _spans(starts: np.ndarray) -> np.ndarray:
    """First and last of each run of consecutive numbers, one after the other."""
    breaks = np.flatnonzero(np.diff(starts) != 1) + 1
    return np.stack([starts[np.append(0, breaks)], starts[np.append(breaks - 1, len(starts) - 1)]], 1).ravel()


def _sort_pieces(size: int):
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The spans of repeated strings in each piece, for each share that has it.

        Rows come in order of anchor; several anchors' pieces are sorted together.
        Rows without a name have strings to count, and give rows without a
        name, which hold the hashes of repeated strings in place of spans.
        """
        # Of each piece: anchor, number of copies, text and shares.
        held: dict[int, list] = {}
        total, last = 0, None
        strings: list[tuple[int, int, bytes]] = []
        group = None

        def result(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([
                pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int32(), pa.int64(), pa.list_(pa.int64())))
            ], names=["target", "name", "spans"])

        def counted() -> pa.RecordBatch:
            return result([(share, None, hashes.view(np.int64)) for share, hashes in repeated_strings(strings)])

        def solved() -> pa.RecordBatch:
            pieces = list(held.values())
            anchors = np.array([p[0] for p in pieces])
            copies = np.array([p[1] for p in pieces])
            spans = [np.array([0, len(p[2]) - size]) if p[1] > 1 else np.empty(0, np.int64) for p in pieces]
            several = np.flatnonzero(occurs_twice(anchors))
            if len(several):
                starts = repeated_starts([pieces[i][2] for i in several], copies[several], size)
                for i, found in zip(several, starts, strict=True):
                    spans[i] = _spans(found) if len(found) else found
            return result([
                (share, name, s) for (name, p), s in zip(held.items(), spans, strict=True) if len(s) for share in p[3]
            ])

        for batch in batches:
            for anchor, name, share, copies, piece in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if name is None:
                    if strings and anchor != group:
                        yield counted()
                        strings = []
                    group = anchor
                    strings.append((share, copies, piece))
                    continue
                if total >= SORTED_BYTES and anchor != last:
                    yield solved()
                    held, total = {}, 0
                last = anchor
                if name in held:
                    held[name][1] += copies
                    held[name][3].add(share)
                else:
                    held[name] = [anchor, copies, piece, {share}]
                    total += len(piece)
        if held:
            yield solved()
        if strings:
            yield counted()

    return sort


def _remove(size: int):
    def remove(texts: pa.Table, repeated: pa.Table) -> pa.Table:
        counted = repeated.filter(pc.is_null(repeated["name"]))["spans"].combine_chunks()
        strings = np.unique(counted.flatten().to_numpy().view(np.uint64))
        # Most other strings are told apart by their low bits alone.
        low = np.uint64((1 << 22) - 1)
        possible = np.zeros(int(low) + 1, bool)
        possible[strings & low] = True
        repeated = repeated.filter(pc.is_valid(repeated["name"]))
        names = repeated["name"].to_numpy().view(np.uint64)
        order = np.argsort(names)
        names = names[order]
        spans = repeated["spans"].combine_chunks()
        count = np.diff(spans.offsets.to_numpy())[order]
        place = spans.offsets.to_numpy()[:-1][order]
        edges = spans.values.to_numpy()
        found = []
        for batch, data, offsets in text_slices(texts.to_batches(), size=SLICE_BYTES):
            _, begin, _, own = runs_of(data, offsets, size)
            at = find(own, names)
            begin, at = begin[at >= 0], at[at >= 0]
            # First and last start of each repeated run of strings, in turn.
            starts = gather_runs(edges, place[at], count[at]) + np.repeat(begin, count[at])
            first, last = starts[::2], starts[1::2]
            if len(strings):
                single, _ = string_starts(offsets, size)
                hashes = RollingHash(BYTE_VALUES[data]).of(single, single + size)
                near = np.flatnonzero(possible[hashes & low])
                single = single[near[find(hashes[near], strings) >= 0]]
                first, last = np.append(first, single), np.append(last, single)
            change = np.bincount(first, minlength=len(data) + 1) - np.bincount(last + size, minlength=len(data) + 1)
            gone = np.cumsum(change[:-1]) > 0
            first = gone.copy()
            first[1:] &= ~gone[:-1]
            inner = offsets[:-1][offsets[:-1] < len(data)]
            first[inner] = gone[inner]
            removed, runs = (np.diff(np.concatenate([[0], np.cumsum(x)])[offsets]) for x in (gone, first))
            kept = data[~gone].tobytes()
            ends = np.cumsum(np.diff(offsets) - removed)
            left = [kept[a:b] for a, b in zip(np.append(0, ends[:-1]), ends, strict=True)]
            found.append(pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(np.diff(offsets)), pa.array(removed), pa.array(runs), pa.array(left, pa.binary()),
            ], schema=REMOVED))
        return pa.Table.from_batches(found, REMOVED)

    return remove


def dealt_pieces(shares: GroupedData, targets: int, size: int) -> DataFrame:
    """What is compared, by anchor: pieces to sort, at most SORTED_BYTES for one anchor, or strings to count."""
    anchors = shares.applyInArrow(_send(targets, size), "target int, share int, hashes binary, counts binary")
    common = anchors.groupBy("target").applyInArrow(
        _compare(SORTED_BYTES // (2 * size)), "target int, common binary, frequent binary"
    )
    return shares.cogroup(common.groupBy("target")).applyInArrow(
        _cut(size, STRING_GROUPS * targets), "anchor long, name long, share int, copies long, piece binary"
    )


def remove_repeated_strings(documents: DataFrame, size: int = STRING_BYTES) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and kept, the bytes that remain.

    All copies of a repeated string go, the first as well, as the texts were
    given.  NULL counts as the empty text; texts under ``size`` bytes lose
    nothing.  Rows without doc_id are left out, and other columns are ignored;
    an empty table gives no rows.
    """
    documents = documents.where("doc_id is not null")
    targets = count_targets(documents)
    # The texts are dealt to shares once; all steps that need them read the same shuffle.
    shares = by_share(documents, targets)
    repeated = dealt_pieces(shares, targets, size).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _sort_pieces(size), "target int, name long, spans array<long>"
    )
    return shares.cogroup(repeated.groupBy("target")).applyInArrow(
        _remove(size), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 of all documents of a data folder, without repeated strings."""
    kept = remove_repeated_strings(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
