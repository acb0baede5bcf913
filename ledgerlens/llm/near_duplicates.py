"""Near-duplicate documents by SetSketch registers.

A document is the set of its distinct shingles of five lower-cased words.
Two documents are linked when their sets' Jaccard similarity reaches the
threshold, and every document gets the smallest doc_id that links reach.

1. Each set gets a sketch of registers: the logarithm, in steps of ``STEP``,
   of the smallest of its elements' exponentially distributed hash values.
   Sketches of equal sets are equal, and those of a union are the larger
   registers of both.  Documents with equal sets go on as one.
2. Sets that agree on a whole band of registers meet in one cluster.
3. Within a cluster, the registers of two sets and their sizes give the
   similarity that is likeliest; pairs that may reach the threshold are
   compared by their full sets.  A large cluster is dealt out as pairs of
   chunks, so no task holds it whole, and a task returns only the links that
   join its documents, never all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.words import RollingHash, text_slices, word_bounds, word_hashes
from ledgerlens.operators.components import connected_components
from ledgerlens.session import new_work_dir
from ledgerlens.sources.tables import read_table

SHINGLE_WORDS = 5
REGISTERS = 256
BAND_REGISTERS = 8
STEP = 1.2
RATE = 20.0
#: Pairs whose likeliest similarity is this far under the threshold are still compared in full.
SLACK = 0.09
CHUNK_SETS = 1024
CHUNK_SHINGLES = 1_000_000
#: Shingles hashed into the registers at a time: few enough to stay in a core's cache.
BLOCK_SHINGLES = 8192

_seeds = np.random.default_rng(2)
MULTIPLIERS = _seeds.integers(0, 1 << 31, REGISTERS, np.uint32) * np.uint32(2) + np.uint32(1)
OFFSETS = _seeds.integers(0, 1 << 32, REGISTERS, np.uint32)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct shingles; fewer words than a shingle has make one together."""
    starts, ends, before = word_bounds(data, offsets)
    rolling = RollingHash(word_hashes(data, starts, ends, lower=True))
    counts = np.diff(before)
    shingles = np.where(counts > 0, np.maximum(counts - SHINGLE_WORDS + 1, 1), 0)
    first = np.cumsum(shingles) - shingles
    begin = np.repeat(before[:-1] - first, shingles) + np.arange(shingles.sum())
    hashes = rolling.of(begin, np.minimum(begin + SHINGLE_WORDS, np.repeat(before[1:], shingles)))
    return [np.unique(hashes[i:i + n]) for i, n in zip(first, shingles, strict=True)]


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 8-bit registers for each set; all are 0 for the empty set."""
    registers = np.zeros((len(sets), REGISTERS), np.uint8)
    filled = [i for i, s in enumerate(sets) if len(s)]
    sizes = np.array([len(sets[i]) for i in filled])
    blocks = np.split(np.arange(len(filled)), np.flatnonzero(np.diff(np.cumsum(sizes) // BLOCK_SHINGLES)) + 1)
    for block in blocks if filled else []:
        elements = np.concatenate([sets[filled[i]] for i in block]).astype(np.uint32)
        starts = np.cumsum(sizes[block]) - sizes[block]
        least = np.empty((REGISTERS, len(block)), np.uint32)
        for i in range(REGISTERS):
            np.minimum.reduceat(elements * MULTIPLIERS[i] + OFFSETS[i], starts, out=least[i])
        # The smallest exponential value belongs to the smallest uniform one.
        values = -np.log1p(-(least.T + 0.5) / 2.0**32) / RATE
        registers[[filled[i] for i in block]] = np.clip(np.floor(1 - np.log(values) / np.log(STEP)), 0, 255)
    return registers


def likelihood_slope(similarity, above, below, size, other):
    """Slope, at ``similarity``, of the log-likelihood of two sketches.

    ``above`` and ``below`` count the registers in which the set with
    ``size`` elements is larger and smaller than the one with ``other``.
    The log-likelihood is concave, so a positive slope says that the
    likeliest similarity is higher.
    """
    u, v = size / (size + other), other / (size + other)
    share = (STEP - 1) / STEP

    def chance(x):
        return -np.log1p(-x * share) / np.log(STEP), share / ((1 - x * share) * np.log(STEP))

    (p, dp), (q, dq) = chance(np.maximum(u - v * similarity, 1e-12)), chance(np.maximum(v - u * similarity, 1e-12))
    equal = REGISTERS - above - below
    return equal * (v * dp + u * dq) / (1 - p - q) - above * v * dp / p - below * u * dq / q


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in text_slices(batches):
        sets = shingle_sets(data, offsets)
        registers = sketch(sets)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
            pa.array([hashlib.blake2b(s, digest_size=16).digest() for s in sets], pa.binary()),
            pa.array([r.tobytes() for r in registers], pa.binary()),
        ], names=["doc_id", "n_shingles", "set_digest", "registers"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in text_slices(batches):
        kept = [c for c in batch.schema.names if c != "text"]
        shingles = pa.array([s.tobytes() for s in shingle_sets(data, offsets)], pa.binary())
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), shingles], names=[*kept, "shingles"])


def link_members(members: pa.Table, percent: int) -> pa.Table:
    """(a, b) links that join the members of one pair of chunks as far as their similarities do.

    Members of the same chunk are compared only where the pair is that chunk
    with itself.
    """
    ids = members["doc_id"].to_numpy()
    chunks = members["chunk"].to_numpy()
    same = members["left"][0].as_py() == members["right"][0].as_py()
    sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in members["shingles"].combine_chunks()]
    registers = np.stack([np.frombuffer(r.as_buffer(), np.uint8) for r in members["registers"].combine_chunks()])
    sizes = np.array([len(s) for s in sets])
    group = np.arange(len(ids))
    links = []
    for i in range(len(ids) - 1):
        later = np.arange(i + 1, len(ids))
        fits = 100 * np.minimum(sizes[i], sizes[later]) >= percent * np.maximum(sizes[i], sizes[later])
        later = later[fits & (group[later] != group[i]) & (same | (chunks[later] != chunks[i]))]
        if not len(later):
            continue
        above = (registers[i] > registers[later]).sum(1)
        below = (registers[i] < registers[later]).sum(1)
        likely = likelihood_slope(percent / 100 - SLACK, above, below, sizes[i], sizes[later]) >= 0
        later = later[likely]
        if not len(later):
            continue
        elements = np.concatenate([sets[j] for j in later])
        place = np.minimum(np.searchsorted(sets[i], elements), sizes[i] - 1)
        shared = np.add.reduceat(sets[i][place] == elements, np.cumsum(sizes[later]) - sizes[later], dtype=np.int64)
        linked = later[100 * shared >= percent * (sizes[i] + sizes[later] - shared)]
        if len(linked):
            links += [(ids[i], ids[j]) for j in linked]
            group[np.isin(group, group[linked])] = group[i]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def band_meetings(sets: DataFrame) -> DataFrame:
    """(a, b): each set that agrees with others on a band of registers, and the smallest doc_id among them."""
    bands = sets.select("doc_id", F.explode(F.sequence(F.lit(0), F.lit(REGISTERS // BAND_REGISTERS - 1))).alias("band"), "registers")
    bands = bands.select("doc_id", F.xxhash64(
        "band", F.substring("registers", F.col("band") * BAND_REGISTERS + 1, F.lit(BAND_REGISTERS))
    ).alias("key"))
    met = bands.groupBy("key").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    # Size estimates leave out that explode makes a row of each band; without the hint, all bands could be broadcast.
    return bands.join(met.hint("merge"), "key").select(F.col("doc_id").alias("a"), "b").where("a <> b")


def near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked when 100 * |intersection| >= percent * |union| of
    their shingle sets.  NULL, empty and blank texts have no shingles and are
    linked with nothing.  Other columns of ``documents`` are ignored; an
    empty table gives no rows.
    """
    spark = documents.sparkSession
    work = new_work_dir(spark, "near-duplicates")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    texts = documents.select("doc_id", "text")
    signatures = written(texts.mapInArrow(
        _signatures, "doc_id long, n_shingles long, set_digest binary, registers binary"
    ), "signatures")
    first = signatures.where("n_shingles > 0").groupBy("set_digest").agg(F.min("doc_id").alias("doc_id"))
    sets = written(first.join(signatures.drop("set_digest"), "doc_id"), "sets")

    clusters = connected_components(band_meetings(sets))

    members = written(clusters.select(F.col("id").alias("doc_id"), F.col("component").alias("cluster"))
                      .join(sets, "doc_id"), "members")
    chunks = members.groupBy("cluster").agg(F.ceil(F.greatest(
        F.count("*") / CHUNK_SETS, F.sum("n_shingles") / CHUNK_SHINGLES
    )).cast("int").alias("chunks"))
    dealt = (
        texts.join(members, "doc_id").select("doc_id", "cluster", "registers", "text").mapInArrow(
            _full_sets, "doc_id long, cluster long, registers binary, shingles binary"
        ).join(chunks, "cluster")
        .withColumn("chunk", F.pmod(F.xxhash64("doc_id"), "chunks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .withColumn("left", F.least("chunk", "other")).withColumn("right", F.greatest("chunk", "other"))
    )
    links = dealt.groupBy("cluster", "left", "right").applyInArrow(
        lambda table: link_members(table, percent), "a long, b long"
    )
    components = connected_components(links)

    reached = written(
        first.join(components, F.col("doc_id") == F.col("id"), "left")
        .select("set_digest", F.coalesce("component", "doc_id").alias("component_id")), "components"
    )
    # Read anew, both sides are shuffled for this join, so that a set with very many copies can be split.
    component = F.coalesce("component_id", "doc_id")
    return signatures.drop("registers").join(reached, "set_digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates, at a similarity of 0.85 or more, among all documents of a data folder."""
    return near_duplicates(read_table(spark, folder, "documents"), percent=85)
