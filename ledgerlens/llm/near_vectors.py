"""Near-duplicate embeddings by sorted projection passes.

Each pass draws random hyperplanes, and a vector's hash says on which side of
each it lies.  Vectors are ordered by label and hash, and each is compared
with the neighbours that share both.  Passes with other hyperplanes bring
together what one has kept apart; there are as many as it takes for a pair
right at the threshold to meet with near certainty, however many vectors
there are.

A run of equal hashes is dealt out as pairs of chunks, so no comparison is
left out where very many vectors are alike, and no task holds them all.  A
pair counts in the first pass that brings it together, so that tasks return
counts and joining links instead of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.components import connected_components, smallest_reachable
from ledgerlens.session import new_work_dir
from ledgerlens.sources.tables import read_table

CHUNK_VECTORS = 2048
#: Chance that a pair right at the threshold meets in no pass.
MISSED = 1e-4


def plan_passes(vectors: int, threshold: float, chunk: int = CHUNK_VECTORS) -> tuple[int, int]:
    """Hyperplanes per pass, so that a run fills about a chunk, and the number of passes."""
    planes = max(0, math.ceil(math.log2(max(vectors, 1) / chunk)))
    meet = (1 - math.acos(threshold) / math.pi) ** planes
    return planes, 1 if meet == 1 else math.ceil(math.log(MISSED) / math.log1p(-meet))


def _hash(planes: int, passes: int):
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch.column("embedding").offsets.to_numpy())
            keys = np.zeros((len(batch), passes), np.int64)
            for size in np.unique(lengths):
                rows = np.flatnonzero(lengths == size)
                vectors = batch.column("embedding").take(pa.array(rows)).flatten().to_numpy().reshape(-1, size)
                normals = np.random.default_rng(11).standard_normal((size, passes * planes))
                sides = (vectors.astype(np.float64) @ normals > 0).reshape(len(rows), passes, planes)
                keys[rows] = sides @ (1 << np.arange(planes, dtype=np.int64))
            hashes = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * passes, pa.int32()), keys.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, hashes], names=[*batch.schema.names, "hashes"])

    return hashed


def compare_chunks(rows: pa.Table, threshold: float) -> pa.Table:
    """Links within one pair of chunks of a run: for each vector its new links, and a vector that it is joined to."""
    number = rows["pass"][0].as_py()
    same = rows["left"][0].as_py() == rows["right"][0].as_py()
    ids, chunks = rows["vec_id"].to_numpy(), rows["chunk"].to_numpy()
    vectors = rows["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    hashes = rows["hashes"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)[:, :number]
    left = np.flatnonzero(chunks == rows["left"][0].as_py())
    right = left if same else np.flatnonzero(chunks != rows["left"][0].as_py())
    a, b = np.nonzero(vectors[left] @ vectors[right].T >= threshold)
    a, b = left[a], right[b]
    if same:
        a, b = a[a < b], b[a < b]
    new = np.ones(len(a), bool)
    for earlier in hashes.T:
        new &= earlier[a] != earlier[b]
    counts = np.bincount(np.concatenate([a[new], b[new]]), minlength=len(ids))
    linked, roots = smallest_reachable(ids[a[new]], ids[b[new]])
    order = np.argsort(ids)
    counts = counts[order[np.searchsorted(ids, linked, sorter=order)]]
    return pa.table({"a": pa.array(linked, pa.int64()), "b": pa.array(roots, pa.int64()), "links": pa.array(counts, pa.int64())})


def near_vectors(embeddings: DataFrame, threshold: float = 0.93, chunk: int = CHUNK_VECTORS) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Vectors are linked when their labels and lengths are equal and their
    cosine is at least ``threshold``.  Vectors that are NULL, zero or hold a
    NULL or non-finite number, and those without label or id, are linked with
    nothing.  Other columns are ignored; an empty table gives no rows.
    """
    spark = embeddings.sparkSession
    work = new_work_dir(spark, "near-vectors")
    usable = embeddings.select("vec_id", "label", "embedding").where(
        "vec_id is not null and label is not null and exists(embedding, x -> x <> 0)"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    planes, passes = plan_passes(usable.count(), threshold, chunk)
    kinds = dict(usable.dtypes)
    usable.mapInArrow(
        _hash(planes, passes),
        f"vec_id long, label {kinds['label']}, embedding {kinds['embedding']}, hashes array<long>",
    ).write.parquet(f"{work}/hashed")
    run = ["pass", "hash", "label", "size"]
    placed = spark.read.parquet(f"{work}/hashed").select(
        "*", F.posexplode("hashes").alias("pass", "hash"), F.size("embedding").alias("size")
    )
    chunks = placed.groupBy(run).agg(F.ceil(F.count("*") / chunk).cast("int").alias("chunks"), F.count("*").alias("n"))
    links = (
        placed.join(chunks.where("n > 1"), run)
        .withColumn("chunk", F.pmod(F.xxhash64("vec_id"), "chunks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .withColumn("left", F.least("chunk", "other")).withColumn("right", F.greatest("chunk", "other"))
        .groupBy(*run, "left", "right").applyInArrow(
            lambda rows: compare_chunks(rows, threshold), "a long, b long, links long"
        )
    )
    links.write.parquet(f"{work}/links")
    links = spark.read.parquet(f"{work}/links")
    counts = links.groupBy(F.col("a").alias("vec_id")).agg(F.sum("links").alias("n_links"))
    components = connected_components(links).withColumnRenamed("id", "vec_id")
    component = F.coalesce("component", "vec_id")
    return embeddings.select("vec_id").join(counts, "vec_id", "left").join(components, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates, at a cosine of 0.93 or more, among all embeddings of a data folder."""
    return near_vectors(read_table(spark, folder, "embeddings"))
