"""Text quality by positive-unlabelled learning.

The classifier is trained with texts that are known to be good and with
unlabelled web text, of which an estimated share is good as well.  It
minimises the non-negative unbiased risk: the loss of the positives as
positives, plus that of the unlabelled texts as negatives less the part that
their good share causes, which is kept from falling below zero.

A text is described by how its bytes, its words (hashed) and its repetitions
are distributed, whatever its length; the score is a logistic function of a
weighted sum of these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.words import RollingHash, text_slices, word_bounds, word_hashes
from ledgerlens.sources.tables import read_table

FOLDS = 5
WORD_BUCKETS = 256
FEATURES = 256 + WORD_BUCKETS + 5
#: Most texts of either kind that the classifier is fitted on.
SAMPLE_TEXTS = 5000
STEPS = 400
ACCEPTED = 0.3


def fold(doc_id: str | Column = "doc_id") -> Column:
    """A document's fold, 0 to 4; fold 0 is held out of training."""
    return F.crc32(F.col(doc_id).cast("string")) % FOLDS


def describe(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of features for each text; all are 0 for an empty text.

    They are the square roots of the shares of each byte value and of each
    bucket of words, and: the share of words, of pairs of words and of lines
    that came before in the text, and the lengths of words and of the text.
    """
    count = len(offsets) - 1
    rows = np.repeat(np.arange(count), np.diff(offsets))
    features = np.zeros((count, FEATURES), np.float32)

    def shares(groups: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
        counts = np.bincount(groups * size + values, minlength=count * size).reshape(count, size)
        return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))

    def repeated(groups: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        order = np.lexsort((hashes, groups))
        again = (np.diff(hashes[order]) == 0) & (np.diff(groups[order]) == 0)
        return np.bincount(groups[order][1:][again], minlength=count) / np.maximum(np.bincount(groups, minlength=count), 1)

    features[:, :256] = shares(rows, data, 256)
    starts, ends, before = word_bounds(data, offsets)
    words = word_hashes(data, starts, ends)
    groups = np.repeat(np.arange(count), np.diff(before))
    features[:, 256:-5] = shares(groups, (words % np.uint64(WORD_BUCKETS)).astype(np.int64), WORD_BUCKETS)
    pair = np.flatnonzero(np.diff(groups) == 0)
    breaks = np.flatnonzero(data == 0x0A)
    lines = np.unique(np.concatenate([offsets[:-1][np.diff(offsets) > 0], breaks + 1]))
    lines = lines[lines < len(data)]
    line_hashes = RollingHash(data.astype(np.uint64) + np.uint64(1)).of(lines, np.append(lines[1:], len(data)))
    features[:, -5] = repeated(groups, words)
    features[:, -4] = repeated(groups[pair], RollingHash(words).of(pair, pair + 2))
    features[:, -3] = repeated(rows[lines], line_hashes)
    features[:, -2] = np.log1p(np.bincount(groups, ends - starts, count) / np.maximum(np.diff(before), 1))
    features[:, -1] = np.log1p(np.diff(offsets))
    return features


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> tuple[np.ndarray, float]:
    """Weights and offset that minimise the non-negative risk at the class prior given."""
    mean, spread = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    kinds = [np.c_[(x - mean) / spread, np.ones(len(x))].astype(np.float32) for x in (positive, unlabelled)]
    weights = np.zeros(FEATURES + 1, np.float32)
    momentum, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        (good, good_score), (web, web_score) = ((x, x @ weights) for x in kinds)
        chance = lambda score: 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        as_negative = np.logaddexp(0, web_score).mean() - prior * np.logaddexp(0, good_score).mean()
        negative = chance(web_score) @ web / len(web) - prior * (chance(good_score) @ good) / len(good)
        # A negative part below zero is overfitting: only that is undone then.
        gradient = -negative if as_negative < 0 else negative - prior * (chance(-good_score) @ good) / len(good)
        gradient[:-1] += 1e-3 * weights[:-1]
        momentum = 0.9 * momentum + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        weights -= 0.02 * (momentum / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    scaled = weights[:-1] / spread
    return scaled, float(weights[-1] - mean @ scaled)


def train(documents: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """A classifier from the documents and labels outside the held-out fold.

    The positives are documents with quality 1, the unlabelled texts any
    documents; at most ``SAMPLE_TEXTS`` of each are used, drawn by a hash of
    doc_id.  The class prior is the share of good texts among the labels.
    """
    spark = documents.sparkSession
    known = labels.where((fold() != 0) & F.col("quality").isNotNull())
    prior = known.agg(F.avg("quality")).first()[0]
    if not prior:
        raise ValueError("there is no text of quality 1 to learn from")
    draw = lambda frame, seed: [r[0] for r in frame.select("doc_id").orderBy(
        F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(SAMPLE_TEXTS).collect()]
    kinds = [draw(known.where("quality = 1"), 1), draw(documents.where(fold() != 0), 2)]
    chosen = spark.createDataFrame([(i, k) for k, ids in enumerate(kinds) for i in ids], "doc_id long, kind int")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_slices(batches):
            rows = pa.array([row.tobytes() for row in describe(data, offsets)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("kind"), rows], names=["kind", "features"])

    # The list of chosen documents is small by SAMPLE_TEXTS.
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    table = sample.select("kind", "text").mapInArrow(features, "kind int, features binary").toArrow()
    kind = table["kind"].to_numpy()
    rows = np.frombuffer(b"".join(table["features"].to_pylist()), np.float32).reshape(-1, FEATURES)
    if len(np.unique(kind)) < 2:
        raise ValueError("no labelled text of quality 1, or no other text, is among the documents")
    return fit(rows[kind == 0], rows[kind == 1], prior)


def score(documents: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """One row per document: doc_id and score, from 0 to 1, higher for better text.

    NULL counts as the empty text, which gets a score as well; only the text
    is looked at.
    """
    weights, offset = model

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_slices(batches):
            sums = describe(data, offsets) @ weights + offset
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(sums.astype(float), -30, 30))))],
                names=["doc_id", "score"],
            )

    return documents.select("doc_id", "text").mapInArrow(scores, "doc_id long, score double")


def good_documents(documents: DataFrame, model: tuple[np.ndarray, float], accepted: float = ACCEPTED) -> DataFrame:
    """The rows of ``documents`` whose text scores at least ``accepted``."""
    weights, offset = model
    least = np.log(accepted / (1 - accepted)) - offset

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_slices(batches):
            yield batch.filter(pa.array(describe(data, offsets) @ weights >= least))

    return documents.mapInArrow(good, documents.schema)


def score_all_documents(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.3) for all documents of a data folder."""
    documents = read_table(spark, folder, "documents")
    model = train(documents, read_table(spark, folder, "labels"))
    return score(documents, model).select(
        "doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted")
    )
