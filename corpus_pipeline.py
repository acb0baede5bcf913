"""From raw documents to encoded training text, in five stages.

Each stage gets the documents that the stage before it kept and works on all
of them; its result is written as Parquet and read again.  All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import exact_duplicates, mixing, near_duplicates, pieces, quality
from ledgerlens.session import new_work_dir
from ledgerlens.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, trained on the folder's labels, accepts."""
    return quality.good_documents(docs, quality.train(docs, read_table(spark, folder, "labels")))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    index = new_work_dir(spark, "digest-index") + "/index"
    dropped = exact_duplicates.deduplicate_batch(docs, index).where("not kept")
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, at a similarity of 0.8 or more."""
    dropped = near_duplicates.near_duplicates(docs).where("not kept")
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources mixed to their weights: documents may be repeated or left out."""
    return mixing.mixed_documents(docs)


def encode_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, n_pieces and piece_ids of each document of the mix."""
    return pieces.encode_documents(docs, pieces.default_model())


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_to_weights),
    ("SentencePiece encoding", encode_text),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, one after the other, on the documents of a data folder."""
    work = new_work_dir(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
