"""Exact de-duplication against a persistent index of text digests.

Two texts are equal when they are identical after every run of ASCII white
space has become one space; NULL counts as the empty text.  The index is a
table of (digest, doc_id), bucketed and sorted by digest, so that a new batch
of documents is compared with everything seen before by a sort-merge
anti-join that does not shuffle the index.  An index that outgrows its buckets
is written anew with more of them, beside the old one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import new_work_dir
from ledgerlens.sources.tables import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
INDEX_BUCKETS = 64
#: One task reads a bucket: about 300 MB.
BUCKET_DIGESTS = 4_000_000


def text_digest(text: str | Column) -> Column:
    """SHA-256, in lower-case hex, of the text with its white space normalised."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " "), 256)


def written_buckets(spark: SparkSession, path: str) -> int:
    """The number of buckets of the index kept at ``path``; 0 if there is none."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = hadoop.Path(path)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = [s.getPath() for s in files.listStatus(root)] if files.exists(root) else []
    return max((int(f.getName().split("=")[1]) for f in folders if files.exists(hadoop.Path(f, "_SUCCESS"))), default=0)


def open_index(spark: SparkSession, path: str, more: int = 0) -> str:
    """The name of a table of the digest index kept at ``path``, with room for so many more digests.

    The caller drops the table when done; the files stay.
    """
    def table(buckets: int) -> str:
        name = f"digest_index_{uuid.uuid4().hex[:12]}"
        location = f"{path}/buckets={buckets}".replace("'", "\\'")
        spark.sql(
            f"create table {name} (digest string, doc_id long) using parquet "
            f"clustered by (digest) sorted by (digest) into {buckets} buckets location '{location}'"
        )
        return name

    written = written_buckets(spark, path)
    index = table(written or INDEX_BUCKETS)
    digests = more + (spark.table(index).count() if written else 0)
    if digests > (written or INDEX_BUCKETS) * BUCKET_DIGESTS:
        buckets = -(-2 * digests // BUCKET_DIGESTS)
        grown = table(buckets)
        if written:
            spark.table(index).repartition(buckets, "digest").write.insertInto(grown)
        spark.sql(f"drop table {index}")
        index = grown
    return index


def deduplicate_batch(documents: DataFrame, index_path: str) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of the batch's equal texts the smallest doc_id stays, unless the index
    already holds the text: then keep_id is the document that brought it.
    New digests are appended to the index, so running a batch again gives the
    same answer.  group_size counts the batch's documents with that text.
    Other columns of ``documents`` are ignored; an empty table gives no rows.
    """
    spark = documents.sparkSession
    work = new_work_dir(spark, "exact-duplicates")
    documents.select("doc_id", text_digest("text").alias("digest")).write.parquet(f"{work}/digests")
    digests = spark.read.parquet(f"{work}/digests")
    texts = digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("group_size"))
    texts.write.parquet(f"{work}/texts")
    texts = spark.read.parquet(f"{work}/texts")
    index = open_index(spark, index_path, texts.count())
    unseen = texts.join(spark.table(index).hint("merge"), "digest", "left_anti")
    unseen.select("digest", "doc_id").write.insertInto(index)

    first = spark.table(index).select("digest", F.col("doc_id").alias("keep_id"))
    texts.drop("doc_id").join(first.hint("merge"), "digest").write.parquet(f"{work}/kept")
    spark.sql(f"drop table {index}")
    # Read anew, both sides are shuffled for this join, so that a text with very many copies can be split.
    return digests.join(spark.read.parquet(f"{work}/kept"), "digest").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all documents of a data folder, against a new index."""
    index = new_work_dir(spark, "digest-index") + "/index"
    return deduplicate_batch(read_table(spark, folder, "documents"), index)


#: What ``exact_duplicates`` returns, in DuckDB's SQL.
EXACT_DUPLICATES_SQL = r"""
with digests as (
    select doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) as text_sha256
    from documents
)
select doc_id, min(doc_id) over w as keep_id, count(*) over w as group_size,
       doc_id = min(doc_id) over w as kept, text_sha256
from digests window w as (partition by text_sha256)
"""
