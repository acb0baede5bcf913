"""WARC archives of web pages, with repeated payloads stored once.

``write_archives`` shuffles the headers of all pages by payload digest and
makes the page with the smallest id the original of its payload.  The
original becomes a response record; every other page with that payload
becomes a revisit record that names it.  ``read_archives`` reads any gzipped
or plain archive, and ``resolve_revisits`` joins revisits back to their
originals, so that archives can be read whole and written anew.

Records are written by Spark's text writer, which puts real WARC files on
any file system that Spark can write to.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import new_work_dir
from ledgerlens.sources.tables import read_table

FILE_BYTES = 32 << 20
BATCH_BYTES = 4 << 20
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = pa.schema([
    ("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("url", pa.string()), ("payload", pa.binary()),
])
RECORD_DDL = "page_id long, record_type string, refers_to long, url string, payload binary"


def payload_digest(payload: str | Column) -> Column:
    """SHA-1 in upper-case base32, the form that WARC headers use."""
    digest = F.sha1(payload)
    # Five hex digits are four base32 digits.
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    return F.translate(F.concat(*parts), digits, "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def find_originals(headers: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """``headers`` (page_id, payload_digest, payload_bytes) with refers_to.

    refers_to is the smallest page_id with the same payload, or NULL for that
    page itself and for payloads under ``min_revisit_bytes``.
    """
    originals = headers.groupBy("payload_digest", "payload_bytes").agg(F.min("page_id").alias("original"))
    repeated = (F.col("original") != F.col("page_id")) & (F.col("payload_bytes") >= min_revisit_bytes)
    return headers.join(originals, ["payload_digest", "payload_bytes"]).select(
        *headers.columns, F.when(repeated, F.col("original")).alias("refers_to")
    )


def write_archives(
    pages: DataFrame, path: str, min_revisit_bytes: int = 0, written_at: datetime | None = None
) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to gzipped WARC files in ``path``.

    NULL html is an empty payload; line breaks in a url are percent-encoded,
    and a page without url gets its record id as target.  An empty table
    gives a folder without records.
    """
    spark = pages.sparkSession
    work = new_work_dir(spark, "warc-headers")
    payload = F.coalesce("html", F.lit(""))
    pages.select(
        "page_id", payload_digest(payload).alias("payload_digest"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
    ).write.parquet(work + "/headers")
    headers = spark.read.parquet(work + "/headers")
    files = -(-(headers.agg(F.sum("payload_bytes")).first()[0] or 1) // FILE_BYTES)

    date = (written_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    record_id = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n"),
    )
    block_bytes = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    target = F.coalesce(
        F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")),
        F.concat(F.lit("urn:page:"), F.col("page_id").cast("string")),
    )
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), record_id(F.col("page_id")),
        F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), target,
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("payload_digest"),
        F.when(revisit, F.concat(
            F.lit("\r\nWARC-Refers-To: "), record_id(F.col("refers_to")),
            F.lit(f"\r\nWARC-Profile: {IDENTICAL_PAYLOAD}"),
        )).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        block_bytes.cast("string"), F.lit("\r\n\r\n"), http, F.when(revisit, "").otherwise(payload),
    )
    named = find_originals(headers, min_revisit_bytes)
    whole = pages.select("page_id", "url", "html").repartition(files, "page_id").join(named, "page_id")
    whole.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def _records(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, with names in lower case, and block of each record of an open archive."""
    while line := archive.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        headers = {}
        while (line := archive.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.lower()] = value.strip()
        yield headers, archive.read(int(headers["content-length"]))


def _page_id(record_id: str | None) -> int | None:
    return int(record_id.strip("<>").rpartition(":")[2]) if record_id else None


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), RECORD_SCHEMA, strict=True)]
    return pa.RecordBatch.from_arrays(columns, schema=RECORD_SCHEMA)


def _parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            raw = io.BytesIO(content.as_buffer())
            archive = gzip.open(raw) if raw.getvalue()[:2] == b"\x1f\x8b" else raw
            rows, held = [], 0
            for headers, block in _records(archive):
                if headers["warc-type"] not in ("response", "revisit"):
                    continue
                payload = None if headers["warc-type"] == "revisit" else block.partition(b"\r\n\r\n")[2]
                rows.append((
                    _page_id(headers["warc-record-id"]), headers["warc-type"], _page_id(headers.get("warc-refers-to")),
                    headers.get("warc-target-uri"), payload,
                ))
                held += len(block)
                if held > BATCH_BYTES:
                    yield _batch(rows)
                    rows, held = [], 0
            if rows:
                yield _batch(rows)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The response and revisit records of all archives in ``path``.

    Returns page_id, record_type, refers_to, url and payload (NULL for revisits).
    """
    files = spark.read.format("binaryFile").load(path)
    return files.select("content").mapInArrow(_parse_archives, RECORD_DDL)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """``records`` with ``columns`` of each revisit taken from the response it refers to.

    They stay NULL where that response is not among the records.
    """
    names = [c for c in records.columns if c not in columns]
    originals = records.where("record_type = 'response'").select(
        F.col("page_id").alias("_original"), *(F.col(c).alias(f"_{c}") for c in columns)
    )
    return records.join(originals, F.col("refers_to") == F.col("_original"), "left").select(
        *names, *(F.coalesce(c, f"_{c}").alias(c) for c in columns)
    )


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages of a data folder to WARC archives and describe what the archives hold.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to,
    with size and digest of a revisit's full payload.
    """
    work = new_work_dir(spark, "warc")
    write_archives(read_table(spark, folder, "pages"), f"{work}/archives")
    read_archives(spark, f"{work}/archives").select(
        "page_id", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("payload_bytes"),
        payload_digest("payload").alias("payload_digest"),
    ).write.parquet(f"{work}/records")
    records = resolve_revisits(spark.read.parquet(f"{work}/records"), "payload_bytes", "payload_digest")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
