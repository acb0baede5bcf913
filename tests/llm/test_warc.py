import base64
import glob
import gzip
import hashlib

import pytest

from ledgerlens.llm.warc import archive_pages, find_originals, read_archives, resolve_revisits, write_archives

PAGES = "page_id long, url string, html string"


def expected(rows):
    first = {}
    for page, html in sorted(rows):
        first.setdefault(html or "", page)
    for page, html in rows:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        original = first[html or ""]
        yield page, len(payload), digest, *(("response", None) if page == original else ("revisit", original))


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_archives_describe_every_page(spark, data_dir, size):
    pages = spark.read.parquet(f"{data_dir}/{size}/pages.parquet").collect()
    got = sorted(tuple(r) for r in archive_pages(spark, f"{data_dir}/{size}").collect())
    assert got == sorted(expected([(p["page_id"], p["html"]) for p in pages]))


def test_payloads_survive_the_round_trip(spark, tmp_path):
    # Made up for the test: a payload that looks like a record, and a url with a line break.
    tricky = "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    rows = [(1, "http://a/\r\nEvil: 1", tricky), (2, None, None), (3, "http://b", ""), (4, "http://c", tricky), (5, "u", "é")]
    write_archives(spark.createDataFrame(rows, PAGES), f"{tmp_path}/w")
    records = read_archives(spark, f"{tmp_path}/w").checkpoint()
    got = {r["page_id"]: r for r in resolve_revisits(records, "payload").collect()}
    assert {i: bytes(r["payload"]).decode() for i, r in got.items()} == {i: h or "" for i, _, h in rows}
    assert [(r["record_type"], r["refers_to"]) for _, r in sorted(got.items())] == [
        ("response", None), ("response", None), ("revisit", 2), ("revisit", 1), ("response", None)
    ]
    assert got[1]["url"] == "http://a/%0D%0AEvil: 1"
    text = b"".join(gzip.open(f).read() for f in glob.glob(f"{tmp_path}/w/part-*"))
    assert text.startswith(b"WARC/1.1\r\n") and text.endswith(b"\r\n\r\n")


def test_short_payloads_can_stay_whole(spark):
    headers = spark.createDataFrame([(1, "A", 3), (2, "A", 3), (3, "B", 9), (4, "B", 9)],
                                    "page_id long, payload_digest string, payload_bytes long")
    assert {r["page_id"]: r["refers_to"] for r in find_originals(headers, 5).collect()} == {1: None, 2: None, 3: None, 4: 3}


def test_empty_table(spark, tmp_path):
    write_archives(spark.createDataFrame([], PAGES), f"{tmp_path}/w")
    assert read_archives(spark, f"{tmp_path}/w").collect() == []
