"""Archived pages come back as they were, and equal payloads are stored once."""

import hashlib
import re

import pytest

from caudal.llm import warc
from caudal.session import shared_dir


def test_round_trip_of_records(spark):
    big, other = "<p>é\r\n\r\nWARC/1.1</p>" * 20, "y" * 100
    pages = [(5, "http://a/", big), (3, "http://b/\r\nX: y", big), (9, None, big), (1, "u", "small"), (2, "u", "small"), (4, "u", None), (6, "u", ""), (7, "u", other), (None, "u", other), (8, "u", "z" * 99)]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    path = shared_dir(spark, "archive")
    warc.write_archive(df, path)
    read = warc.read_archive(spark, path)
    got = {r.page_id: r for r in read.collect()}
    assert len(got) == len(pages) and spark.read.parquet(f"{path}/payloads").count() == 5
    for page, url, html in pages:
        r, payload = got[page and str(page)], (html or "").encode()
        assert bytes(r.payload) == payload and r.payload_bytes == len(payload)
        assert r.payload_digest == hashlib.sha256(payload).hexdigest()
        assert (r.record_type, r.refers_to) == {5: ("revisit", "3"), 9: ("revisit", "3"), None: ("revisit", "7")}.get(page, ("response", None))
        assert r.url == (url and url.replace("\r\n", ""))
    for r in got.values():
        header, _, block = bytes(r.record).partition(b"\r\n\r\n")
        size = int(re.search(rb"Content-Length: (\d+)", header)[1])
        assert block[size:] == b"\r\n\r\n" and header.startswith(b"WARC/1.1\r\nWARC-Type: ")
    empty = shared_dir(spark, "archive")
    warc.write_archive(df.limit(0), empty)
    assert warc.read_archive(spark, empty).count() == 0


def test_damaged_payload_is_noticed(spark):
    path = shared_dir(spark, "archive")
    warc.write_archive(spark.createDataFrame([(1, "u", "text")], "page_id long, url string, html string"), path)
    damaged = spark.read.parquet(f"{path}/payloads").selectExpr("digest", "encode('tent', 'UTF-8') payload", "first_page")
    copy = shared_dir(spark, "archive")
    damaged.write.parquet(f"{copy}/payloads")
    spark.read.parquet(f"{path}/headers").write.parquet(f"{copy}/headers")
    with pytest.raises(Exception, match="damaged payload"):
        warc.read_archive(spark, copy).collect()
