"""Web archive that stores every payload once.

Payloads are kept by their SHA-256 digest, and the exact headers of every WARC record apart from them.
A join puts the original records together again; the digest of what was read is checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def write_archive(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
    captured: str = "2025-01-01T00:00:00Z", least: int = 100,
) -> None:
    """Write one WARC record per page to ``path``: ``payloads`` has each payload once, by digest, and
    ``headers`` the WARC and HTTP headers of each record.

    Of the pages with one payload of at least ``least`` bytes, that with the smallest id becomes a
    response and the others revisits of it; shorter payloads always make a response. A null payload is
    an empty one. Repeated rows give repeated records, a page without an id is a revisit if it can be
    one, and a null url gives a record without a target. Further columns are ignored.
    """
    payload = F.encode(F.coalesce(F.col(payload_col), F.lit("")), "UTF-8")
    digested = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    store = digested.groupBy("digest").agg(F.first("payload").alias("payload"), F.min("page_id").alias("first_page"))
    store.write.parquet(f"{path}/payloads")
    firsts = pages.sparkSession.read.parquet(f"{path}/payloads").select("digest", "first_page", F.octet_length("payload").alias("size"))
    records = digested.select("page_id", "url", "digest").join(firsts, "digest")
    revisit = (F.col("size") >= least) & ~F.col("page_id").eqNullSafe(F.col("first_page")) & F.col("first_page").isNotNull()
    record = lambda page: F.concat(F.lit(f"<{RECORD}"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">"))
    url = F.regexp_replace("url", r"[\r\n]", "")
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), record("page_id")),
        F.lit(f"WARC-Date: {captured}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), record("first_page"))),
        F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.lit(len(HTTP)) + F.when(revisit, 0).otherwise(F.col("size"))),
    ]
    records.select(F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n" + HTTP)).alias("header")).write.parquet(f"{path}/headers")


def field(name: str) -> Column:
    """Value of a header line, null if the record has none."""
    found = F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(found != "", found)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every original record, put together again from its header and its payload: ``record``, its bytes, and
    what they say: ``page_id`` and ``refers_to`` as text, ``record_type``, ``url``, the exact ``header``,
    and the ``payload`` with its ``payload_bytes`` and ``payload_digest``.

    The payload of a response is cut out of the record; a revisit has none of its own and gets the one that
    it refers to. Reading fails if a payload does not have the digest that the record names."""
    payloads = spark.read.parquet(f"{path}/payloads").select("digest", F.col("payload").alias("stored"))
    headers = spark.read.parquet(f"{path}/headers").withColumn("digest", F.substring_index(field("WARC-Payload-Digest"), ":", -1))
    head, end, revisit = F.encode("header", "UTF-8"), F.encode(F.lit("\r\n\r\n"), "UTF-8"), field("WARC-Type") == "revisit"
    body = F.when(revisit, F.encode(F.lit(""), "UTF-8")).otherwise(F.col("stored"))
    records = headers.join(payloads, "digest").withColumn("record", F.concat(head, body, end))
    size = field("Content-Length").cast("int") - len(HTTP)
    records = records.withColumn("payload", F.when(revisit, F.col("stored")).otherwise(F.substring("record", F.octet_length("header") + 1, size)))
    page = lambda name: F.nullif(F.regexp_extract(field(name), f"^<{RECORD}(.+)>$", 1), F.lit(""))
    actual = F.sha2("payload", 256)
    return records.select(
        page("WARC-Record-ID").alias("page_id"), field("WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to"),
        field("WARC-Target-URI").alias("url"), "header", "record", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(actual == F.col("digest"), actual).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "digest"))).alias("payload_digest"),
    )
