"""Web archives (WARC) without repeated payloads.

Pages with the same payload are stored once: one record is the response, the others
are revisit records that name it. Only headers (id and payload digest) are shuffled to
find them; each payload moves once, dealt by page, so a popular payload makes no hot
task. Archives are written and read by Spark, so any file system that it knows will do.

Null payloads count as empty. Repeated pages are kept: one of them is the response.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id bigint, url string, record_type string, payload_digest string, refers_to bigint, payload binary"
#: Uncompressed bytes after which an archive file is closed.
FILE_BYTES = 16 << 20


def resolve_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """page_id, url, html, sha1, record_type, refers_to.

    Of the pages with equal payloads of ``least_bytes`` or more, that with the smallest
    id is the response (null ids come last); revisits have no html.
    """
    payload = F.coalesce("html", F.lit(""))
    sha1 = F.sha1(payload.cast("binary"))
    page = F.concat_ws(":", sha1, F.coalesce(F.col("page_id").cast("string"), F.lit("none")))
    headers = pages.where(F.octet_length(payload) >= least_bytes).select(
        page.alias("page"), sha1.alias("sha1"), "page_id")
    first = headers.groupBy("sha1").agg(F.min("page_id").alias("first_id"))
    known = headers.distinct().join(first, "sha1").select("page", "first_id", F.lit(True).alias("shared"))
    twin = F.row_number().over(Window.partitionBy("page").orderBy("page"))
    response = F.col("shared").isNull() | (F.col("page_id").eqNullSafe(F.col("first_id")) & (F.col("twin") == 1))
    return (pages.select("page_id", "url", "html", sha1.alias("sha1"), page.alias("page"))
            .join(known, "page", "left").withColumn("twin", twin)
            .select("page_id", "url", F.when(response, payload).alias("html"), "sha1",
                    F.when(response, "response").otherwise("revisit").alias("record_type"),
                    F.when(~response, F.col("first_id")).alias("refers_to")))



def _record(page_id, url, html, sha1, kind, refers_to, date: str) -> bytes:
    digest = base64.b32encode(bytes.fromhex(sha1)).decode()
    number = lambda x: "none" if pd.isna(x) else str(int(x))
    block = HTTP_HEAD + (html or "").encode() if kind == "response" else HTTP_HEAD
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{number(page_id)}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response"]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if kind == "revisit":
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{number(refers_to)}>"]
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> None:
    """Write the rows of :func:`resolve_revisits` as gzipped WARC files into ``folder``."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, size = [], 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                parts.append(_record(*row, date))
                size += len(parts[-1])
                if size >= file_bytes:
                    yield pd.DataFrame({"value": [b"".join(parts)[:-1].decode()]})
                    parts, size = [], 0
        if parts:
            yield pd.DataFrame({"value": [b"".join(parts)[:-1].decode()]})

    # The text writer ends each row with a line feed: the last byte of the last record.
    (records.select("page_id", "url", "html", "sha1", "record_type", "refers_to").mapInPandas(pack, "value string")
     .write.option("maxRecordsPerFile", 1).option("compression", "gzip").text(folder))


def parse_archive(content: bytes) -> Iterator[tuple]:
    """(page_id, url, record_type, payload_digest, refers_to, payload) of each record of a file."""
    page = lambda uri: None if uri is None or uri.endswith(":none>") else int(uri[len("<urn:page:"):-1])
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)))
    while stream.readline():
        head = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(": ")
            head[name.lower()] = value.rstrip("\r\n")
        block = stream.read(int(head["content-length"]))
        stream.read(4)
        payload = None
        if head["warc-type"] == "response":
            payload = block.partition(b"\r\n\r\n")[2]
            if head["warc-payload-digest"] != "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode():
                raise ValueError(f"damaged record {head['warc-record-id']}")
        yield (page(head["warc-record-id"]), head.get("warc-target-uri"), head["warc-type"],
               head["warc-payload-digest"].removeprefix("sha1:"), page(head.get("warc-refers-to")), payload)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archive files in ``folder``; revisits have a null payload."""
    names = [x.split()[0] for x in RECORD.split(", ")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                found = pd.DataFrame(parse_archive(content), columns=names)
                yield found.astype({"page_id": "Int64", "refers_to": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("content").mapInPandas(parse, RECORD)


def with_original_payloads(records: DataFrame) -> DataFrame:
    """``records`` plus payload_bytes, for revisits that of the response they refer to."""
    size = F.octet_length("payload").cast("bigint")
    sized = records.select("page_id", "url", "record_type", "payload_digest", "refers_to", size.alias("own_bytes"))
    originals = (sized.where(F.col("record_type") == "response")
                 .groupBy("payload_digest").agg(F.first("own_bytes").alias("original_bytes")))
    return (sized.join(originals, "payload_digest", "left")
            .withColumn("payload_bytes", F.coalesce("own_bytes", "original_bytes")).drop("own_bytes", "original_bytes"))
