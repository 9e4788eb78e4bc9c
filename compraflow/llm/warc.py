"""Web archives: writing captures as WARC records and assembling them again.

A capture is a request, a response (or a revisit of an equal earlier payload) and a
metadata record, tied together by WARC-Concurrent-To. Archives are plain text
files of records, written by Spark's text writer with the record end as line separator, so a
lost executor's files are written again by another one.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from compraflow.llm.storage import stored

RECORD_END = "\r\n\r\n"
RECORDS_IN_FILE = 6000
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

RECORD = (
    "archive string, position long, record_id string, record_type string, concurrent_to array<string>, refers_to string, "
    "target_uri string, captured_at string, payload binary, payload_bytes long, payload_digest string, declared_digest string, fields map<string,string>"
)


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a column in upper-case base32, as WARC headers write it."""
    code = F.sha1(payload)
    # 5 hexadecimal digits are 4 digits in base 32, which only differ in their alphabet.
    parts = [F.lpad(F.conv(F.substring(code, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def _record_id(page_id: Column, kind: str) -> Column:
    code = F.md5(F.concat(F.lit(f"{kind}:"), page_id.cast("string")))
    parts = [F.substring(code, start, n) for start, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _record(kind: Column | str, record_id: Column, headers: list[tuple[str, Column]], body: Column) -> Column:
    """One record as text; headers that are null are left out."""
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind if isinstance(kind, Column) else F.lit(kind))]
    lines += [F.concat(F.lit(f"{name}: "), value) for name, value in [("WARC-Record-ID", record_id), *headers]]
    lines += [F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string")), F.lit(""), body]
    return F.concat_ws("\r\n", *lines)


def write_archives(pages: DataFrame, path: str, captured_at: str, min_revisit_bytes: int = 0) -> None:
    """Write a capture for each page_id of pages (page_id, url, html) to new archives under path.

    Of pages with equal payloads of at least min_revisit_bytes, the one with the
    largest page_id is written as response and the others as revisits of it. A null
    html is an empty payload, a null url leaves its header out. Rows that repeat a
    page_id are one capture; should they differ, the one with the largest digest counts.
    """
    # A control character would end a header line, so they are dropped from addresses.
    url = F.regexp_replace("url", r"[\x00-\x20\x7f]+", "")
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select("page_id", url.alias("url"), html.alias("html")).withColumn("digest", base32_sha1(F.col("html").cast("binary")))
    digests = rows.groupBy("page_id").agg(F.max(F.struct("digest", F.octet_length("html").alias("bytes"))).alias("p"))
    digests = stored(digests.select("page_id", "p.*").where(F.col("bytes") >= min_revisit_bytes), "digests")
    first = digests.groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(stored(first, "repeated_digests"), "digest").where("page_id <> first").select("page_id", "first")
    page = rows.groupBy("page_id").agg(F.max(F.struct("digest", "url", "html")).alias("p")).select("page_id", "p.*").join(revisits, "page_id", "left")

    again, response_id = F.col("first").isNotNull(), _record_id(F.col("page_id"), "response")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"), F.when(again, "").otherwise(F.col("html")))
    common = [("WARC-Date", F.lit(captured_at)), ("WARC-Target-URI", F.col("url"))]
    tied = [*common, ("WARC-Concurrent-To", response_id)]
    request = F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(" HTTP/1.1\r\n\r\n"))
    records = [
        _record("request", _record_id(F.col("page_id"), "request"), [*tied, ("Content-Type", F.lit("application/http; msgtype=request"))], request),
        _record(
            F.when(again, "revisit").otherwise("response"),
            response_id,
            [
                *common,
                ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
                ("WARC-Refers-To", F.when(again, _record_id(F.col("first"), "response"))),
                ("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                ("Content-Type", F.lit("application/http; msgtype=response")),
            ],
            http,
        ),
        _record("metadata", _record_id(F.col("page_id"), "metadata"), [*tied, ("Content-Type", F.lit("application/warc-fields"))], F.concat(F.lit("page-id: "), F.col("page_id").cast("string"))),
    ]
    lines = page.select(F.explode(F.array(*records)).alias("value"))
    lines.write.option("lineSep", RECORD_END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_IN_FILE).text(path)


_HEADER_END = re.compile(rb"\r?\n\r?\n")


def parse_records(data: bytes) -> Iterator[tuple[int, dict[str, list[str]], bytes]]:
    """(position, headers by lower-case name, content) of each record of an archive, compressed or not."""
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    at = data.find(b"WARC/")
    while at >= 0:
        end = _HEADER_END.search(data, at)
        if not end:
            return
        headers: dict[str, list[str]] = {}
        for line in data[at : end.start()].decode("utf-8", "replace").splitlines()[1:]:
            name, _, value = line.partition(":")
            headers.setdefault(name.strip().lower(), []).append(value.strip())
        length = int(headers.get("content-length", ["0"])[0])
        yield at, headers, data[end.end() : end.end() + length]
        at = data.find(b"WARC/", end.end() + length)


def _rows(path: str, data: bytes) -> Iterator[tuple]:
    for at, headers, content in parse_records(data):
        one = lambda name: headers.get(name, [None])[0]
        payload, fields = content, []
        if (one("content-type") or "").startswith("application/http"):
            head = _HEADER_END.search(content)
            payload = content[head.end() :] if head else b""
        elif one("content-type") == "application/warc-fields":
            lines = (line.partition(":") for line in content.decode("utf-8", "replace").splitlines())
            fields = list({name.strip(): value.strip() for name, _, value in lines}.items())
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        declared = (one("warc-payload-digest") or "").removeprefix("sha1:") or None
        yield (
            path, at, one("warc-record-id"), one("warc-type"), headers.get("warc-concurrent-to", []), one("warc-refers-to"),
            one("warc-target-uri"), one("warc-date"), payload, len(payload), digest, declared, fields,
        )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record (RECORD) of the archives under path.

    One task reads an archive whole, so archives should be small enough for an
    executor; write_archives starts a new one every RECORDS_IN_FILE records.
    """
    kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.list_(pa.string()), *[pa.string()] * 3, pa.binary(), pa.int64(), pa.string(), pa.string(), pa.map_(pa.string(), pa.string())]
    names = [field.split()[0] for field in RECORD.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                rows = list(_rows(path.as_py(), content.as_py()))
                for k in range(0, len(rows), 500):
                    columns = zip(*rows[k : k + 500], strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(parse, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit: capture_id and the structs request, response and metadata.

    A record belongs to the capture that its concurrent-to identifiers name, or
    whose response names it. Missing parts are null; a part found several times gives
    a row for each combination.
    """
    columns = [F.col(c) for c in records.columns]
    nested = lambda kind, name: records.where(F.col("record_type").isin(*kind)).select("record_id", "concurrent_to", F.struct(*columns).alias(name))
    captures = nested(("response", "revisit"), "response").withColumnRenamed("record_id", "capture_id")
    named = captures.select("capture_id", F.explode("concurrent_to").alias("record_id"))
    for name in ("request", "metadata"):
        part = nested((name,), name)
        tied = part.select(F.explode("concurrent_to").alias("capture_id"), name).union(part.join(named, "record_id").select("capture_id", name))
        captures = captures.join(tied, "capture_id", "left")
    return captures.select("capture_id", "request", "response", "metadata")
