"""Web archives: page captures written as WARC records and read back.

A capture is a request, a response (or a revisit, which points to a response
with the same payload) and a metadata record.  Request and metadata name the
capture's record in ``WARC-Concurrent-To``; reading joins the three again.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.copies import expand_counts
from kestrel.session import work_path
from kestrel.sources.tables import read_table, write_table

MIN_REVISIT_BYTES = 1000
_END = "\r\n\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS = ("record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, "
            "payload_digest string, payload_bytes long, fields map<string,string>, payload binary")
_ROWS_AT_ONCE = 256


def _record_id(kind: str, page: Column, digest: Column) -> Column:
    known = lambda name: F.coalesce(page[name].cast("string"), F.lit("-"))
    name = F.md5(F.concat_ws("/", F.lit(kind), known("page_id"), digest, known("url")))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _record(headers: dict[str, Column | str], block: Column) -> Column:
    """One record; headers with a null value are left out."""
    lines = [F.concat(F.lit(f"{name}: "), F.lit(value)) for name, value in headers.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, length), F.lit(_END), block)


def write_captures(pages: DataFrame, path: str, captured_at: datetime | None = None,
                   min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as gzipped WARC files.

    Of the pages with equal html of at least ``min_revisit_bytes`` bytes, the one
    with the largest ``page_id`` (then the greatest url) is stored and the others
    revisit it.  Null html is an empty payload; a null url is left out; white space
    in an url becomes ``%20``.  A fully repeated row is written each time, with the
    same record ids.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"),
                         F.regexp_replace("url", r"[\s\x00-\x1F]", "%20").alias("url"),
                         F.coalesce("html", F.lit("")).alias("html"))
    digest = F.sha1(F.col("html").cast("binary"))
    stored = write_table(
        pages.where(F.octet_length("html") >= min_revisit_bytes).groupBy(digest.alias("same_digest"))
        .agg(F.max(F.struct("page_id", "url")).alias("stored"), F.count("*").alias("copies")).where("copies > 1")
        .drop("copies"), work_path(spark, "stored"))
    page = (pages.withColumn("digest", digest).join(stored, F.col("digest") == F.col("same_digest"), "left")
            .withColumn("page", F.struct("page_id", "url"))
            .withColumn("revisit", F.col("stored").isNotNull() & ~F.col("stored").eqNullSafe(F.col("page"))))
    own_id = _record_id("capture", F.col("page"), F.col("digest"))
    date = (captured_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    common = {"WARC-Date": date, "WARC-Target-URI": F.col("url")}
    host = F.coalesce(F.regexp_extract("url", "^[a-z]+://([^/]*)", 1), F.lit(""))
    request = _record(
        {"WARC-Type": "request", "WARC-Record-ID": _record_id("request", F.col("page"), F.col("digest")), **common,
         "WARC-Concurrent-To": own_id, "Content-Type": "application/http; msgtype=request"},
        F.concat(F.lit("GET / HTTP/1.1\r\nHost: "), host, F.lit(_END)))
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html").cast("string"), F.lit(_END))
    refers = F.when(F.col("revisit"), _record_id("capture", F.col("stored"), F.col("digest")))
    capture = _record(
        {"WARC-Type": F.when(F.col("revisit"), "revisit").otherwise("response"), "WARC-Record-ID": own_id, **common,
         "WARC-Profile": F.when(F.col("revisit"), _SAME_PAYLOAD), "WARC-Refers-To": refers,
         "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
         "Content-Type": "application/http; msgtype=response"},
        F.when(F.col("revisit"), head).otherwise(F.concat(head, "html")))
    fields = F.concat_ws("\r\n", F.concat(F.lit("page-id: "), F.col("page_id").cast("string")),
                         F.when(F.col("revisit"), F.concat(F.lit("refers-to-page: "), F.col("stored.page_id").cast("string"))))
    metadata = _record(
        {"WARC-Type": "metadata", "WARC-Record-ID": _record_id("metadata", F.col("page"), F.col("digest")), **common,
         "WARC-Concurrent-To": own_id, "Content-Type": "application/warc-fields"}, fields)
    (page.select(F.concat_ws(_END, request, capture, metadata))
     .write.option("lineSep", _END).option("compression", "gzip").text(path))


def parse_records(file: io.BufferedIOBase, payloads: bool = True) -> Iterator[dict]:
    """The records of an open WARC file.

    ``payload`` is the body of a response without its HTTP head.  Its digest and
    length are taken from what was read; a revisit has those of its headers.
    """
    def fields(lines: bytes) -> dict[str, str]:
        pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n"))
        return {name.strip().lower(): value.strip() for name, _, value in pairs if name.strip()}

    while version := file.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        lines = []
        while (line := file.readline()).strip():
            lines.append(line)
        head = fields(b"".join(lines))
        block = file.read(int(head["content-length"]))
        kind = head.get("warc-type")
        record = {"record_id": head.get("warc-record-id"), "record_type": kind,
                  "concurrent_to": head.get("warc-concurrent-to"), "refers_to": head.get("warc-refers-to"),
                  "target_uri": head.get("warc-target-uri"), "payload_digest": None, "payload_bytes": None,
                  "fields": {}, "payload": None}
        if kind == "metadata":
            record["fields"] = fields(block)
        elif kind in ("request", "response", "revisit"):
            http, _, body = block.partition(b"\r\n\r\n")
            record["fields"] = fields(http.partition(b"\r\n")[2])
            if kind == "response":
                record |= {"payload_digest": hashlib.sha1(body).hexdigest(), "payload_bytes": len(body),
                           "payload": body if payloads else None}
            elif kind == "revisit":
                record |= {"payload_digest": head.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                           "payload_bytes": int(record["fields"].get("content-length", 0))}
        yield record


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the WARC files in ``path``, plain or gzipped.

    A file is held by one task, so files should not exceed some hundred MB.
    """
    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                raw = io.BytesIO(content)
                rows = parse_records(io.BufferedReader(gzip.GzipFile(fileobj=raw)) if content[:2] == b"\x1f\x8b" else raw,
                                     payloads)
                while some := [row for _, row in zip(range(_ROWS_AT_ONCE), rows)]:
                    yield pd.DataFrame(some)

    files = spark.read.format("binaryFile").load(path).where("length > 0")
    return files.select("content").mapInPandas(records, _RECORDS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture_id`` and the records ``request``,
    ``response`` (or revisit) and ``metadata``, each null where there is none.

    Should several records of one kind name the same capture, the one with the
    largest record id is shown; ``n_records`` counts all, and ``copies`` the
    responses or revisits among them.
    """
    of = lambda *kinds: F.max(F.when(F.col("record_type").isin(*kinds), F.struct(
        "record_id", "record_type", "refers_to", "target_uri", "payload_digest", "payload_bytes",
        F.to_json("fields").alias("fields"), "payload")))
    return (records.where(F.col("record_type").isin("request", "response", "revisit", "metadata"))
            .groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id"))
            .agg(of("request").alias("request"), of("response", "revisit").alias("response"),
                 of("metadata").alias("metadata"), F.count("*").alias("n_records"),
                 F.count_if(F.col("record_type").isin("response", "revisit")).alias("copies")))


def run_page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as web archives, read them back and list every capture:
    one row for each page row, also where rows are repeated."""
    path = work_path(spark, "warc")
    write_captures(read_table(spark, root, "pages"), path)
    field = lambda name: F.get_json_object("metadata.fields", f"$.{name}").cast("long")
    return expand_counts(assemble_captures(read_records(spark, path, payloads=False)).select(
        field("page-id").alias("page_id"), "response.payload_bytes", "response.payload_digest",
        "response.record_type", field("refers-to-page").alias("refers_to"), "copies"), "copies")
