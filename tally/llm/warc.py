"""Web archives without repeated payloads.

Pages become WARC 1.1 records. Of pages with equal payloads one is stored as
a response, the others as revisit records that refer to it. Spark's writers
produce gzip files of a bounded number of records on any storage that Spark
reaches; reading parses whole files by the records' lengths.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Shorter payloads are stored every time: a revisit record would save little.
LEAST_REVISIT_BYTES = 1000
RECORDS_PER_FILE = 10_000
_ID = "urn:x-page:"
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record per row of pages (page_id, url, html) to ``path``.

    The payload is the html in UTF-8, empty for null. Of equal payloads of
    ``LEAST_REVISIT_BYTES`` or more, the largest page_id is the response; rows
    that repeat that page_id are responses too. Rows without page_id are
    written, but nothing refers to them; white space in a url is escaped and
    other columns are ignored.
    """
    page = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    page = page.withColumn("digest", F.sha1(F.col("html").cast("binary"))).withColumn("bytes", F.octet_length("html"))
    # only digests and ids are shuffled to find the originals, reduced before the shuffle
    originals = (page.where(F.col("bytes") >= LEAST_REVISIT_BYTES).groupBy("digest")
                 .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1 and original is not null").drop("n"))
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    line = lambda name, *value: F.concat(F.lit(f"{name}: "), *value, F.lit("\r\n"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    line("Content-Length", F.col("bytes").cast("string")), F.lit("\r\n"))
    named = lambda column: F.concat(F.lit(f"<{_ID}"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", named("page_id")),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20")),
        line("WARC-Payload-Digest", F.lit("sha1:"), F.col("digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To", named("original")), line("WARC-Profile", F.lit(_IDENTICAL)))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")))
    length = F.octet_length("http") + F.when(revisit, 0).otherwise(F.col("bytes"))
    record = F.concat(header, line("Content-Length", length.cast("string")), F.lit("\r\n"), F.col("http"),
                      F.when(revisit, "").otherwise(F.col("html")), F.lit("\r\n"))
    (page.join(originals, "digest", "left").withColumn("http", http).select(record.alias("value"))
     .write.option("lineSep", "\r\n").option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _header(stream: io.BufferedIOBase) -> dict[str, str]:
    lines = iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
    return dict(line.decode().split(": ", 1) for line in lines if b": " in line)


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """Yield (record header, HTTP header, payload) of each record."""
    while version := stream.readline():
        if version.strip():
            header = _header(stream)
            block = io.BytesIO(stream.read(int(header["Content-Length"])))
            block.readline()
            yield header, _header(block), block.read()


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """A row per record below ``path``: page_id, url, record_type, refers_to
    (page_id of the response, for revisits), payload_digest, payload_bytes of
    the full payload, and payload (null for revisits). A stored payload that
    doesn't match its digest fails the read."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def page(name: str | None) -> int | None:
        number = (name or "").removeprefix(f"<{_ID}").removesuffix(">")
        return int(number) if number else None

    def row(header: dict[str, str], http: dict[str, str], payload: bytes) -> tuple:
        digest, stored = header["WARC-Payload-Digest"].removeprefix("sha1:"), header["WARC-Type"] == "response"
        if stored and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"record {header['WARC-Record-ID']} doesn't match its digest")
        return (page(header["WARC-Record-ID"]), header.get("WARC-Target-URI"), header["WARC-Type"],
                page(header.get("WARC-Refers-To")), digest, int(http["Content-Length"]), payload if stored else None)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                part = []
                for record in parse_records(gzip.open(pa.BufferReader(content.as_buffer()))):
                    part.append(row(*record))
                    if len(part) == 1000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)
                        part = []
                if part:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(rows, "page_id long, url string, record_type string, refers_to long, "
                                  "payload_digest string, payload_bytes long, payload binary")
