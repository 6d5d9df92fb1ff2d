"""Archives: an exact round trip of every payload, with one response per
repeated payload."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict

from pyspark.sql import functions as F

from tally.llm import warc


def expected(pages):
    groups = defaultdict(list)
    for page_id, _, html in pages:
        groups[(html or "").encode()].append(page_id)
    out = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        ids = [i for i in groups[payload] if i is not None]
        first = len(payload) < 1000 or len(groups[payload]) == 1 or not ids or page_id == max(ids)
        out.append((page_id, len(payload), hashlib.sha1(payload).hexdigest(), "response" if first else "revisit",
                    None if first else max(ids), payload if first else None))
    return out


def test_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "RECORDS_PER_FILE", 7)
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    pages = [tuple(r) for r in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html").collect()]
    tricky = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\n" * 60  # looks like a record
    pages += [(9001, "a b\r\nX: y", tricky), (9002, None, tricky), (9002, "again", tricky), (None, "u", tricky), (9003, "u", None),
              (9004, "u", ""), (9005, "u", "x" * 999), (9006, "u", "x" * 999), (9007, "u", "y" * 1000), (9008, "u", "y" * 1000),
              (9009, "u", "z\0" * 500_000)]
    data = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit(1)).repartition(3)
    warc.write_archives(data, f"{tmp_path}/out")
    got = warc.read_archives(spark, f"{tmp_path}/out").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload").collect()
    plain = [tuple(bytes(v) if isinstance(v, (bytes, bytearray)) else v for v in r) for r in got]
    assert sorted(plain, key=repr) == sorted(expected(pages), key=repr)


def test_empty_table(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/out")
    assert warc.read_archives(spark, f"{tmp_path}/out").count() == 0
