"""Archives: what is written is what is read, and bundles are ordinary Zstandard files."""

from __future__ import annotations

import hashlib
import io
from collections import Counter

import zstandard
from pyspark.sql import functions as F

from scrubline.llm.warc import arrow_uri, read_records, write_archive

SCHEMA = "page_id long, url string, html string, size long, digest string"


def test_round_trip(spark, scratch, monkeypatch):
    same, long = "<p>équal</p>" * 200, "<b>long\r\n\r\n</b>" * 200_000
    rows = [(i, f"http://example.org/{i}", f"<p>page {i}</p>" * i) for i in range(40)]
    rows += [(100, "http://example.org/a b\r\nX: y", same), (101, None, same), (102, "u", same), (None, "u", same), (102, "u", same),
             (103, "u", None), (104, "u", ""), (105, "u", long), (106, "u", "tiny"), (107, "u", "tiny"), (None, None, None)]
    pages = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    index = write_archive(pages, f"{scratch}/archive")
    want = []
    for page, _, html in rows:
        data = (html or "").encode()
        revisit = html == same and page != 102
        want.append((page, "revisit" if revisit else "response", len(data), hashlib.sha1(data).hexdigest(),
                     102 if revisit else None, None if revisit else data))
    got = read_records(index).drop("url").collect()
    assert Counter((*r[:-1], r[-1] and bytes(r[-1])) if r[-1] else (*r[:-1], None if r[-1] is None else b"") for r in got) == Counter(want)
    some = read_records(index.where(F.col("page_id").isin(7, 105))).collect()
    assert {r.page_id: len(r.payload) for r in some} == {7: len("<p>page 7</p>" * 7), 105: len(long)}
    whole = b""
    for r in index.select("bundle").distinct().collect():
        with open(r.bundle, "rb") as f:
            whole += zstandard.ZstdDecompressor().stream_reader(io.BytesIO(f.read()), read_across_frames=True).read()
    assert whole.count(b"WARC/1.1\r\n") == len(rows)
    assert read_records(write_archive(pages.limit(0), f"{scratch}/empty")).isEmpty()


def test_reading_takes_several_tasks(spark, scratch):
    pages = spark.range(3000).selectExpr("id AS page_id", "'u' AS url", "repeat(sha2(string(id), 512), 20) AS html")
    read = read_records(write_archive(pages, f"{scratch}/archive"))
    assert read.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism and read.count() == 3000


def test_names_of_s3_paths():
    assert [arrow_uri(u) for u in ("s3a://b/k", "s3n://b/k", "s3://b/k", "/tmp/s3a://b")] == ["s3://b/k"] * 3 + ["/tmp/s3a://b"]
