"""Web archives in seekable Zstandard bundles.

Pages become WARC records.  A payload that several pages share is stored once, and
the others refer to it as revisits.  Each task writes bundles: records are grouped
into frames that can be decompressed on their own, and a seek table in the public
seekable format closes the file, so ordinary zstd tools still read it.  An index
maps each record to its bundle, frame and offset inside the frame.  Reading goes
through that index and decompresses only the frames it names.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.config import scratch_path, stored
from scrubline.llm.common import read_table
from scrubline.operators.joins import look_up

# Payloads below this size are stored again rather than referred to.
MIN_SHARED_BYTES = 1000
FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 512 << 20
# About how much, before compression, one task reads back.
TASK_BYTES = 128 << 20
FETCHED = "2024-01-01T00:00:00Z"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
# The seekable format's numbers: a skippable frame's magic, and that of the seek table.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "page_id long, bundle string, frame int, offset long, length long"


def record_bytes(page_id, url, payload: bytes, digest: str, size: int, refers_to, revisit: bool) -> bytes:
    """One WARC record; a revisit has the headers of its payload but not the payload."""
    block = HTTP_HEAD + (b"" if revisit else payload)
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": FETCHED,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Payload-Length": size,
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """The headers and the payload of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(headers["Content-Length"])]
    return headers, block.partition(b"\r\n\r\n")[2]


def arrow_uri(uri: str) -> str:
    """``uri`` as Arrow's file systems know it: what Spark calls s3a is s3 there."""
    return re.sub("^s3[an]://", "s3://", uri)


class _Bundle:
    """A bundle that is being written: frames one after the other, the seek table at the end."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        system, path = FileSystem.from_uri(arrow_uri(self.path))
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self.file, self.frames, self.open, self.size = system.open_output_stream(path, compression=None), [], [], 0
        self.bytes = 0

    def add(self, record: bytes) -> tuple[str, int, int, int]:
        if self.size and self.size + len(record) > FRAME_BYTES:
            self.flush()
        place = (self.path, len(self.frames), self.size, len(record))
        self.open.append(record)
        self.size += len(record)
        return place

    def flush(self) -> None:
        if self.open:
            packed = zstandard.ZstdCompressor(level=3).compress(b"".join(self.open))
            self.file.write(packed)
            self.frames.append((len(packed), self.size))
            self.bytes += len(packed)
            self.open, self.size = [], 0

    def close(self) -> None:
        self.flush()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.file.close()


def seek_table(file, size: int) -> list[tuple[int, int]]:
    """(start, compressed size) of each frame, from the end of a bundle."""
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("the file does not end in a seek table")
    file.seek(size - 9 - 8 * count)
    starts, at = [], 0
    for packed, _ in struct.iter_unpack("<II", file.read(8 * count)):
        starts.append((at, packed))
        at += packed
    return starts


def write_archive(pages: DataFrame, folder: str, min_shared_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as bundles in ``folder``; the index of the records.

    Of pages with the same payload of at least ``min_shared_bytes`` the one with the
    largest page_id stores it.  A NULL page is an empty payload.  Pages that repeat the
    storing page_id all store it.  Bundles that a failed task left behind are in no index.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", html.alias("payload")).withColumns(
        {"digest": F.sha1("payload"), "size": F.octet_length("payload").cast("long")})
    shared = rows.where(F.col("size") >= min_shared_bytes).groupBy("digest", "size").agg(
        F.max("page_id").alias("keeper"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisit = F.col("keeper").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("keeper"))
    judged = look_up(rows, shared, ["digest", "size"], F.col("page_id")).withColumn("revisit", revisit)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            places = []
            for r in zip(*(batch[c] for c in ("page_id", "url", "payload", "digest", "size", "keeper", "revisit"))):
                if bundle is None or bundle.bytes > BUNDLE_BYTES:
                    if bundle:
                        bundle.close()
                    bundle = _Bundle(folder)
                values = [x.as_py() for x in r]
                places.append((values[0], *bundle.add(record_bytes(*values))))
            if places:
                kinds = (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64())
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*places), kinds)],
                                      names=["page_id", "bundle", "frame", "offset", "length"])
        if bundle:
            bundle.close()

    return stored(judged.mapInArrow(write, INDEX))


RECORD = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def _page(urn: str | None) -> int | None:
    number = urn[len("<urn:page:") : -1] if urn else "None"
    return None if number == "None" else int(number)


def read_records(index: DataFrame, payloads: bool = True) -> DataFrame:
    """The records that ``index``, all or part of an archive's index, names.

    The payload of a response is checked against its digest.  That of a revisit is with
    the page it refers to; here it is NULL, as all are without ``payloads``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = frame = file = starts = None
        data = b""
        for batch in batches:
            found = []
            for _, path, number, offset, length in zip(*(batch[c].to_pylist() for c in range(5))):
                if path != bundle:
                    system, local = FileSystem.from_uri(arrow_uri(path))
                    file, bundle, frame = system.open_input_file(local), path, None
                    starts = seek_table(file, file.size())
                if number != frame:
                    file.seek(starts[number][0])
                    data, frame = zstandard.ZstdDecompressor().decompress(file.read(starts[number][1])), number
                head, payload = parse_record(data[offset : offset + length])
                kind, digest = head["WARC-Type"], head["WARC-Payload-Digest"].removeprefix("sha1:")
                if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"{head['WARC-Record-ID']} does not match its digest")
                found.append((_page(head["WARC-Record-ID"]), head.get("WARC-Target-URI"), kind, int(head["WARC-Payload-Length"]),
                              digest, _page(head.get("WARC-Refers-To")), payload if payloads and kind == "response" else None))
            if found:
                kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary())
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), kinds)],
                                      names=[c.split()[0] for c in RECORD.split(", ")])

    # The index is small beside the records, so its own size must not decide how many tasks read them.
    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, -(-size // TASK_BYTES))
    placed = index.select("page_id", "bundle", "frame", "offset", "length").repartition(tasks, "bundle", "frame")
    return placed.sortWithinPartitions("bundle", "frame", "offset").mapInArrow(read, RECORD)


def archived_pages_query(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in a new folder, then read every record back."""
    index = write_archive(read_table(spark, folder, "pages"), scratch_path(spark, "archive"))
    return read_records(index, payloads=False).drop("payload", "url")
