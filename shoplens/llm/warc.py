"""Web pages as WARC archives, and a reader that recovers what damaged archives still hold.

``write_archives`` stores a WARC/1.1 record per page, each compressed on its own. Of
pages with equal, not too short payloads, the one with the smallest id is stored in full
as a ``response``; the others are ``revisit`` records that refer to it.

``read_archives`` checks every record: that its gzip member is whole, its headers make
sense, it is as long as it says and its digests are right. After a failed check it
searches for the next gzip member or version line from which a whole record can be read
and goes on there. What lies between is not lost silently: it comes back as a row with
the gap's place, its length and what was wrong.

Edge cases: a null payload counts as empty, a null URL as an empty one, and control
characters are left out of the URL in a record's header. Of rows that repeat the smallest
id all are responses; a row without an id refers to the group's smallest one, or is a
response if no row has an id. An empty table makes an archive folder without records.
Other columns are not stored.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.rows import join_counted
from shoplens.session import cut_lineage, ship_package

# Two line ends close a record. They are a gzip member of their own, which Spark's text
# writer puts behind every row, so that archives are written by Spark's commit protocol.
RECORD_END = b"\r\n\r\n"
CLOSING_MEMBER = gzip.compress(RECORD_END, mtime=0)
MEMBER_START = b"\x1f\x8b\x08"
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
RECORD_START = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID = "urn:page:"
CHUNK = 1 << 16
BATCH_BYTES = 8 << 20
_FIELDS = ("record_type", "record_id", "refers_to", "url", "payload_digest", "payload_bytes", "payload")
_FOUND = ("path string, offset long, size long, error string, record_type string, record_id string, refers_to string, "
          "url string, payload_digest string, payload_bytes long, payload binary")


# --- The format: one record to bytes, and bytes to records and gaps ---------------------------

def record_bytes(page_id: int | None, url: str, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response, or a revisit of page ``refers_to``, without its closing line ends. A
    revisit keeps the HTTP headers alone, which still tell the payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{PAGE_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x1f\x7f]", "", url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<{PAGE_ID}{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    return "".join(["WARC/1.1\r\n", *[f"{name}: {value}\r\n" for name, value in headers.items()], "\r\n"]).encode() + block


@dataclass
class Found:
    """A record, or with an ``error`` a gap, at ``offset`` of an archive."""

    offset: int
    size: int
    error: str | None = None
    record_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    url: str | None = None
    payload_digest: str | None = None
    payload_bytes: int | None = None
    payload: bytes | None = None


class Damaged(ValueError):
    """A check failed where a record should be."""


def salvage(data: bytes) -> Iterator[Found]:
    """All records of an archive, compressed or not, and the gaps between them."""
    at, gap, reason = 0, None, ""
    while at < len(data):
        try:
            found, end = _read_at(data, at)
        except Damaged as error:
            if gap is None:
                gap, reason = at, str(error)
            start = RECORD_START.search(data, at + 1)
            at = start.start() if start else len(data)
            continue
        if gap is not None:
            yield Found(gap, at - gap, reason)
            gap = None
        yield from found
        at = end
    if gap is not None:
        yield Found(gap, len(data) - gap, reason)


def _read_at(data: bytes, at: int) -> tuple[list[Found], int]:
    """What starts at ``at``, which is a gzip member, a plain record or line ends, and
    where it stops."""
    if not data.startswith(MEMBER_START, at):
        return _record(data, at)
    content, end = _member(data, at)
    found, inside = [], 0
    while inside < len(content):
        records, inside = _record(content, inside)
        found += records
    for record in found:  # the place in the archive is that of the member
        record.offset, record.size = at, end - at
    return found, end


def _member(data: bytes, at: int) -> tuple[bytes, int]:
    reader, parts = zlib.decompressobj(31), []
    while not reader.eof:
        chunk = data[at: at + CHUNK]
        if not chunk:
            raise Damaged("gzip member is cut off")
        try:
            parts.append(reader.decompress(chunk))
        except zlib.error as error:
            raise Damaged("gzip member is damaged") from error
        at += len(chunk)
    return b"".join(parts), at - len(reader.unused_data)


def _record(data: bytes, at: int) -> tuple[list[Found], int]:
    if data.startswith(RECORD_END, at):
        return [], at + len(RECORD_END)
    if not VERSION.match(data, at):
        raise Damaged("no version line")
    start = data.find(RECORD_END, at) + len(RECORD_END)
    headers = _headers(data[at: start])
    if start < len(RECORD_END) or not headers.get("content-length", "").isdecimal():
        raise Damaged("no content length")
    end = start + int(headers["content-length"])
    if end > len(data) or not (end == len(data) or data.startswith(RECORD_END, end)):
        raise Damaged("content length is wrong")
    block = data[start:end]
    _check_digest(headers.get("warc-block-digest"), block, "block")
    record = Found(at, end - at, None, headers.get("warc-type"), _bare(headers.get("warc-record-id")),
                   _bare(headers.get("warc-refers-to")), headers.get("warc-target-uri"))
    http_end = block.find(RECORD_END) + len(RECORD_END)
    http = _headers(block[:http_end]) if block.startswith(b"HTTP/") else {}
    payload = block[http_end:] if http else block
    record.payload_digest = (headers.get("warc-payload-digest") or "").removeprefix("sha256:") or None
    if record.record_type == "revisit":
        length = http.get("content-length", "")
        record.payload_bytes = int(length) if length.isdecimal() else None
    else:
        _check_digest(headers.get("warc-payload-digest"), payload, "payload")
        record.payload_bytes, record.payload = len(payload), payload
    return [record], end


def _headers(data: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in data.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _check_digest(stated: str | None, data: bytes, part: str) -> None:
    """Other digests than SHA-256 in hex are not checked."""
    if stated and stated.startswith("sha256:") and stated != f"sha256:{hashlib.sha256(data).hexdigest()}":
        raise Damaged(f"{part} digest is wrong")


def _bare(value: str | None) -> str | None:
    return value.strip("<>") if value else None


# --- Whole tables ------------------------------------------------------------------------------

def write_archives(pages: DataFrame, folder: str, date: str, min_bytes: int = 100, records_per_file: int = 5000) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) to new archives in
    ``folder``. ``date`` is the time of the records, as ``2025-01-31T12:00:00Z``.
    Payloads shorter than ``min_bytes`` are always stored in full."""
    ship_package(pages.sparkSession)
    payload = F.coalesce("html", F.lit(""))
    keyed = pages.select(F.col("page_id").cast("long"), F.coalesce("url", F.lit("")).alias("url"), payload.alias("html"),
                         F.when(F.octet_length(payload) >= min_bytes, F.unhex(F.sha2(payload, 256))).alias("digest"))
    groups = cut_lineage(keyed.where("digest IS NOT NULL").groupBy("digest")
                         .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
                         .where("copies > 1 AND first_id IS NOT NULL"))
    joined = join_counted(keyed, groups, "digest", "copies")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, batch.num_rows, 256):
                members = []
                for page_id, url, html, first in zip(*[c.to_pylist() for c in batch.slice(part, 256).columns], strict=True):
                    data = html.encode()
                    record = record_bytes(page_id, url, data, hashlib.sha256(data).hexdigest(), first, date)
                    members.append(gzip.compress(record, 6, mtime=0))
                yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["record"])

    records = joined.select("page_id", "url", "html", refers_to.alias("refers_to")).mapInArrow(pack, "record binary")
    (records.select(F.col("record").cast("string")).write.option("maxRecordsPerFile", records_per_file)
     .option("encoding", "ISO-8859-1").option("lineSep", CLOSING_MEMBER.decode("ISO-8859-1")).text(folder))


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives in ``folder`` and per gap that could not be
    read: path, offset and size of the record or gap, ``error`` (null for records), and the
    record's fields. A revisit has its full payload's digest and length but no payload;
    without ``payloads`` no row has. A task reads whole archives, which should be
    small enough for its memory."""
    ship_package(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                rows, size = [], 0
                for found in salvage(content.as_py()):
                    if not payloads:
                        found.payload = None
                    rows.append({"path": path, **vars(found)})
                    size += 1000 + len(found.payload or b"")
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    text, whole = pa.string(), pa.int64()
    schema = pa.schema([("path", text), ("offset", whole), ("size", whole), ("error", text),
                        *[(f, {"payload_bytes": whole, "payload": pa.binary()}.get(f, text)) for f in _FIELDS]])
    files = spark.read.format("binaryFile").load(folder)
    return files.select("path", "content").mapInArrow(read, _FOUND)
