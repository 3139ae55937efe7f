"""Web archives (WARC): writing pages, and reading archives even if damaged.

Every record is a gzip member of its own, so a reader can start at any of
them. The reader checks each record's length and digest. Where a check fails,
it looks for the next member or version line that starts a valid record, goes
on from there, and reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = re.compile(rb"WARC/[01]\.\d+\r\n")
MARKS = re.compile(rb"\x1f\x8b\x08|" + VERSION.pattern)  # what a gzip member or a plain record starts with
PADDING = re.compile(rb"[\0\r\n]*")
INFLATED_AT_ONCE, RETURNED_AT_ONCE = 1 << 13, 1 << 22  # bytes
ID = "urn:record:"
SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "fault": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "uri": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def record(record_id: str | None, uri: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """A response that holds its payload, or a revisit that names the record
    which holds it."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{ID}{quote(record_id or '')}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if uri is None else re.sub(r"[\0-\x20\x7f]", lambda found: quote(found[0]), uri),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<{ID}{quote(refers_to)}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(
    pages: DataFrame, path: str, page_id: str = "page_id", uri: str = "url", payload: str = "html", least: int = 100, file_records: int = 10_000
) -> None:
    """Write one record for each page, its payload as UTF-8; null is empty. Of
    pages with equal payloads of at least ``least`` bytes, the one with the
    smallest id is stored in full, and the others revisit it. Pages with that
    same id are all stored in full, and so are pages without an id if no equal one
    has any. A file holds at most ``file_records``."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    @F.arrow_udf("binary")
    def members(ids: pa.Array, uris: pa.Array, payloads: pa.Array, digests: pa.Array, refers_to: pa.Array) -> pa.Array:
        """Gzip members without their last byte, which is zero below 16 MB; the
        line separator puts it back. A longer record is followed by a zero."""
        rows = zip(*(c.to_pylist() for c in (ids, uris)), payloads, *(c.to_pylist() for c in (digests, refers_to)))
        packed = (gzip.compress(record(i, u, p.as_py(), d, r, date), 6, mtime=0) for i, u, p, d, r in rows)
        return pa.array([m[:-1] if m[-1] == 0 else m for m in packed], pa.binary())

    rows = pages.select(
        F.col(page_id).alias("id"), F.col(uri).cast("string").alias("uri"), F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    long_ones = rows.filter(F.octet_length("payload") >= least)
    repeated = long_ones.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    refers_to = F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")).cast("string")
    joined = rows.join(repeated, "digest", "left")
    archived = joined.select(members(F.col("id").cast("string"), "uri", "payload", "digest", refers_to).cast("string"))
    archived.write.option("lineSep", "\0").option("maxRecordsPerFile", file_records).text(path)


def is_digest(stated: str, payload: bytes) -> bool:
    """Whether a digest such as ``sha1:...``, in hexadecimal or base 32, is that
    of the payload. One of an unknown kind can't be checked and counts as right."""
    kind, _, value = stated.partition(":")
    if kind not in hashlib.algorithms_guaranteed or kind.startswith("shake"):
        return True
    found = hashlib.new(kind, payload).digest()
    return value.lower() == found.hex() or value.rstrip("=") == base64.b32encode(found).decode().rstrip("=")


def fields_of(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse(data: bytes, at: int) -> tuple[dict, int]:
    """The plain record at a position, and where it ends. ValueError if there
    is none, or one whose length or digest is wrong."""
    head_end = data.find(b"\r\n\r\n", at)
    if not VERSION.match(data, at) or head_end < 0:
        raise ValueError("no record")
    fields = fields_of(data[at:head_end])
    start = head_end + 4
    end = start + int(fields.get("content-length", "-1"))
    if end < start or data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("wrong length")
    payload, kind, size = data[start:end], fields.get("warc-type"), end - start
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        size = int(fields_of(http).get("content-length", len(payload))) if kind == "revisit" else len(payload)
    digest = fields.get("warc-payload-digest")
    if kind == "revisit":
        payload = None
    elif digest and not is_digest(digest, payload):
        raise ValueError("wrong digest")
    name = lambda field: unquote(fields.get(field, "").strip("<>").removeprefix(ID)) or None
    return {
        "record_type": kind,
        "record_id": name("warc-record-id"),
        "refers_to": name("warc-refers-to"),
        "uri": fields.get("warc-target-uri"),
        "payload_digest": digest or "sha256:" + hashlib.sha256(payload or b"").hexdigest(),
        "payload_bytes": size,
        "payload": payload,
    }, end + 4


def read_at(data: bytes, at: int) -> tuple[list[dict], int]:
    """The records of the gzip member or the plain record at a position, and
    where it ends. ValueError if any check fails."""
    if not data.startswith(b"\x1f\x8b", at):
        found, end = parse(data, at)
        return [found], end
    inflater, parts, end = zlib.decompressobj(31), [], at
    try:
        while not inflater.eof:
            if end >= len(data):
                raise ValueError("cut off")
            parts.append(inflater.decompress(data[end : end + INFLATED_AT_ONCE]))
            end = min(len(data), end + INFLATED_AT_ONCE)
    except zlib.error as error:
        raise ValueError("damaged member") from error
    content, records, place = b"".join(parts), [], 0
    while place < len(content):
        found, place = parse(content, place)
        records.append(found)
    return records, end - len(inflater.unused_data)


def salvage(data: bytes) -> Iterator[dict]:
    """All records that pass their checks, each with ``start`` and ``end`` of its
    bytes, and a row with a ``fault`` for each gap between them."""
    at = PADDING.match(data).end()
    while at < len(data):
        try:
            records, end = read_at(data, at)
            yield from ({"start": at, "end": end} | found for found in records)
        except ValueError as fault:
            end = next((mark.start() for mark in MARKS.finditer(data, at + 1) if is_valid(data, mark.start())), len(data))
            yield {"start": at, "end": end, "fault": str(fault)}
        at = PADDING.match(data, end).end()


def is_valid(data: bytes, at: int) -> bool:
    try:
        return bool(read_at(data, at)[0])
    except ValueError:
        return False


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of all archives below ``path``, gzipped by record or plain.

    A record has no ``fault``; its ``payload`` is null for a revisit, whose
    ``payload_bytes`` and ``payload_digest`` are those of the payload that it
    revisits. A gap has a ``fault`` and the place of its bytes, and nothing else. A task
    holds one archive whole, so archives must stay below 2 GB.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows, size = [], 0
                for found in salvage(content.as_py()):
                    rows.append({"file": name} | found)
                    size += 200 + len(found.get("payload") or b"")
                    if size > RETURNED_AT_ONCE:
                        yield pa.RecordBatch.from_pylist(rows, SCHEMA)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, SCHEMA)

    columns = "file string, start bigint, end bigint, fault string, record_type string, record_id string, refers_to string, uri string"
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(read, columns + ", payload_digest string, payload_bytes bigint, payload binary")
