"""Writing pages to WARC archives, and reading archives even where they are damaged.

Every record is a gzip member of its own. Spark's text sink writes the archives,
so they can go to any store Spark reaches: a member always ends in a zero byte
(the high byte of its length, as members stay below 16 MiB), and the sink adds
that byte as its row separator.

The reader checks each member and each record: version line, length, end mark
and block digest. After a failed check it looks for the next place where a valid
member or a version line starts and goes on there, inside a member's unpacked
content too. Of a damaged member, what can be unpacked is read. What the reader
passed over is returned as a gap with its byte range.

A null payload is empty. Pages with equal payloads of at least `least_bytes`
bytes are stored once, under the smallest id; the others revisit it. Repeated
rows write repeated records. An empty table writes an archive without records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentgrid.session import run_folder
from talentgrid.sources.tables import read_table

MEMBER_BYTES = 8 << 20
CHUNK_BYTES = 4096
BATCH_BYTES = 256 << 10

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_END = b"\r\n\r\n"


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def page_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or a revisit record if the payload is stored under another page."""
    block = _HTTP + payload if refers_to is None else _HTTP
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Target-URI": re.sub(r"\s+", "%20", url or ""),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "X-Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        headers["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + _END


def gzip_members(record: bytes) -> bytes:
    """The record as one gzip member, or as several if it is too long for one."""
    parts = []
    for start in range(0, len(record), MEMBER_BYTES):
        packer = zlib.compressobj(wbits=31)
        parts += [packer.compress(record[start : start + MEMBER_BYTES]), packer.flush()]
    return b"".join(parts)


def batched(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The rows in record batches of about `BATCH_BYTES`; the last column holds the long values, the others 1 KiB or so."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 1024 + len(row[-1])
        if size >= BATCH_BYTES:
            yield pa.record_batch(list(map(pa.array, zip(*held), schema.types)), schema=schema)
            held, size = [], 0
    if held:
        yield pa.record_batch(list(map(pa.array, zip(*held), schema.types)), schema=schema)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write `page_id`, `url` and `html` of all pages to compressed archives in a new folder."""

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes]]:
        for batch in batches:
            for page_id, url, html, refers_to in zip(*batch.columns):
                record = page_record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), refers_to.as_py())
                yield (gzip_members(record)[:-1],)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batched(members(batches), pa.schema({"member": pa.binary()}))

    payload = F.coalesce("html", F.lit(""))
    digests = pages.where(F.octet_length(payload) >= least_bytes).select("page_id", F.sha1(payload).alias("sha1"))
    firsts = digests.groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("pages")).where("pages > 1")
    revisits = digests.join(firsts, "sha1").where("page_id <> first").select("page_id", F.col("first").alias("refers_to")).distinct()
    rows = pages.select("page_id", "url", "html").join(revisits, "page_id", "left").select("page_id", "url", "html", "refers_to")
    rows.mapInArrow(pack, "member binary").select(F.col("member").cast("string")).write.option("lineSep", "\0").text(folder)


def _parse(data: bytes) -> tuple[dict[str, str], bytes, int] | None:
    """Headers, block and full length of the record at the start of `data`, or None if it fails a check."""
    head = data.find(b"\r\n\r\n")
    if not _VERSION.match(data) or head < 0:
        return None
    lines = data[:head].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if not headers.get("content-length", "").isdigit():
        return None
    end = head + 4 + int(headers["content-length"])
    block = data[head + 4 : end]
    claimed = headers.get("warc-block-digest", "")
    if data[end : end + 4] != _END or claimed.startswith("sha1:") and claimed != f"sha1:{digest(block)}":
        return None
    return headers, block, end + 4


def _member(data: bytes, start: int) -> tuple[bytes, int] | None:
    """Content and end of the gzip member at `start`, or None if it is damaged."""
    unpacker, content, at = zlib.decompressobj(wbits=31), [], start
    try:
        while not unpacker.eof and at < len(data):
            content.append(unpacker.decompress(data[at : at + CHUNK_BYTES]))
            at += CHUNK_BYTES
    except zlib.error:
        return None
    return (b"".join(content), min(at, len(data)) - len(unpacker.unused_data)) if unpacker.eof else None


def _salvaged(data: bytes, start: int, enough: float = float("inf")) -> tuple[bytes, int]:
    """What can be unpacked of the damaged gzip member at `start`, up to `enough` bytes, and where that ends."""
    unpacker, content, length, at, step = zlib.decompressobj(wbits=31), [], 0, start, CHUNK_BYTES
    while at < len(data) and length < enough and not unpacker.eof:
        before = unpacker.copy()
        try:
            part = unpacker.decompress(data[at : at + step])
        except zlib.error:
            part = None
        if step > 1 and (part is None or length + len(part) >= enough):
            unpacker, step = before, 1  # the place lies in this chunk: go on byte by byte
        elif part is None:
            break
        else:
            content.append(part)
            length, at = length + len(part), min(at + step, len(data))
    return b"".join(content), at


def _records_in(content: bytes) -> tuple[list[tuple[dict[str, str] | None, bytes]], int]:
    """Headers and block of the sound records in unpacked content, None for a gap, and where the last sound one ends."""
    found, place, sound = [], 0, 0
    while place < len(content):
        length = _wanted(content[place : place + 65536])
        if record := _parse(content[place : place + length] if length else content[place:]):
            found.append(record[:2])
            place = sound = place + record[2]
        else:
            if not found or found[-1][0] is not None:
                found.append((None, b""))
            following = _VERSION.search(content, place + 1)
            place = following.start() if following else len(content)
    return (found, sound) if sound else ([], 0)


def _wanted(content: bytes) -> int:
    """Length of the record that starts `content`, as its headers claim it."""
    found = re.match(rb"WARC/1\.[01]\r\n(?:[^\r\n]+\r\n)*?content-length:\s*(\d+)\r\n(?:[^\r\n]+\r\n)*\r\n", content, re.IGNORECASE)
    return found.end() + int(found[1]) + 4 if found else 0


def read_records(data: bytes) -> Iterator[tuple[int, int, dict[str, str] | None, bytes]]:
    """Start, end, headers and block of every sound record; headers are None for a gap."""
    at, gap = 0, None
    while at < len(data):
        found = []
        if data.startswith(b"\x1f\x8b\x08", at):
            member = _member(data, at)
            content, end = member or (b"", at)
            while member and len(content) < _wanted(content) and (member := _member(data, end)):
                content, end = content + member[0], member[1]
            if end == at:
                content, _ = _salvaged(data, at)
            found, sound = _records_in(content)
            if found and end == at:
                _, end = _salvaged(data, at, sound)
                if found[-1][0] is None and end < len(data):
                    found.pop()  # the search from there returns this gap
        elif (length := _wanted(data[at : at + 65536])) and (record := _parse(data[at : at + length])):
            found, end = [record[:2]], at + length
        if found:
            if gap is not None:
                yield gap, at, None, b""
                gap = None
            for headers, block in found:
                yield at, end, headers, block
            at = end
        else:
            gap = at if gap is None else gap
            following = _START.search(data, at + 1)
            at = following.start() if following else len(data)
    if gap is not None:
        yield gap, len(data), None, b""


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in a folder, and the gaps between them.

    Returns `archive`, `start` and `end` (bytes in the archive), `headers`
    (lower-case names; null for a gap) and `payload` (the block without its
    HTTP header). One archive is read by one task.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for path, content in zip(*batch.columns):
                archive = path.as_py()
                for start, end, headers, block in read_records(content.as_py()):
                    http = headers and headers.get("content-type", "").startswith("application/http")
                    yield archive, start, end, headers and list(headers.items()), block.partition(_END)[2] if http else block

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batched(records(batches), pa.schema({
            "archive": pa.string(), "start": pa.int64(), "end": pa.int64(), "headers": pa.map_(pa.string(), pa.string()), "payload": pa.binary()}))

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(read, "archive string, start long, end long, headers map<string,string>, payload binary")


def archived_pages(records: DataFrame) -> DataFrame:
    """`page_id`, payload size and digest, record type and referred page of every page record."""

    def header(name: str) -> Column:
        return F.col("headers").getItem(name)

    def page(name: str) -> Column:
        return F.regexp_extract(header(name), r"urn:page:(-?\d+)", 1).cast("long")

    return records.where("headers is not null").select(
        page("warc-record-id").alias("page_id"),
        F.when(header("warc-type") == "revisit", header("x-payload-length").cast("long"))
        .otherwise(F.length("payload").cast("long")).alias("payload_bytes"),
        F.regexp_replace(header("warc-payload-digest"), "^sha1:", "").alias("payload_digest"),
        header("warc-type").alias("record_type"),
        page("warc-refers-to").alias("refers_to"),
    )


def run_archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the folder's `pages` table and list what the archives hold."""
    archives = run_folder(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archives)
    return archived_pages(read_archives(spark, archives))
