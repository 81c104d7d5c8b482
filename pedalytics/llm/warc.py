"""Web archives: pages written as WARC records and read back whole.

A page is a ``response`` record: HTTP headers, then the page in chunked
transfer framing. A record whose block is longer than a segment is split as the
format prescribes: the first segment stays a ``response``, the others are
``continuation`` records that name its id, their number and, on the last, the total
length. Pages equal to an earlier one become ``revisit`` records without content.

Reading puts the segments together again: continuations are grouped by the id of
the record they continue, put in order, and their total length is checked; then the
chunked framing is taken off. Only split records are shuffled.

Spark's text writer stores the records, so any file system will do. Each ends
in the two line breaks that the format asks for, and files are compressed.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalytics.llm.storage import saved
from pedalytics.sources.sinks import new_location

SEGMENT_BYTES = 1 << 15
CHUNK_BYTES = 1 << 12
RECORDS_PER_FILE = 2_000
END = b"\r\n"
_DATE = "1970-01-01T00:00:00Z"
_PARTS = "record_id string, record_type string, origin_id string, segment int, total_length long, refers_to string, digest string, target_uri string, block binary"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """``payload`` in chunked transfer framing."""
    parts = [payload[at:at + CHUNK_BYTES] for at in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%s\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing."""
    parts, at = [], 0
    while True:
        line = body.index(END, at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = line + 2
        if len(body) < at + size + 2:
            raise ValueError("a chunk is cut short")
        parts.append(body[at:at + size])
        at += size + 2


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items()), f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block


def target_uri(page: int, url: str | None) -> str:
    """The address a page was taken from, with white space and control characters encoded; a page without one is named by its id."""
    return re.sub(r"[\x00-\x20\x7f-\xa0\u2028\u2029]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), (url or "").strip()) or f"urn:page:{page}"


def page_records(page: int, payload: bytes, first: int, url: str | None = None) -> Iterator[bytes]:
    """The records of one page, without the line breaks that close each; ``first`` is the page it equals, or itself."""
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    common = {"WARC-Date": _DATE, "WARC-Target-URI": target_uri(page, url), "WARC-Payload-Digest": f"sha1:{digest(payload)}"}
    if page != first:
        block = head + b"Content-Length: %d\r\n\r\n" % len(payload)
        yield _record({"WARC-Type": "revisit", "WARC-Record-ID": f"<urn:page:{page}>", "WARC-Refers-To": f"<urn:page:{first}>",
                       "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                       "Content-Type": "application/http; msgtype=response", **common}, block)
        return
    block = head + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    count = -(-len(block) // SEGMENT_BYTES)
    for k in range(count):
        headers = {"WARC-Type": "continuation" if k else "response",
                   "WARC-Record-ID": f"<urn:page:{page}{f':{k + 1}' if k else ''}>",
                   "Content-Type": "application/http; msgtype=response", **common}
        if count > 1:
            headers["WARC-Segment-Number"] = k + 1
        if k:
            headers["WARC-Segment-Origin-ID"] = f"<urn:page:{page}>"
        if k and k == count - 1:
            headers["WARC-Segment-Total-Length"] = len(block)
        yield _record(headers, block[k * SEGMENT_BYTES:(k + 1) * SEGMENT_BYTES])


def write_archives(pages: DataFrame, folder: str | None = None, id_col: str = "page_id", html_col: str = "html",
                   least_bytes: int = 0, url_col: str = "url") -> str:
    """Write every page to WARC files in a new folder, and return the folder.

    Of the pages with equal content of ``least_bytes`` or more, the one with the smallest id is stored
    and the others revisit it. Every record names its page's url, if there is such a column. A null page counts as empty. Pages without an id are left
    out; of rows that repeat an id, one with the least content digest is written.
    """
    folder = folder or new_location(pages.sparkSession, "warc")
    url = F.col(url_col) if url_col in pages.columns else F.lit(None)
    pages = pages.select(F.col(id_col).cast("bigint").alias("page_id"), url.cast("string").alias("url"),
                         F.coalesce(F.col(html_col), F.lit("")).alias("html")).where("page_id is not null")
    digests = saved(pages.select("page_id", F.sha1(F.encode("html", "UTF-8")).alias("digest"),
                                 F.octet_length("html").alias("size"))
                    .groupBy("page_id").agg(F.min(F.struct("digest", "size")).alias("own")).select("page_id", "own.*"), "digests")
    # Only content that stands more than once needs to be looked up.
    repeated = (digests.where(F.col("size") >= least_bytes).groupBy("digest")
                .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1"))
    revisits = digests.join(repeated, "digest").where(F.col("size") >= least_bytes).where("page_id != first_id")
    placed = pages.join(revisits.select("page_id", "first_id"), "page_id", "left")
    if digests.count() < pages.count():
        placed = (placed.join(digests.select("page_id", "digest"), "page_id")
                  .where(F.sha1(F.encode("html", "UTF-8")) == F.col("digest")).drop("digest").dropDuplicates(["page_id"]))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page, html, first, url in zip(*(batch.column(c) for c in ("page_id", "html", "first_id", "url"))):
                page = page.as_py()
                made = list(page_records(page, html.as_py().encode(), page if first.as_py() is None else first.as_py(), url.as_py()))
                yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["record"])

    (placed.mapInArrow(records, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE)
     .mode("errorifexists").text(folder))
    return folder


def parse_records(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, named in lower case, and block of every record of an archive."""
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a record does not start with its version")
        headers = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.strip().lower()] = value.strip()
        length = int(headers["content-length"])
        block = file.read(length)
        if len(block) < length:
            raise ValueError("a record is cut short")
        yield headers, block


class _Gunzip(io.RawIOBase):
    """Reads gzip members one after another without holding the unpacked file."""

    def __init__(self, data: memoryview):
        self.data, self.at, self.left, self.engine = data, 0, b"", zlib.decompressobj(31)

    def readable(self) -> bool:
        return True

    def readinto(self, out) -> int:
        while not self.left:
            if self.engine.eof:
                self.at -= len(self.engine.unused_data)
                self.engine = zlib.decompressobj(31)
            if self.at >= len(self.data):
                return 0
            part = self.data[self.at:self.at + (1 << 16)]
            self.at += len(part)
            self.left = self.engine.decompress(part)
        n = min(len(out), len(self.left))
        out[:n], self.left = self.left[:n], self.left[n:]
        return n


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in _PARTS.split(", ")]
    types = [pa.string(), pa.string(), pa.string(), pa.int32(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary()]
    for batch in batches:
        for content in batch.column("content"):
            data, rows, size = memoryview(content.as_buffer()).cast("B"), [], 0
            plain = io.BufferedReader(_Gunzip(data) if data[:2] == b"\x1f\x8b" else io.BytesIO(data), 1 << 18)
            for headers, block in parse_records(plain):
                total = headers.get("warc-segment-total-length")
                rows.append((headers["warc-record-id"], headers["warc-type"],
                             headers.get("warc-segment-origin-id"), int(headers.get("warc-segment-number", 0)),
                             int(total) if total else None, headers.get("warc-refers-to"),
                             headers.get("warc-payload-digest", "").removeprefix("sha1:"), headers.get("warc-target-uri"), block))
                size += len(block)
                if size > 1 << 23:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def _http(block: bytes) -> tuple[dict[bytes, bytes], bytes]:
    head, _, body = block.partition(b"\r\n\r\n")
    fields = (line.partition(b":") for line in head.split(END)[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}, body


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put each record's segments in order, check them and take the framing off."""
    for batch in batches:
        payloads, sizes, digests = [], [], []
        for segments, kind, stated in zip(batch.column("segments"), *(batch.column(c).to_pylist() for c in ("record_type", "digest"))):
            parts = sorted(segments.as_py(), key=lambda part: part["segment"])
            block = b"".join(part["block"] for part in parts)
            if len(parts) > 1 or parts[0]["segment"]:
                total = parts[-1]["total_length"]
                if [part["segment"] for part in parts] != list(range(1, len(parts) + 1)) or total != len(block):
                    raise ValueError("segments of a record are missing")
            headers, body = _http(block)
            body = unchunked(body) if headers.get(b"transfer-encoding", b"").lower() == b"chunked" else body
            sizes.append(int(headers[b"content-length"]) if kind == "revisit" else len(body))
            payloads.append(None if kind == "revisit" else body)
            digests.append(stated if kind == "revisit" else digest(body))
            if stated and digests[-1] != stated:
                raise ValueError("a payload does not match its digest")
        yield pa.RecordBatch.from_arrays(
            [batch.column("record_id"), batch.column("record_type"), batch.column("refers_to"), batch.column("target_uri"),
             pa.array(payloads, pa.binary()), pa.array(sizes, pa.int64()), pa.array(digests, pa.string())],
            ["record_id", "record_type", "refers_to", "target_uri", "payload", "payload_bytes", "payload_digest"])


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every captured page in a folder of WARC files, split ones put together.

    Returns ``record_id``, ``record_type``, ``refers_to``, ``target_uri``, ``payload`` (null for revisits),
    ``payload_bytes`` and ``payload_digest`` (length and base32 SHA-1 of the full payload). A record with missing segments or a
    wrong total length is an error.
    """
    parts = (spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
             .mapInArrow(_parse, _PARTS))
    segment = F.struct("segment", "total_length", "block")
    whole = parts.where("segment = 0").select("record_id", "record_type", "refers_to", "digest", "target_uri", F.array(segment).alias("segments"))
    split = (parts.where("segment > 0").groupBy(F.coalesce("origin_id", "record_id").alias("record_id"))
             .agg(F.lit("response").alias("record_type"), F.lit(None).cast("string").alias("refers_to"),
                  F.max("digest").alias("digest"), F.max("target_uri").alias("target_uri"), F.collect_list(segment).alias("segments")))
    return whole.union(split).mapInArrow(
        _payloads, "record_id string, record_type string, refers_to string, target_uri string, payload binary, payload_bytes long, payload_digest string")


def archived_pages(captures: DataFrame) -> DataFrame:
    """The page behind each capture that :func:`write_archives` made.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``, the id of
    the page whose content a revisit shares.
    """
    def page(name: str) -> Column:
        return F.regexp_extract(name, "([0-9-]+)>$", 1).try_cast("bigint")

    return captures.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                           page("refers_to").alias("refers_to"))
