"""Files of token ids from which single documents can be read.

A file holds independent zstandard frames, so any zstandard tool unpacks it.
A frame's content is the number of its documents, their ids and token counts
(64-bit) and then their token ids (unsigned 32-bit), all little-endian. Two
skippable frames end the file: the first and last document id of every
frame, and a seek table with every frame's compressed size, size and the low half of
the XXH64 checksum of its content, closed by the number of frames, a flag byte
and a magic number. A reader that wants one document reads both tables and
decompresses one frame.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalytics.llm.storage import saved
from pedalytics.llm.tokens import ID, encoder
from pedalytics.sources.sinks import file_system, new_location

FRAME_BYTES = 1 << 20
END_ID = 0
_INDEX_MAGIC, _SEEK_MAGIC, _FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_HEAD, _ENTRY, _FOOTER, _RANGE = (struct.Struct(x) for x in ("<II", "<III", "<IBI", "<qq"))
_CHECKSUMS = 0x80


def location(spark: SparkSession, folder: str) -> str:
    """A folder as a uri that tasks can open: on the file system where Spark would look for it."""
    store, path = file_system(spark, folder)
    uri = store.makeQualified(path).toString()
    return re.sub(r"^s3[an]://", "s3://", re.sub(r"^file:/+", "file:///", uri))


def _file(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


class Writer:
    """Writes documents, given in rising order of their ids, to one file."""

    def __init__(self, out):
        self.out, self.frames, self.ranges = out, [], []
        self.docs: list[tuple[int, bytes]] = []
        self.size = 0

    def add(self, doc: int, ids: bytes) -> None:
        self.docs.append((doc, ids))
        self.size += len(ids)
        if self.size >= FRAME_BYTES:
            self.flush()

    def flush(self) -> None:
        if not self.docs:
            return
        table = np.array([[doc for doc, _ in self.docs], [len(ids) // 4 for _, ids in self.docs]], "<i8")
        content = struct.pack("<q", len(self.docs)) + table.tobytes() + b"".join(ids for _, ids in self.docs)
        frame = zstandard.ZstdCompressor(level=3).compress(content)
        self.out.write(frame)
        self.frames.append(_ENTRY.pack(len(frame), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
        self.ranges.append(_RANGE.pack(self.docs[0][0], self.docs[-1][0]))
        self.docs, self.size = [], 0

    def close(self) -> None:
        self.flush()
        ranges, seek = b"".join(self.ranges), b"".join(self.frames)
        seek += _FOOTER.pack(len(self.frames), _CHECKSUMS, _FOOTER_MAGIC)
        self.out.write(_HEAD.pack(_INDEX_MAGIC, len(ranges)) + ranges + _HEAD.pack(_SEEK_MAGIC, len(seek)) + seek)


class Reader:
    """Reads documents from one file that can be sought in."""

    def __init__(self, file):
        self.file = file
        end = file.size() if callable(getattr(file, "size", None)) else file.seek(0, 2)
        count, _, magic = _FOOTER.unpack(self._read(end - _FOOTER.size, _FOOTER.size))
        if magic != _FOOTER_MAGIC:
            raise ValueError("the file has no seek table")
        at = end - _FOOTER.size - count * _ENTRY.size
        self.frames = list(_ENTRY.iter_unpack(self._read(at, count * _ENTRY.size)))
        at -= _HEAD.size + count * _RANGE.size
        self.ranges = list(_RANGE.iter_unpack(self._read(at, count * _RANGE.size)))
        self.starts = np.cumsum([0, *(frame[0] for frame in self.frames)]).tolist()

    def _read(self, at: int, n: int) -> bytes:
        self.file.seek(at)
        return self.file.read(n)

    def frame(self, k: int) -> Iterator[tuple[int, bytes]]:
        """Documents of frame ``k``: their ids and the bytes of their token ids."""
        packed, size, checksum = self.frames[k]
        content = zstandard.ZstdDecompressor().decompress(self._read(self.starts[k], packed), max_output_size=size)
        if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {k} is damaged")
        count = struct.unpack_from("<q", content)[0]
        docs, lengths = np.frombuffer(content, "<i8", 2 * count, 8).reshape(2, count)
        at = 8 + 16 * count
        for doc, length in zip(docs.tolist(), lengths.tolist()):
            yield doc, content[at:at + 4 * length]
            at += 4 * length

    def document(self, doc: int) -> list[np.ndarray]:
        """Token ids of the documents with this id; only the frames that can hold it are read."""
        return [np.frombuffer(ids, ID) for k, (first, last) in enumerate(self.ranges) if first <= doc <= last
                for name, ids in self.frame(k) if name == doc]


def write_token_files(docs: DataFrame, tokenizer: str, folder: str | None = None,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole documents and write them to files in rising order of their ids.

    Returns the list of files: ``path``, ``first_doc`` and ``n_tokens``. Each document
    is closed with id 0. ``folder`` defaults to a new one that all executors
    share. A task that is run again writes another file, and only files of
    completed tasks are listed. A null text counts as empty; rows without an id
    are left out; rows that repeat an id are written each on its own.
    """
    folder = location(docs.sparkSession, folder or new_location(docs.sparkSession, "tokens"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer), np.array([END_ID], ID).tobytes()
        store, base = _file(folder)
        store.create_dir(base, recursive=True)
        name, out, first, total = f"{uuid.uuid4().hex}.zst", None, None, 0
        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), encode.ids_of_all(batch.column(1))):
                if out is None:
                    out, first = store.open_output_stream(f"{base}/{name}", compression=None), doc
                    writer = Writer(out)
                ids += end
                total += len(ids) // 4
                writer.add(doc, ids)
        if out is not None:
            writer.close()
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "first_doc": [first], "n_tokens": [total]})

    ordered = (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
               .where("doc_id is not null").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", F.xxhash64("text")))
    return saved(ordered.mapInArrow(run, "path string, first_doc long, n_tokens long"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document in the listed files, read back from them.

    Returns ``doc_id``, ``start`` (ids of all documents before it, over all
    files), ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian unsigned
    32-bit integers).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, at in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                store, name = _file(path)
                with store.open_input_file(name) as file:
                    reader = Reader(file)
                    for k in range(len(reader.frames)):
                        rows = []
                        for doc, ids in reader.frame(k):
                            rows.append((doc, at, len(ids) // 4, zlib.crc32(ids)))
                            at += len(ids) // 4
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                         ["doc_id", "start", "n_tokens", "ids_crc32"])

    before = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    return (placed.repartition(max(files.count(), 1), "path")
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long"))
