"""Removal of passages that an earlier document already has, to the byte.

A byte goes if it lies in a string of 50 bytes that also starts in a document with a
smaller id. A suffix array would bring equal strings together by sorting every
suffix, or, with a difference cover, a fixed third or so of them first. That takes
several times the corpus in working space. The sample taken here
follows the text instead: among the 26 places where 25 bytes can start inside a string of 50, it
is the one whose 25 bytes hash lowest. Equal strings sample the same place, and one place in 13 is enough.

1. Sampled places get names, the hashes of their 25 bytes. Names are brought together to find
   those that stand in several documents.
2. Around those places only, the text of all strings that sample them is brought together by name.
   Strings are compared, and each counts as repeated if a smaller document has it.
3. The repeated stretches go back to their documents.

Documents whose whole text an earlier one has are settled by a hash of the text beforehand.
Text that thousands of documents share is met in every batch of documents. A batch sends it on once
and settles its other documents itself, so no task gets more than one copy from each batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalytics.llm.hashing import chunks, mix, running_hash, span_hash, utf8
from pedalytics.llm.storage import saved
from pedalytics.llm.workers import releasing

LENGTH = 50
NAMED = 25
#: Bytes of text whose places are sorted and sent together, and bytes of the corpus for each bucket of names.
PORTION_BYTES, BUCKET_BYTES = 10 << 20, 2 << 20
_CHOICE = LENGTH - NAMED + 1
_LOW = np.uint64(0xFFFFFFFF)


class _Sample:
    """The sampled places of a run of texts.

    Place ``k`` is the choice of all strings that start from ``first[k]`` to ``last[k]`` of text ``owner[k]``;
    ``name`` is the hash of the bytes there and ``around`` that of all these strings together. Neighbouring
    places with one name, as in a long line of dashes, count as one.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        count = len(data) - LENGTH + 1
        if count <= 0:
            self.first = self.last = self.owner = np.zeros(0, np.int64)
            self.name = self.around = np.zeros(0, np.uint64)
            return
        sums = running_hash(data)
        names = mix(span_hash(sums, slice(0, len(data) - NAMED + 1), slice(NAMED, None)))
        width = 1
        while width < _CHOICE:
            step = min(width, _CHOICE - width)
            names = np.minimum(names[step:], names[:-step])
            width += step
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        whole = text[:count] == text[LENGTH - 1:]
        new = np.r_[True, (names[1:] != names[:-1]) | (text[1:count] != text[:count - 1])] & whole
        self.first = np.flatnonzero(new)
        ends = np.r_[new[1:] | ~whole[1:], True] & whole
        self.last = np.flatnonzero(ends)
        self.owner = text[self.first]
        self.name = names[self.first]
        self.around = mix(span_hash(sums, self.first, self.last + LENGTH) ^ self.name)


def _places(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, _Sample]]:
    data, offsets = utf8(column)
    for first, end in chunks(offsets):
        part, bounds = data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        yield first, part, bounds, _Sample(part, bounds)


def _bucket(name: np.ndarray, buckets: int) -> np.ndarray:
    return ((name >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)


def _key(name: np.ndarray, buckets: int) -> np.ndarray:
    """A shorter name, enough to leave out nearly all text that stands only once."""
    return _bucket(name, buckets) << 32 | (name & _LOW).astype(np.int64)


def _runs(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values start, and the end."""
    return np.r_[np.flatnonzero(np.r_[True, values[1:] != values[:-1]]), len(values)] if len(values) else np.zeros(1, np.int64)


_PACKED = pa.ipc.IpcWriteOptions(compression="zstd")


def _parcels(table: pa.Table, bucket: np.ndarray) -> pa.RecordBatch:
    """Rows of a table parted by bucket, each part compressed into one value."""
    order = np.argsort(bucket, kind="stable")
    table, bucket = table.take(pa.array(order)).combine_chunks(), bucket[order]
    edges = _runs(bucket)
    parcels = []
    for a, b in zip(edges, edges[1:]):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=_PACKED) as out:
            out.write_table(table.slice(a, b - a))
        parcels.append(sink.getvalue().to_pybytes())
    return pa.RecordBatch.from_arrays([pa.array(bucket[edges[:-1]], pa.int64()), pa.array(parcels, pa.binary())], ["bucket", "rows"])


def _opened(table: pa.Table) -> pa.Table:
    return pa.concat_tables(pa.ipc.open_stream(rows.as_buffer()).read_all() for rows in table.column("rows")).combine_chunks()


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        for first, end in chunks(np.r_[0, np.cumsum(sizes, dtype=np.int64)], PORTION_BYTES):
            yield batch.slice(first, end - first)


def _shared_names(docs: DataFrame, buckets: int) -> DataFrame:
    """Texts with the names they share with different texts: ``version``, ``key``."""

    @releasing
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _portions(batches):
            versions = batch.column("version").to_numpy()
            texts, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for first, _, _, sample in _places(batch.column("text")):
                texts.append(versions[first + sample.owner])
                keys.append(_key(sample.name, buckets))
            text, key = np.concatenate(texts), np.concatenate(keys)
            order = np.lexsort((text, key))
            text, key = text[order], key[order]
            once = np.r_[True, (key[1:] != key[:-1]) | (text[1:] != text[:-1])][:len(key)]
            text, key = text[once], key[once]
            sizes = np.diff(_runs(key))
            several, sent = np.repeat(sizes > 1, sizes), np.zeros(len(key), bool)
            sent[_runs(key)[:-1]] = True
            # A name met in several texts is settled for all of them here, under any bucket, and sent on once.
            text, key = np.r_[text[sent], text[several]], np.r_[key[sent], key[several]]
            state = np.r_[several[sent].astype(np.int8), np.full(int(several.sum()), 2, np.int8)]
            bucket = np.where(state == 2, text % buckets, key >> 32)
            order = np.argsort(text, kind="stable")
            yield _parcels(pa.table({"version": text[order], "key": key[order], "state": state[order]}), bucket[order])

    def meet(table: pa.Table) -> pa.Table:
        rows = _opened(table)
        state = rows.column("state").to_numpy()
        sent = np.flatnonzero(state < 2)
        key = rows.column("key").to_numpy()
        sent = sent[np.argsort(key[sent], kind="stable")]
        edges = _runs(key[sent])
        shared = np.zeros(len(sent), bool)
        if len(sent):
            shared = np.repeat((np.diff(edges) > 1) | (np.maximum.reduceat(state[sent], edges[:-1]) == 1), np.diff(edges))
        return rows.take(pa.array(np.r_[sent[shared], np.flatnonzero(state == 2)])).select(["version", "key"])

    return (docs.select(F.xxhash64("text").alias("version"), "text").mapInArrow(send, "bucket long, rows binary")
            .groupBy("bucket").applyInArrow(meet, "version long, key long"))


def _repeated(docs: DataFrame, named: DataFrame, buckets: int) -> DataFrame:
    """Stretches that a smaller document has too: ``doc_id``, ``version``, ``first``, ``end``.

    ``named`` has the shared ``keys`` of each document to look at and its text's ``version``.
    """

    @releasing
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _portions(batches):
            ids, versions = (batch.column(c).to_numpy() for c in ("doc_id", "version"))
            known, named = batch.column("keys"), versions == batch.column("own").to_numpy()
            parts, buckets_of = [], [np.zeros(0, np.int64)]
            for first, data, bounds, sample in _places(batch.column("text")):
                edges = np.searchsorted(sample.owner, np.arange(len(bounds)))
                keys = _key(sample.name, buckets)
                pick = np.concatenate([a + np.flatnonzero(np.isin(keys[a:b], known[first + i].values.to_numpy()))
                                       for i, (a, b) in enumerate(zip(edges, edges[1:]))])
                pick = pick[named[first + sample.owner[pick]]]
                row = first + sample.owner[pick]
                start, stop = sample.first[pick], sample.last[pick] + LENGTH
                at = start - bounds[sample.owner[pick]]
                order = np.lexsort((ids[row], sample.around[pick]))
                edges = _runs(sample.around[pick][order])
                settled = np.zeros(len(pick), bool)
                settled[order] = ids[row][order] > np.repeat(ids[row][order][edges[:-1]], np.diff(edges))
                text = [None if done else data[a:b].tobytes() for done, a, b in zip(settled, start, stop)]
                buckets_of.append(np.where(settled, ids[row] % buckets, keys[pick] >> 32))
                parts.append(pa.table({"doc_id": ids[row], "version": versions[row], "first": at, "end": at + stop - start,
                                       "around": pa.array(text, pa.binary())}))
            if parts:
                yield _parcels(pa.concat_tables(parts), np.concatenate(buckets_of))

    def compare(table: pa.Table) -> pa.Table:
        rows = _opened(table)
        settled = rows.filter(rows.column("around").is_null()).drop_columns(["around"])
        sent = rows.filter(rows.column("around").is_valid()).combine_chunks()
        if not sent.num_rows:
            return settled
        sent = sent.sort_by("doc_id").combine_chunks()
        data, bounds = utf8(pa.concat_arrays(sent.column("around").chunks))
        starts, values, rows = [], [], []
        for first, end in chunks(bounds):
            text = np.repeat(np.arange(first, end, dtype=np.int32), np.diff(bounds[first:end + 1]))
            start = np.flatnonzero(text[:len(text) - LENGTH + 1] == text[LENGTH - 1:])
            values.append(span_hash(running_hash(data[bounds[first]:bounds[end]]), start, start + LENGTH))
            rows.append(text[start])
            starts.append(start + bounds[first])
        start, value, row = (np.concatenate(x) for x in (starts, values, rows))
        # Rows go by document, so the first of equal strings is in the smallest one that has it.
        order = np.argsort(value, kind="stable")
        edges = _runs(value[order])
        doc = sent.column("doc_id").to_numpy()
        repeated = np.zeros(len(start), bool)
        repeated[order] = doc[row[order]] > np.repeat(doc[row[order[edges[:-1]]]], np.diff(edges))
        start, row = start[repeated], row[repeated]
        new = np.r_[True, (start[1:] != start[:-1] + 1) | (row[1:] != row[:-1])][:len(start)]
        last = np.r_[new[1:], True][:len(start)]
        shift = sent.column("first").to_numpy() - bounds[:-1]
        found = pa.table({"doc_id": sent.column("doc_id").to_numpy()[row[new]], "version": sent.column("version").to_numpy()[row[new]],
                          "first": start[new] + shift[row[new]], "end": start[last] + LENGTH + shift[row[new]]})
        return pa.concat_tables([settled, found])

    # Versions are compared in the tasks: as a filter here they would become join keys, and texts be shuffled twice.
    return (docs.join(named, "doc_id").withColumn("own", F.xxhash64("text"))
            .mapInArrow(send, "bucket long, rows binary")
            .groupBy("bucket").applyInArrow(compare, "doc_id long, version long, first long, end long"))


def _cut(text: bytes, stretches: list[tuple[int, int]]) -> tuple[bytes, int]:
    """What is left of a text, and how many runs of bytes were taken out."""
    left, at, runs = [], 0, 0
    for first, end in sorted(stretches):
        if first > at or not runs:
            left.append(text[at:first])
            runs += 1
        at = max(at, end)
    return b"".join([*left, text[at:]]), runs


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")


def _stretches(texts: DataFrame) -> DataFrame:
    """All repeated stretches of each document: ``_in``, its id, and ``_stretches`` with the version of the text they are of."""
    sized = saved(texts.select("doc_id", F.xxhash64("text").alias("version"), F.octet_length("text").cast("bigint").alias("end")), "texts")
    buckets = (sized.agg(F.sum("end")).first()[0] or 0) // BUCKET_BYTES + 1
    first = sized.groupBy("version").agg(F.min("doc_id").alias("first_id"))
    shared = saved(_shared_names(texts, buckets), "shared-names")
    named = (shared.groupBy("version").agg(F.collect_list("key").alias("keys")).join(first, "version")
             .select(F.col("first_id").alias("doc_id"), "version", "keys"))
    copies = (sized.join(first, "version").where((F.col("doc_id") > F.col("first_id")) & (F.col("end") >= LENGTH))
              .select("doc_id", "version", F.lit(0).cast("bigint").alias("first"), "end"))
    return (_repeated(texts, named, buckets).union(copies).groupBy(F.col("doc_id").alias("_in"))
            .agg(F.collect_list(F.struct("version", "first", "end")).alias("_stretches")))


def _left(batch: pa.RecordBatch, text_col: str) -> Iterator[tuple[bytes, bytes, int]]:
    """Each text's bytes, those that are left, and the runs taken out."""
    for text, version, found in zip(*(batch.column(c) for c in (text_col, "_version", "_stretches"))):
        text, version = (text.as_py() or "").encode(), version.as_py()
        yield text, *_cut(text, [(s["first"], s["end"]) for s in found.as_py() or () if s["version"] == version])


def remove_repeated_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What each document says that no document with a smaller id does.

    Returns a row per row of ``docs``: ``doc_id``, ``n_bytes`` of its text in UTF-8, ``n_removed``, ``n_spans`` (runs
    of bytes removed) and ``kept``, the remaining bytes joined. Strings of 50 bytes are compared, in the
    texts as they came. A null text is empty. A document without an id stays whole and is compared with none, and rows that repeat
    an id do not count against each other. Other columns are ignored.
    """

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(text), len(text) - len(left), runs, left) for text, left, runs in _left(batch, "text")]
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    texts = _texts(docs, id_col, text_col)
    found = _stretches(texts)
    # The same texts by the same key as before, so that Spark shuffles them once.
    marked = texts.join(found, texts.doc_id == found["_in"], "left").select("doc_id", "text", "_stretches")
    nameless = docs.where(F.col(id_col).cast("bigint").isNull()).select(
        F.lit(None).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"), F.lit(None).cast(marked.schema["_stretches"].dataType).alias("_stretches"))
    return nameless.union(marked).withColumn("_version", F.xxhash64("text")).mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def without_repeated_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs``, with all its rows and columns, less the passages that documents with smaller ids have.

    A character that loses some of its bytes goes too.
    """
    place, own = docs.columns.index(text_col), docs.columns.index(id_col)
    names, docs_names = [str(i) for i in range(len(docs.columns))], docs.columns

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [left.decode(errors="ignore") if runs else old.as_py()
                     for old, (_, left, runs) in zip(batch.column(names[place]), _left(batch, names[place]))]
            columns = batch.columns[:len(names)]
            columns[place] = pa.array(texts, columns[place].type)
            yield pa.RecordBatch.from_arrays(columns, docs_names)

    found = _stretches(_texts(docs, id_col, text_col))
    # Numbered columns cannot clash with the working ones.
    return (docs.toDF(*names).join(found, F.col(names[own]).cast("bigint") == F.col("_in"), "left").drop("_in")
            .withColumn("_version", F.xxhash64(names[place])).mapInArrow(run, docs.schema))
