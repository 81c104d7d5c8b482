"""Packing of documents into training sequences, in order, with little padding.

The ids of the documents form one stream. A dynamic program chooses where to
cut it into windows of at most 1,024 ids so that padding plus penalties for
truncation is least: a cut is free at the end of a document and costs 2 at the
end of a sentence. Only a sentence that no window can hold is cut inside, at
a multiple of 64 ids from its start, for 8.
The cheapest cut before each place lies in a window that slides over the
earlier cuts; a queue kept in rising order of cost finds it in constant time.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalytics.llm.tokens import ID, encoder
from pedalytics.llm.workers import releasing

LENGTH = 1024
SENTENCE_PENALTY = 2
INNER_PENALTY = 8
INNER_STEP = 64
END_ID = 0
#: Ids gathered before cuts are chosen; memory stays flat however large a partition is.
STRETCH = 1 << 20

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


def choose_cuts(places: list[int], penalties: list[int], length: int = LENGTH) -> list[int]:
    """Least-cost cuts of a stream that starts at 0, as places in rising order.

    ``places`` are where cuts are allowed, rising, at most ``length`` apart.
    The last cut lies less than ``length`` before the last place; what
    follows it is for the caller to carry on with.
    """
    cost, before = [0] * (len(places) + 1), [0] * (len(places) + 1)
    at = [0, *places]
    queue = deque([0])
    for j in range(1, len(at)):
        here = at[j]
        while at[queue[0]] < here - length:
            queue.popleft()
        i = before[j] = queue[0]
        cost[j] = cost[i] + length - (here - at[i]) + penalties[j - 1]
        level = cost[j] + here
        while queue and cost[queue[-1]] + at[queue[-1]] >= level:
            queue.pop()
        queue.append(j)
    j = min((j for j in range(len(at) - 1, 0, -1) if at[j] > at[-1] - length), key=lambda j: (cost[j], -j), default=0)
    cuts = []
    while j:
        cuts.append(at[j])
        j = before[j]
    return cuts[::-1]


class _Packer:
    """Packs one partition's documents as they come."""

    def __init__(self, sentence_ends: np.ndarray, first_sequence: int):
        self.sentence_ends, self.sequence = sentence_ends, first_sequence
        self.ids = b""
        self.docs: list[tuple[int, int, int]] = []  # id, where it starts in self.ids (earlier if cut), length

    def add(self, docs: list[tuple[int, bytes]]) -> None:
        at, parts = len(self.ids) // 4, [self.ids]
        for doc, ids in docs:
            self.docs.append((doc, at, len(ids) // 4))
            at += len(ids) // 4
            parts.append(ids)
        self.ids = b"".join(parts)

    def pack(self, last: bool) -> Iterator[tuple]:
        """Pieces of the finished sequences; the rest stays for the next call unless it is the ``last``."""
        stream = np.frombuffer(self.ids, ID)
        n = len(stream)
        penalty = np.full(n + 1, -1)
        penalty[1:][self.sentence_ends[stream]] = SENTENCE_PENALTY
        ends = np.array([start + length for _, start, length in self.docs], np.int64)
        penalty[ends] = 0
        penalty[0] = -1
        bounds = np.concatenate([[0], np.flatnonzero(penalty >= 0)])
        for k in np.flatnonzero(np.diff(bounds) > LENGTH):
            penalty[bounds[k] + INNER_STEP:bounds[k + 1]:INNER_STEP] = INNER_PENALTY
        places = np.flatnonzero(penalty >= 0)
        cuts = choose_cuts(places.tolist(), penalty[places].tolist())
        done = cuts[-1] if cuts else 0
        if last and done < n:
            cuts.append(n)
            done = n
        doc = 0
        for begin, end in zip([0, *cuts], cuts):
            at = begin
            while at < end:
                name, start, length = self.docs[doc]
                stop = min(end, start + length)
                yield (name, at - start, stop - at, zlib.crc32(self.ids[4 * at:4 * stop]), length,
                       self.sequence, at - begin)
                at = stop
                doc += at == start + length
            self.sequence += 1
        self.ids = self.ids[4 * done:]
        self.docs = [(name, start - done, length) for name, start, length in self.docs[doc:]]


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each document's ids lie in training sequences of at most 1,024 ids.

    Each document is encoded whole and closed with id 0. Returns a row per
    piece: ``doc_id``, ``start`` (the document's ids before the piece),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset`` in
    the sequence. Documents keep the order in which they are stored, and each
    partition packs its own, so nothing is shuffled; its last sequence may be
    short. A null or empty text is its end id
    alone. Rows with a null id are packed too, and rows that repeat an id are
    packed each on its own. Other columns are ignored.
    """

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        packer = _Packer(encode.sentence_ends, TaskContext.get().partitionId() << 40)
        end = np.array([END_ID], ID).tobytes()
        names = [field.split()[0] for field in SCHEMA.split(", ")]

        def rows(last: bool) -> pa.RecordBatch:
            columns = list(zip(*packer.pack(last))) or [()] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

        for batch in batches:
            waiting, size = [], len(packer.ids)
            for doc, ids in zip(batch.column(0).to_pylist(), encode.ids_of_all(batch.column(1))):
                ids += end
                waiting.append((doc, ids))
                size += len(ids)
                if size >= 4 * STRETCH:
                    packer.add(waiting)
                    yield rows(last=False)
                    waiting, size = [], len(packer.ids)
            packer.add(waiting)
        yield rows(last=True)

    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, SCHEMA)
