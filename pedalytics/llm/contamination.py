"""Benchmark items that stand inside documents, by MinHash containment search.

A document's own MinHash signature cannot show a test item of 30 shingles among
20,000. So each item is sketched by its MinHash coordinates: the shingle that is
least under each of several hash functions. A document that holds a share c
of the item's shingles holds each of these with probability c. Items are
partitioned by size: small ones are looked for by all their shingles,
larger ones by 16 coordinates, at least 4 of which must be found. Found items
are verified by exact containment of their shingles. An item of fewer than five
words is looked for among all runs of as many words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalytics.llm.hashing import shingles

WIDTH = 5
PERCENT = 75
SMALL = 16
COORDINATES, LEAST_FOUND = 16, 4
#: Items searched for at once: what is sent to every executor stays under about 20 MB.
BLOCK_ITEMS = 20_000

_random = np.random.default_rng(4)
_TIMES = _random.integers(1, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Items:
    """A block of benchmark items that texts are searched for."""

    def __init__(self, names: list[int], texts: list[str]):
        self.names, self.sets, self.least = [], [], []
        keys, owners = [], []
        lengths = np.array([len(text.encode().split()) for text in texts], np.int64)
        #: By number of words: hashes of the items that have fewer than a shingle, and their names.
        self.short: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for width in np.unique(lengths[(lengths > 0) & (lengths < WIDTH)]).tolist():
            own = np.flatnonzero(lengths == width)
            runs = [hashes for *_, hashes in shingles(pa.array([texts[i] for i in own], pa.string()), width)]
            self.short[width] = np.concatenate(runs), np.array(names, np.int64)[own]
        long = np.flatnonzero(lengths >= WIDTH).tolist()
        names, texts = [names[i] for i in long], [texts[i] for i in long]
        for first, bounds, hashes in shingles(pa.array(texts, pa.string()), WIDTH):
            for i in range(len(bounds) - 1):
                own = np.unique(hashes[bounds[i]:bounds[i + 1]])
                if not len(own):
                    continue
                sketch = own if len(own) <= SMALL else own[[int(np.argmin(own * t)) for t in _TIMES]]
                keys.append(sketch)
                owners.append(np.full(len(sketch), len(self.sets)))
                self.least.append(1 if len(own) <= SMALL else LEAST_FOUND)
                self.names.append(names[first + i])
                self.sets.append(own)
        keys = np.concatenate([*keys, np.zeros(0, np.uint64)])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.owners = np.concatenate([*owners, np.zeros(0, np.int64)]).astype(np.int64)[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.keys >> np.uint64(44)] = True

    def found(self, texts: pa.Array, inside: bool = True) -> Iterator[tuple[int, int, int, int]]:
        """Number of the text, item, item's shingles and how many of them the text holds.

        Items of fewer words than a shingle are only found ``inside`` longer texts if asked for.
        """
        for first, bounds, hashes in shingles(texts):
            likely = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
            likely = likely[np.isin(hashes[likely], self.keys)]
            owner = np.searchsorted(bounds, likely, "right") - 1
            for i in np.unique(owner):
                hit = np.unique(hashes[likely[owner == i]])
                low, high = (np.searchsorted(self.keys, hit, side) for side in ("left", "right"))
                items, n = np.unique(np.concatenate([self.owners[a:b] for a, b in zip(low, high)]), return_counts=True)
                own = None
                for item, count in zip(items.tolist(), n.tolist()):
                    if count < self.least[item]:
                        continue
                    own = np.unique(hashes[bounds[i]:bounds[i + 1]]) if own is None else own
                    size = len(self.sets[item])
                    shared = int(np.isin(self.sets[item], own, assume_unique=True).sum())
                    if 100 * shared >= PERCENT * size:
                        yield first + int(i), self.names[item], size, shared
        for width, (keys, names) in self.short.items():
            for first, bounds, hashes in shingles(texts, width):
                at = np.flatnonzero(np.isin(hashes, keys))
                owner = np.searchsorted(bounds, at, "right") - 1
                if not inside:
                    alone = np.diff(bounds)[owner] == 1
                    at, owner = at[alone], owner[alone]
                for i, run in set(zip(owner.tolist(), hashes[at].tolist())):
                    for name in names[keys == np.uint64(run)].tolist():
                        yield first + i, name, 1, 1


def _blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator:
    items = (benchmark.select(F.col(item_col).cast("bigint").alias("item_id"), F.col(text_col).alias("text"))
             .where("item_id is not null and text is not null").distinct())
    count = -(-items.count() // BLOCK_ITEMS)
    for k in range(count):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(count)) == k).collect()
        yield items.sparkSession.sparkContext.broadcast(Items([r.item_id for r in rows], [r.text for r in rows]))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Every benchmark item that stands in a document.

    Returns ``doc_id``, ``item_id``, ``n_shingles`` (distinct shingles of five words of the
    item, A-Z lower-cased; a shorter item is one shingle, found wherever its words stand in a row) and ``n_found``, those
    that the document holds: three quarters of them or more. Large benchmarks
    are searched for in blocks, each in one pass over the documents. Documents
    or items with a null id or text, and items without words, match nothing;
    rows that repeat an id are searched each on its own.
    """
    schema = "doc_id long, item_id long, n_shingles long, n_found long"
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    result = docs.sparkSession.createDataFrame([], schema)
    for items in _blocks(benchmark, item_col, item_text_col):

        def run(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = list(items.value.found(batch.column("text"))) or [()] * 0
                row, item, size, shared = zip(*rows) if rows else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row, pa.int64())),
                     *(pa.array(c, pa.int64()) for c in (item, size, shared))],
                    ["doc_id", "item_id", "n_shingles", "n_found"])

        result = result.union(docs.mapInArrow(run, schema))
    return result


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                            item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs``, with all its columns, less the documents that hold a benchmark item.

    Items of fewer than five words, such as a single name, stand in many documents that have nothing to do with the
    benchmark. Only documents that say nothing else go for them.
    """
    for items in _blocks(benchmark, item_col, item_text_col):

        def run(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                clean[[row for row, *_ in items.value.found(batch.column(text_col), inside=False)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
