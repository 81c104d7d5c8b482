"""Near-duplicate documents by an inverted join over MinHash coordinates.

Each distinct set of word shingles gets a signature of MinHash coordinates;
two sets of similarity s agree on each with probability s. A document is
posted under its coordinate-value pairs, as words are in a text index, and a
pair of documents is a candidate if they agree on at least 164 of 256
coordinates. At similarity 0.75 that fails for about 4 pairs in 100,000.

*Prefix*: documents that agree on t of k coordinates also share one of the
k - t + 1 rarest of either, so only those are posted. *Skip*: the common values
left out, such as those of a passage that thousands of documents quote, are
never merged, only counted when a candidate's signatures are compared.
Candidates are then confirmed on their full shingle sets.

Most documents resemble no other. A short signature of 32 coordinates finds
them: whoever shares fewer than 13 values with the rest of the corpus has no
near duplicate and gets no long signature.

Large groups of copies: equal sets are one class from the start. A first pass
links each class to one central class under the same postings instead of to
all; the second pass compares only classes that the first left apart.

Crowds of texts that quote one long passage and are nearly, but not quite, alike
stay apart. Linked sets of a and b shingles share at least 3/7 (a + b). If the
central class of either holds fewer of its shingles, the two also share some that
this class lacks, and are found by those instead of by the passage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalytics.llm.components import components
from pedalytics.llm.hashing import mix, shingles
from pedalytics.llm.storage import saved
from pedalytics.llm.workers import releasing

COORDINATES, LEAST_MATCHES = 256, 164
SHORT_COORDINATES, SHORT_LEAST_MATCHES = 32, 13
PERCENT = 75

_random = np.random.default_rng(64)
_TIMES = _random.integers(1, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLUS = _random.integers(0, 2**63, COORDINATES, dtype=np.uint64)


def _sketch(bounds: np.ndarray, hashes: np.ndarray, coordinates: int) -> np.ndarray:
    """MinHash coordinates of each text that has shingles; other rows stay 0."""
    filled = np.flatnonzero(np.diff(bounds))
    sketch = np.zeros((len(bounds) - 1, coordinates), np.uint32)
    for k in range(coordinates if len(filled) else 0):
        lowest = np.minimum.reduceat(hashes * _TIMES[k] + _PLUS[k], bounds[filled])
        sketch[filled, k] = mix(lowest) >> np.uint64(32)
    return sketch


@releasing
def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, name and short signature of each document's shingle set."""
    for batch in batches:
        for first, bounds, hashes in shingles(batch.column("text")):
            sizes, names, signatures = [], [], []
            sketch = _sketch(bounds, hashes, SHORT_COORDINATES)
            for i in range(len(bounds) - 1):
                own = np.unique(hashes[bounds[i]:bounds[i + 1]])
                sizes.append(len(own))
                names.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
                signatures.append(sketch[i].tobytes() if len(own) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, len(sizes)), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()),
                 pa.array(signatures, pa.binary())], ["doc_id", "n_shingles", "set_name", "signature"])


@releasing
def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, long signature and distinct shingles of each document.

    Sets are larger than their texts, so they leave in the small runs in which texts are hashed.
    """
    for batch in batches:
        for first, bounds, hashes in shingles(batch.column("text")):
            signatures = [row.tobytes() for row in _sketch(bounds, hashes, COORDINATES)]
            sets = [np.unique(hashes[bounds[i]:bounds[i + 1]]).tobytes() for i in range(len(bounds) - 1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, len(sets)), pa.array([len(own) // 8 for own in sets], pa.int64()),
                 pa.array(signatures, pa.binary()), pa.array(sets, pa.binary())],
                ["doc_id", "size", "signature", "shingles"])


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each coordinate of each signature: coordinate and value in one number."""
    for batch in batches:
        for row in range(0, batch.num_rows, 1000):
            part = batch.slice(row, 1000)
            values = np.frombuffer(b"".join(part.column("signature").to_pylist()), np.uint32)
            values = values.reshape(part.num_rows, -1).astype(np.int64)
            values |= np.arange(values.shape[1], dtype=np.int64) << 32
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(part.column("doc_id").to_numpy(), values.shape[1])), pa.array(values.ravel())],
                ["doc_id", "token"])


@releasing
def _matches(batches: Iterator[pa.RecordBatch], least: int = LEAST_MATCHES) -> Iterator[pa.RecordBatch]:
    """Pairs whose signatures agree often enough, with the number of agreements."""
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, COORDINATES)
                for c in ("signature_a", "signature_b"))
        count = (a == b).sum(1)
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(count)],
                                         ["a", "b", "n"]).filter(pa.array(count >= least))


@releasing
def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose full shingle sets are similar enough."""
    for batch in batches:
        keep = []
        for a, b in zip(batch.column("shingles_a"), batch.column("shingles_b")):
            a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            shared = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(100 * shared >= PERCENT * (len(a) + len(b) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


@releasing
def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whether each ``b`` is linked to its central ``a``; if ``a`` holds too few of its shingles, the others."""
    for batch in batches:
        linked, outside = [], []
        for a, b in zip(batch.column("shingles_a"), batch.column("shingles_b")):
            a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            rest = np.setdiff1d(b, a, assume_unique=True)
            linked.append(100 * (len(b) - len(rest)) >= PERCENT * (len(a) + len(rest)))
            outside.append(rest.tobytes() if (100 + PERCENT) * (len(b) - len(rest)) < 2 * PERCENT * len(b) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("a"), batch.column("b"), pa.array(linked, pa.bool_()), pa.array(outside, pa.binary())],
            ["a", "b", "linked", "outside"])


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each shingle of each document, with what is known of the document."""
    for batch in batches:
        for i, own in enumerate(batch.column("token")):
            own = np.frombuffer(own.as_buffer(), np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(own), *(pa.array(np.full(len(own), column[i].as_py())) for column in batch.columns[1:])],
                batch.schema.names)


def _apart(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs under one token that are in different groups and that ``held`` allows to be linked."""
    a, b = (side.select("token", *(F.col(c).alias(f"{c}_{end}") for c in side.columns if c != "token"))
            for side, end in ((left, "a"), (right, "b")))
    return a.join(b, "token").where("doc_id_a != doc_id_b and root_a != root_b")


def _enough(shared: str) -> str:
    """Whether two sets that share at most so many shingles can be linked."""
    return f"{100 + PERCENT} * ({shared}) >= {PERCENT} * (size_a + size_b)"


def _with_both(pairs: DataFrame, side: DataFrame, column: str) -> DataFrame:
    for end in ("a", "b"):
        pairs = pairs.join(side.select(F.col("doc_id").alias(end), F.col(column).alias(f"{column}_{end}")), end)
    return pairs


def _shared_tokens(signatures: DataFrame, least: int) -> DataFrame:
    """Documents that share at least ``least`` values with others: ``shared`` lists them, the rarest first."""
    tokens = signatures.select("doc_id", "signature").mapInArrow(_tokens, "doc_id long, token long")
    common = tokens.groupBy("token").agg(F.count("*").alias("documents")).where("documents > 1")
    return (tokens.join(common, "token").groupBy("doc_id")
            .agg(F.sort_array(F.collect_list(F.struct("documents", "token"))).alias("shared"))
            .where(F.size("shared") >= least))


def _nearest(posts: DataFrame, sets: DataFrame) -> DataFrame:
    """The central class ``a`` that each document ``b`` agrees with most, compared with it."""
    # The document that others were copied from agrees with more of them than they do with each other.
    hubs = posts.groupBy("token").agg(F.max_by("doc_id", F.struct("weight", -F.col("doc_id"))).alias("a"))
    spokes = posts.join(hubs, "token").where("doc_id != a").select("a", F.col("doc_id").alias("b")).distinct()
    nearest = (_with_both(spokes, sets, "signature").mapInArrow(partial(_matches, least=1), "a long, b long, n long")
               .groupBy("b").agg(F.max_by("a", F.struct("n", -F.col("a"))).alias("a")).select("a", "b"))
    return _with_both(nearest, sets, "shingles").mapInArrow(_compared, "a long, b long, linked boolean, outside binary")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The near-duplicate group of every document.

    Returns a row per row of ``docs`` with an id: ``doc_id``, ``n_shingles``
    (distinct shingles of five words, A-Z lower-cased; a shorter text is one
    shingle), ``component_id`` (the smallest id reachable over links of
    similarity 0.75 or more) and ``kept`` (it is that document). Texts that
    are null or without words have no shingles and stand alone. Rows that repeat
    an id are one document and end up in one component, whatever their texts.
    Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    every = saved(docs.mapInArrow(_signatures, "doc_id long, n_shingles long, set_name binary, signature binary"),
                  "signatures")
    named = every.where("set_name is not null")
    classes = named.groupBy("set_name").agg(F.min("doc_id").alias("first_id"))
    copies = named.join(classes, "set_name").where("doc_id != first_id").select(
        F.col("first_id").alias("a"), F.col("doc_id").alias("b"))
    short = named.join(classes, "set_name").where("doc_id = first_id").dropDuplicates(["doc_id"])
    likely = _shared_tokens(short, SHORT_LEAST_MATCHES).select("doc_id")
    sets = saved(docs.join(likely, "doc_id").dropDuplicates(["doc_id"])
                 .mapInArrow(_sets, "doc_id long, size long, signature binary, shingles binary"), "shingles")

    # Values that one document alone has are its rarest and take up the prefix first.
    prefix = F.slice("shared", F.lit(1), F.size("shared") - (LEAST_MATCHES - 1))
    posts = saved(_shared_tokens(sets, LEAST_MATCHES)
                  .select("doc_id", F.aggregate("shared", F.lit(0).cast("long"), lambda n, x: n + x.documents).alias("weight"),
                          F.explode(prefix).alias("post"))
                  .select("doc_id", "weight", "post.token"), "posts")

    nearest = saved(_nearest(posts, sets), "nearest")
    links = nearest.where("linked").select("a", "b")

    groups = components(links)
    grouped = (posts.join(groups, posts.doc_id == groups.node, "left").join(sets.select("doc_id", "size"), "doc_id")
               .select("token", "doc_id", "size", F.coalesce("root", "doc_id").alias("root")))
    mixed = grouped.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    apart = saved(grouped.join(mixed.select("token"), "token"), "apart")
    crowd = nearest.where("outside is not null").select(F.col("b").alias("doc_id"), "outside")
    held = F.col("size") - F.coalesce(F.expr("octet_length(outside) div 8"), F.lit(0))
    apart = apart.join(crowd, "doc_id", "left").withColumn("held", held).drop("outside")
    # What a central class holds never suffices for two documents that it holds too little of.
    by_passage = (_apart(apart.where("held = size"), apart).where("held_b < size_b or doc_id_a < doc_id_b")
                  .where(_enough("least(held_a, held_b)")))

    known = apart.select("doc_id", "size", "held", "root").distinct()
    listed = "token long, doc_id long, size long, held long, root long"
    outside = crowd.join(known, "doc_id").select(
        F.col("outside").alias("token"), "doc_id", "size", "held", "root").mapInArrow(_listed, listed)
    inside = sets.select("doc_id", F.col("shingles").alias("token")).join(known, "doc_id").select(
        "token", "doc_id", "size", "held", "root").mapInArrow(_listed, listed)
    # Linked documents share 3/7 of both sizes. What the central class doesn't hold of that is shared outside,
    # and if so many shingles are, then also one that isn't among the commonest.
    common = Window.partitionBy("doc_id").orderBy(F.desc("documents"), "token")
    ranked = (outside.join(inside.groupBy("token").agg(F.count("*").alias("documents")), "token")
              .withColumn("place", F.row_number().over(common)).drop("documents"))
    by_rest = (_apart(ranked, inside).where("size_a <= size_b or held_b = size_b").where(_enough("least(size_a, size_b)"))
               .where(_enough("held_a + place_a")))
    pairs = (by_passage.select("doc_id_a", "doc_id_b").union(by_rest.select("doc_id_a", "doc_id_b"))
             .select(F.least("doc_id_a", "doc_id_b").alias("a"), F.greatest("doc_id_a", "doc_id_b").alias("b")).distinct())
    more = saved(_with_both(pairs, sets, "signature").mapInArrow(_matches, "a long, b long, n long"), "pairs")
    rest = _with_both(more.select("a", "b"), sets, "shingles").mapInArrow(_confirmed, "a long, b long")

    found = components(links.union(rest).union(copies))
    return (every.join(found, every.doc_id == found.node, "left")
            .select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
