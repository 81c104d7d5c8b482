"""Near-duplicate embeddings: vectors whose cosine is at least 0.9, all of them.

Vectors are dealt into blocks of about two thousand, and every block is compared with
every other, so the work is spread evenly however many vectors are alike. It grows with the
square of the number of vectors: vectors without structure leave no exact way around that.

Most pairs are settled on a few axes of a random rotation. Two unit vectors cannot have a larger
cosine than their product on these axes plus that of the lengths that lie off them. Only
pairs for which this bound reaches 0.9 get their cosine, in double precision.

Links are counted where they are found. Of a crowd of near copies no pair is passed on,
only the vectors with the least id that they are linked to within two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalytics.llm.components import components
from pedalytics.llm.storage import saved
from pedalytics.llm.vectors import matrix, whole_vectors

LEAST_COSINE = 0.9
#: Vectors in a block, on average. A comparison of two takes some 100 MB.
BLOCK = 2000
#: Share of the axes on which pairs are compared first.
FIRST_AXES = 3 / 8


def _unit(column: pa.Array) -> np.ndarray:
    """Vectors in double precision at length 1; zero vectors stay 0."""
    x = matrix(column).astype(float)
    x /= np.maximum(np.abs(x).max(1), 1e-300)[:, None]
    return x / np.maximum(np.sqrt((x * x).sum(1)), 1e-300)[:, None]


def _block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All vectors of a partition as one row, by id."""
    parts = [(batch.column("vec_id").to_numpy(), _unit(batch.column("vector"))) for batch in batches if batch.num_rows]
    if parts:
        ids, x = (np.concatenate(part) for part in zip(*parts))
        order = np.argsort(ids, kind="stable")
        yield pa.RecordBatch.from_pydict({"first": [int(ids[order[0]])], "ids": [ids[order].tobytes()], "vectors": [x[order].tobytes()]})


@cache
def _axes(dimensions: int) -> np.ndarray:
    rotation = np.linalg.qr(np.random.default_rng(13).standard_normal((dimensions, dimensions)))[0]
    return rotation[:, :int(dimensions * FIRST_AXES)]


def _bounds(x: np.ndarray) -> np.ndarray:
    """Coordinates on the first axes and the length off them: their products are never below the cosine."""
    on = x @ _axes(x.shape[1])
    return np.c_[on, np.sqrt(np.maximum((x * x).sum(1) - (on * on).sum(1), 0))].astype(np.float32)


def _linked(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Which rows of ``x`` and ``y`` have a cosine of 0.9 or more."""
    near = _bounds(x) @ _bounds(y).T >= LEAST_COSINE - 1e-3  # room for single precision
    if np.count_nonzero(near) > near.size / 50:
        return x @ y.T >= LEAST_COSINE
    row, col = np.nonzero(near)
    near[row, col] = np.einsum("ij,ij->i", x[row], y[col]) >= LEAST_COSINE
    return near


def _stars(linked: np.ndarray, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids, and for each one that it is linked to, maybe over others; as few as hold all linked ids together."""
    if np.count_nonzero(linked) <= len(a) + len(b):
        row, col = np.nonzero(linked)
        yield a[row], b[col]
        return
    rows, cols = linked.any(1), linked.any(0)
    while rows.any():
        found, new = [], np.array([rows.argmax()])
        while len(new):
            rows[new] = False
            across = np.flatnonzero(linked[new].any(0) & cols)
            cols[across] = False
            found += [a[new], b[across]]
            new = np.flatnonzero(linked[:, across].any(1) & rows)
        ids = np.unique(np.concatenate(found))
        yield ids, np.full(len(ids), ids[0])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between two blocks: their number for each id (``a`` = ``b``), and what holds together."""
    for batch in batches:
        for pair in range(batch.num_rows):
            first_a, a, x, first_b, b, y = (column[pair].as_py() for column in batch.columns)
            a, b = np.frombuffer(a, np.int64), np.frombuffer(b, np.int64)
            linked = _linked(*(np.frombuffer(v, float).reshape(len(ids), -1) for v, ids in ((x, a), (y, b))))
            (a, starts_a), (b, starts_b) = (np.unique(ids, return_index=True) for ids in (a, b))
            if linked.shape != (len(a), len(b)):  # an id with several vectors
                linked = np.logical_or.reduceat(np.logical_or.reduceat(linked, starts_a, 0), starts_b, 1)
            if first_a == first_b:
                np.fill_diagonal(linked, False)
            counts = [(a, linked.sum(1))] + [(b, linked.sum(0))] * (first_a != first_b)
            found = [(ids[n > 0], ids[n > 0], n[n > 0]) for ids, n in counts]
            if len(found[0][0]):
                found += [(ids, others, np.zeros(len(ids), int)) for ids, others in _stars(linked, a, b)]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(part)) for part in zip(*found)], ["a", "b", "links"])


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Groups of near-duplicate vectors.

    Returns a row for each id: ``vec_id``, ``n_links`` (other vectors with a
    cosine of 0.9 or more), ``component_id`` (smallest id reachable over links)
    and ``kept`` (it is that vector). Vectors that are null, zero, empty, of
    another length than most or with null or non-finite entries are linked with
    nothing. Rows that repeat an id are one vector, linked if any of them is.
    Rows without an id and other columns are ignored.
    """
    ids = vectors.select(F.col(id_col).cast("long").alias("vec_id")).where("vec_id is not null").distinct()
    whole = whole_vectors(vectors, id_col, vector_col).where("vec_id is not null").withColumn("vec_id", F.col("vec_id").cast("long"))

    # Rows of one id share a block.
    blocks = saved(whole.repartition(whole.count() // BLOCK + 1, "vec_id")
                   .mapInArrow(_block, "first long, ids binary, vectors binary"), "vector-blocks")
    a, b = (blocks.select(*(F.col(c).alias(f"{c}_{end}") for c in blocks.columns)) for end in "ab")
    links = saved(a.join(b, F.col("first_a") <= F.col("first_b")).mapInArrow(_compare, "a long, b long, links long")
                  .groupBy("a", "b").agg(F.sum("links").alias("links")), "vector-links")

    counts = links.where("a = b").select(F.col("a").alias("vec_id"), F.col("links").alias("n_links"))
    found = components(links.select("a", "b"))
    return (ids.join(counts, "vec_id", "left").join(found, F.col("vec_id") == found.node, "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
