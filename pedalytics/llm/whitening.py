"""Whitening of embeddings: principal components, scaled to unit variance and without correlation.

Entries are whole numbers, so sums over any number of rows are exact, in any
order. Tasks add up products of entries; the driver only sees their totals, a
number for each pair of dimensions, and finds the components from them.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from functools import partial
from math import sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalytics.llm.eigen import characteristic_polynomial, eigenvectors, real_roots
from pedalytics.llm.vectors import matrix, whole_vectors

#: Largest size of an entry, in steps.
LARGEST = 2**40
#: Numbers of 20 bits can be multiplied and summed over 2^13 rows without rounding.
_DIGIT, _ROWS = 20, 1 << 13
_TOTALS = pa.decimal128(38, 0)


class Whitened(NamedTuple):
    """``rows``: ``vec_id``, ``deviation`` (squared distance of n times the vector from the vectors' sum, exact)
    and ``whitened``, an array with a number for each component, the strongest first. ``n``: number of
    vectors. ``explained``: each component's share of the variance. ``identity_error``: largest entry
    of the covariance of ``whitened`` minus the identity."""

    rows: DataFrame
    n: int
    explained: list[float]
    identity_error: float


def in_steps(vectors: DataFrame, steps: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector`` with entries rounded down to whole numbers of steps of size 1 / ``steps``.

    Rows whose vector is null, empty or has null or non-finite entries are left
    out. Of vectors of different lengths, only those of the most common length stay.
    """
    step = lambda c: F.floor(F.greatest(F.least(c.cast("double") * steps, F.lit(float(LARGEST))), F.lit(-float(LARGEST))))
    return whole_vectors(vectors, id_col, vector_col).select("vec_id", F.transform("vector", step).alias("vector"))


def _products(x: np.ndarray) -> np.ndarray:
    """Exact sums of products of all pairs of columns of a matrix of whole numbers."""
    digits = -(-max(int(np.abs(x).max()).bit_length(), 1) // _DIGIT)
    sign, size = np.sign(x), np.abs(x)
    parts = [(sign * (size >> _DIGIT * k & (1 << _DIGIT) - 1)).astype(float) for k in range(digits)]
    total = np.zeros((x.shape[1], x.shape[1]), object)
    for first in range(0, len(x), _ROWS):
        for i, a in enumerate(parts):
            for j, b in enumerate(parts):
                sums = (a[first:first + _ROWS].T @ b[first:first + _ROWS]).astype(np.int64)
                total += sums.astype(object) << _DIGIT * (i + j)
    return total


def _totals(batches: Iterator[pa.RecordBatch], origin: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums over a task's vectors, seen from ``origin``: a row for each pair of dimensions, of which the first is 1."""
    total = 0
    for batch in batches:
        if batch.num_rows:
            x = matrix(batch.column("vector")) - origin
            total = total + _products(np.c_[np.ones(len(x), np.int64), x])
    if not isinstance(total, int):
        upper = np.triu_indices(len(total))
        yield pa.RecordBatch.from_arrays(
            [pa.array(upper[0] * len(total) + upper[1]), pa.array([Decimal(x) for x in total[upper]], _TOTALS)],
            ["place", "total"])


def _project(batches: Iterator[pa.RecordBatch], origin: np.ndarray, n: int, sums: np.ndarray,
             weights: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids, n times the distance from the mean (whole numbers), and components of each batch."""
    for batch in batches:
        if batch.num_rows:
            x = matrix(batch.column("vector")) - origin
            wide = int(np.abs(x).max()) * n * 2 >= 2**63
            away = (x.astype(object) if wide else x) * n - sums
            yield batch.column("vec_id"), away, away.astype(float) @ weights


def _whitened(batches: Iterator[pa.RecordBatch], **fit) -> Iterator[pa.RecordBatch]:
    for ids, away, components in _project(batches, **fit):
        if away.dtype == object or int(np.abs(away).max()) ** 2 * away.shape[1] >= 2**63:
            squares = [Decimal(x) if x < 10**38 else None for x in (away.astype(object) ** 2).sum(1)]
        else:
            squares = (away**2).sum(1)
        deviation = pa.array(squares) if isinstance(squares, np.ndarray) else pa.array(squares, _TOTALS)
        offsets = np.arange(len(components) + 1, dtype=np.int32) * components.shape[1]
        yield pa.RecordBatch.from_arrays(
            [ids, deviation.cast(_TOTALS), pa.ListArray.from_arrays(offsets, components.ravel())],
            ["vec_id", "deviation", "whitened"])


def _covariance(batches: Iterator[pa.RecordBatch], **fit) -> Iterator[pa.RecordBatch]:
    """Sums of products of all pairs of components over a task's vectors."""
    total = sum(components.T @ components for _, _, components in _project(batches, **fit))
    if not isinstance(total, int):
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])


def whiten(vectors: DataFrame, components: int = 32) -> Whitened:
    """Whiten vectors of whole numbers, given as ``vec_id`` and ``vector`` (see :func:`in_steps`).

    Components are the eigenvectors of the covariance of all vectors, to double
    precision. Those without variance are left out, so there are none if all
    vectors are equal, and no rows without vectors. Repeated rows count and
    return as often as they stand. Other columns are ignored.
    """
    vectors = vectors.select("vec_id", F.col("vector").cast("array<bigint>").alias("vector"))
    first = vectors.first()
    if not first:
        return Whitened(vectors.selectExpr("vec_id", "cast(null as decimal(38,0)) deviation",
                                           "cast(array() as array<double>) whitened"), 0, [], 0.0)
    origin = np.array(first["vector"], np.int64)
    d = len(origin)
    totals = np.zeros((d + 1, d + 1), object)
    for place, total in (vectors.mapInArrow(partial(_totals, origin=origin), "place long, total decimal(38,0)")
                         .groupBy("place").agg(F.sum("total")).collect()):
        i, j = divmod(place, d + 1)
        totals[i, j] = totals[j, i] = int(total)
    n, sums = totals[0, 0], totals[0, 1:]
    scatter = (totals[1:, 1:] * n - np.outer(sums, sums)).tolist()
    trace = sum(scatter[i][i] for i in range(d))
    roots, shift = real_roots(characteristic_polynomial(scatter), components) if trace else ([], 0)
    scale = np.array([sqrt(root / (1 << shift)) for root in roots])
    weights = eigenvectors(scatter, roots, shift) / scale if roots else np.zeros((d, 0))
    fit = {"origin": origin, "n": n, "weights": weights,
           "sums": sums.astype(np.int64) if max(map(abs, sums)) < 2**62 else sums}

    error = 0.0
    if roots:
        found = np.zeros(len(roots) ** 2)
        for place, total in (vectors.mapInArrow(partial(_covariance, **fit), "place long, total double")
                             .groupBy("place").agg(F.sum("total")).collect()):
            found[place] = total / n
        error = float(np.abs(found.reshape(len(roots), -1) - np.eye(len(roots))).max())
    rows = vectors.mapInArrow(partial(_whitened, **fit), "vec_id long, deviation decimal(38,0), whitened array<double>")
    return Whitened(rows, n, [root / (trace << shift) for root in roots], error)
