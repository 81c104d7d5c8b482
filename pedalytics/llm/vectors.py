"""Columns of vectors as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows whose vector has no null or non-finite entry.

    If lengths differ, only vectors of the most common one are left, of several
    the longest.
    """
    infinite = F.lit(float("inf"))
    rows = (vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"))
            .where("size(vector) > 0")
            .where(F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < infinite))))
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("vector") == (lengths["length"] if lengths else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a column of equally long lists, one per row."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
