"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalytics.llm.storage import saved


def _hang(pairs: DataFrame) -> DataFrame:
    """Every ``u`` with its neighbours ``v`` and ``low``, the least of them all."""
    low = pairs.groupBy("u").agg(F.min("v").alias("low"))
    return pairs.join(low, "u").withColumn("low", F.least("u", "low"))


def components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge, other than the roots: ``node``, ``root``.

    ``edges`` has columns ``a`` and ``b``, nodes that can be ordered; the root
    is the component's least node. Edges are rehung in turns, larger
    neighbours then smaller ones, onto the least neighbour until every node
    hangs from its root, which takes about as many turns as the logarithm of
    the longest path. Each turn is stored, so lineage stays short. No node's
    neighbours are gathered into one value.
    """
    stars = saved(edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                  .distinct(), "edges")
    mark = None
    while True:
        both = stars.union(stars.select("v", "u").toDF("u", "v"))
        larger = _hang(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        hung = _hang(larger)
        stars = saved(hung.select("u", F.col("low").alias("v"))
                      .union(hung.where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v")))
                      .distinct(), "edges")
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == mark:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("root"))
        mark = now
