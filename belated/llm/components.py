"""Connected components of a graph given as pairs of ids, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from belated.llm.common import stored


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours, and the node itself, to its smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if larger else both.where("b < a")
    least = near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    joined = near.join(least, "a")
    out = (joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")) if larger
           else joined.select(F.col("b").alias("a"), F.col("low").alias("b"))
           .unionByName(least.select("a", F.col("low").alias("b"))))
    return out.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node of ``edges`` (a, b), the root being the smallest node it reaches.

    Rounds of two contractions flatten the graph to stars; their number grows with the logarithm of its size.
    Only minima are gathered for a node, however many neighbours it has.
    """
    mark = (F.count("*"), F.bit_xor(F.xxhash64("a", "b")))
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "edges")
    before = None
    while (now := tuple(edges.agg(*mark).first())) != before:
        before = now
        edges = stored(_stars(_stars(edges, larger=True), larger=False), "edges")
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
