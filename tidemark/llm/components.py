"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.work_tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that links lead to, for every linked node.

    ``links`` has two columns of numbers.  Each round points the larger
    neighbours of a node, then the smaller ones, at its smallest neighbour.  A
    chain of any length becomes a star in a number of rounds that grows with the
    logarithm of its length.
    """
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("component")
    ).distinct()
    edges, before = written(edges, "links"), None
    while (now := _fingerprint(edges)) != before:
        edges, before = written(_small_star(_large_star(edges)), "links"), now
    return edges


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("component", "node")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("component"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("component").alias("least"))
    moved = edges.join(least, "node").select(F.col("component").alias("node"), F.col("least").alias("component"))
    return moved.where("node != component").union(least).distinct()
