"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.relational import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an edge table (a, b): the smallest node it is linked with.

    Alternates two steps until nothing changes. The first links the larger
    neighbours of every node to the smallest one around it, the second links
    its smaller neighbours. Both keep components as they are and shrink every
    component to a star within a number of rounds that grows with the logarithm
    of its size. Nodes with very many neighbours are combined before the
    shuffle, and the join back to them can be split. Loops are ignored.
    """
    edges = materialize(_downward(edges.select("a", "b")))
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = _downward(larger)
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        edges = materialize(_downward(
            smaller.select("a", F.col("least").alias("b"))
            .unionByName(smaller.select(F.col("b").alias("a"), F.col("least").alias("b")))
        ))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node, without loops."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
