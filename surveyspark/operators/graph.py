"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component): for every linked node the smallest node it can reach.

    Alternates two steps until nothing changes: every node's larger neighbours, then
    its smaller ones, are linked to its smallest neighbour instead. Links stay as many
    as at the start, rounds grow with the logarithm of a component's size, and a node
    with very many neighbours is only ever aggregated, never collected. Links from a
    node to itself, repeated links and null ends count for nothing.
    """
    def to_smallest(both_ways: DataFrame) -> DataFrame:
        return both_ways.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))

    edges = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                   .filter("u > v").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = (both.join(to_smallest(both), "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                  .filter("u > v").distinct())
        smallest = to_smallest(larger)
        edges = stored(larger.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .unionByName(smallest.select("u", F.col("m").alias("v"))).filter("u > v").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
