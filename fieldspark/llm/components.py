"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldspark.session import cut, discard


def connected_components(links: DataFrame) -> DataFrame:
    """`id, component` for every node of `links` (`a, b`); the component is its smallest node.

    Each round first ties the larger neighbours of every node to the smallest one around it, then
    the smaller ones, until each component is a star around its smallest node. The rounds grow with
    the logarithm of the longest path, and nodes with many neighbours are only ever aggregated.
    """
    edges = cut(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = (both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        large = cut(larger)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        smaller = large.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        after = cut(smaller.union(least.select("a", F.col("m").alias("b"))).distinct())
        discard(edges, large)
        edges = after
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        state = now
