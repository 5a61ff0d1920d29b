"""Connected components of a graph that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """`node, component` for every node with an edge to another one; the component is its smallest node.

    Alternates two rewrites until nothing changes: every node's larger neighbours, then its smaller ones, are
    linked to the smallest node that it knows. Each turns long chains into stars, so the number of rounds
    grows with the logarithm of the longest chain. A round only takes minima and joins, so a node with very
    many links is combined before the shuffle and never gathered. Edges with a null end or with equal ends
    link nothing; repeated edges count once; without edges the result is empty.
    """
    high, low = F.greatest(src, dst), F.least(src, dst)
    links = stored(edges.where(F.col(src) != F.col(dst)).select(high.alias("a"), low.alias("b")).distinct(), "links")
    before = None
    while (now := _digest(links)) != before:
        before = now
        links = stored(_link_smaller(_link_larger(links)), "links")
    roots = links.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _link_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    return (both.join(lowest, "a").where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _link_smaller(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(lowest, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(lowest.select("a", F.col("m").alias("b"))).distinct()


def _digest(links: DataFrame) -> tuple:
    """Equal for equal sets of links: how many there are, and the exclusive or of their hashes."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
