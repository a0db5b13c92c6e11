"""Connected components of a graph that no machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpimart.sources.workspace import stored


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """Edges (u, v) with m, the least of u and all its neighbours."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(least, "u")


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of the edges `a`-`b`; a component is named by its least node.

    Each step ties the larger neighbours of a node to its least one, then the
    smaller ones, until every component is a star around its least node. The
    edge count never grows, and minima are combined before the shuffle, so a
    node with a large share of all edges does no harm. Edges with a null end
    are ignored.
    """
    known = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct()
    stars = stored(known, "edges")
    while True:
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _least_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _least_neighbour(large)
        tied = small.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        after = stored(tied.union(small.select("u", F.col("m").alias("v"))).distinct(), "edges")
        if after.count() == stars.count() and after.exceptAll(stars).isEmpty():
            break
        stars = after
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        stars.select("v", "v").distinct())
