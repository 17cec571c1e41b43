"""Connected components of a graph whose edges fill a cluster.

Alternating large-star and small-star steps hang every vertex under ever smaller
neighbours until each component is a star around its smallest vertex.  The number
of edges never grows, so a component of any size or shape stays cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwise.session import materialize


def _hang(edges: DataFrame, below_only: bool) -> DataFrame:
    """One star step over edges (a > b).

    Large star: every neighbour above a vertex moves to the vertex's smallest
    neighbour (or to itself).  Small star: the vertex and its smaller neighbours
    move to the smallest of them.
    """
    pairs = edges.select(F.col("a").alias("v"), F.col("b").alias("n"))
    if not below_only:
        pairs = pairs.union(edges.select("b", "a"))
    least = pairs.groupBy("v").agg(F.min("n").alias("least"))
    if below_only:
        moved = pairs.join(least, "v").select(F.col("n").alias("a"), F.col("least").alias("b"))
        moved = moved.union(least.select("v", "least"))
    else:
        above = pairs.join(least, "v").where(F.col("n") > F.col("v"))
        moved = above.select(F.col("n").alias("a"), F.least("v", "least").alias("b"))
    return moved.where(F.col("a") != F.col("b")).distinct()


def _mark(edges: DataFrame) -> tuple:
    """Changes whenever the set of edges does."""
    sums = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.count("*")
    return tuple(edges.agg(*sums).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(vertex, component) for edges (a, b); the component is its smallest vertex.

    Vertices that are their own component, or have no edge, are left out.  Loops,
    repeated edges and edges with a null end mean nothing.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = materialize(edges.distinct(), "component-edges")
    before = _mark(edges)
    while before[1]:
        edges = materialize(_hang(_hang(edges, below_only=False), below_only=True), "component-edges")
        after = _mark(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
