"""Connected components of a graph kept as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesplan.llm.common import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``; the component is its smallest node.

    Large-star and small-star steps (Kiveris et al., 2014) take turns until
    every node hangs directly on its component's smallest one.  A step finds
    each node's smallest neighbour by an aggregate that combines before it
    shuffles, and joins it back, so no node's neighbours are ever gathered in
    one place.  Each pair of steps is written to the shared folder.
    """
    edges = _oriented(edges)
    state = None
    while True:
        edges = staged(_star(_star(edges, larger=True), larger=False), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    leaves = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return leaves.union(edges.select("b", "b").distinct())


def _oriented(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger node ``a`` to the smaller ``b``, without loops."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang the neighbours of each node on the smallest of them (or on the node, if that is smaller).

    The large-star step moves a node's larger neighbours, the small-star step
    the node itself and its smaller ones; both keep the components.
    """
    ends = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    both = ends.union(edges.select("b", "a")) if larger else ends
    least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    if larger:
        moved = both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        moved = both.join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        moved = moved.union(least.select("u", "m"))
    return _oriented(moved)
