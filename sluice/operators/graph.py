"""Connected components of an undirected graph given as an edge DataFrame.

Alternating large-star / small-star operations (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014): every round is a pair of joins and grouped aggregates, and each
node ends up linked to the smallest node of its component after O(log n) rounds. Lineage is cut
with ``checkpoint()`` (reliable, in the session's checkpoint directory) every round, so a lost
executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import shared_dir

# Edges are kept once, from the larger node ``u`` to the smaller node ``v``.


def _large_star(e: DataFrame) -> DataFrame:
    """Each node links every larger neighbour to the smallest node of its neighbourhood, itself included."""
    both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    # the larger neighbours of a node are the first ends of the edges that lead to it
    return e.select(F.col("v").alias("u"), F.col("u").alias("larger")).join(smallest, "u").select(
        F.col("larger").alias("u"), F.col("m").alias("v")
    ).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    """Each node links itself and its smaller neighbours to the smallest of those."""
    smallest = e.groupBy("u").agg(F.min("v").alias("m"))
    moved = e.join(smallest, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when no node has two smaller neighbours, nor a smaller and a larger one."""
    ends = e.select(F.col("u").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).unionByName(
        e.select(F.col("v").alias("node"), F.lit(0).alias("down"), F.lit(1).alias("up"))
    )
    degrees = ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return degrees.where((F.col("down") > 1) | ((F.col("down") > 0) & (F.col("up") > 0))).isEmpty()


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """``node``, ``component`` (the smallest node of its component). ``edges`` has ``src``, ``dst``.

    Self-loops and edges with a null end are dropped; ``nodes`` adds nodes without edges to other
    nodes (own components). Runs until converged, however long the longest chain is.
    """
    shared_dir(edges.sparkSession)  # rounds are cut with reliable checkpoints
    e = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")
    ).distinct().checkpoint()
    while not _is_star_forest(e):
        e = _small_star(_large_star(e)).checkpoint()
    inner = e.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = e.select(F.col("v").alias("node"), F.col("v").alias("component"))
    found = inner.unionByName(roots)
    if nodes is not None:
        found = found.unionByName(nodes.select("node", F.col("node").alias("component")))
    return found.groupBy("node").agg(F.min("component").alias("component"))
