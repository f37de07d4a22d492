"""Connected components of an undirected graph given as an edge DataFrame.

The alternating large-star / small-star rounds of Kiveris et al., "Connected Components in
MapReduce and Beyond" (SoCC 2014), expressed as DataFrame joins and aggregations. Each round
shrinks every component towards a star around its smallest node; the number of rounds grows
with the logarithm of the component size rather than its diameter. Each round's edge list is
checkpointed to cut the lineage, so an executor lost late in the loop does not replay every
round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probity.session import checkpoint_root


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node of u's closed neighbourhood."""
    sym = _both_ways(edges)
    low = sym.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("m", "u").alias("m"))
    return (sym.where(F.col("v") > F.col("u")).join(low, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and each smaller neighbour of u to the smallest of them."""
    sym = _both_ways(edges)
    down = sym.where(F.col("v") < F.col("u"))
    low = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where(F.col("u") != F.col("v"))
    anchored = low.select("u", F.col("m").alias("v"))
    return moved.unionByName(anchored).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every source node has a single target and no target is itself a source.

    Every edge points from a larger to a smaller node, so each star's centre is its smallest
    node: the stars are then exactly the components. One grouping per node decides both tests
    (a source has several targets exactly when its smallest and largest target differ).
    """
    ends = (edges.select(F.col("u").alias("node"), F.col("v").alias("target"), F.lit(1).alias("source"))
            .unionByName(edges.select(F.col("v").alias("node"), F.lit(None).cast(edges.schema["v"].dataType)
                                      .alias("target"), F.lit(0).alias("source"))))
    per_node = ends.groupBy("node").agg(F.min("target").alias("lo"), F.max("target").alias("hi"),
                                        F.min("source").alias("s_lo"), F.max("source").alias("s_hi"))
    bad = per_node.where((F.col("lo") != F.col("hi")) | ((F.col("s_lo") == 0) & (F.col("s_hi") == 1)))
    return bad.limit(1).count() == 0


def connected_components(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Label every node that appears in ``edges(u, v)`` with the smallest node of its component.

    Returns ``(node, component)``. Node ids must be comparable (strings or numbers). Rounds run
    until the edge list is a forest of stars around each component's smallest node; an input
    that already has that shape needs no round. ``max_rounds`` only guards against a bug and
    raises.
    """
    checkpoint_root(edges.sparkSession)
    # Keep every node of the input (a node whose only edge is a self-loop is its own component).
    given = edges.select("u", "v").checkpoint(eager=True)
    nodes = given.select(F.col("u").alias("node")).unionByName(given.select(F.col("v").alias("node"))).distinct()
    oriented = (given.where(F.col("u") != F.col("v"))
                .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    current = oriented.checkpoint(eager=True)
    rounds = 0
    while not _is_star_forest(current):
        rounds += 1
        if max_rounds is not None and rounds > max_rounds:
            raise RuntimeError("connected components did not converge")
        current = _small_star(_large_star(current)).checkpoint(eager=True)
    # In a star forest every source has exactly one edge, to its component's smallest node.
    labels = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return (nodes.join(labels, "node", "left")
            .select("node", F.coalesce(F.col("component"), F.col("node")).alias("component")))
