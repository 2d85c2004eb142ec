"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from social_stream.session import materialize, release


def _star(edges: DataFrame, hub: str, leaf: str) -> DataFrame:
    """Link every node's neighbours, and the node itself, to the smallest of them.

    The smallest neighbour is found with partial aggregation and joined back to the edges. Adaptive
    execution splits the partition of a node with very many neighbours there."""
    nearest = edges.groupBy(hub).agg(F.min(leaf).alias("least"))
    nearest = nearest.withColumn("least", F.least("least", hub))
    moved = edges.join(nearest, hub).select(F.col(leaf).alias("a"), F.col("least").alias("b"))
    return moved.unionByName(nearest.select(F.col(hub).alias("a"), F.col("least").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges(a, b)``; a component is its smallest node.

    Edges are rewired to ever smaller nodes, in turn for larger and for smaller neighbours, until
    every node hangs directly under its component. The number of rounds grows with the logarithm of
    the longest path.
    """
    state = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                     F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        size = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if size == before or not size[0]:
            break
        before = size
        both = state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _star(both, "a", "b").where("a > b").distinct()
        smaller = _star(larger, "a", "b").where("a > b").distinct()
        following = materialize(smaller, "edges")
        release(state)
        state = following
    roots = state.select(F.col("b").alias("node")).distinct()
    return state.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))
