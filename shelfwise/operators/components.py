"""Connected components of a graph too large for one machine.

Alternating star contraction: every node hands its least neighbour to its
other neighbours until each component is one star around its least node. The
number of rounds grows with the logarithm of the longest chain, a round is two
grouped minimums, and no node's neighbours are ever collected in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import store


def _with_least(neighbours: DataFrame) -> DataFrame:
    """``node, other, least``: each neighbour row with its node's least neighbour or the node itself."""
    least = neighbours.groupBy("node").agg(F.min("other").alias("m"))
    # stored pairs are compressed to a fraction, so the planner would broadcast too many of them
    return neighbours.join(least.hint("merge"), "node").select("node", "other", F.least("node", "m").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    linked = _with_least(both).where(F.col("other") > F.col("node"))
    return linked.select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    linked = _with_least(down)
    out = linked.select(F.col("other").alias("node"), F.col("least").alias("other")).unionByName(
        linked.select("node", F.col("least").alias("other")))
    return out.where(F.col("node") != F.col("other")).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every node that has an edge; ``component`` is the
    least node reachable. Runs until nothing changes, however long the chains.
    Edges with a NULL end and self edges are ignored."""
    now = store(edges.select(F.col(left).alias("node"), F.col(right).alias("other"))
                .where(F.col("node") != F.col("other")).distinct(), "components")
    before = None
    while True:
        mark = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if mark[0] == 0 or mark == before:
            return now.select("node", F.col("other").alias("component"))
        before = mark
        now = store(_small_star(_large_star(now)), "components")
