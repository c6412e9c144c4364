"""Connected components of an undirected graph, as DataFrame joins.

Implements the alternating large-star / small-star rounds of Kiveris et
al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Each round
is a few aggregations and joins over the edge list; after convergence
every node is linked to the smallest node of its component. Edges are
checkpointed to the shared folder after every round so lineage stays
short and a lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderdeck.session import shared_root

MAX_ROUNDS = 100


def _undirected(edges: DataFrame) -> DataFrame:
    return (edges.where(F.col("a") != F.col("b"))
                 .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct())


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.a", "e.b")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    d = _both_ways(edges)
    low = d.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return (d.where(F.col("b") > F.col("a")).join(low, "a")
             .select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    low = edges.groupBy("a").agg(F.min("b").alias("m"))
    linked = edges.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _undirected(linked.unionByName(low.select("a", F.col("m").alias("b"))))


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node") -> DataFrame:
    """Label every node with the smallest node id reachable from it.

    ``nodes`` has one column ``node``; ``edges`` has columns ``a`` and ``b``.
    Returns ``node`` and ``component``.
    """
    shared_root(edges.sparkSession)

    def mark(links: DataFrame):
        return links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")),
                         F.sum(F.xxhash64("b", "a").cast("decimal(20,0)"))).first()

    current = _undirected(edges).checkpoint()
    before = mark(current)
    for _ in range(MAX_ROUNDS):
        if not before[0]:
            break
        current = _small_star(_undirected(_large_star(current))).checkpoint()
        after = mark(current)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError("connected components did not converge")
    # Now each linked node but the smallest has one edge, to the smallest.
    return (nodes.select(F.col(node).alias("a")).distinct()
                 .join(current, "a", "left")
                 .select(F.col("a").alias(node), F.coalesce("b", "a").alias("component")))
