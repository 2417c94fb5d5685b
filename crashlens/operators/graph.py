"""Connected components of an undirected graph held as an edge DataFrame.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014).  Each round is a
few aggregations and joins keyed by node, and the number of rounds grows with
the logarithm of the component size, not its diameter.  No round lists all
pairs within a component, so a node shared by a large share of the graph costs
its degree, not its square.  Each round's edges are checkpointed to the shared
folder, which keeps plans small and lets a lost executor resume from the last
round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.sources.workspace import cut_lineage


def _normalise(edges: DataFrame) -> DataFrame:
    """Edges as (x, y) with x > y, without self-loops or repeats."""
    return (edges.select(F.greatest("x", "y").alias("x"), F.least("x", "y").alias("y"))
            .where(F.col("x") != F.col("y")).distinct())


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("x").alias("a"), F.col("y").alias("b")).unionByName(
        edges.select(F.col("y").alias("a"), F.col("x").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Each node links its larger neighbours to the smallest node of its neighbourhood."""
    sym = _both_ways(edges)
    low = sym.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    return _normalise(sym.where(F.col("b") > F.col("a")).join(low, "a")
                      .select(F.col("b").alias("x"), F.col("m").alias("y")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Each node links itself and its smaller neighbours to the smallest of them."""
    smaller = edges.select(F.col("x").alias("a"), F.col("y").alias("b"))  # b < a
    low = smaller.groupBy("a").agg(F.min("b").alias("m"))
    linked = smaller.join(low, "a").select(F.col("b").alias("x"), F.col("m").alias("y"))
    return _normalise(linked.unionByName(low.select(F.col("a").alias("x"), F.col("m").alias("y"))))


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("x", "y"))).first())


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node on an edge; ``component`` is the smallest node
    of its connected component.  Node ids must be integral."""
    current = cut_lineage(_normalise(edges.select(F.col(src).alias("x"), F.col(dst).alias("y"))))
    while True:
        before, current = current, cut_lineage(_small_star(_large_star(current)))
        # Converged when the edges form stars: every edge points at a node with no
        # smaller neighbour, and no node points at two such nodes.
        centres_with_parent = current.select(F.col("y").alias("x")).join(current.select("x"), "x", "left_semi")
        two_centres = current.groupBy("x").count().where(F.col("count") > 1).select("x")
        if centres_with_parent.unionByName(two_centres).limit(1).count() == 0:
            break
        if _digest(before) == _digest(current):
            raise RuntimeError("a round changed no edge, but the edges are not stars yet")
    roots = current.select(F.col("y").alias("node"), F.col("y").alias("component")).distinct()
    return current.select(F.col("x").alias("node"), F.col("y").alias("component")).unionByName(roots)
