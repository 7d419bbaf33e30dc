"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hyperplane.llm.tables import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """node, component of every node that has an edge; ``edges`` has the long columns a and b.

    A component is named by its smallest node.  Edges are rewired until each
    node points straight at that one: first every larger neighbour of a node is
    tied to the node's lowest neighbour, then every smaller one.  The number of
    rounds grows with the logarithm of the component's size, and a round's
    edges are written before the next begins.  Where one node holds a large share
    of the edges, Spark's adaptive skew join splits them.
    """
    down = staged(edges.where("a != b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "edges")
    state = None
    while state != (state := _fingerprint(down)):
        ends = down.unionByName(down.select(F.col("low").alias("high"), F.col("high").alias("low")))
        lowest = ends.groupBy("high").agg(F.least("high", F.min("low")).alias("root"))
        larger = staged(ends.where("low > high").join(lowest, "high").select(F.col("low").alias("high"), F.col("root").alias("low")), "edges")
        roots = larger.groupBy("high").agg(F.min("low").alias("root"))
        smaller = larger.join(roots, "high").where("low != root").select(F.col("low").alias("high"), F.col("root").alias("low"))
        down = staged(smaller.unionByName(roots.select("high", F.col("root").alias("low"))).distinct(), "edges")
    roots = down.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return down.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low")),
                           F.sum(F.xxhash64("low", "high").bitwiseAND(F.lit(0xFFFFFFFF)))).first())
