"""Connected components over DataFrames by alternating star contraction.

Edges point from a node to a smaller one.  Each pass hangs every node's larger
neighbours on the smallest node it knows (large star), then does the same for its
smaller neighbours (small star), until every component is one star around its
smallest node.  A long chain shrinks by a constant factor per pass, so passes grow
with the logarithm of its length.  Every pass writes its edges to the shared folder:
the plan stays short, and a lost executor costs one pass at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.sources.store import materialize


def large_star(pairs: DataFrame) -> DataFrame:
    """Hang every node on the smallest neighbour of its smaller neighbour."""
    sides = pairs.select(F.col("lo").alias("node"), F.least("lo", "hi").alias("least")).unionByName(
        pairs.select(F.col("hi").alias("node"), F.col("lo").alias("least")))
    least = sides.groupBy("node").agg(F.min("least").alias("least"))
    return pairs.join(least, pairs["lo"] == least["node"]).select(F.col("least").alias("lo"), "hi").distinct()


def small_star(pairs: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = pairs.groupBy("hi").agg(F.min("lo").alias("least"))
    moved = pairs.join(least, "hi").where("lo != least").select(F.col("least").alias("lo"), F.col("lo").alias("hi"))
    return moved.unionByName(least.select(F.col("least").alias("lo"), "hi")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node (``id``) with the smallest id of its component (``component``).

    ``edges`` holds (``src``, ``dst``) pairs and is treated as undirected; edge ends
    missing from ``nodes`` are added, edges with a missing end are ignored.  Ids must be
    comparable (numbers or text)."""
    pairs = materialize(edges.where("src != dst").select(
        F.least("src", "dst").alias("lo"), F.greatest("src", "dst").alias("hi")).distinct(), "graph-edges")
    ids = nodes.select("id").unionByName(pairs.select(F.col("lo").alias("id"))).unionByName(
        pairs.select(F.col("hi").alias("id"))).where("id IS NOT NULL").distinct()

    def fingerprint(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("lo", "hi"))).first())

    state = fingerprint(pairs)
    while state[0]:
        pairs = materialize(small_star(materialize(large_star(pairs), "graph-edges")), "graph-edges")
        before, state = state, fingerprint(pairs)
        if state == before:
            break
    return ids.join(pairs, ids["id"] == pairs["hi"], "left").select(
        "id", F.coalesce("lo", "id").alias("component"))
