"""Connected components of an edge list, by alternating star operations.

Each round first links a node's larger neighbours, then its smaller ones, to the
smallest node around. Chains halve every round, so rounds grow with the
logarithm of the longest chain. Edges are stored after each round: lineage stays
short, and a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlforge.session import checkpoint_root


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """``pairs`` (``u``, ``v``) with the smallest of ``u`` and all its ``v`` as ``m``; hubs combine before the shuffle."""
    smallest = pairs.groupBy("u").agg(F.min("v").alias("m")).select(
        F.col("u").alias("_u"), F.least("u", "m").alias("m"))
    return pairs.join(smallest, F.col("u") == F.col("_u")).drop("_u")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node key of its component.

    ``nodes``: column ``node``; ``edges``: columns ``src``, ``dst`` (node
    keys, compared in byte order). Returns ``node``, ``component``.
    """
    checkpoint_root(nodes.sparkSession)
    stars = edges.where("src <> dst").select(
        F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct().checkpoint()
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _to_smallest(large)
        stars = (
            small.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
            .where("u <> v").distinct().checkpoint()
        )
    labels = stars.groupBy("u").agg(F.min("v").alias("component"))
    return (
        nodes.select("node").distinct().join(labels, F.col("node") == F.col("u"), "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )
