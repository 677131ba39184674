"""Merkle manifests: one digest for a whole table, and a proof for every row.

Rows are the leaves of one tree per group (for instance per source); the groups'
roots, in order, are the leaves of one more tree. At each level every node sends
its digest to the computed places of its siblings (its own place shifted by one
slot after the other), which a self-join brings together. Nodes in slot zero
then emit the parents. A row's siblings on its way up are its proof: with them
anybody can compute the root from the row alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pnlforge.llm.tables import broadcast_rows, stored

#: Children of a node.
FANOUT = 16


def leaf_digest(*values: Column) -> Column:
    """SHA-256 (lower-case hex) of the values: each as its length in bytes, ``:`` and its text; ``-`` for NULL."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _text(digests: Column) -> Column:
    """Digests as text, which parents digest; proofs keep them as bytes, half as long."""
    return F.lower(F.hex(digests))


def proof_digest(proof: Column) -> Column:
    """One digest of all siblings in a proof, level by level from the leaf, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: _text(F.concat(step["before"], step["after"]))), ""), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; it equals the manifest's root only for the unchanged row."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(_text(step["before"]), node, _text(step["after"])), 256))


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Number the rows of every group: ``tree`` (ascending with the group), ``place`` from 0 and ``width``, the group's size.

    Rows are sorted over all tasks; only their counts per task and group meet,
    so a group of any size stays spread out.
    """
    ranged = stored(
        rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
        .withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}))
    runs = ranged.groupBy("_part", F.col(group).alias("_group")).agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy("_group")
    earlier = F.coalesce(F.sum("_n").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = stored(runs.select(
        F.col("_part").alias("_of"), "_group", (earlier - F.col("_first")).alias("_shift"),
        F.min("_first").over(whole).alias("tree"), F.sum("_n").over(whole).alias("width")))
    same = (F.col("_part") == F.col("_of")) & F.col(group).eqNullSafe(F.col("_group"))
    return (ranged.join(broadcast_rows(runs), same).withColumn("place", F.col("_row") + F.col("_shift"))
            .drop("_part", "_row", "_of", "_group", "_shift"))


def _tree_levels(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """All levels of the trees over ``nodes`` (tree, place, width, digest, row), each node with its siblings' digests.

    A node whose level has ``width`` 1 is the root of its tree.
    """
    levels, width = [], nodes.agg(F.max("width")).first()[0] or 0
    slot = F.col("place") % fanout
    while True:
        offsets = F.sequence(F.lit(1), F.lit(fanout - 1))
        sent = nodes.where("width > 1").select("*", F.explode(offsets).alias("offset")).select(
            "tree", (F.col("place") - slot + (slot + F.col("offset")) % fanout).alias("place"), F.struct(slot.alias("slot"), F.unhex("digest").alias("digest")).alias("sibling"))
        siblings = sent.groupBy("tree", "place").agg(F.sort_array(F.collect_list("sibling")).alias("siblings"))

        def joined(side: str) -> Column:
            there = F.expr(f"transform(filter(siblings, s -> s.slot {side} place % {fanout}), s -> hex(s.digest))")
            return F.unhex(F.coalesce(F.array_join(there, ""), F.lit("")))

        level = stored(nodes.join(siblings, ["tree", "place"], "left").select(
            "tree", "place", "width", "digest", "row", F.struct(joined("<").alias("before"), joined(">").alias("after")).alias("step")))
        levels.append(level)
        if width <= 1:
            return levels
        width = -(-width // fanout)
        nodes = level.where((slot == 0) & (F.col("width") > 1)).select(
            "tree", F.expr(f"place div {fanout}").alias("place"), F.ceil(F.col("width") / fanout).alias("width"),
            F.sha2(F.concat("digest", _text(F.col("step.after"))), 256).alias("digest"), F.lit(None).cast(nodes.schema["row"].dataType).alias("row"))


def _with_proofs(levels: list[DataFrame], roots: DataFrame, fanout: int) -> DataFrame:
    """The lowest level with its proofs, which continue in those of ``roots`` (tree, top, root, proof), from the top down."""
    above = None
    for level in reversed(levels):
        here = level.where("width = 1").join(broadcast_rows(roots), "tree").select("tree", "place", "digest", "row", "top", "root", "proof")
        if above is not None:
            up = above.select("tree", F.col("place").alias("_up"), "top", "root", "proof")
            inner = level.where("width > 1").withColumn("_up", F.expr(f"place div {fanout}")).join(up, ["tree", "_up"])
            here = here.unionByName(inner.select("tree", "place", "digest", "row", "top", "root",
                                                 F.concat(F.array("step"), "proof").alias("proof")))
        above = here
    return above


def dataset_manifest(rows: DataFrame, fields: Sequence[str], key: str, group: str, keep: Sequence[str] = (),
                     fanout: int = FANOUT) -> DataFrame:
    """Add ``leaf``, ``subroot``, ``root`` and ``proof`` to ``key``, ``group`` and the columns in ``keep``.

    ``fields`` are the columns that a leaf covers, in order. Within a group, leaves
    ascend by ``key``, NULL first and equal keys by digest; groups ascend too, NULL
    first. A parent digests up to ``fanout`` consecutive children; a lone node is
    its tree's root as it is. Repeated rows are leaves of their own. A kept column
    named like an added one is left out. An empty table gives no rows and no root.
    """
    kept = [c for c in dict.fromkeys([key, group, *keep]) if c not in ("leaf", "subroot", "root", "proof")]
    leaves = stored(rows.select(leaf_digest(*[F.col(f"`{f}`") for f in fields]).alias("digest"),
                                F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
                                F.col(f"`{group}`").alias("_tree"), F.col(f"`{key}`").alias("_key")))
    levels = _tree_levels(numbered(leaves, "_tree", "_key", "digest").drop("_tree", "_key"), fanout)
    tops = levels[0].where("width = 1").select("tree", "digest")
    for level in levels[1:]:
        tops = tops.unionByName(level.where("width = 1").select("tree", "digest"))
    tops = numbered(tops.select(F.lit(0).alias("_all"), F.col("tree").alias("_tree"), "digest"), "_all", "_tree").drop("_all")
    upper = _tree_levels(tops.withColumn("row", F.struct(F.col("_tree").alias("tree"))).drop("_tree"), fanout)
    step = upper[0].schema["step"].dataType.simpleString()
    root = upper[-1].select("tree", F.lit(None).cast("string").alias("top"), F.col("digest").alias("root"),
                            F.array().cast(f"array<{step}>").alias("proof"))
    groups = stored(_with_proofs(upper, root, fanout).select("row.tree", F.col("digest").alias("top"), "root", "proof"))
    return _with_proofs(levels, groups, fanout).select(
        *[F.col("row")[c].alias(c) for c in kept], F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root", "proof")
