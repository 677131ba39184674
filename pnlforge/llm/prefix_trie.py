"""The trie of conversations: every distinct beginning, with what training once on shared turns saves.

Conversations start in one container under the root. A container that is too large
bursts: its conversations move on past the turns they all share and part by their
next turn, each part a container under a head of its own. What remains is small
enough to be swept: shards hold many containers, sorted, and one pass over each
shard emits the nodes. Totals of burst containers then add up from those below.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlforge.llm.tables import broadcast_rows, stored

#: Turns in a container beyond which it bursts, unless all its conversations are equal.
CONTAINER_TURNS = 2_000
#: Conversation ids that are listed together for the digest of a node's ends.
IDS_PER_LIST = 10_000
NODE = ("conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string")
_NO_ENDS = hashlib.sha256(b"").hexdigest()
_SWEPT = pa.schema([("container", pa.string()), ("above", pa.string()), ("is_top", pa.bool_()), ("is_end", pa.bool_()), ("conv_id", pa.int64()),
                    ("depth", pa.int32()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
                    ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string())])


def gather_turns(messages: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns`` (role, text) in order of turn, NULL first, then role and text.

    NULL roles and texts become empty; messages without a conv_id belong to no conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return messages.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("t")).select(
        "conv_id", F.transform("t", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _distinct_sequences(conversations: DataFrame) -> DataFrame:
    """Distinct turn sequences as turn ids and text sizes, with the ids of their conversations in lists of bounded length."""
    turn_id = F.transform("turns", lambda t: F.unhex(F.sha2(F.concat(F.octet_length(t["role"]), F.lit(":"), t["role"], t["text"]), 256)))
    listed = F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string"))
    return conversations.select(
        F.col("conv_id").cast("long"), turn_id.alias("ids"), F.transform("turns", lambda t: F.octet_length(t["text"]).cast("long")).alias("sizes"),
        F.floor(F.col("conv_id") / IDS_PER_LIST).alias("list"),
    ).groupBy("ids", "sizes", "list").agg(F.count("*").alias("n"), F.min("conv_id").alias("first"), F.array_join(listed, ",").alias("members"))


@dataclass
class _Node:
    size: int
    first: int
    n: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: object = None
    below: list = field(default_factory=list)  # finished children, which lack this node's smallest conversation


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit the nodes of containers whose sequences arrive sorted, keeping only the nodes above the present one open."""
    done: list[dict] = []
    stack: list[_Node] = []
    last: dict = {}

    def close() -> None:
        node = stack.pop()
        node.leaves, node.saved = node.leaves or 1, node.saved + (node.n - 1) * node.size
        for child in node.below:
            child["parent_conv_id"] = node.first
            done.append(child)
        row = {"container": last["container"], "above": last["above"], "is_top": not stack, "is_end": last["is_end"], "conv_id": node.first,
               "depth": last["depth"] + len(stack), "parent_conv_id": last["parent"], "n_convs": node.n, "n_children": node.children,
               "n_leaves": node.leaves, "saved_tokens": node.saved, "ends_sha256": node.ends.hexdigest() if node.ends else _NO_ENDS}
        if not stack:
            done.append(row)
            return
        up = stack[-1]
        up.below.append(row)
        up.first, up.n, up.children = min(up.first, node.first), up.n + node.n, up.children + 1
        up.leaves, up.saved = up.leaves + node.leaves, up.saved + node.saved

    for batch in batches:
        for row in batch.to_pylist():
            ids, sizes, depth = row["ids"], row["sizes"], row["depth"]
            common = depth
            if stack and row["container"] == last["container"]:
                while common < min(len(ids), len(last["ids"])) and ids[common] == last["ids"][common]:
                    common += 1
                while len(stack) - 1 > common - depth:
                    close()
            else:
                while stack:
                    close()
                stack.append(_Node(sizes[depth - 1] if depth else 0, row["first"]))
            last = row
            stack += [_Node(size, row["first"]) for size in sizes[common:]]
            end = stack[-1]
            end.n, end.first = end.n + row["n"], min(end.first, row["first"])
            end.ends = end.ends or hashlib.sha256()
            end.ends.update(((b"," if end.n > row["n"] else b"") + row["members"].encode()))
        yield pa.RecordBatch.from_pylist(done, _SWEPT)
        done.clear()
    while stack:
        close()
    yield pa.RecordBatch.from_pylist(done, _SWEPT)


def _burst(moving: DataFrame, container_turns: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """Settled containers, and the containers that burst in each round with the stretch of shared turns under their heads."""
    settled, trunks = [], []
    while True:
        burst = moving.groupBy("container").agg(
            F.sum(F.size("ids") - F.col("depth")).alias("turns"), F.min("ids").alias("low"), F.max("ids").alias("high"),
            F.min(F.struct("ids", "sizes"))["sizes"].alias("sizes"), F.sum("n").alias("n"), F.min("first").alias("first"),
            F.first("above").alias("above"), F.first("parent").alias("parent"), F.first("depth").alias("depth"),
        ).where((F.col("turns") > container_turns) & (F.col("low") != F.col("high")))
        shared = F.array_position(F.zip_with("low", "high", lambda a, b: a.eqNullSafe(b)), False) - 1
        burst = stored(burst.withColumn("shared", shared.cast("int")).drop("turns", "low", "high"))
        if burst.isEmpty():
            return [*settled, moving], trunks
        trunks.append(burst)
        parted = moving.drop("parent", "above").join(
            broadcast_rows(burst.select("container", "shared", F.col("first").alias("parent"))), "container")
        settled.append(moving.join(broadcast_rows(burst.select("container")), "container", "left_anti"))
        next_turn = F.get("ids", F.col("shared"))
        moving = stored(parted.select(
            F.sha2(F.concat("container", F.lit("/"), F.coalesce(F.hex(next_turn), F.lit(""))), 256).alias("container"), F.col("container").alias("above"),
            "parent", next_turn.isNull().alias("is_end"), F.when(next_turn.isNull(), F.col("shared")).otherwise(F.col("shared") + 1).alias("depth"),
            "ids", "sizes", "list", "n", "first", "members"))


def conversation_trie(conversations: DataFrame, container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """One row per distinct beginning of ``conversations`` (``conv_id``, ``turns`` of role and text), the empty one included.

    ``conv_id``: smallest member; ``depth``; ``parent_conv_id``: the parent's ``conv_id``, NULL for the root;
    ``n_convs``: conversations that begin so; ``n_children``; ``n_leaves``: childless nodes in the subtree;
    ``saved_tokens``: bytes of text that the subtree's nodes share, counted once less than they occur;
    ``ends_sha256``: digest of the ids, ascending and comma-joined, of the conversations that end here.
    Rows that repeat a conv_id are members of their own; a NULL ``turns`` is a conversation without turns and a
    NULL conv_id is none. An empty table has no nodes. One conversation has to fit in a row; any number may be equal.
    """
    turns = F.transform(F.coalesce("turns", F.array()), lambda t: F.struct(
        F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    rows = _distinct_sequences(conversations.where("conv_id is not null").select("conv_id", turns.alias("turns")))
    start = stored(rows.select(F.lit("").alias("container"), F.lit(None).cast("string").alias("above"), F.lit(None).cast("long").alias("parent"),
                               F.lit(False).alias("is_end"), F.lit(0).alias("depth"), "ids", "sizes", "list", "n", "first", "members"))
    settled, trunks = _burst(start, container_turns)
    shards = reduce(DataFrame.unionByName, settled).repartition("container").sortWithinPartitions("container", "ids", "list")
    swept = stored(shards.mapInArrow(_sweep, "container string, above string, is_top boolean, is_end boolean, " + NODE))
    columns = [c.split()[0] for c in NODE.split(", ")]
    nodes = [swept.where("not is_end").select(*columns)]
    tops = swept.where("is_top").select("above", "is_end", "n_leaves", "saved_tokens", "ends_sha256")
    for trunk in reversed(trunks):
        inner = F.when(~F.col("is_end"), 1)
        below = tops.groupBy(F.col("above").alias("container")).agg(
            F.count(inner).alias("n_children"), F.sum(inner * F.col("n_leaves")).alias("n_leaves"),
            F.sum(inner * F.col("saved_tokens")).alias("saved"), F.max(F.when(F.col("is_end"), F.col("ends_sha256"))).alias("ends"))
        step = F.col("node_depth")
        size = F.aggregate(F.slice("sizes", F.greatest(step, F.lit(1)), F.col("shared") - F.greatest(step, F.lit(1)) + 1), F.lit(0).cast("long"), lambda a, b: a + b)
        last = step == F.col("shared")
        chain = stored(trunk.join(below, "container").withColumn("node_depth", F.explode(F.sequence("depth", "shared"))).select(
            "above", (step == F.col("depth")).alias("is_top"), F.col("first").alias("conv_id"), step.alias("depth"),
            F.when(step == F.col("depth"), F.col("parent")).otherwise(F.col("first")).alias("parent_conv_id"), F.col("n").alias("n_convs"),
            F.when(last, F.col("n_children")).otherwise(1).alias("n_children"), "n_leaves",
            (F.col("saved") + (F.col("n") - 1) * size).alias("saved_tokens"),
            F.coalesce(F.when(last, F.col("ends")), F.lit(_NO_ENDS)).alias("ends_sha256")))
        nodes.append(chain.select(*columns))
        tops = tops.unionByName(chain.where("is_top").select("above", F.lit(False).alias("is_end"), "n_leaves", "saved_tokens", "ends_sha256"))
    return reduce(DataFrame.unionByName, nodes)
