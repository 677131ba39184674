"""Reply trees: choose root-to-leaf paths and write each as one conversation.

Self-joins double the reach of every node's pointer to its ancestors, so a
thread of a thousand replies takes ten rounds. The pointers carry depth and
score along; the best leaves of each tree then collect their paths from them.
"""

from __future__ import annotations

import hashlib
import re
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pnlforge.llm.tables import stored

TURN_END = "</turn>"
#: Before these characters of a control string or a backslash, a text gets a backslash.
_CONTROL = re.compile(r"\\|(?<=#)#|(?<=<)/(?=turn>)")
_ESCAPED = re.compile(r"\\(.)", re.S)
_TURN = re.compile(r"### ((?:[^\\:]|\\.)*): (.*?)</turn>\n", re.S)


def escape(text: str) -> str:
    """``text`` without turn marks, from which ``unescape`` restores it."""
    return _CONTROL.sub(lambda m: "\\" + m.group(), text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def format_conversation(turns: list[tuple[str | None, str | None]]) -> str:
    """Turns of role and text in one string: ``### role: text</turn>`` and a line end for each."""
    return "".join(f"### {escape(role or '').replace(':', chr(92) + ':')}: {escape(text or '')}{TURN_END}\n" for role, text in turns)


def parse_conversation(formatted: str) -> list[tuple[str, str, int, int]]:
    """Role and text of each turn, and where its text stands in the formatted string."""
    return [(unescape(m[1]), unescape(m[2]), m.start(2), m.end(2)) for m in _TURN.finditer(formatted)]


def loss_mask(formatted: str, role: str = "assistant") -> list[tuple[int, int]]:
    """Ranges of the formatted string that training learns to write."""
    return [(start, end) for who, _, start, end in parse_conversation(formatted) if who == role]


def choose_paths(nodes: DataFrame, paths_per_tree: int = 1) -> DataFrame:
    """The best root-to-leaf paths of every tree: ``tree_id``, ``path``, ``depth``, ``role``, ``text``.

    ``nodes`` has ``tree_id``, ``node_id``, ``parent_id``, ``role``, ``text``
    and ``score``. Paths rank by the mean score of their nodes, ties by leaf id;
    ``path`` is the rank from 1. A node whose parent is NULL or missing is a
    root. Of repeated nodes one stays. Nodes in a circle of parents reach no
    root and belong to no path. Columns besides those named are ignored.
    """
    content = nodes.select("tree_id", "node_id", "parent_id", "role", "text", F.coalesce("score", F.lit(0.0)).alias("score"))
    first = F.min(F.struct("parent_id", "role", "text", "score")).alias("n")
    content = stored(content.where("node_id is not null").groupBy(F.col("tree_id"), F.col("node_id")).agg(first)
                     .select("tree_id", "node_id", "n.*"))
    parents = content.select("tree_id", F.col("node_id").alias("up"))
    linked = content.select("tree_id", "node_id", F.col("parent_id").alias("up")).join(parents, ["tree_id", "up"], "left_semi")
    # `up` is the ancestor reached so far; steps and total cover the way to it, without it.
    reach = stored(content.select("tree_id", "node_id", "score").join(linked, ["tree_id", "node_id"], "left")
                   .select("tree_id", "node_id", "up", F.lit(1).alias("steps"), F.col("score").alias("total")))
    # Nodes that have reached a root are set aside; only the others take part in further rounds.
    jumps, done, climbing = [], [reach.where("up is null")], reach.where("up is not null")
    rounds = max(1, reach.count()).bit_length() + 1
    while len(jumps) < rounds and not climbing.isEmpty():
        jumps.append(climbing.select("tree_id", "node_id", "up"))
        known = reduce(DataFrame.unionByName, [*done, climbing]).select(
            "tree_id", F.col("node_id").alias("up"), F.col("up").alias("_up"), F.col("steps").alias("_steps"), F.col("total").alias("_total"))
        reach = stored(climbing.join(known, ["tree_id", "up"]).select(
            "tree_id", "node_id", F.col("_up").alias("up"), (F.col("steps") + F.col("_steps")).alias("steps"),
            (F.col("total") + F.col("_total")).alias("total")))
        done.append(reach.where("up is null"))
        climbing = reach.where("up is not null")
    rooted = reduce(DataFrame.unionByName, done)
    replied = linked.select("tree_id", F.col("up").alias("node_id")).distinct()
    best = Window.partitionBy("tree_id").orderBy(F.desc(F.col("total") / F.col("steps")), "node_id")
    chosen = (rooted.join(replied, ["tree_id", "node_id"], "left_anti")
              .withColumn("path", F.row_number().over(best)).where(F.col("path") <= paths_per_tree)
              .select("tree_id", "path", "node_id"))
    for jump in reversed(jumps):
        chosen = (chosen.join(jump, ["tree_id", "node_id"], "left")
                  .select("tree_id", "path", F.explode(F.array_compact(F.array("node_id", "up"))).alias("node_id")))
    return (chosen.join(rooted.select("tree_id", "node_id", F.col("steps").alias("depth")), ["tree_id", "node_id"])
            .join(content.select("tree_id", "node_id", "role", "text"), ["tree_id", "node_id"])
            .select("tree_id", "path", "depth", "role", "text"))


def format_paths(paths: DataFrame) -> DataFrame:
    """One row per path with its conversation in ``formatted``; a conversation has to fit in one row anyway."""

    @F.pandas_udf("string")
    def write(turns: pd.Series) -> pd.Series:
        return pd.Series([format_conversation([(t["role"], t["text"]) for t in own]) for own in turns], dtype=object)

    turns = F.array_sort(F.collect_list(F.struct("depth", "role", "text")))
    return paths.groupBy("tree_id", "path").agg(turns.alias("turns")).select("tree_id", "path", write("turns").alias("formatted"))


def thread_nodes(messages: DataFrame) -> DataFrame:
    """Reply-tree nodes of plain threads (``conv_id``, ``turn``, ``role``, ``text``): each message answers the one before.

    Messages order by turn, NULL last, then role and text.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    node = F.row_number().over(order)
    return messages.select(F.col("conv_id").alias("tree_id"), node.alias("node_id"), "role", "text").withColumns(
        {"parent_id": F.when(F.col("node_id") > 1, F.col("node_id") - 1), "score": F.lit(0.0)})


def summarise(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: turns and loss texts with their digests, and the length."""

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string")
    def read(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            turns = parse_conversation(text)
            every = "".join(f"{role}\n{said}\n" for role, said, *_ in turns)
            loss = "".join(unescape(text[start:end]) for start, end in loss_mask(text))
            digests = [hashlib.sha256(x.encode("utf-8", "surrogatepass")).hexdigest() for x in (every, loss)]
            rows.append((len(turns), digests[0], len(loss), digests[1]))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256"])

    return formatted.select("*", read("formatted").alias("r"), F.length("formatted").cast("long").alias("formatted_chars")).select(
        "tree_id", "path", "r.*", "formatted_chars")
