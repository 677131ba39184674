"""The conversation trie against a plain one, with containers that burst and ones that don't."""

import hashlib
import random

import pytest

from pnlforge.llm.prefix_trie import conversation_trie, gather_turns


def plain_trie(conversations):
    members, rows = {}, []
    for number, turns in conversations:
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append((number, len(turns)))
    for path, own in members.items():
        below = [p for p in members if p[:len(path)] == path]
        inner = {p[:-1] for p in members if p}
        ends = ",".join(str(n) for n, length in sorted(own) if length == len(path))
        rows.append((min(own)[0], len(path), min(members[path[:-1]])[0] if path else None, len(own),
                     sum(len(p) == len(path) + 1 for p in below), sum(p not in inner for p in below),
                     sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("container_turns", [2_000, 6])
def test_trie_equals_plain_one(spark, container_turns):
    random.seed(3)
    shared = [("system", "Be brief."), ("user", "Hé")]  # made-up chat turns
    rows = [(n, shared * (n % 3) + [(random.choice("ua"), random.choice(["yes", "no", ""])) for _ in range(n % 5)]) for n in range(60)]
    rows += [(n, shared * 9) for n in range(9_990, 10_020)] + [(500, []), (500, []), (-4, [("u", "yes")])]
    table = spark.createDataFrame(rows, "conv_id long, turns array<struct<role string, text string>>").repartition(3)
    assert sorted(map(tuple, conversation_trie(table, container_turns).collect()), key=str) == plain_trie(rows)


def test_turns_in_order_and_odd_rows(spark):
    messages = spark.createDataFrame([(1, 2, "b", "x"), (1, None, None, "first"), (1, 1, "a", None), (None, 1, "a", "lost")],
                                     "conv_id long, turn long, role string, text string")  # made-up chat turns
    gathered = gather_turns(messages)
    assert [[tuple(t) for t in r.turns] for r in gathered.collect()] == [[("", "first"), ("a", ""), ("b", "x")]]
    assert conversation_trie(gathered.where("false")).isEmpty()
    assert conversation_trie(spark.createDataFrame([(3, None)], "conv_id long, turns array<struct<role string, text string>>")).select("conv_id", "depth", "n_leaves").first()[:] == (3, 0, 1)
