"""Merkle manifests against a plain tree; proofs hold for unchanged rows only."""

import hashlib

from pyspark.sql import functions as F

from pnlforge.llm.manifest import dataset_manifest, folded_root, leaf_digest, proof_digest

SCHEMA = "doc_id long, source string, text string, root string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]])


def tree(nodes, fanout):
    """Root of ``nodes`` and, for each, the digests beside its way up, left and right of it."""
    ways, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for n, place in enumerate(places):
            start = place - place % fanout
            ways[n].append((nodes[start:place], nodes[place + 1:start + fanout]))
            places[n] //= fanout
        nodes = [digest(*nodes[n:n + fanout]) for n in range(0, len(nodes), fanout)]
    return nodes[0], ways


def test_manifest_equals_plain_tree(spark):
    rows = [(n, "big", f"text {n}", "x") for n in range(70)] + [(n, None, "é" * n, None) for n in range(100, 117)]
    rows += [(200, "one", None, None), (7, "twice", "same", None), (7, "twice", "same", None), (None, "twice", "", None)]  # made-up documents
    made = dataset_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), ["doc_id", "source", "text"], "doc_id", "source", keep=["root"], fanout=4)
    got = sorted(map(tuple, made.select("leaf", "subroot", "root", proof_digest(F.col("proof"))).collect()))
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, r[1] or "", r[0] is not None, r[0] or 0)):
        groups.setdefault(row[1], []).append(leaf(row))
    subtrees = [tree(leaves, 4) for leaves in groups.values()]
    root, upper = tree([top for top, _ in subtrees], 4)
    want = [(own, top, root, digest(*[d for left, right in way + up for d in left + right]))
            for leaves, (top, ways), up in zip(groups.values(), subtrees, upper) for own, way in zip(leaves, ways)]
    assert got == sorted(want)
    changed = leaf_digest(F.col("doc_id"), F.col("source"), F.lit("changed"))
    checks = made.select((folded_root(F.col("leaf"), F.col("proof")) == F.col("root")).alias("same"),
                         (folded_root(changed, F.col("proof")) == F.col("root")).alias("other")).distinct().collect()
    assert [tuple(r) for r in checks] == [(True, False)]


def test_manifest_of_nothing(spark):
    assert dataset_manifest(spark.createDataFrame([], SCHEMA), ["doc_id"], "doc_id", "source").isEmpty()
