"""N-gram Jaccard join: groups of documents whose shingle sets are nearly equal.

Two sets of Jaccard similarity t share at least the fraction t of either. That
gives filters that lose no pair, applied from cheap to dear:

1. Equal sets are one class, and one member stands for it.
2. A document can only have partners if it shares the fraction t of its shingles
   with any others at all. Most documents end here.
3. Order all shingles in one global order, rarest first. Similar sets then share
   a shingle within their first ``n - ceil(t n) + 1``. Documents that do are
   linked into families, and no similar pair crosses families.
4. Inside a family, a pair must share such a prefix shingle under further global
   orders too. Pairs that pass every order are verified on their whole sets.

Families hand back one link per document, not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlforge.llm.shingles import mix, shingle_hashes
from pnlforge.llm.tables import broadcast_rows, in_short_batches, stored
from pnlforge.operators.graph import connected_components

SHINGLE_WORDS = 4
#: Similarity of at least 85 %.
PERCENT = 85
#: Shingles that a task sorts at once when it looks for shared ones.
SLICE_SHINGLES, SLICE_DOCS = 1_000_000, 60_000
#: Families with more documents or shingles are compared in pairs of blocks, each in a task of its own.
BLOCK_DOCS, BLOCK_SHINGLES = 1_000, 1_000_000
#: Further global orders that a pair has to pass.
ORDER_SEEDS = (0x51ED270B1, 0xC2B2AE3D27)
#: Marks a shingle whose document already knows that it is shared.
_KNOWN = 0xFFFF
_TOKEN_BYTES = 6


def prefix_length(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """How many leading shingles two similar sets share one of."""
    return size - -(-size * percent // 100) + 1


def _packed(tokens: np.ndarray) -> bytes:
    """Sorted 48-bit values by byte plane; the high planes hardly change and compress away."""
    return np.ascontiguousarray(tokens.view(np.uint8).reshape(-1, 8)[:, :_TOKEN_BYTES].T).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, dtype=np.uint8).reshape(_TOKEN_BYTES, -1)
    wide = np.zeros((planes.shape[1], 8), dtype=np.uint8)
    wide[:, :_TOKEN_BYTES] = planes.T
    return wide.view(np.uint64).ravel()


def _shared_counts(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per document: number of shingles, how many also occur elsewhere, and a fingerprint of the set.

    Each task sorts the shingles of a slice of documents. Those met twice are
    known to be shared; every distinct one is sent once to the bucket that
    compares slices, so a shingle of very many documents stays one entry per slice.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, size // (6 * SLICE_SHINGLES))
    schema = "bucket int, slice long, doc_id binary, n binary, fp binary, shared binary, tokens binary, owner binary"

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, made = TaskContext.get().partitionId(), 0

        def flush(ids: list[int], sets: list[np.ndarray]) -> pd.DataFrame:
            sizes = np.array([len(s) for s in sets])
            every = np.concatenate(sets)
            fp = [(int(s.sum(dtype=np.uint64)), int(mix(s ^ np.uint64(1)).sum(dtype=np.uint64))) for s in sets]
            tokens, owner = every >> np.uint64(64 - 8 * _TOKEN_BYTES), np.repeat(np.arange(len(sets)), sizes)
            order = np.argsort(tokens, kind="stable")
            tokens, owner = tokens[order], owner[order]
            first = np.concatenate(([True], tokens[1:] != tokens[:-1]))[:len(tokens)]
            again = ~np.concatenate((first[1:], [True]))[:len(tokens)] | ~first
            shared = np.bincount(owner[again], minlength=len(sets))
            kept, who = tokens[first], np.where(again[first], _KNOWN, owner[first]).astype(np.uint16)
            edges = np.searchsorted(kept, np.arange(1, buckets, dtype=np.uint64) * np.uint64((1 << 8 * _TOKEN_BYTES) // buckets))
            name = (task << 32) + made
            rows = [(b, name, None, None, None, None, _packed(t), w.tobytes())
                    for b, (t, w) in enumerate(zip(np.split(kept, edges), np.split(who, edges), strict=True)) if len(t)]
            rows.append((name % buckets, name, np.array(ids, dtype=np.int64).tobytes(), sizes.astype(np.int64).tobytes(),
                         np.array(fp, dtype=np.uint64).tobytes(), shared.astype(np.int64).tobytes(), None, None))
            return pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])

        ids: list[int] = []
        sets: list[np.ndarray] = []
        total = 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids.append(doc)
                sets.append(np.unique(shingle_hashes(text, shingle_words)))
                total += len(sets[-1])
                if total >= SLICE_SHINGLES or len(ids) >= SLICE_DOCS:
                    yield flush(ids, sets)
                    ids, sets, total, made = [], [], 0, made + 1
        if ids:
            yield flush(ids, sets)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts: dict[int, list[tuple[int, bytes, bytes]]] = {}
        for batch in batches:
            heads = batch["tokens"].isna()
            yield batch.loc[heads, ["slice", "doc_id", "n", "fp", "shared"]].assign(owner=None)
            for row in batch[~heads].itertuples(index=False):
                parts.setdefault(row.bucket, []).append((row.slice, row.tokens, row.owner))
        while parts:
            _, own = parts.popitem()
            tokens = np.concatenate([_unpacked(t) for _, t, _ in own])
            owner = np.concatenate([np.frombuffer(w, dtype=np.uint16) for *_, w in own])
            part = np.repeat(np.arange(len(own)), [len(w) // 2 for *_, w in own])
            order = np.argsort(tokens, kind="stable")
            equal = tokens[order][1:] == tokens[order][:-1]
            hit = np.sort(order[np.concatenate((equal, [False])) | np.concatenate(([False], equal))])
            hit = hit[owner[hit] != _KNOWN]
            found = np.split(owner[hit], np.searchsorted(part[hit], np.arange(1, len(own))))
            yield pd.DataFrame([(name, None, None, None, None, w.tobytes()) for (name, *_), w in zip(own, found, strict=True) if len(w)],
                               columns=["slice", "doc_id", "n", "fp", "shared", "owner"])

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        heads, more = [], {}
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.owner is None:
                    heads.append(row)
                else:
                    counts = more.setdefault(row.slice, np.zeros(SLICE_DOCS, dtype=np.int32))
                    counts += np.bincount(np.frombuffer(row.owner, dtype=np.uint16), minlength=SLICE_DOCS).astype(np.int32)
        for row in heads:
            ids, n, shared = (np.frombuffer(x, dtype=np.int64) for x in (row.doc_id, row.n, row.shared))
            fp = np.frombuffer(row.fp, dtype=np.int64).reshape(-1, 2)
            if row.slice in more:
                shared = shared + more[row.slice][:len(ids)]
            yield pd.DataFrame({"doc_id": ids, "n": n, "fp1": fp[:, 0], "fp2": fp[:, 1], "shared": shared})

    packed = docs.select("doc_id", "text").mapInPandas(cut, schema).repartitionById(buckets, F.col("bucket"))
    counted = packed.mapInPandas(compare, "slice long, doc_id binary, n binary, fp binary, shared binary, owner binary")
    return counted.repartition("slice").mapInPandas(add_up, "doc_id long, n long, fp1 long, fp2 long, shared long")


def _prefix_postings(sets: list[np.ndarray], percent: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Prefix shingles under the order of a seeded hash: numbered shingles, their documents, and bounds by document."""
    heads = [s[np.argsort(mix(s ^ np.uint64(seed)))[:prefix_length(len(s), percent)]] for s in sets]
    return _postings(heads)


def _postings(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    docs = np.repeat(np.arange(len(sets), dtype=np.int32), [len(s) for s in sets])
    return ids.astype(np.int32), docs, np.cumsum([0, *map(len, sets)])


def similar_groups(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For each shingle set, the lowest place of a set that links lead to.

    Every set is compared with all those that share a prefix shingle with it
    under each order; overlaps are counted through the shingles' postings.
    """
    sizes = np.array([len(s) for s in sets])
    indexes = []
    for heads in (*(_prefix_postings(sets, percent, seed) for seed in ORDER_SEEDS), _postings(sets)):
        ids, docs, bounds = heads
        order = np.argsort(ids, kind="stable")
        indexes.append((ids, bounds, docs[order], np.searchsorted(ids[order], np.arange(ids.max() + 2))))

    def overlaps(at: int, index: tuple) -> np.ndarray:
        ids, bounds, docs, starts = index
        own = ids[bounds[at]:bounds[at + 1]]
        return np.bincount(np.concatenate([docs[starts[t]:starts[t + 1]] for t in own]), minlength=len(sets))

    group = np.arange(len(sets))
    for at in range(len(sets)):
        open_to = group != group[at]
        open_to &= (100 * np.minimum(sizes, sizes[at]) >= percent * np.maximum(sizes, sizes[at]))
        for index in indexes[:-1]:
            if not open_to.any():
                break
            open_to &= overlaps(at, index) > 0
        if open_to.any():
            both = overlaps(at, indexes[-1])
            for other in np.unique(group[open_to & (100 * both >= percent * (sizes + sizes[at] - both))]):
                low, high = sorted((group[at], other))
                group[group == high] = low
    return group


def similar_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document (``doc_id``, ``text``).

    A document's set holds its distinct runs of ``shingle_words`` words, or all
    words of a shorter text as one run. Two documents are linked if their sets'
    Jaccard similarity is at least ``percent`` hundredths; ``component_id`` is
    the smallest id that links lead to. Documents without words are alone.
    """
    counted = stored(_shared_counts(in_short_batches(docs), shingle_words))
    classes = stored(counted.where("n > 0").groupBy("fp1", "fp2", "n").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("members"), F.max("shared").alias("shared")))
    candidates = stored(classes.where(F.col("shared") * 100 >= F.col("n") * percent).select("first_id", "n"))
    texts = docs.select("doc_id", "text").join(
        broadcast_rows(candidates), F.col("doc_id") == F.col("first_id")).select("doc_id", "text", "n")

    def shingle_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start:start + 500]
                sets = [np.unique(shingle_hashes(t, shingle_words)).view(np.int64) for t in part["text"]]
                sizes = [len(s) for s in sets]
                yield pd.DataFrame({"token": np.concatenate(sets), "doc_id": np.repeat(part["doc_id"], sizes), "n": np.repeat(part["n"], sizes)})

    # Shingles of one document only come first in the order and link nothing: they count, but need not be kept.
    tokens = texts.mapInPandas(shingle_rows, "token long, doc_id long, n long")
    common = (tokens.selectExpr("*", "count(*) over (partition by token) as df").where("df > 1")
              .selectExpr("*", "row_number() over (partition by doc_id order by df, token) as place",
                          "count(*) over (partition by doc_id) as kept"))
    longest = F.col("n") - F.ceil(F.col("n") * percent / F.lit(100)) + 1
    heads = common.where(F.col("place") + F.col("n") - F.col("kept") <= longest)
    near = stored(heads.selectExpr("doc_id as src", "min(doc_id) over (partition by token) as dst").where("src <> dst").distinct())
    nodes = near.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    families = stored(connected_components(nodes, near))

    sized = families.join(broadcast_rows(candidates), F.col("node") == F.col("first_id"))
    blocks = sized.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / F.lit(BLOCK_DOCS), F.sum("n") / F.lit(BLOCK_SHINGLES))).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    cells = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                        lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    placed = stored(families.join(blocks, "component").select("node", "component", F.explode(cells).alias("cell")))

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc_id", ignore_index=True)
        lowest = similar_groups([np.unique(shingle_hashes(t, shingle_words)) for t in group["text"]], percent)
        ids = group["doc_id"].to_numpy()
        return pd.DataFrame({"src": ids, "dst": ids[lowest]})

    members = docs.select("doc_id", "text").join(broadcast_rows(placed), F.col("doc_id") == F.col("node"))
    links = stored(members.select("doc_id", "text", "component", "cell").groupBy("component", "cell")
                   .applyInPandas(link, "src long, dst long").where("src <> dst"))
    linked = connected_components(links.select(F.explode(F.array("src", "dst")).alias("node")), links)

    # Only classes with copies or links change an id, so the rest needs no partner in the joins.
    renamed = (classes.join(linked, F.col("first_id") == F.col("node"), "left")
               .withColumn("component_id", F.coalesce("component", "first_id")).where("members > 1 or component is not null")
               .select(F.col("fp1").alias("_fp1"), F.col("fp2").alias("_fp2"), F.col("n").alias("_n"), "component_id"))
    same = (F.col("fp1") == F.col("_fp1")) & (F.col("fp2") == F.col("_fp2")) & (F.col("n") == F.col("_n"))
    return counted.join(broadcast_rows(stored(renamed)), same, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The document with the smallest id of every group of similar ones; documents without words all stay.

    Rows that repeat an id are documents of their own. If there are any, rows count by their place in the table instead.
    """
    row, rows = "doc_id", docs
    if not docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        row, rows = "_row", stored(docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = similar_documents(rows.select(F.col(row).alias("doc_id"), "text"), shingle_words, percent)
    dropped = stored(groups.where("component_id <> doc_id").select(F.col("doc_id").alias("_dropped")))
    return rows.join(broadcast_rows(dropped), F.col(row) == F.col("_dropped"), "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
