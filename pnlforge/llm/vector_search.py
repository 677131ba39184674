"""Approximate nearest neighbours by random projections under a kd-tree.

Gaussian projections to a few dimensions keep distances in distribution: the
squared projected distance over the squared true one is chi-square. So points
are met in the order of their projected distance, leaf by leaf of a kd-tree, and
verified on the full vectors, until that test says that a closer one left out is
unlikely. Largest inner product becomes smallest distance by one added
coordinate that gives all vectors of a block the same norm.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pnlforge.llm.tables import stored

PROJECTED = 8
LEAF_POINTS = 512
#: Probability that a closer vector has been met when the search stops.
CONFIDENCE = 0.98
#: Vectors under one tree, and queries that one task answers against them.
BLOCK_VECTORS, BLOCK_QUERIES = 8_192, 4_096
#: Vectors kept beyond those asked for: the query itself, and ties that rounding may put in another order. More ties are looked up one by one.
SPARE = 8


def chi_square_quantile(probability: float, freedom: int) -> float:
    """Quantile for an even number of degrees of freedom, by bisection."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        tail = math.exp(-middle / 2) * sum((middle / 2) ** k / math.factorial(k) for k in range(freedom // 2))
        low, high = (middle, high) if 1 - tail < probability else (low, middle)
    return high


class ProjectionTree:
    """kd-tree over the projections of a block of vectors."""

    def __init__(self, vectors: np.ndarray, seed: int = 7) -> None:
        self.vectors = vectors
        norms = (vectors**2).sum(axis=1)
        self.norm = float(norms.max())
        lifted = np.column_stack((vectors, np.sqrt(np.maximum(0, self.norm - norms))))
        self.projection = np.random.default_rng(seed).standard_normal((lifted.shape[1], PROJECTED))
        points = lifted @ self.projection
        self.leaves: list[np.ndarray] = []
        waiting = [np.arange(len(vectors))]
        while waiting:
            own = waiting.pop()
            if len(own) <= LEAF_POINTS:
                self.leaves.append(own)
                continue
            axis = int(np.ptp(points[own], axis=0).argmax())
            own = own[np.argpartition(points[own, axis], len(own) // 2)]
            waiting += [own[:len(own) // 2], own[len(own) // 2:]]
        self.low = np.array([points[own].min(axis=0) for own in self.leaves])
        self.high = np.array([points[own].max(axis=0) for own in self.leaves])
        self.limit = chi_square_quantile(CONFIDENCE, PROJECTED)

    def nearest(self, queries: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of the ``count`` vectors found nearest to each query (rows), -1 where there are fewer, and their inner products.

        All queries go through their leaves together, the nearest leaf first,
        so that those which meet in a leaf are verified by one matrix product.
        """
        places = queries @ self.projection[:-1]
        bounds = np.zeros((len(queries), len(self.leaves)))
        for axis in range(PROJECTED):
            place = places[:, axis, None]
            bounds += np.maximum(0, np.maximum(self.low[:, axis] - place, place - self.high[:, axis])) ** 2
        order = np.argsort(bounds, axis=1, kind="stable")
        base = self.norm + (queries**2).sum(axis=1)
        scores, found = np.full((len(queries), count), -np.inf), np.full((len(queries), count), -1)
        searching = np.arange(len(queries))
        for step in range(len(self.leaves)):
            leaves = order[searching, step]
            worst = scores[searching].min(axis=1)
            going = bounds[searching, leaves] <= self.limit * np.maximum(0, base[searching] - 2 * worst)
            searching, leaves = searching[going], leaves[going]
            for leaf in np.unique(leaves):
                own, rows = self.leaves[leaf], searching[leaves == leaf]
                every = np.concatenate((scores[rows], queries[rows] @ self.vectors[own].T), axis=1)
                best = np.argpartition(-every, count - 1, axis=1)[:, :count]
                names = np.concatenate((found[rows], np.broadcast_to(own, (len(rows), len(own)))), axis=1)
                scores[rows], found[rows] = np.take_along_axis(every, best, 1), np.take_along_axis(names, best, 1)
        return found, scores


def nearest_places(tree: ProjectionTree, queries: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of query and place that hold the ``count`` nearest of each query, equal scores by place, and perhaps some more.

    Where ties with the last of them fill all spare places, further ones may have been
    left out: those queries are held against every vector.
    """
    found, scores = tree.nearest(queries, count + SPARE)
    last = -np.partition(-scores, count - 1, axis=1)[:, count - 1]
    slack = 1e-9 * (tree.norm + (queries**2).sum(axis=1))
    tied = np.isfinite(last) & (scores.min(axis=1) >= last - slack)
    rows, column = np.nonzero((found >= 0) & ~tied[:, None])
    pairs = [(rows, found[rows, column])]
    for row in np.flatnonzero(tied):
        near = np.flatnonzero(tree.vectors @ queries[row] >= last[row] - slack[row])
        exact = inner_products(tree.vectors[near], queries[row])
        best = near[np.lexsort((near, -exact))[:count]]
        pairs.append((np.full(len(best), row), best))
    return tuple(np.concatenate(side) for side in zip(*pairs))


def inner_products(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Inner products of rows in double precision, summed in the order of the components, so equal vectors score the same."""
    return np.cumsum(vectors * others, axis=1)[:, -1]


def nearest_vectors(vectors: DataFrame, is_query: str, count: int = 20) -> DataFrame:
    """The ``count`` vectors of largest inner product for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; those for which the SQL
    condition ``is_query`` holds are the queries, answered from all others.
    Ties go to the smaller id. Vectors that are NULL, zero or hold a NULL or
    non-finite component take no part; only vectors of equal length meet.
    Every block of queries meets every block of vectors in a task of its own.
    """
    number = "x is not null and not isnan(x) and abs(x) < double('infinity')"
    valid = vectors.select("vec_id", "embedding").where(
        f"embedding is not null and forall(embedding, x -> {number}) and exists(embedding, x -> x <> 0)")
    sizes = valid.agg(F.count("*"), F.count_if(F.expr(is_query))).first()
    v_blocks, q_blocks = max(1, math.ceil(sizes[0] / BLOCK_VECTORS)), max(1, math.ceil(sizes[1] / BLOCK_QUERIES))

    def blocks(own: int, others: int, seed: int) -> list:
        mine = F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(own)).cast("int")
        return [F.size("embedding").alias("length"), mine.alias("mine"), F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias("other")]

    held = valid.select("vec_id", "embedding", *blocks(v_blocks, q_blocks, 1))
    asked = valid.where(is_query).select("vec_id", "embedding", *blocks(q_blocks, v_blocks, 2)).selectExpr(
        "vec_id", "embedding", "length", "other as mine", "mine as other")

    def search(own: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(own) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        own = own.sort_values("vec_id", ignore_index=True)
        ids, data = own["vec_id"].to_numpy(), np.stack(own["embedding"]).astype(np.float64) + 0.0
        # Equal vectors are searched once. Of their ids, the smallest count + 1 can be among the nearest.
        _, first, kind = np.unique(data.view(np.dtype((np.void, data.shape[1] * 8))).ravel(), return_index=True, return_inverse=True)
        # Kinds are numbered by their smallest id, so that ties between them go to it.
        by_id = np.argsort(first)
        first, kind = first[by_id], np.argsort(by_id)[kind]
        members = np.argsort(kind, kind="stable")
        starts = np.searchsorted(kind[members], np.arange(len(first) + 1))
        sizes = np.minimum(np.diff(starts), count + 1)

        asked, points = queries["vec_id"].to_numpy(), np.stack(queries["embedding"]).astype(np.float64)
        query, kinds = nearest_places(ProjectionTree(data[first]), points, count + 1)  # one more, as a query meets itself
        score = inner_products(data[first[kinds]], points[query])
        within = np.arange(sizes[kinds].sum()) - np.repeat(np.cumsum(sizes[kinds]) - sizes[kinds], sizes[kinds])
        met = ids[members[np.repeat(starts[kinds], sizes[kinds]) + within]]
        query, score = np.repeat(query, sizes[kinds]), np.repeat(score, sizes[kinds])
        other = met != asked[query]
        query, score, met = query[other], score[other], met[other]
        order = np.lexsort((met, -score, query))
        query = query[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < count
        return pd.DataFrame({"query_id": asked[query[best]], "vec_id": met[order][best], "score": score[order][best]})

    cell = ["length", "mine", "other"]
    found = stored(held.groupBy(*cell).cogroup(asked.groupBy(*cell)).applyInPandas(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
