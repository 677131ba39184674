"""The factorisation machine: scores equal the sum over pairs, learned pairs, odd rows, held-out labels."""

from itertools import combinations

import numpy as np

from pnlforge.llm.jobs import document_quality
from pnlforge.llm.quality import QualityModel, fit_quality, learn_factors, score_quality


def test_score_equals_sum_over_pairs():
    rng = np.random.default_rng(1)
    model = QualityModel(0.1, rng.normal(size=9), rng.normal(size=(9, 3)))
    features, values = np.array([1, 4, 5, 8]), np.array([1.0, 0.5, -2.0, 0.3])
    x = dict(zip(features, values))
    raw = 0.1 + sum(model.weights[i] * x[i] for i in x) + sum(model.factors[i] @ model.factors[j] * x[i] * x[j] for i, j in combinations(x, 2))
    assert np.isclose(model.score(features, values), 1 / (1 + np.exp(-raw)))


def test_learns_a_pair_of_features():
    """Label 1 where exactly one of two features is on, which no sum of single weights can tell."""
    rows = [(np.array([f for f, on in ((2, a), (3, b), (4, 1)) if on]), np.ones(a + b + 1)) for a in (0, 1) for b in (0, 1)] * 100
    labels = np.array([0, 1, 1, 0] * 100, np.float32)
    model = learn_factors(rows, labels, np.random.default_rng(2), passes=60)
    assert [model.score(*row) > 0.5 for row in rows[:4]] == [False, True, True, False]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "Fine words.", "a"), (2, None, "b"), (3, "", None), (3, "", None), (None, "x " * 30_000, "c")],
                                 "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, None), (9, 1), (None, 0), (3, 5)], "doc_id long, label int")
    for known, expected in ((labels, None), (labels.where("label = 1"), {1.0}), (labels.where("false"), {0.5})):
        scores = [r.quality for r in score_quality(docs, fit_quality(docs, known)).collect()]
        assert len(scores) == 5 and all(0 <= s <= 1 for s in scores) and (expected is None or set(scores) == expected)
    assert score_quality(docs.where("false"), fit_quality(docs, labels)).isEmpty()


def test_held_out_labels(spark, sf001):
    scored = document_quality(spark, sf001).where("held_out").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    right = scored.where("predicted = quality").count()
    assert right >= 0.95 * scored.count() > 0
