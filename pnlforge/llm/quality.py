"""Quality scores from a factorisation machine over hashed words, structure statistics and metadata.

Every text becomes a sparse vector: its words, hashed, and one mark for the range
into which each statistic falls. The model weighs each feature and, through a short
vector of factors per feature, each pair of features, say many capitals in a text
of few different words. The sum over all pairs is half of (square of the sum -
sum of the squares) for each factor, so a score takes time linear in the length of a text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from string import ascii_uppercase
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pnlforge.llm.tables import in_short_batches

#: Labelled texts that a model learns from at most, give or take the draw.
TRAINING_ROWS = 10_000
WORD_FEATURES = 4096
MARK_FEATURES = 1024
_CAPITALS, _SIGNS = ascii_uppercase.encode(), bytes(b for b in range(33, 127) if not chr(b).isalnum())


def structure_marks(text: str, words: list[str], n_chars: float | None) -> list[str]:
    """Statistics of a document as marks, such as ``capitals 3`` for 15 to 20 % of capital letters."""
    size, n = max(1, len(text)), max(1, len(words))
    raw = text.encode("utf-8", "surrogatepass")
    shares = {
        "capitals": (len(raw) - len(raw.translate(None, _CAPITALS))) / size, "signs": (len(raw) - len(raw.translate(None, _SIGNS))) / size,
        "lines": text.count("\n") / n, "different": len(set(words)) / n, "repeated": sum(map(str.__eq__, words, words[1:])) / n,
    }
    lengths = {"words": len(words), "word length": len(text) / n, "given length": None if n_chars is None or math.isnan(n_chars) else max(0.0, n_chars)}
    return [f"{name} {int(value * 20)}" for name, value in shares.items()] + [
        f"{name} {None if value is None else int(math.log2(value + 1))}" for name, value in lengths.items()]


def text_features(text: str | None, n_chars: float | None, known: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted feature numbers of a text and their values; ``known`` remembers the numbers of frequent words."""
    words = (text or "").lower().split()
    numbers = np.fromiter((known.get(w) or known.setdefault(w, crc32(w.encode("utf-8", "surrogatepass")) % WORD_FEATURES + 1) for w in words),
                          np.int64, len(words)) - 1
    if len(known) > 1_000_000:
        known.clear()
    counts = np.bincount(numbers, minlength=WORD_FEATURES).astype(float)
    found = counts.nonzero()[0]
    shares = counts[found] / (np.linalg.norm(counts) or 1.0)
    marks = sorted({WORD_FEATURES + crc32(m.encode()) % MARK_FEATURES for m in structure_marks(text or "", words, n_chars)})
    return np.concatenate([found, np.array(marks)]), np.concatenate([shares, np.ones(len(marks))])


class QualityModel:
    """A fitted factorisation machine: ``bias``, one weight and one row of factors per feature."""

    def __init__(self, bias: float, weights: np.ndarray, factors: np.ndarray):
        self.bias, self.weights, self.factors = bias, weights, factors

    def score(self, features: np.ndarray, values: np.ndarray) -> float:
        """Probability that the label is 1."""
        parts = self.factors[features] * values[:, None]
        pairs = (parts.sum(0) ** 2 - (parts**2).sum(0)).sum() / 2
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[features] @ values + pairs, -500, 500))))


def _numbers(docs: DataFrame) -> Column:
    return F.col("n_chars").cast("double") if "n_chars" in docs.columns else F.lit(None).cast("double")


def learn_factors(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rng: np.random.Generator, n_factors: int = 4,
                  passes: int = 8, batch: int = 128, step: float = 0.02, decay: float = 1e-4) -> QualityModel:
    """Fit bias, weights and factors to feature rows and their labels, 0 or 1, by Adam on small batches."""
    width = WORD_FEATURES + MARK_FEATURES
    # Row 0 is the bias; column 0 holds the weights, the others the factors.
    state = np.zeros((width + 1, n_factors + 1), np.float32)
    state[1:, 1:] = rng.normal(0, 0.05, (width, n_factors))
    mean, spread = np.zeros_like(state), np.zeros_like(state)
    steps = 0
    for _ in range(passes):
        for chosen in np.array_split(rng.permutation(len(rows)), -(-len(rows) // batch)):
            x = np.zeros((len(chosen), width), np.float32)
            for at, row in enumerate(chosen):
                x[at, rows[row][0]] = rows[row][1]
            weights, factors = state[1:, 0], state[1:, 1:]
            sums, squares = x @ factors, x**2
            raw = state[0, 0] + x @ weights + ((sums**2).sum(1) - (squares @ factors**2).sum(1)) / 2
            error = (1 / (1 + np.exp(-np.clip(raw, -50, 50))) - labels[chosen]) / len(chosen)
            slope = decay * state
            slope[0, 0] += error.sum()
            slope[1:, 0] += error @ x
            slope[1:, 1:] += x.T @ (error[:, None] * sums) - (error @ squares)[:, None] * factors
            steps += 1
            mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
            state = state - step * (mean / (1 - 0.9**steps)) / (np.sqrt(spread / (1 - 0.99**steps)) + 1e-8)
    return QualityModel(float(state[0, 0]), state[1:, 0], state[1:, 1:])


def fit_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS, seed: int = 7) -> QualityModel:
    """Learn from ``text`` and ``n_chars`` (may be absent) of ``docs`` and the ``label``, 0 or 1, that ``labels`` has for their ``doc_id``.

    At most about ``training_rows`` labels are used, drawn by a hash of the doc_id; other labels
    than 0 and 1 are ignored and a repeated one counts again. If there is one kind of label
    only, every text gets it as its score; without any, 0.5.
    """
    labels = labels.where("doc_id is not null and label in (0, 1)").select("doc_id", F.col("label").alias("_label"))
    n, ones = labels.agg(F.count("*"), F.avg("_label")).first()
    if not n or ones in (0, 1):
        width = WORD_FEATURES + MARK_FEATURES
        return QualityModel({0: -500.0, 1: 500.0}.get(ones, 0.0), np.zeros(width), np.zeros((width, 1)))
    drawn = labels.where(F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_000)) < 1_000_000 * training_rows / n)
    labelled = docs.select("doc_id", "text", _numbers(docs).alias("_numbers")).join(F.broadcast(drawn), "doc_id")

    @F.pandas_udf("features array<short>, values array<float>")
    def features(texts: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        known: dict[str, int] = {}
        return pd.DataFrame([text_features(t, n, known) for t, n in zip(texts, numbers)], columns=["features", "values"])

    found = in_short_batches(labelled).select(features("text", "_numbers").alias("x"), "_label").select("x.*", "_label").toPandas()
    return learn_factors(list(zip(found["features"], found["values"])), found["_label"].to_numpy(np.float32), np.random.default_rng(seed))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality``, the probability that a document's label is 1, from its whole ``text`` and ``n_chars``; NULL counts as an empty text.

    An input column named ``quality`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        known: dict[str, int] = {}
        for texts, numbers in parts:
            yield pd.Series([shared.value.score(*text_features(t, n, known)) for t, n in zip(texts, numbers)], dtype=float)

    return in_short_batches(docs).withColumn("quality", score("text", _numbers(docs)))
