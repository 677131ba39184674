"""Language identification of texts that may mix languages.

Each language is a distribution over letter trigrams. For one text,
expectation maximisation finds the shares of the languages that make its
trigrams likeliest. Sets of languages are compared by penalised likelihood, so
a second language is only reported if it explains enough of the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlforge.llm.tables import in_short_batches

UNKNOWN = "und"
BINS = 1 << 16
#: The model is fitted on about this many labelled texts of each language.
TEXTS_PER_LANGUAGE = 1_000
SMOOTHING = 0.1
EM_ROUNDS = 12
#: Trigrams overlap, so a text of n letters tells as much as n / 3 independent ones.
OVERLAP = 3.0
#: Weight of each further language in the penalty, times the logarithm of the text's length.
PENALTY = 3.0

_LETTER = re.compile(r"[^\W\d_]")
#: ASCII letters and non-ASCII bytes stay, all else counts as a space.
_BYTES = np.array([b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], dtype=np.uint32)


def has_letters(text: str | None) -> bool:
    return bool(text) and any(m.group().isalpha() for m in _LETTER.finditer(text))


def trigrams(text: str) -> np.ndarray:
    """Bins of the byte trigrams of a lower-case text, runs of other characters read as one space."""
    raw = np.frombuffer(f" {text.lower()} ".encode("utf-8", "surrogatepass"), dtype=np.uint8)
    codes = _BYTES[raw]
    space = codes == 32
    codes = codes[~(space & np.concatenate(([False], space[:-1])))]
    if len(codes) < 3:
        return np.zeros(0, dtype=np.int64)
    grams = (codes[:-2] << 16) | (codes[1:-1] << 8) | codes[2:]
    return ((grams * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, and the probability of each trigram bin (rows) in each (columns)."""

    languages: list[str]
    likelihood: np.ndarray

    def shares(self, likelihood: np.ndarray) -> tuple[np.ndarray, float]:
        """Shares of the languages by expectation maximisation, and the log-likelihood they reach."""
        share = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
        for _ in range(EM_ROUNDS):
            share = share * (likelihood.T @ (1 / (likelihood @ share))) / len(likelihood)
        return share, float(np.log(likelihood @ share).sum())

    def predict(self, text: str | None) -> tuple[str, float, dict[str, float]]:
        """Main language, its share, and the shares of all languages chosen."""
        if not self.languages or not has_letters(text):
            return UNKNOWN, 0.0, {}
        grams = trigrams(text)
        likelihood = self.likelihood[grams]
        single = np.log(likelihood).sum(axis=0)
        chosen, share = [int(single.argmax())], np.ones(1)
        if len(self.languages) > 1:
            best, cost = single.max() / OVERLAP, PENALTY * np.log(len(grams) + 1)
            shares, reached = self.shares(likelihood)
            order = np.argsort(-shares, kind="stable")
            for size in range(2, len(order) + 1):
                if reached / OVERLAP - (size - 1) * cost <= best:
                    break
                some = order[:size]
                part, value = self.shares(likelihood[:, some])
                if value / OVERLAP - (size - 1) * cost > best:
                    best, chosen, share = value / OVERLAP - (size - 1) * cost, some.tolist(), part
        found = {self.languages[c]: float(s) for c, s in zip(chosen, share, strict=True)}
        main = max(found, key=lambda lang: (found[lang], lang))
        return main, min(1.0, found[main]), found


def fit_languages(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit a model on ``labelled`` (``text``, ``lang``), from about ``texts_per_language`` texts each.

    Texts are picked by a hash of their words, so reruns agree. Rows without a
    language or without text are left out. Only trigram counts, at most 65,536
    per language, come to the driver.
    """
    rows = in_short_batches(labelled).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((BINS, 0)))
    keep = F.lit(1.0)
    for lang, size in sizes.items():
        keep = F.when(F.col("lang") == lang, F.lit(min(1.0, texts_per_language / size))).otherwise(keep)
    uniform = F.shiftrightunsigned(F.xxhash64("text"), 11) * F.lit(2.0**-53)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                total = np.zeros(BINS, dtype=np.int64)
                for text in texts:
                    total += np.bincount(trigrams(text), minlength=BINS)
                used = np.flatnonzero(total)
                yield pd.DataFrame({"lang": lang, "bin": used, "n": total[used]})

    counted = (rows.where(uniform < keep).select("lang", "text").mapInPandas(count, "lang string, bin int, n long")
               .groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(sizes)
    table = np.full((BINS, len(languages)), SMOOTHING)
    np.add.at(table, (counted["bin"].to_numpy(), np.searchsorted(languages, counted["lang"].to_numpy(dtype=str))), counted["n"].to_numpy())
    return LanguageModel(languages, (table / table.sum(axis=0)).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the struct column ``language``: ``lang``, its share ``score``, and ``shares`` of all languages found.

    The whole ``text`` is read. Texts that are NULL or hold no letter get
    ``und`` and score 0. An existing column ``language`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, shares string")
    def predict(texts: pd.Series) -> pd.DataFrame:
        own = shared.value
        rows = [own.predict(t) for t in texts]
        shares = [",".join(f"{k}:{v:.3f}" for k, v in sorted(found.items(), key=lambda x: -x[1])) for *_, found in rows]
        return pd.DataFrame({"lang": [r[0] for r in rows], "score": [r[1] for r in rows], "shares": shares})

    # Marked so that a filter on the result does not make Spark scan every text a second time.
    return in_short_batches(docs).withColumn("language", predict.asNondeterministic()("text"))
