"""Mixing sources to target weights.

Words are summed per source, each source gets a target from its weight, and
the repetition rate target / size decides how often its documents enter the
mix: ``floor(rate)`` times, plus once more with the remaining fraction as
probability. That last draw comes from a hash of the document and a seed, so
reruns and retried tasks agree and no row has to meet another one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pnlforge.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Rates for at most this many sources are broadcast; more are shuffle-joined.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: Sequence[float] = (3.0, 1.0, 2.0), share: float = 1.5,
                   max_rate: float = 2.0) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Sources in code-point order, NULL last, take the weights in turn and
    divide ``share`` times all words among them. No target exceeds
    ``max_rate`` times the source's size; what a capped source leaves is
    shared again by weight. With the sources ordered by cap / weight, the
    capped ones come first, and the level that the others reach follows from
    running totals.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_room = Window.orderBy("_room", F.col("source").isNull(), "source")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(by_name) - 1) % len(weights) + 1)
    level = (F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / (
        F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
    rows = (
        totals.withColumn("_weight", weight)
        .withColumn("_cap", F.col("source_size") * F.lit(float(max_rate)))
        .withColumn("_room", F.col("_cap") / F.col("_weight"))
        .withColumn("_level", level)
        .withColumn("_capped", F.col("_room") <= F.col("_level"))
    )
    reached = F.max(F.when(~F.col("_capped"), F.col("_level"))).over(everything)
    return (
        rows.withColumn("_reached", reached)
        .withColumn("target", F.when(F.col("_capped"), F.col("_cap")).otherwise(F.col("_weight") * F.col("_reached")))
        .drop("_weight", "_cap", "_room", "_level", "_capped", "_reached")
    )


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3.0, 1.0, 2.0), share: float = 1.5,
                max_rate: float = 2.0, seed: int = 0) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to every document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns pass
    through, and those named like an added one are replaced. ``copies`` is how
    often the mix takes the document, 0 included. Documents without text have
    size 0. A NULL source is a source of its own. Equal rows share one draw.
    """
    added = ["size", "source_size", "target", "copies"]
    sized = docs.drop(*added).withColumn("size", word_count(F.col("text")))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rates = source_targets(totals, weights, share, max_rate).withColumnRenamed("source", "_source")
    rates = stored(rates)
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    digest = F.xxhash64(F.lit(seed), F.col("doc_id"), F.xxhash64("text"))
    uniform = F.shiftrightunsigned(digest, 11) * F.lit(2.0**-53)
    return (
        sized.join(rates, F.col("source").eqNullSafe(F.col("_source")), "left")
        .withColumn("copies", (F.floor(rate) + (uniform < rate - F.floor(rate)).cast("long")).cast("long"))
        .drop("_source")
    )


def emit_mix(mixed: DataFrame) -> DataFrame:
    """One row per copy that the mix takes, numbered by ``copy`` from 1."""
    return mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
