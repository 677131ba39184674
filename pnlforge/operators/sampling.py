"""Stratified Bernoulli sampling with a guaranteed draw per stratum.

Each row is kept independently with probability ``fraction``, decided by a
seeded 64-bit hash of its id, so the sample is the same on every rerun and
for every partitioning. A stratum in which no row was drawn gets its row
with the smallest hash. Per-stratum counts are a partial+final aggregation;
no stratum is ever gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SCALE = 1 << 53


def _uniform(id_col: str, seed: int):
    """A deterministic value in [0, 1) per id."""
    h = F.xxhash64(F.lit(seed), F.col(id_col))
    return F.pmod(h, F.lit(_SCALE)).cast("double") / F.lit(float(_SCALE))


def stratified_sample(df: DataFrame, id_col: str, strata: Sequence[str], fraction: float,
                      seed: int = 42) -> DataFrame:
    """Rows of ``df`` drawn with probability ``fraction``, at least one per non-empty stratum."""
    u = df.withColumn("_u", _uniform(id_col, seed))
    drawn = u.where(F.col("_u") < fraction)
    per = u.groupBy(*strata).agg(
        F.count_if(F.col("_u") < fraction).alias("_drawn"),
        F.min_by(F.col(id_col), F.struct("_u", id_col)).alias("_first"),
    ).where(F.col("_drawn") == 0)
    fill = u.join(
        per.select(F.col("_first").alias(id_col)), id_col, "left_semi"
    )
    return drawn.unionByName(fill).drop("_u")
