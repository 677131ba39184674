"""Size-checked broadcast.

A lookup side is broadcast only when the optimizer's size estimate for it
is below a bound; otherwise the join is left to the planner (sort-merge,
with adaptive execution free to switch at run time). The estimate of a
file scan is its on-disk size scaled to the selected columns, an upper
bound for the filters and projections placed on top of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BYTES = 64 * 1024 * 1024


def estimated_size_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate for the optimized plan, or None if unavailable."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_MAX_BYTES) -> DataFrame:
    """``broadcast(df)`` when its estimated size is at most ``max_bytes``."""
    size = estimated_size_bytes(df)
    if size is not None and size <= max_bytes:
        return F.broadcast(df)
    return df


def hot_keys(df: DataFrame, key: str, fraction: float = 0.01) -> list:
    """Values that may carry more than ``fraction`` of ``df``'s rows: all that do, and perhaps some others.

    One pass over the key column with a sketch of at most 1 / fraction values.
    """
    found = df.stat.freqItems([key], fraction).first()[0]
    return [value for value in found if value is not None]


def salted_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str, how: str,
                hot: list, salt_of: str, buckets: int = 32) -> DataFrame:
    """Equi-join that spreads the rows of hot keys over ``buckets`` tasks, and those without a key over all.

    Rows of ``big`` with a hot key get a salt from a hash of ``salt_of``
    (deterministic, so reruns and retries agree); the ``small`` rows of hot
    keys are repeated once per salt. Other keys keep salt 0 and join as
    usual. The result equals the plain join.
    """
    def is_hot(key: str) -> Column:
        return F.coalesce(F.array_contains(F.array(*[F.lit(v) for v in hot]), F.col(key)), F.lit(False)) if hot else F.lit(False)

    spread = F.xxhash64(F.col(salt_of))
    salt = F.when(F.col(big_key).isNull(), spread).when(is_hot(big_key), F.pmod(spread, F.lit(buckets))).otherwise(F.lit(0))
    salts = F.when(is_hot(small_key), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    s = small.withColumn("_ssalt", F.explode(salts)).withColumn("_ssalt", F.col("_ssalt").cast("long"))
    cond = (F.col(big_key) == F.col(small_key)) & (F.col("_salt") == F.col("_ssalt"))
    return big.withColumn("_salt", salt.cast("long")).join(s, cond, how).drop("_salt", "_ssalt")


def skew_aware_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str, how: str,
                    key_sample: DataFrame, salt_of: str, max_bytes: int = DEFAULT_MAX_BYTES, fraction: float = 0.01) -> DataFrame:
    """Join a large side to a lookup side that may or may not fit in memory.

    A lookup within ``max_bytes`` is broadcast (no shuffle, no skew). A
    larger one is shuffle-joined; keys carrying more than ``fraction`` of
    the rows (found on ``key_sample``, a cheap projection of the large
    side's key) are salted across tasks, and so are rows without a key.
    """
    size = estimated_size_bytes(small)
    if size is not None and size <= max_bytes:
        return big.join(F.broadcast(small), F.col(big_key) == F.col(small_key), how)
    return salted_join(big, small, big_key, small_key, how, hot_keys(key_sample, key_sample.columns[0], fraction), salt_of)
