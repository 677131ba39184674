"""Keyed loads: first row per key in input order.

A source table is "loaded" the way a keyed database insert would load it:
rows with a NULL key are skipped, and for each key the first row in file
order is kept while later rows with that key are ignored, even when their
values differ. Input order is carried by two columns, the source file and
the row position inside it, taken from Parquet's hidden ``_metadata``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER_COLS = ("_src_file", "_src_row")


def with_file_order(df: DataFrame) -> DataFrame:
    """Add the file path and row index of each row of a file-based scan."""
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("_src_file"),
        F.col("_metadata.row_index").alias("_src_row"),
    )


def first_row_per_key(
    df: DataFrame, key: str | Sequence[str], order: Sequence[str | Column] = ORDER_COLS
) -> DataFrame:
    """Keep, per non-NULL key, the first row in ``order``; drop NULL keys.

    One shuffle on the key. Keys are near-unique in the ledger and journals,
    so no partition holds a hot key; Spark also pushes a partial group limit
    below the exchange for this row_number filter.
    """
    keys = [key] if isinstance(key, str) else list(key)
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.where(not_null)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def last_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], null_keys: Sequence[str] = ()) -> DataFrame:
    """Keep, per key, the last row in ``order``; drop rows whose key is NULL, but for the columns in ``null_keys``."""
    given = df.where(" and ".join(f"`{k}` is not null" for k in keys if k not in null_keys))
    w = Window.partitionBy(*keys).orderBy(*[F.desc(c) for c in order])
    return given.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def drop_order(df: DataFrame) -> DataFrame:
    return df.drop(*ORDER_COLS)
