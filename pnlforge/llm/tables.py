"""Reading corpus tables and keeping intermediate ones in shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlforge.session import checkpoint_root

#: A side with at most this many rows of a few numbers (under 64 MB) is broadcast.
BROADCAST_ROWS = 1_000_000


#: Texts handed to a Python worker at once. Workers stay alive and keep what they once needed.
TEXTS_PER_BATCH = 1_000


def in_short_batches(docs: DataFrame) -> DataFrame:
    """``docs``, with the session set to hand texts to Python in batches that fit beside the executor's heap."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)
    return docs


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the shared checkpoint folder, so lost executors cost no rerun."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def broadcast_rows(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table of narrow rows for broadcast if it has at most ``rows`` rows; else leave the join to the planner."""
    return F.broadcast(df) if df.count() <= rows else df
