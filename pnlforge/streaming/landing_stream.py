"""Continuous landing ingest and P&L fact maintenance with Structured Streaming.

Landing rows are read as a file stream. Each micro-batch is applied in
``foreachBatch`` with the batch load's rules; its output goes to its own
``load_epoch=<id>`` partition of each table, written with overwrite, and
the state it is checked against is every earlier epoch. A micro-batch
replayed after a stop therefore rewrites exactly what it wrote before:
no duplicates and no losses. Progress and offsets live in the query's
checkpoint folder.

Files may arrive in any order. Every row is stored with its place in the
load order (arrival time, batch, position); a row that comes before the one
kept so far takes its place, so the tables equal those of a batch load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pnlforge import schemas
from pnlforge.plans.refresh import first_fact, months_touched, read_versions, refresh_fact
from pnlforge.sources.landing_store import apply_load, file_status, init_state, read_state, state_tables


def landing_source(spark: SparkSession, source_dir: str) -> tuple[str, str | None]:
    """Where landing files stream from: the ``landing_batches.parquet`` data set
    when it is a folder of files, else the source folder filtered to that file."""
    path = f"{source_dir.rstrip('/')}/landing_batches.parquet"
    status = file_status(spark, path)
    if status and status.isDirectory():
        return path, None
    return source_dir, "landing_batches*.parquet"


def landing_stream(spark: SparkSession, landing_dir: str, pattern: str | None = "landing_batches*.parquet",
                   max_files: int | None = 100) -> DataFrame:
    """Landing rows as a file stream: Parquet files in ``landing_dir`` (matching ``pattern``).

    At most ``max_files`` new files go into one micro-batch, which bounds
    the work of each batch when a backlog of files is waiting.
    """
    reader = spark.readStream.schema(schemas.LANDING_BATCHES)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing_dir)


def _stream(spark: SparkSession, landing_dir: str, out: str, handler, max_files: int | None = 100,
            pattern: str | None = "landing_batches*.parquet"):
    stream = landing_stream(spark, landing_dir, pattern, max_files=max_files)
    return (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def stream_landing_batches(spark: SparkSession, source_dir: str, landing_dir: str, out: str,
                           pattern: str | None = "landing_batches*.parquet") -> DataFrame:
    """Ingest landing files as a stream; returns the resulting ledger."""
    init_state(spark, source_dir, out)

    def handler(batch: DataFrame, epoch: int) -> None:
        apply_load(spark, batch, epoch, out)

    q = _stream(spark, landing_dir, out, handler, pattern=pattern)
    q.awaitTermination()
    return read_state(spark, out, "ledger")


def stream_pnl_monthly(spark: SparkSession, source_dir: str, landing_dir: str, out: str,
                       pattern: str | None = "landing_batches*.parquet") -> DataFrame:
    """Keep the fact at ``out``/pnl_monthly current while landing files stream in.

    Each micro-batch loads its rows, then stores a new version of the fact
    months it can have changed (new or replaced lines, lines of new journals
    or new CRM matches, months with new rates).
    """
    init_state(spark, source_dir, out)
    fact_path = first_fact(spark, source_dir, out)

    def handler(batch: DataFrame, epoch: int) -> None:
        touched = apply_load(spark, batch, epoch, out)
        tables = state_tables(spark, source_dir, out)
        refresh_fact(tables, months_touched(tables, touched), fact_path, epoch)

    q = _stream(spark, landing_dir, out, handler, pattern=pattern)
    q.awaitTermination()
    return read_versions(spark, fact_path)
