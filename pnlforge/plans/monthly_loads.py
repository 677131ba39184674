"""Load landing batches month by month into tables that each load continues, and log what each load added."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pnlforge.sources.landing_store import EPOCH, load_pending, loaded_batches, row_versions

LOG = ("load_month date, batch_count long, invalid_batch_count long, refused_line_count long, added_line_count long, "
       "known_line_count long, ledger_row_count long")


def _per_load(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy(EPOCH).agg(F.count("*").alias(name))


def load_log(spark: SparkSession, out: str) -> DataFrame:
    """One row per complete load: its month, its batches and what became of their ledger lines."""
    loads = loaded_batches(spark, out).groupBy(EPOCH).agg(
        F.min(F.trunc("received_at", "month")).cast("date").alias("load_month"), F.count("*").alias("batch_count"))
    refused = spark.read.parquet(f"{out}/quarantine")
    staged = spark.read.option("basePath", f"{out}/_staging").parquet(f"{out}/_staging/{EPOCH}=*/ledger")
    # A line that took the place of a later one was known; its first load counts as the one that added it.
    added = row_versions(spark, out, "ledger").where(F.col(EPOCH) >= 0).groupBy("id").agg(F.min(EPOCH).alias(EPOCH))
    for counts in (
        _per_load(refused.where("reason = 'invalid_json'"), "invalid_batch_count"),
        _per_load(refused.where("table_name = 'ledger'"), "refused_line_count"),
        _per_load(added, "added_line_count"), _per_load(staged.where("reason is null"), "accepted"),
    ):
        loads = loads.join(F.broadcast(counts), EPOCH, "left")  # one row per load
    first = row_versions(spark, out, "ledger", 0).count()
    return loads.na.fill(0).withColumns({
        "known_line_count": F.col("accepted") - F.col("added_line_count"),
        "ledger_row_count": F.lit(first) + F.sum("added_line_count").over(Window.orderBy(EPOCH)),
    }).select(*[c.split()[0] for c in LOG.split(", ")])


def load_by_month(spark: SparkSession, source_dir: str, batches: DataFrame, out: str) -> DataFrame:
    """One load into ``out`` per calendar month in which batches arrived, earliest first; returns the log, stored in ``out``/load_log.

    Batches that ``out`` already holds are left alone, so a run that is repeated or goes on after
    a stop adds nothing twice. Late batches of an earlier month become a load of their own.
    """
    month = F.trunc("received_at", "month")
    for row in batches.select(month.alias("month")).distinct().orderBy("month").collect():  # bounded by the calendar
        load_pending(spark, source_dir, batches.where(month.eqNullSafe(F.lit(row.month))), out)
    last = loaded_batches(spark, out)
    if last is None:
        return spark.createDataFrame([], LOG)
    path = f"{out}/load_log/after={last.agg(F.max(EPOCH)).first()[0]}"
    load_log(spark, out).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
