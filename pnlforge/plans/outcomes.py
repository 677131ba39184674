"""Account for every ledger row received: reported in the P&L, counted several times, or left out and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pnlforge.functions import month_start
from pnlforge.operators.joins import broadcast_if_small
from pnlforge.operators.keyed import ORDER_COLS
from pnlforge.plans.models import posted_lines_eur
from pnlforge.schemas import MONEY
from pnlforge.sources.tables import Sources


def classified_rows(src: Sources) -> DataFrame:
    """Every ledger row with its ``outcome`` and the ``net_eur`` that it brings to the P&L.

    The first that fits: no_id, repeated, no_journal, not_posted, not_pnl, unconverted, multiplied, reported.
    """
    rows = src.raw_in_file_order("ledger")
    number = F.row_number().over(Window.partitionBy("id").orderBy(*ORDER_COLS))
    rows = rows.where("id is not null").withColumn("_nth", number).unionByName(rows.where("id is null"), allowMissingColumns=True).drop(*ORDER_COLS)
    journals = src.journal_entries.select(F.col("journal_id").alias("_journal"), F.coalesce("status", F.lit("")).alias("_status"))
    in_pnl = F.col("is_pl_account") & F.col("account_type").isin("Revenue", "Expense")
    signed = F.when(F.col("account_type") == "Expense", -F.col("amount_eur")).otherwise(F.col("amount_eur"))
    lines = posted_lines_eur(src).groupBy(F.col("ledger_id").alias("_line")).agg(
        F.max(F.coalesce(in_pnl, F.lit(False))).alias("_pnl"), F.count("amount_eur").alias("_amounts"), F.sum(F.when(in_pnl, signed)).alias("_net"))
    found = rows.join(broadcast_if_small(journals), F.col("journal_id") == F.col("_journal"), "left").join(lines, F.col("id") == F.col("_line"), "left")
    outcome = (
        F.when(F.col("id").isNull(), "no_id").when(F.col("_nth") > 1, "repeated").when(F.col("_status").isNull(), "no_journal")
        .when(F.col("_status") != "posted", "not_posted").when(~F.coalesce("_pnl", F.lit(False)), "not_pnl").when(F.col("_amounts") == 0, "unconverted")
        .when(F.col("_amounts") > 1, "multiplied").otherwise("reported"))
    counted = F.when(F.col("outcome").isin("multiplied", "reported"), F.coalesce("_net", F.lit(0))).otherwise(F.lit(0))
    return found.withColumn("outcome", outcome).withColumn("net_eur", counted.cast(MONEY)).drop("_nth", "_journal", "_status", "_line", "_pnl", "_amounts", "_net")


def ledger_row_outcomes(src: Sources, out: str) -> DataFrame:
    """Rows and net EUR per month, entity and outcome; rows not simply reported are set aside in ``out``/set_aside."""
    classified_rows(src).write.parquet(f"{out}/rows")
    rows = src.spark.read.parquet(f"{out}/rows")
    rows.where("outcome <> 'reported'").write.parquet(f"{out}/set_aside")
    return rows.groupBy(month_start("date").alias("ledger_month"), F.col("entity_code").alias("entity_id"), "outcome").agg(
        F.count("*").alias("row_count"), F.sum("net_eur").cast(MONEY).alias("net_eur"))
