"""Journal reviews: totals per journal, posting lag, unposted backlog,
status conflicts and lines by status."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pnlforge.functions import eur_multiply, month_start, month_text
from pnlforge.operators.joins import broadcast_if_small
from pnlforge.plans.fx import rate_sums
from pnlforge.plans.models import attach_rates, journals_with_status
from pnlforge.schemas import AMOUNT, MONEY


def journal_totals(ledger: DataFrame, journals: DataFrame, rates: DataFrame) -> DataFrame:
    """Per loaded journal (any status, with or without lines): lines and EUR total.

    The rates are first summed per (month, currency), so each line meets one
    rate row; lines are then aggregated per journal before meeting the
    headers, and only the per-journal totals are shuffled to the join.
    """
    rs = rate_sums(rates)
    cond = (month_text("date") == F.col("_fx_month")) & (F.col("currency") == F.col("_fx_currency"))
    lines = ledger.where(F.col("journal_id").isNotNull()).join(broadcast_if_small(rs), cond, "left")
    eur = (F.col("amount").try_cast(AMOUNT) * F.col("_rate_sum")).cast(MONEY)
    per = lines.groupBy("journal_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(eur).cast(MONEY).alias("amount_eur"),
        F.count_if(eur.isNull()).alias("unconverted_count"),
    )
    j = journals.select("journal_id", "status", "posted_at").join(per, "journal_id", "left")
    return j.select(
        "journal_id", "status", "posted_at",
        F.coalesce("line_count", F.lit(0)).cast(T.LongType()).alias("line_count"),
        "amount_eur",
        F.coalesce("unconverted_count", F.lit(0)).cast(T.LongType()).alias("unconverted_count"),
    )


def journal_posting_lag(ledger: DataFrame, journals: DataFrame) -> DataFrame:
    """Days from ledger date to journal posting, by posting month and poster."""
    j = ledger.select("journal_id", "date").join(
        journals.select("journal_id", "posted_by", "posted_at"), "journal_id", "inner"
    ).where(F.col("date").isNotNull() & F.col("posted_at").isNotNull())
    lag = F.datediff(F.to_date("posted_at"), F.col("date"))
    return j.withColumn("_lag", lag).groupBy(
        month_start("posted_at").alias("posted_month"), "posted_by"
    ).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.avg("_lag").cast(T.DoubleType()).alias("avg_lag_days"),
        F.max("_lag").cast(T.IntegerType()).alias("max_lag_days"),
        F.count_if(F.col("_lag") > 31).alias("late_line_count"),
    )


def unposted_backlog_by_month(ledger: DataFrame, journals: DataFrame, rates: DataFrame) -> DataFrame:
    """EUR held in journals not exactly 'posted' (NULL status kept), by month, entity and status."""
    held = journals.where(~F.col("status").eqNullSafe("posted")).select(
        "journal_id", F.col("status").alias("journal_status")
    )
    lines = ledger.join(held, "journal_id", "inner")
    conv = attach_rates(lines, rates)
    return conv.groupBy(
        month_start("date").alias("ledger_month"), "entity_code", "journal_status"
    ).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(eur_multiply("amount", "rate_to_eur")).cast(MONEY).alias("amount_eur"),
    )


def journal_status_conflicts(journals_in_file_order: DataFrame) -> DataFrame:
    """Journals sent more than once with different statuses (NULL is a status)."""
    j = journals_in_file_order.where(F.col("journal_id").isNotNull())
    g = j.groupBy("journal_id").agg(
        F.count(F.lit(1)).alias("header_count"),
        F.count_distinct(F.struct("status")).alias("status_count"),
        F.min_by("status", F.struct("_src_file", "_src_row")).alias("first_status"),
    )
    return g.where(F.col("status_count") >= 2).select(
        "journal_id", "header_count", "status_count", "first_status"
    )


def lines_by_journal_status(ledger: DataFrame, journals: DataFrame,
                            statuses: Sequence[str] = ("unposted", "error")) -> DataFrame:
    """Loaded lines whose journal has one of ``statuses`` (exact match)."""
    js = journals_with_status(journals, statuses).select(
        "journal_id", F.col("status").alias("journal_status")
    )
    return ledger.join(js, "journal_id", "inner").select(
        F.col("id").alias("ledger_id"), "journal_id", "journal_status",
        F.col("date").alias("ledger_date"), "amount",
    )
