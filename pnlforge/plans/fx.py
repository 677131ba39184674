"""Exchange-rate reports: coverage grid, month-over-month changes, FX effect.

The rate table is bounded (months x currencies), so its windows and
lookups are small; the FX-effect report keeps the line side distributed
and broadcasts the per-(month, currency) prior rates behind a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pnlforge.functions import eur_multiply, month_start, parse_month, ratio_half_up, rate4
from pnlforge.operators.joins import broadcast_if_small
from pnlforge.plans.models import pl_lines
from pnlforge.schemas import MONEY, PCT2


def single_rates(rates: DataFrame) -> DataFrame:
    """Per (month, currency): row count and the rate when exactly one non-NULL rate row exists."""
    return rates.groupBy("month", "currency").agg(
        F.count(F.lit(1)).alias("rate_count"),
        F.when(F.count("rate_to_eur") == 1, F.max("rate_to_eur")).alias("rate"),
    )


def fx_rate_changes(rates: DataFrame) -> DataFrame:
    """Month-over-month change of each currency's rate, in percent (2 places)."""
    s = single_rates(rates).withColumn("_d", parse_month("month"))
    prev = s.select(
        F.col("currency").alias("_pc"), F.add_months("_d", 1).alias("_pd"), F.col("rate").alias("_prate")
    ).where(F.col("_pd").isNotNull())
    j = s.join(prev, (F.col("currency") == F.col("_pc")) & (F.col("_d") == F.col("_pd")), "left")
    r, p = rate4("rate"), rate4("_prate")
    change = ratio_half_up(r - p, p, 2, factor=100).try_cast(PCT2)
    return j.select(
        F.col("month").alias("fx_month"), "currency", "rate_count", "rate",
        F.when(F.col("rate").isNotNull() & F.col("_prate").isNotNull(), change).alias("change_pct"),
    )


def fx_coverage_gaps(ledger: DataFrame, rates: DataFrame) -> DataFrame:
    """Month x currency grid from the first to the last ledger month, with rate presence.

    The month bounds are two scalars; the grid is built by exploding a
    month sequence on each currency row, no cross join.
    """
    bounds = ledger.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    currencies = rates.where(F.col("currency").isNotNull()).select("currency").distinct()
    if bounds is None or bounds["lo"] is None:
        return currencies.limit(0).select(
            F.lit(None).cast(T.StringType()).alias("fx_month"), "currency",
            F.lit(0).cast(T.LongType()).alias("rate_count"), F.lit(False).alias("has_rate"),
        )
    months = F.sequence(
        F.trunc(F.lit(bounds["lo"]), "month"), F.trunc(F.lit(bounds["hi"]), "month"),
        F.expr("interval 1 month"),
    )
    grid = currencies.select("currency", F.explode(months).alias("_m")).select(
        "currency", F.date_format("_m", "yyyy-MM").alias("fx_month")
    )
    counts = rates.where(F.col("rate_to_eur").isNotNull()).groupBy(
        F.col("month").alias("fx_month"), "currency"
    ).agg(F.count(F.lit(1)).alias("rate_count"))
    j = grid.join(counts, ["fx_month", "currency"], "left")
    rc = F.coalesce(F.col("rate_count"), F.lit(0)).cast(T.LongType())
    return j.select("fx_month", "currency", rc.alias("rate_count"), (rc > 0).alias("has_rate"))


def fx_impact_constant_currency(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Revenue at this month's rates vs. at the prior month's rate, per currency and month."""
    prior = single_rates(rates).select(
        F.col("month").alias("_pm"), F.col("currency").alias("_pc"), F.col("rate").alias("_prior")
    )
    rev = pl_lines(lines).where(F.col("account_type") == "Revenue").withColumn(
        "pnl_month", month_start("ledger_date")
    )
    key = F.date_format(F.add_months("pnl_month", -1), "yyyy-MM")
    j = rev.join(
        broadcast_if_small(prior),
        (key == F.col("_pm")) & (F.col("transaction_currency") == F.col("_pc")), "left",
    )
    out = j.groupBy("pnl_month", "transaction_currency").agg(
        F.sum("amount_eur").cast(MONEY).alias("revenue_eur"),
        F.sum(eur_multiply("amount_original_currency", "_prior")).cast(MONEY).alias("revenue_prior_rate_eur"),
    )
    return out.withColumn(
        "fx_impact_eur", (F.col("revenue_eur") - F.col("revenue_prior_rate_eur")).cast(MONEY)
    )


def rate_sums(rates: DataFrame) -> DataFrame:
    """Per (month, currency): the sum of its non-NULL rates at four places.

    Summing a line's EUR amount over every matching rate row equals the
    amount times this sum, so joining it keeps one row per line.
    """
    return rates.groupBy(F.col("month").alias("_fx_month"), F.col("currency").alias("_fx_currency")).agg(
        F.sum(rate4("rate_to_eur")).alias("_rate_sum")
    )
