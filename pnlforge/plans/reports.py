"""Reports over the monthly P&L fact (and, for drill-downs, the line model).

Margins are ratios of sums, never averages of row margins. Sums skip NULLs
and are NULL without a non-NULL term. Reports that rank or total over the
members of a dimension work on the aggregated members, whose number is
bounded by the dimension, not by the data; customer-level rankings use a
distributed top-k (``orderBy().limit()``, or a per-group limit).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pnlforge.functions import month_start, pct, ratio_half_up, sum_or_null
from pnlforge.operators.joins import broadcast_if_small
from pnlforge.plans.models import pl_lines, pnl_measures
from pnlforge.schemas import MONEY, PCT1

SUMS = ("revenue_eur", "expense_eur", "net_eur")
PIVOT_TERRITORIES = ("CZ", "DE", "FR", "GB", "US", "ES", "NL")


def _sums(cols: Sequence[str] = SUMS) -> list[Column]:
    return [sum_or_null(c).alias(c) for c in cols]


def margin(net: str = "net_eur", revenue: str = "revenue_eur") -> Column:
    """100 x net / revenue, half-up to 1 place; NULL when revenue is 0 or NULL."""
    return pct(F.col(net), F.col(revenue))


def rank_desc(col: str, partition: Sequence[str] = ()) -> Column:
    """Rank by ``col`` descending, NULL last; ties share the lower rank (1, 2, 2, 4)."""
    return F.rank().over(Window.partitionBy(*partition).orderBy(F.col(col).desc_nulls_last()))


def pnl_headline(fact: DataFrame) -> DataFrame:
    """One row: fact rows, month range and count, revenue, expense, net, margin."""
    return fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.min("pnl_month").alias("first_month"),
        F.max("pnl_month").alias("last_month"),
        F.count_distinct("pnl_month").alias("month_count"),
        *_sums(),
    ).withColumn("margin_pct", margin())


def pnl_monthly_trend(fact: DataFrame) -> DataFrame:
    """Revenue, expense, net, margin and ledger lines per month."""
    return (
        fact.groupBy("pnl_month")
        .agg(*_sums(), F.sum("ledger_line_count").alias("ledger_lines"))
        .select("pnl_month", *SUMS, margin().alias("margin_pct"), "ledger_lines")
    )


def pnl_by(fact: DataFrame, dim: str, extra: Sequence[Column] = ()) -> DataFrame:
    """P&L, margin and net rank per member of ``dim`` (NULL is a member)."""
    agg = fact.groupBy(dim).agg(*_sums(), *extra)
    return agg.withColumn("margin_pct", margin()).withColumn(
        "net_rank", rank_desc("net_eur").cast(T.IntegerType())
    )


def pnl_by_entity(fact: DataFrame) -> DataFrame:
    return pnl_by(fact, "entity_id").select("entity_id", *SUMS, "margin_pct", "net_rank")


def pnl_by_territory(fact: DataFrame) -> DataFrame:
    return pnl_by(fact, "territory_id").select("territory_id", *SUMS, "margin_pct", "net_rank")


def pnl_by_business_unit(fact: DataFrame) -> DataFrame:
    return pnl_by(fact, "business_unit_id").select(
        "business_unit_id", *SUMS, "margin_pct", "net_rank",
        pct(F.col("expense_eur"), F.col("revenue_eur")).alias("expense_ratio_pct"),
    )


def pnl_by_consolidation_group(fact: DataFrame) -> DataFrame:
    return pnl_by(fact, "consolidation_group_id").select(
        "consolidation_group_id", *SUMS, "margin_pct", "net_rank"
    )


def pnl_by_ix_code(fact: DataFrame) -> DataFrame:
    return pnl_by(fact, "ix_code_id", [F.count(F.lit(1)).alias("fact_rows")]).select(
        "ix_code_id", *SUMS, "margin_pct", "net_rank", "fact_rows"
    )


def pnl_pivot(fact: DataFrame, row: str = "entity_id", col: str = "territory_id",
              values: Sequence[str] = PIVOT_TERRITORIES, measure: str = "net_eur") -> DataFrame:
    """Matrix of summed ``measure``: one row per ``row`` member, one column per value."""
    out = fact.groupBy(row).pivot(col, list(values)).agg(sum_or_null(measure))
    return out.select(row, *[F.col(v).cast(MONEY).alias(v) for v in values])


def grain_profile(fact: DataFrame) -> DataFrame:
    """Fact rows by the number of ledger lines they hold, with their share."""
    counts = fact.groupBy("ledger_line_count").agg(F.count(F.lit(1)).alias("fact_rows"))
    total = F.sum("fact_rows").over(Window.partitionBy())
    return counts.select(
        "ledger_line_count", "fact_rows", pct(F.col("fact_rows"), total).alias("share_pct")
    )


def crm_coverage(fact: DataFrame) -> DataFrame:
    """Matched vs unmatched to a CRM customer: rows, revenue, share, customers."""
    sides = fact.groupBy(F.col("salesforce_customer_id").isNotNull().alias("is_matched")).agg(
        F.count(F.lit(1)).alias("fact_rows"),
        sum_or_null("revenue_eur").alias("revenue_eur"),
        F.count_distinct("salesforce_customer_id").alias("distinct_customers"),
    )
    total = F.sum("revenue_eur").over(Window.partitionBy())
    return sides.select(
        "is_matched", "fact_rows", "revenue_eur",
        pct(F.col("revenue_eur"), total).alias("revenue_share_pct"), "distinct_customers",
    )


def customer_totals(fact: DataFrame) -> DataFrame:
    """Per non-NULL CRM customer: revenue, expense, net, fact rows, last month."""
    return (
        fact.where(F.col("salesforce_customer_id").isNotNull())
        .groupBy("salesforce_customer_id")
        .agg(*_sums(), F.count(F.lit(1)).alias("fact_rows"), F.max("pnl_month").alias("last_month"))
    )


def top_customers(fact: DataFrame, crm: DataFrame, k: int = 10) -> DataFrame:
    """The k CRM customers with the highest net, with CRM name and country.

    Grouped by CRM id (names repeat). The top-k is taken per partition and
    merged (TakeOrderedAndProject); only those k rows meet the CRM table,
    as the broadcast side of the label join.
    """
    top = (
        customer_totals(fact)
        .orderBy(F.col("net_eur").desc_nulls_last(), F.col("salesforce_customer_id").asc())
        .limit(k)
    )
    labels = crm.select(
        F.col("id").alias("salesforce_customer_id"), F.col("name").alias("customer_name"),
        "billing_country",
    )
    joined = labels.join(F.broadcast(top), "salesforce_customer_id", "inner")
    w = Window.orderBy(F.col("net_eur").desc_nulls_last(), F.col("salesforce_customer_id").asc())
    return joined.select(
        F.row_number().over(w).cast(T.IntegerType()).alias("rank"),
        "salesforce_customer_id", "customer_name", "billing_country", "revenue_eur", "net_eur",
        "fact_rows",
    )


def customer_concentration(fact: DataFrame) -> DataFrame:
    """Top customer's share of matched revenue and mean revenue per matched row."""
    per = (
        fact.where(F.col("salesforce_customer_id").isNotNull())
        .groupBy("salesforce_customer_id")
        .agg(sum_or_null("revenue_eur").alias("rev"), F.count(F.lit(1)).alias("n"))
    )
    ranked = per.withColumn(
        "_order", F.when(F.col("rev").isNotNull(), F.struct((-F.col("rev")).alias("r"), F.col("salesforce_customer_id").alias("i")))
    )
    one = ranked.agg(
        sum_or_null("rev").alias("matched_revenue_eur"),
        F.sum("n").alias("matched_rows"),
        F.min_by("salesforce_customer_id", "_order").alias("top_customer_id"),
        F.max("rev").alias("top_revenue"),
    )
    return one.select(
        "matched_revenue_eur",
        "top_customer_id",
        pct(F.col("top_revenue"), F.col("matched_revenue_eur")).alias("top_customer_share_pct"),
        ratio_half_up(F.col("matched_revenue_eur"), F.col("matched_rows"), 2)
        .cast(T.DecimalType(38, 2)).alias("mean_revenue_per_row_eur"),
    )


def pnl_month_over_month(fact: DataFrame) -> DataFrame:
    """Change in net and margin from the calendar month before; peak and trough months."""
    trend = pnl_monthly_trend(fact).select("pnl_month", "net_eur", "margin_pct")
    w = Window.orderBy("pnl_month")
    prev_month = F.lag("pnl_month").over(w)
    adjacent = prev_month == F.add_months(F.col("pnl_month"), -1)
    prev_net = F.when(adjacent, F.lag("net_eur").over(w))
    prev_margin = F.when(adjacent, F.lag("margin_pct").over(w))
    all_rows = Window.partitionBy()
    return trend.select(
        "pnl_month", "net_eur", "margin_pct",
        (F.col("net_eur") - prev_net).cast(MONEY).alias("net_change_eur"),
        (F.col("margin_pct") - prev_margin).cast(PCT1).alias("margin_change_pts"),
        F.coalesce(F.col("net_eur") == F.max("net_eur").over(all_rows), F.lit(False)).alias("is_peak"),
        F.coalesce(F.col("net_eur") == F.min("net_eur").over(all_rows), F.lit(False)).alias("is_trough"),
    )


def margin_gap(fact: DataFrame, dim: str = "territory_id") -> DataFrame:
    """Each member's margin minus the overall margin, in points.

    The gap is 100 x (member net / member revenue - total net / total
    revenue), taken from ratios carried to 14 places before the final
    half-up rounding to one place.
    """
    by = fact.groupBy(dim).agg(sum_or_null("revenue_eur").alias("rev"), sum_or_null("net_eur").alias("net"))
    allw = Window.partitionBy()
    tot_rev = F.sum("rev").over(allw)
    tot_net = F.sum("net").over(allw)
    by = by.withColumn("tot_rev", tot_rev).withColumn("tot_net", tot_net)

    def ratio(n: str, d: str) -> Column:
        hp = T.DecimalType(24, 6)
        return F.when(F.col(d) != 0, F.col(n).cast(hp) / F.col(d).cast(hp))

    gap = (ratio("net", "rev") - ratio("tot_net", "tot_rev")) * F.lit(100)
    return by.select(
        dim,
        pct(F.col("net"), F.col("rev")).alias("margin_pct"),
        pct(F.col("tot_net"), F.col("tot_rev")).alias("overall_margin_pct"),
        F.round(gap, 1).try_cast(PCT1).alias("gap_pts"),
    )


def pnl_drilldown(lines: DataFrame, by: Sequence[str], month: bool = True,
                  count_name: str = "line_count") -> DataFrame:
    """P&L from the line model by columns the fact leaves out (P&L lines only)."""
    m = pl_lines(lines)
    keys = list(by)
    if month:
        m = m.withColumn("pnl_month", month_start("ledger_date"))
        keys.append("pnl_month")
    return pnl_measures(m, keys, count_name).select(*keys, *SUMS, count_name)


def pnl_monthly_by_entity_territory(fact: DataFrame) -> DataFrame:
    return fact.groupBy("pnl_month", "entity_id", "territory_id").agg(*_sums())


def pnl_ytd_cumulative(fact: DataFrame) -> DataFrame:
    """Monthly net and year-to-date cumulative net per entity."""
    monthly = fact.groupBy("entity_id", "pnl_month").agg(sum_or_null("net_eur").alias("net_eur"))
    w = (
        Window.partitionBy("entity_id", F.year("pnl_month")).orderBy("pnl_month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return monthly.select("entity_id", "pnl_month", "net_eur", F.sum("net_eur").over(w).cast(MONEY).alias("ytd_net_eur"))


def _month_index(c: str) -> Column:
    return F.year(c) * 12 + F.month(c)


def pnl_rolling_three_month(fact: DataFrame) -> DataFrame:
    """Revenue and net over this and the two calendar months before, per territory."""
    monthly = fact.groupBy("territory_id", "pnl_month").agg(
        sum_or_null("revenue_eur").alias("rev"), sum_or_null("net_eur").alias("net")
    ).withColumn("_m", _month_index("pnl_month"))
    w = Window.partitionBy("territory_id").orderBy("_m").rangeBetween(-2, 0)
    return monthly.select(
        "territory_id", "pnl_month",
        F.sum("rev").over(w).cast(MONEY).alias("rolling_revenue_eur"),
        F.sum("net").over(w).cast(MONEY).alias("rolling_net_eur"),
        F.count(F.lit(1)).over(w).cast(T.IntegerType()).alias("months_present"),
    )


def pnl_rollup_subtotals(fact: DataFrame) -> DataFrame:
    """Subtotals by entity-territory-unit (0), entity-territory (1), entity (2), total (3)."""
    out = fact.rollup("entity_id", "territory_id", "business_unit_id").agg(
        *_sums(), F.grouping_id().alias("_gid")
    )
    level = (
        F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3)
    )
    return out.select(
        "entity_id", "territory_id", "business_unit_id",
        level.cast(T.IntegerType()).alias("grouping_level"), *SUMS,
    )


def manual_adjustment_share(lines: DataFrame) -> DataFrame:
    """Manual and adjustment lines in the P&L per entity and month."""
    m = pl_lines(lines).withColumn("pnl_month", month_start("ledger_date"))
    manual = F.col("is_manual") == F.lit(True)
    t = F.col("account_type")
    rev = F.when(manual, F.when(t == "Revenue", F.col("amount_eur")).otherwise(F.lit(0).cast(MONEY)))
    exp = F.when(manual, F.when(t == "Expense", F.col("amount_eur")).otherwise(F.lit(0).cast(MONEY)))
    out = m.groupBy("entity_id", "pnl_month").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(manual).alias("manual_line_count"),
        F.count_if(F.col("is_adjustment_entry") == F.lit(True)).alias("adjustment_line_count"),
        (F.sum(rev) - F.sum(exp)).cast(MONEY).alias("manual_net_eur"),
    )
    return out.withColumn("manual_share_pct", pct(F.col("manual_line_count"), F.col("line_count")))


def currency_exposure_monthly(lines: DataFrame) -> DataFrame:
    """P&L revenue and expense per currency and month, original and EUR."""
    m = pl_lines(lines).withColumn("pnl_month", month_start("ledger_date"))
    t = F.col("account_type")
    orig = F.col("amount_original_currency").try_cast(T.DecimalType(20, 2))
    d2 = T.DecimalType(38, 2)
    return m.groupBy("pnl_month", "transaction_currency").agg(
        F.sum(F.when(t == "Revenue", orig)).cast(d2).alias("revenue_original"),
        F.sum(F.when(t == "Expense", orig)).cast(d2).alias("expense_original"),
        F.sum(F.when(t == "Revenue", F.col("amount_eur"))).cast(MONEY).alias("revenue_eur"),
        F.sum(F.when(t == "Expense", F.col("amount_eur"))).cast(MONEY).alias("expense_eur"),
        F.count(F.lit(1)).alias("line_count"),
    )


def balance_sheet_activity(lines: DataFrame) -> DataFrame:
    """Posted balance-sheet movements per GL account and month."""
    m = lines.where(F.col("is_pl_account") == F.lit(False)).withColumn(
        "pnl_month", month_start("ledger_date")
    )
    return m.groupBy("gl_account_id", "pnl_month").agg(
        F.count(F.lit(1)).alias("line_count"),
        sum_or_null("amount_eur").alias("amount_eur"),
        F.count_if(F.col("amount_eur").isNull()).alias("unconverted_count"),
    )


def ix_category_by_group(fact: DataFrame, ix_codes: DataFrame) -> DataFrame:
    """P&L by consolidation group and IX code category."""
    cats = ix_codes.select(F.col("ix_code").alias("_ix"), "category").where(F.col("_ix").isNotNull())
    j = fact.join(broadcast_if_small(cats), F.col("ix_code_id") == F.col("_ix"), "left")
    return j.groupBy("consolidation_group_id", "category").agg(
        *_sums(), F.count(F.lit(1)).alias("fact_rows")
    )


def inactive_ix_code_usage(fact: DataFrame, ix_codes: DataFrame) -> DataFrame:
    """P&L booked on IX codes marked inactive."""
    inactive = ix_codes.where(F.col("is_active") == F.lit(False)).select(F.col("ix_code").alias("_ix")).distinct()
    j = fact.join(broadcast_if_small(inactive), F.col("ix_code_id") == F.col("_ix"), "left_semi")
    return j.groupBy("ix_code_id", "pnl_month").agg(
        F.sum("ledger_line_count").alias("ledger_lines"), sum_or_null("net_eur").alias("net_eur")
    )


def customer_monthly_top3(fact: DataFrame, k: int = 3) -> DataFrame:
    """The k CRM customers with the most revenue per territory and month.

    The per-group row_number filter becomes a group limit that Spark also
    applies before the shuffle, so each group ships at most k rows per task.
    """
    per = (
        fact.where(F.col("salesforce_customer_id").isNotNull())
        .groupBy("territory_id", "pnl_month", "salesforce_customer_id")
        .agg(sum_or_null("revenue_eur").alias("revenue_eur"))
        .where(F.col("revenue_eur").isNotNull())
    )
    w = Window.partitionBy("territory_id", "pnl_month").orderBy(
        F.col("revenue_eur").desc(), F.col("salesforce_customer_id").asc()
    )
    return (
        per.withColumn("rank", F.row_number().over(w).cast(T.IntegerType()))
        .where(F.col("rank") <= k)
        .select("territory_id", "pnl_month", "rank", "salesforce_customer_id", "revenue_eur")
    )


def customer_activity_changes(fact: DataFrame) -> DataFrame:
    """Active, new and lost CRM customers per month present in the fact.

    Works on distinct (customer, month) pairs: the window per customer
    holds at most one row per month, however hot the customer is. The NULL
    month has no place in time: its customers are new there, none are lost
    to it, and it does not count as an earlier month of any other.
    """
    months = fact.select("pnl_month").distinct()
    pairs = (
        fact.where(F.col("salesforce_customer_id").isNotNull())
        .select("salesforce_customer_id", "pnl_month").distinct()
    )
    w = Window.partitionBy("salesforce_customer_id").orderBy("pnl_month")
    p = pairs.select(
        "pnl_month",
        F.lag("pnl_month").over(w).alias("_prev"),
        F.lead("pnl_month").over(w).alias("_next"),
    )
    active = p.groupBy("pnl_month").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count_if(F.col("_prev").isNull()).alias("new_customers"),
    )
    lost = (
        p.where(F.col("pnl_month").isNotNull())
        .where(F.col("_next").isNull() | (F.col("_next") != F.add_months("pnl_month", 1)))
        .select(F.add_months("pnl_month", 1).alias("pnl_month"))
        .groupBy("pnl_month").agg(F.count(F.lit(1)).alias("lost_customers"))
    )
    active = active.withColumnRenamed("pnl_month", "_month")
    return months.join(active, F.col("pnl_month").eqNullSafe(F.col("_month")), "left").join(lost, "pnl_month", "left").select(
        "pnl_month",
        F.coalesce("active_customers", F.lit(0)).cast(T.LongType()).alias("active_customers"),
        F.coalesce("new_customers", F.lit(0)).cast(T.LongType()).alias("new_customers"),
        F.coalesce("lost_customers", F.lit(0)).cast(T.LongType()).alias("lost_customers"),
    )


def deleted_customer_revenue(fact: DataFrame, crm: DataFrame) -> DataFrame:
    """P&L still booked to CRM customers marked deleted."""
    deleted = crm.where(F.col("is_deleted") == F.lit(True)).select(
        F.col("id").alias("salesforce_customer_id")
    ).distinct()
    return customer_totals(fact).join(deleted, "salesforce_customer_id", "left_semi").select(
        "salesforce_customer_id", *SUMS, "fact_rows", "last_month"
    )


def revenue_per_capacity(fact: DataFrame, crm: DataFrame) -> DataFrame:
    """Revenue per room of CRM capacity for each customer with P&L activity."""
    rev = (
        fact.where(F.col("salesforce_customer_id").isNotNull())
        .groupBy("salesforce_customer_id").agg(sum_or_null("revenue_eur").alias("revenue_eur"))
    )
    parts = [F.col("capacity_s"), F.col("capacity_m"), F.col("capacity_l")]
    all_null = parts[0].isNull() & parts[1].isNull() & parts[2].isNull()
    total = F.when(~all_null, sum((F.coalesce(p, F.lit(0)) for p in parts[1:]), F.coalesce(parts[0], F.lit(0))))
    cap = crm.select(
        F.col("id").alias("salesforce_customer_id"), "is_deleted",
        total.cast(T.IntegerType()).alias("total_capacity"),
    )
    j = rev.join(cap, "salesforce_customer_id", "left")
    return j.select(
        "salesforce_customer_id", "is_deleted", "revenue_eur", "total_capacity",
        ratio_half_up(F.col("revenue_eur"), F.col("total_capacity"), 2)
        .cast(T.DecimalType(38, 2)).alias("revenue_per_room_eur"),
    )


def pnl_by_customer_country(fact: DataFrame, crm: DataFrame) -> DataFrame:
    """P&L and margin by the CRM billing country; customers pre-aggregated before the join."""
    per = fact.groupBy("salesforce_customer_id").agg(
        *_sums(), F.count(F.lit(1)).alias("fact_rows")
    )
    countries = crm.select(F.col("id").alias("_cid"), "billing_country")
    j = per.join(countries, F.col("salesforce_customer_id") == F.col("_cid"), "left")
    return j.groupBy("billing_country").agg(
        *_sums(), F.sum("fact_rows").alias("fact_rows")
    ).select("billing_country", *SUMS, margin().alias("margin_pct"), "fact_rows")
