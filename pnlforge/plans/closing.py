"""Period-close and planning reports: postings that do not balance, rates that cannot be right,
corrections the load ignores, and how results build up, repeat and shift between months.

Lines are aggregated before anything is compared across months, so windows and self-comparisons
only see one row per group and month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pnlforge.functions import money, month_start, month_text, parse_month, rate4, ratio_half_up
from pnlforge.operators.joins import broadcast_if_small
from pnlforge.plans.models import journals_with_status, lines_of_journals, pl_lines
from pnlforge.schemas import MONEY
from pnlforge.sources.landing import ORDER

CENTS = T.DecimalType(38, 2)


def _sum_if(condition: Column, amount: Column, dtype: T.DecimalType = CENTS) -> Column:
    """Sum of the amounts that meet a condition; other rows and NULL amounts add 0."""
    return F.sum(F.when(condition & amount.isNotNull(), amount).otherwise(F.lit(0))).cast(dtype)


def _net(amount: Column, dtype: T.DecimalType = MONEY) -> Column:
    """Revenue minus expense; NULL amounts and other account types add 0."""
    kind = F.col("account_type")
    return (_sum_if(kind == "Revenue", amount, dtype) - _sum_if(kind == "Expense", amount, dtype)).cast(dtype)


def journal_lines_unbalanced(postings: DataFrame) -> DataFrame:
    """Journals whose debits and credits differ within an entity and currency."""
    amount = money("amount")
    return (
        postings.where(F.col("journal_id").isNotNull()).groupBy("journal_id", "entity_code", "currency")
        .agg(_sum_if(F.col("side") == "D", amount).alias("debit"), _sum_if(F.col("side") == "C", amount).alias("credit"),
             F.count(F.lit(1)).alias("line_count"))
        .where(F.col("debit") != F.col("credit"))
        .select("journal_id", "entity_code", "currency", "debit", "credit",
                (F.col("debit") - F.col("credit")).cast(CENTS).alias("imbalance"), "line_count")
    )


def trial_balance(postings: DataFrame, journals: DataFrame) -> DataFrame:
    """Opening balance, debits, credits and closing balance per entity, account, currency and month."""
    account = ["entity_code", "account_code", "currency"]
    amount = money("amount")
    posted = lines_of_journals(
        postings.where(F.col("date").isNotNull() & F.col("side").isin("D", "C")), journals_with_status(journals))
    months = posted.groupBy(*account, month_start("date").alias("balance_month")).agg(
        _sum_if(F.col("side") == "D", amount).alias("debit"), _sum_if(F.col("side") == "C", amount).alias("credit"))
    earlier = Window.partitionBy(*account).orderBy("balance_month").rowsBetween(Window.unboundedPreceding, -1)
    opening = F.coalesce(F.sum(F.col("debit") - F.col("credit")).over(earlier), F.lit(0)).cast(CENTS)
    return months.withColumn("opening_balance", opening).select(
        *account, "balance_month", "opening_balance", "debit", "credit",
        (F.col("opening_balance") + F.col("debit") - F.col("credit")).cast(CENTS).alias("closing_balance"))


def fx_rate_sanity(rates: DataFrame, max_jump_pct: float = 4.1) -> DataFrame:
    """Rate rows that break a rule, per month and currency: EUR other than 1, not positive, or a jump.

    A jump is measured against the month before. Its lowest and highest positive rate suffice:
    no rate between them lies further away.
    """
    rate = F.col("rate_to_eur")
    dated = rates.where(rate.isNotNull()).withColumn("_month", parse_month("month"))
    before = dated.where(rate > 0).groupBy(
        F.col("currency").alias("_currency"), F.add_months("_month", 1).alias("_next")
    ).agg(F.min(rate).alias("_low"), F.max(rate).alias("_high"))
    joined = dated.join(broadcast_if_small(before),
                        (F.col("currency") == F.col("_currency")) & (F.col("_month") == F.col("_next")), "left")

    def far_from(earlier: str) -> Column:
        return F.abs(rate / F.col(earlier) - 1) * 100 > max_jump_pct

    broken = F.array_compact(F.array(
        F.when((F.col("currency") == "EUR") & (rate != 1), F.lit("eur_not_one")),
        F.when(rate <= 0, F.lit("not_positive")),
        F.when((rate > 0) & (far_from("_low") | far_from("_high")), F.lit("jump")),
    ))
    return joined.select(F.col("month").alias("fx_month"), "currency", F.explode(broken).alias("rule")).groupBy(
        "fx_month", "currency", "rule").agg(F.count(F.lit(1)).alias("rate_count"))


def ignored_line_corrections(versions: DataFrame) -> DataFrame:
    """Lines whose last version has another amount than the first, which the load keeps.

    ``versions`` holds every row of each line with the load-order columns.
    """
    version = F.struct(*ORDER, "amount")
    ends = versions.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("ledger_id")).agg(
        F.min(version).alias("_first"), F.max(version).alias("_last"), F.count(F.lit(1)).alias("version_count"))
    return ends.select("ledger_id", F.col("_first.amount").alias("kept_amount"), F.col("_last.amount").alias("latest_amount"),
                       "version_count").where(~money("kept_amount").eqNullSafe(money("latest_amount")))


def customer_revenue_cohorts(fact: DataFrame) -> DataFrame:
    """Customers and revenue kept in later months, by the month in which customers first brought revenue."""
    earning = (
        fact.where(F.col("salesforce_customer_id").isNotNull() & F.col("pnl_month").isNotNull())
        .groupBy("salesforce_customer_id", "pnl_month").agg(F.sum("revenue_eur").cast(MONEY).alias("_revenue"))
        .where(F.col("_revenue") > 0)
        .withColumn("cohort_month", F.min("pnl_month").over(Window.partitionBy("salesforce_customer_id")))
    )
    cells = earning.groupBy("cohort_month", "pnl_month").agg(
        F.count(F.lit(1)).alias("earning_customers"), F.sum("_revenue").cast(MONEY).alias("revenue_eur"))
    first = F.col("pnl_month") == F.col("cohort_month")
    cohort = Window.partitionBy("cohort_month")
    return cells.withColumns({
        "cohort_customers": F.max(F.when(first, F.col("earning_customers"))).over(cohort),
        "_first_revenue": F.max(F.when(first, F.col("revenue_eur"))).over(cohort),
    }).select(
        "cohort_month", "pnl_month", "cohort_customers", "earning_customers", "revenue_eur",
        ratio_half_up(F.col("revenue_eur"), F.col("_first_revenue"), 1, 100).cast(T.DecimalType(20, 1)).alias("retention_pct"))


def margin_change_drivers(lines: DataFrame) -> DataFrame:
    """Each month's change in margin, split over entities, business units and accounts.

    Every segment's month is also counted as the previous month of the next one, so one
    aggregation brings both together.
    """
    segment = ["entity_id", "business_unit_id", "gl_account_id"]
    revenue = F.sum(F.when(F.col("account_type") == "Revenue", F.col("amount_eur"))).cast(MONEY)
    nets = pl_lines(lines).where(F.col("ledger_date").isNotNull()).groupBy(
        month_start("ledger_date").alias("pnl_month"), *segment
    ).agg(_net(F.col("amount_eur")).alias("_net"), revenue.alias("_revenue"))
    zero, none = F.lit(0).cast(MONEY), F.lit(None).cast(MONEY)
    both = nets.select(*segment, F.explode(F.array(
        F.struct("pnl_month", F.col("_net").alias("net"), zero.alias("previous_net"),
                 F.col("_revenue").alias("revenue"), none.alias("previous_revenue")),
        F.struct(F.add_months("pnl_month", 1).alias("pnl_month"), zero.alias("net"), F.col("_net").alias("previous_net"),
                 none.alias("revenue"), F.col("_revenue").alias("previous_revenue")),
    )).alias("m")).select(*segment, "m.*")
    sums = both.groupBy("pnl_month", *segment).agg(*[
        F.sum(c).cast(MONEY).alias(c) for c in ("net", "previous_net", "revenue", "previous_revenue")])
    totals = sums.groupBy(F.col("pnl_month").alias("_month")).agg(
        F.sum("revenue").alias("_total"), F.sum("previous_revenue").alias("_previous_total")
    ).where((F.col("_total") != 0) & (F.col("_previous_total") != 0))

    def share(net: str, total: str) -> Column:
        return F.col(net).cast("double") / F.col(total).cast("double")

    return sums.join(broadcast_if_small(totals), F.col("pnl_month") == F.col("_month")).select(
        "pnl_month", *segment, F.col("net").alias("net_eur"), F.col("previous_net").alias("previous_net_eur"),
        (100 * (share("net", "_total") - share("previous_net", "_previous_total"))).alias("contribution_pts"))


def pnl_month_development(lines: DataFrame, journals: DataFrame) -> DataFrame:
    """How each ledger month's net grows with the months in which its journals are posted."""
    per_journal = pl_lines(lines).where(F.col("ledger_date").isNotNull()).groupBy(
        "journal_id", month_start("ledger_date").alias("pnl_month")
    ).agg(_net(F.col("amount_eur")).alias("_net"), F.count(F.lit(1)).alias("_lines"))
    posted = journals.where(F.col("posted_at").isNotNull()).select("journal_id", month_start("posted_at").alias("posted_month"))
    months = per_journal.join(posted, "journal_id").groupBy("pnl_month", "posted_month").agg(
        F.sum("_net").cast(MONEY).alias("net_eur"), F.sum("_lines").alias("line_count"))
    so_far = Window.partitionBy("pnl_month").orderBy("posted_month").rowsBetween(Window.unboundedPreceding, 0)
    return months.select(
        "pnl_month", "posted_month", F.months_between("posted_month", "pnl_month").cast("int").alias("months_after"),
        "net_eur", F.sum("net_eur").over(so_far).cast(MONEY).alias("cumulative_net_eur"), "line_count")


def pnl_repaired_rates(ledger: DataFrame, journals: DataFrame, accounts: DataFrame, rates_in_order: DataFrame) -> DataFrame:
    """Net per currency and month as reported, next to the net with one rate a month and gaps filled.

    All lines of a month and currency share their rates, so amounts are summed before converting.
    """
    pl = accounts.where("is_pl_account").select(F.col("account_code").alias("_code"), "account_type")
    lines = ledger.where(F.col("date").isNotNull()).join(broadcast_if_small(pl), F.col("account_code") == F.col("_code"))
    sums = lines_of_journals(lines, journals_with_status(journals)).groupBy(
        month_start("date").alias("pnl_month"), F.col("currency").alias("transaction_currency")
    ).agg(_net(money("amount"), CENTS).alias("_net"), F.count(F.lit(1)).alias("_lines"))
    first = F.min(F.when(F.col("rate_to_eur").isNotNull(), F.struct("_src_file", "_src_row", rate4("rate_to_eur").alias("rate"))))
    rates = rates_in_order.withColumn("_month", parse_month("month")).where(month_text("_month") == F.col("month")).groupBy(
        "_month", F.col("currency").alias("_currency")
    ).agg(F.sum(rate4("rate_to_eur")).alias("_all_rates"), first["rate"].alias("_rate"))
    grid = sums.join(rates, (F.col("pnl_month") == F.col("_month")) & (F.col("transaction_currency") == F.col("_currency")), "full")
    until = Window.partitionBy(F.coalesce("transaction_currency", "_currency")).orderBy(F.coalesce("pnl_month", "_month"))
    filled = grid.withColumn("_filled", F.last("_rate", ignorenulls=True).over(until)).where(F.col("_lines").isNotNull())

    def converted(rate: str) -> Column:
        return F.coalesce(F.col("_net") * F.col(rate), F.lit(0)).cast(MONEY)

    def lines_if(condition: Column) -> Column:
        return F.when(condition, F.col("_lines")).otherwise(F.lit(0)).cast("long")

    return filled.select(
        "pnl_month", "transaction_currency", converted("_all_rates").alias("reported_net_eur"),
        converted("_filled").alias("repaired_net_eur"),
        lines_if(F.col("_rate").isNull() & F.col("_filled").isNotNull()).alias("carried_line_count"),
        lines_if(F.col("_filled").isNull()).alias("unconverted_line_count"))


def pnl_report_pack(fact: DataFrame, territories: DataFrame, units: DataFrame, groups: DataFrame) -> DataFrame:
    """The fact's totals per month by four organisation dimensions and four of their attributes."""
    totals = ["revenue_eur", "expense_eur", "net_eur", "ledger_line_count"]
    ids = ["entity_id", "territory_id", "business_unit_id", "consolidation_group_id"]
    cube = fact.groupBy(*ids, "pnl_month").agg(*[F.sum(c).alias(c) for c in totals])
    for table, key, fact_id, attributes in (
        (territories, "territory", "territory_id", ["region", "country_group"]),
        (units, "business_unit", "business_unit_id", ["unit_type"]),
        (groups, "consolidation_group", "consolidation_group_id", ["group_type"]),
    ):
        members = table.select(F.col(key).alias("_key"), *attributes)
        cube = cube.join(broadcast_if_small(members), F.col(fact_id) == F.col("_key"), "left").drop("_key")
    members = {i.removesuffix("_id"): i for i in ids} | {a: a for a in ("region", "country_group", "unit_type", "group_type")}
    each = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(c).alias("member")) for d, c in members.items()]))
    return cube.select(each.alias("_d"), "pnl_month", *totals).groupBy("_d.dimension", "_d.member", "pnl_month").agg(
        *[F.sum(c).cast(MONEY).alias(c) for c in totals[:3]], F.sum("ledger_line_count").alias("ledger_line_count"))
