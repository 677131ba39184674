"""The line model and the monthly P&L fact.

``posted_lines_eur``: one row per posted ledger line, converted to EUR and
labelled with its account class and CRM customer. ``pnl_monthly``: the P&L
fact by entity, territory, business unit, consolidation group, IX code,
CRM customer and month.

Plan shape: the loaded ledger and journal headers are each shuffled once on
their key (first row per key); the posted-journal join shuffles on
journal_id; the rate and account lookups are broadcast behind a size check
(both are bounded: months x currencies, and the chart of accounts); the
CRM lookup is broadcast when it fits and otherwise shuffle-joined on the
account number, with accounts that carry more than 1% of the lines salted
over several tasks (one customer may hold a large share of all lines).
The fact is one partial+final hash aggregation. ``pnl_monthly_of`` builds it
from the tables with the rates of a month and currency added up beforehand:
landing loads append rates, and a line would else be repeated for each of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pnlforge.functions import amount_if, eur_divide, eur_multiply, money, month_start, month_text, rate4
from pnlforge.operators.joins import broadcast_if_small, skew_aware_join
from pnlforge.schemas import FACT_GRAIN, MONEY
from pnlforge.sources.tables import Sources

POSTED = ("posted",)

LINE_COLUMNS = [
    "ledger_id", "journal_id", "gl_account_id", "customer_account_id", "entity_id", "territory_id",
    "business_unit_id", "consolidation_group_id", "ix_code_id", "salesforce_customer_id",
    "transaction_currency", "account_type", "reporting_group", "ledger_date",
    "amount_original_currency", "rate_to_eur", "amount_eur", "is_pl_account",
    "is_adjustment_entry", "is_manual",
]


def journals_with_status(journals: DataFrame, statuses: Sequence[str] = POSTED) -> DataFrame:
    """Journal headers whose status is one of ``statuses`` (exact, case-sensitive)."""
    return journals.where(F.col("status").isin(list(statuses)))


def lines_of_journals(ledger: DataFrame, journals: DataFrame) -> DataFrame:
    """Ledger lines whose journal is among ``journals`` (inner join on journal_id).

    Journal headers are broadcast when they fit. A journal holds few lines, so a
    shuffled join needs no splitting of keys.
    """
    j = journals.select(F.col("journal_id").alias("_jid"))
    return ledger.join(broadcast_if_small(j), F.col("journal_id") == F.col("_jid")).drop("_jid")


def attach_rates(lines: DataFrame, rates: DataFrame, date_col: str = "date",
                 currency_col: str = "currency") -> DataFrame:
    """Left join each line to every rate row of its 'YYYY-MM' month and currency.

    Exact month only, no fallback. A repeated rate row repeats the line; a
    line without a rate keeps one row with a NULL rate.
    """
    r = rates.withColumnsRenamed({"month": "_fx_month", "currency": "_fx_currency"})
    cond = (month_text(F.col(date_col)) == F.col("_fx_month")) & (
        F.col(currency_col) == F.col("_fx_currency")
    )
    return lines.join(broadcast_if_small(r), cond, "left").drop("_fx_month", "_fx_currency")


def rate_totals(rates: DataFrame) -> DataFrame:
    """One row per month and currency: the sum of its rates as ``rate_to_eur`` and their number as ``rate_count``."""
    return rates.groupBy("month", "currency").agg(
        F.sum(rate4("rate_to_eur")).alias("rate_to_eur"), F.count(F.lit(1)).alias("rate_count"))


def matched_lines(src: Sources, rates: DataFrame, statuses: Sequence[str] = POSTED, with_crm: bool = True) -> DataFrame:
    """Ledger lines of journals with ``statuses``, beside their rates, account class and CRM customer."""
    lines = lines_of_journals(src.ledger, journals_with_status(src.journal_entries, statuses))
    lines = attach_rates(lines, rates)
    acc = src.accounts.select(
        F.col("account_code").alias("_acc_code"), "account_type", "reporting_group", "is_pl_account"
    )
    lines = lines.join(broadcast_if_small(acc), F.col("account_code") == F.col("_acc_code"), "left")
    if not with_crm:
        return lines.withColumn("salesforce_customer_id", F.lit(None).cast("string"))
    crm = src.salesforce_customers.select(
        F.col("account_number").alias("_crm_account"), F.col("id").alias("salesforce_customer_id")
    ).where(F.col("_crm_account").isNotNull())
    return skew_aware_join(lines, crm, "account_number", "_crm_account", "left", src.raw("ledger").select("account_number"), "id")


def posted_lines_eur(src: Sources, quote: str = "multiply", statuses: Sequence[str] = POSTED, with_crm: bool = True) -> DataFrame:
    """One row per posted ledger line in EUR, with account class and CRM customer.

    Without ``with_crm`` no line is matched, nor repeated for several CRM records of its account.

    ``quote='multiply'`` multiplies by the rate as the rate table is
    declared; ``'divide'`` reads it as units per EUR and divides.
    """
    if quote not in ("multiply", "divide"):
        raise ValueError(f"quote must be 'multiply' or 'divide', not {quote!r}")
    lines = matched_lines(src, src.fx_rates, statuses, with_crm)
    convert = eur_multiply if quote == "multiply" else eur_divide
    return lines.select(
        F.col("id").alias("ledger_id"),
        "journal_id",
        F.col("account_code").alias("gl_account_id"),
        F.col("account_number").alias("customer_account_id"),
        F.col("entity_code").alias("entity_id"),
        F.col("territory").alias("territory_id"),
        F.col("business_unit").alias("business_unit_id"),
        F.col("consolidation_group").alias("consolidation_group_id"),
        F.col("ix_code").alias("ix_code_id"),
        "salesforce_customer_id",
        F.col("currency").alias("transaction_currency"),
        "account_type",
        "reporting_group",
        F.col("date").alias("ledger_date"),
        F.col("amount").alias("amount_original_currency"),
        "rate_to_eur",
        convert("amount", "rate_to_eur").alias("amount_eur"),
        "is_pl_account",
        "is_adjustment_entry",
        "is_manual",
    )


def pl_lines(lines: DataFrame) -> DataFrame:
    """P&L lines: is_pl_account true; false and NULL drop out."""
    return lines.where(F.col("is_pl_account"))


def pnl_measures(lines: DataFrame, by: Sequence[str], count_name: str = "ledger_line_count", count: Column | None = None) -> DataFrame:
    """Revenue, expense and net EUR plus a row count (or ``count``) per group; NULL keys form groups.

    Non-matching account types add 0, so a measure is NULL only when every
    term of it is a NULL amount of that type.
    """
    return (
        lines.groupBy(*by)
        .agg(
            F.sum(amount_if("account_type", "Revenue", "amount_eur")).cast(MONEY).alias("revenue_eur"),
            F.sum(amount_if("account_type", "Expense", "amount_eur")).cast(MONEY).alias("expense_eur"),
            (F.count(F.lit(1)) if count is None else count).alias(count_name),
        )
        .withColumn("net_eur", (F.col("revenue_eur") - F.col("expense_eur")).cast(MONEY))
    )


def pnl_monthly(lines: DataFrame) -> DataFrame:
    """The monthly P&L fact from the line model."""
    m = pl_lines(lines).withColumn("pnl_month", month_start("ledger_date"))
    return pnl_measures(m, FACT_GRAIN).select(
        *FACT_GRAIN, "revenue_eur", "expense_eur", "net_eur", "ledger_line_count"
    )


def pnl_monthly_of(src: Sources) -> DataFrame:
    """``pnl_monthly`` over the posted lines of the tables; a line counts once per rate, but is not repeated for it."""
    lines = pl_lines(matched_lines(src, rate_totals(src.fx_rates))).select(
        F.col("entity_code").alias("entity_id"), F.col("territory").alias("territory_id"), F.col("business_unit").alias("business_unit_id"),
        F.col("consolidation_group").alias("consolidation_group_id"), F.col("ix_code").alias("ix_code_id"), "salesforce_customer_id",
        month_start("date").alias("pnl_month"), "account_type", (money("amount") * F.col("rate_to_eur")).cast(MONEY).alias("amount_eur"), "rate_count")
    return pnl_measures(lines, FACT_GRAIN, count=F.sum(F.coalesce("rate_count", F.lit(1)))).select(
        *FACT_GRAIN, "revenue_eur", "expense_eur", "net_eur", "ledger_line_count"
    )
