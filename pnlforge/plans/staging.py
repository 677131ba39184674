"""Staging projections: one renaming ``select`` per source table.

They keep the row count and types; the only derived column is the month
date of a rate row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlforge.functions import parse_month


def _rename(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    return df.select(*[F.col(old).alias(new) for new, old in pairs])


def stg_ledger(ledger: DataFrame) -> DataFrame:
    return _rename(ledger, [
        ("ledger_id", "id"), ("journal_id", "journal_id"), ("gl_account_id", "account_code"),
        ("customer_account_id", "account_number"), ("entity_id", "entity_code"),
        ("territory_id", "territory"), ("business_unit_id", "business_unit"),
        ("consolidation_group_id", "consolidation_group"), ("ix_code_id", "ix_code"),
        ("transaction_currency", "currency"), ("ledger_date", "date"),
        ("amount_original_currency", "amount"), ("is_adjustment_entry", "is_adjustment_entry"),
        ("is_manual", "is_manual"),
    ])


def stg_journal_entries(journals: DataFrame) -> DataFrame:
    return _rename(journals, [
        ("journal_id", "journal_id"), ("source_system", "source_system"), ("posted_by", "posted_by"),
        ("journal_status", "status"), ("posted_at", "posted_at"),
    ])


def stg_fx_rates(rates: DataFrame) -> DataFrame:
    return rates.select(
        F.col("month").alias("fx_month"), "currency",
        parse_month("month").alias("fx_month_date"), "rate_to_eur",
    )


def stg_accounts(accounts: DataFrame) -> DataFrame:
    return _rename(accounts, [
        ("account_id", "account_code"), ("account_name", "account_name"),
        ("account_type", "account_type"), ("reporting_group", "reporting_group"),
        ("is_pl_account", "is_pl_account"),
    ])


def stg_salesforce_customers(crm: DataFrame) -> DataFrame:
    return _rename(crm, [
        ("salesforce_customer_id", "id"), ("customer_account_id", "account_number"),
        ("customer_name", "name"), ("billing_country", "billing_country"),
        ("capacity_s", "capacity_s"), ("capacity_m", "capacity_m"), ("capacity_l", "capacity_l"),
        ("is_deleted", "is_deleted"),
    ])


def stg_business_central_customers(erp: DataFrame) -> DataFrame:
    return _rename(erp, [
        ("business_central_customer_id", "id"), ("customer_account_id", "account_number"),
        ("customer_currency", "currency"), ("country_code", "country_code"),
    ])


def stg_entity_codes(df: DataFrame) -> DataFrame:
    return _rename(df, [
        ("entity_id", "entity_code"), ("entity_description", "description"),
        ("entity_created_date", "created_at"),
    ])


def stg_territories(df: DataFrame) -> DataFrame:
    return _rename(df, [
        ("territory_id", "territory"), ("territory_description", "description"),
        ("region", "region"), ("country_group", "country_group"),
    ])


def stg_business_units(df: DataFrame) -> DataFrame:
    return _rename(df, [
        ("business_unit_id", "business_unit"), ("business_unit_description", "description"),
        ("unit_type", "unit_type"), ("manager", "manager"),
    ])


def stg_consolidation_groups(df: DataFrame) -> DataFrame:
    return _rename(df, [
        ("consolidation_group_id", "consolidation_group"), ("lead_entity_id", "lead_entity"),
        ("consolidation_group_description", "description"), ("group_type", "group_type"),
    ])


def stg_ix_codes(df: DataFrame) -> DataFrame:
    return _rename(df, [
        ("ix_code_id", "ix_code"), ("ix_code_description", "description"),
        ("ix_code_category", "category"), ("ix_code_created_date", "created_date"),
        ("is_active", "is_active"),
    ])
