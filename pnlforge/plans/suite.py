"""The check suite: every declared check and control as one table of failure counts.

Checks are declared as data: NOT NULL, UNIQUE, relationship and accepted
values per model and column, plus the singular controls. NOT NULL, UNIQUE and
relationship checks of one model share a single scan and aggregate. The result
has one row per check: model, check, column and the number of failing
rows (or values, for uniqueness and accepted values).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pnlforge.operators.checks import check_accepted_values, column_faults
from pnlforge.plans import controls, models, staging
from pnlforge.session import checkpoint_root
from pnlforge.sources.tables import Sources

NOT_NULL = {
    "stg_ledger": ["ledger_id", "journal_id", "gl_account_id", "entity_id", "territory_id",
                   "business_unit_id", "consolidation_group_id", "ix_code_id", "transaction_currency",
                   "ledger_date", "amount_original_currency"],
    "stg_journal_entries": ["journal_id", "journal_status"],
    "stg_accounts": ["account_id", "is_pl_account"],
    "stg_fx_rates": ["fx_month", "currency", "rate_to_eur"],
    "stg_salesforce_customers": ["salesforce_customer_id", "customer_account_id"],
    "stg_business_central_customers": ["business_central_customer_id"],
    "stg_entity_codes": ["entity_id"],
    "stg_territories": ["territory_id"],
    "stg_business_units": ["business_unit_id"],
    "stg_consolidation_groups": ["consolidation_group_id"],
    "stg_ix_codes": ["ix_code_id"],
    "int_ledger_posted_eur": ["ledger_id", "account_type", "ledger_date", "amount_original_currency",
                              "rate_to_eur", "amount_eur", "is_pl_account"],
    "fct_pnl_monthly": ["entity_id", "territory_id", "business_unit_id", "consolidation_group_id",
                        "ix_code_id", "pnl_month", "revenue_eur", "expense_eur", "net_eur",
                        "ledger_line_count"],
}
UNIQUE = {
    "stg_ledger": ["ledger_id"], "stg_journal_entries": ["journal_id"], "stg_accounts": ["account_id"],
    "stg_salesforce_customers": ["salesforce_customer_id", "customer_account_id"],
    "stg_business_central_customers": ["business_central_customer_id"],
    "stg_entity_codes": ["entity_id"], "stg_territories": ["territory_id"],
    "stg_business_units": ["business_unit_id"], "stg_consolidation_groups": ["consolidation_group_id"],
    "stg_ix_codes": ["ix_code_id"], "int_ledger_posted_eur": ["ledger_id"],
}
# (model, column, parent model, parent column)
RELATIONSHIPS = [
    ("stg_ledger", "journal_id", "stg_journal_entries", "journal_id"),
    ("stg_ledger", "gl_account_id", "stg_accounts", "account_id"),
    ("stg_ledger", "entity_id", "stg_entity_codes", "entity_id"),
    ("stg_ledger", "territory_id", "stg_territories", "territory_id"),
    ("stg_ledger", "business_unit_id", "stg_business_units", "business_unit_id"),
    ("stg_ledger", "consolidation_group_id", "stg_consolidation_groups", "consolidation_group_id"),
    ("stg_ledger", "ix_code_id", "stg_ix_codes", "ix_code_id"),
    ("int_ledger_posted_eur", "salesforce_customer_id", "stg_salesforce_customers", "salesforce_customer_id"),
    ("fct_pnl_monthly", "entity_id", "stg_entity_codes", "entity_id"),
    ("fct_pnl_monthly", "territory_id", "stg_territories", "territory_id"),
    ("fct_pnl_monthly", "business_unit_id", "stg_business_units", "business_unit_id"),
    ("fct_pnl_monthly", "consolidation_group_id", "stg_consolidation_groups", "consolidation_group_id"),
    ("fct_pnl_monthly", "ix_code_id", "stg_ix_codes", "ix_code_id"),
    ("fct_pnl_monthly", "salesforce_customer_id", "stg_salesforce_customers", "salesforce_customer_id"),
]
ACCEPTED = [
    ("stg_journal_entries", "journal_status", controls.ACCEPTED_STATUSES),
    ("stg_accounts", "account_type", controls.ACCEPTED_ACCOUNT_TYPES),
]


def staging_models(src: Sources) -> dict[str, DataFrame]:
    """The source tables as given, under the names that models and reports use."""
    return {
        "stg_ledger": staging.stg_ledger(src.raw("ledger")),
        "stg_journal_entries": staging.stg_journal_entries(src.raw("journal_entries")),
        "stg_accounts": staging.stg_accounts(src.accounts),
        "stg_fx_rates": staging.stg_fx_rates(src.fx_rates),
        "stg_salesforce_customers": staging.stg_salesforce_customers(src.salesforce_customers),
        "stg_business_central_customers": staging.stg_business_central_customers(src.business_central_customers),
        "stg_entity_codes": staging.stg_entity_codes(src.raw("entity_codes")),
        "stg_territories": staging.stg_territories(src.raw("territories")),
        "stg_business_units": staging.stg_business_units(src.raw("business_units")),
        "stg_consolidation_groups": staging.stg_consolidation_groups(src.raw("consolidation_groups")),
        "stg_ix_codes": staging.stg_ix_codes(src.raw("ix_codes")),
    }


def build_models(src: Sources, materialize: bool = True) -> dict[str, DataFrame]:
    """The staging models (tables as given, renamed), the line model and the fact.

    With ``materialize`` the line model and the fact are checkpointed to
    the session's checkpoint folder once, and every check reads them from
    there instead of recomputing the joins per check.
    """
    lines = models.posted_lines_eur(src)
    if materialize:
        checkpoint_root(src.spark)
        lines = lines.checkpoint()
    fact = models.pnl_monthly(lines)
    if materialize:
        fact = fact.checkpoint()
    return staging_models(src) | {"int_ledger_posted_eur": lines, "fct_pnl_monthly": fact}


def _row(model: str, check: str, column: str | None, failures) -> DataFrame:
    return failures.select(
        F.lit(model).alias("model"), F.lit(check).alias("check_name"),
        F.lit(column).cast(T.StringType()).alias("column_name"),
        F.col("failures").cast(T.LongType()).alias("failures"),
    )


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failures"))


def column_checks(models_by_name: dict[str, DataFrame], model: str) -> DataFrame:
    """The declared NOT NULL, UNIQUE and relationship checks of one model."""
    references = {col: (parent, field) for child, col, parent, field in RELATIONSHIPS if child == model}
    checks = [("not_null", c, "null_rows") for c in NOT_NULL.get(model, [])]
    checks += [("unique", c, "repeated_values") for c in UNIQUE.get(model, [])]
    checks += [(f"relationships:{parent}", c, "orphan_rows") for c, (parent, _) in references.items()]
    found = column_faults(models_by_name[model], [c for _, c, _ in checks if c not in UNIQUE.get(model, []) and c not in references],
                          UNIQUE.get(model, []), {c: models_by_name[parent].select(field) for c, (parent, field) in references.items()})
    counts = found.agg(*[F.coalesce(F.max(F.when(F.col("column_name") == column, F.col(measure))), F.lit(0)).alias(f"_{n}")
                         for n, (_, column, measure) in enumerate(checks)])
    rows = F.array(*[F.struct(F.lit(check).alias("check_name"), F.lit(column).alias("column_name"), F.col(f"_{n}").alias("failures"))
                     for n, (check, column, _) in enumerate(checks)])
    return counts.select(F.lit(model).alias("model"), F.inline(rows))


def check_suite(src: Sources) -> DataFrame:
    m = build_models(src)
    parts = [column_checks(m, model) for model in NOT_NULL]
    for model, col, values in ACCEPTED:
        parts.append(_row(model, "accepted_values", col, _count(check_accepted_values(m[model], col, values))))
    parts.append(_row("stg_fx_rates", "fx_rates_unique_month_currency", None,
                      _count(controls.fx_duplicate_rates(src.fx_rates))))
    parts.append(_row("int_ledger_posted_eur", "no_fanout", None,
                      _count(controls.posted_lines_fanout(src, m["int_ledger_posted_eur"]))))
    parts.append(_row("fct_pnl_monthly", "reconciles_to_ledger", None,
                      _count(controls.pnl_reconciliation(m["int_ledger_posted_eur"], m["fct_pnl_monthly"]))))
    parts.append(_row("fct_pnl_monthly", "unique_grain", None,
                      _count(controls.fact_grain_duplicates(m["fct_pnl_monthly"]))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)
