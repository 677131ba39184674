"""Declared source tables: column types, keys and text length limits.

The typed tables of the general ledger. Column order is the declared
order; every column is nullable. ``TEXT_LIMITS`` are the VARCHAR sizes of
the source database, enforced by the source-contract check rather than by
the Spark types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, B, I = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType(), T.IntegerType()
DATE, TS = T.DateType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LEDGER = _struct(
    ("id", S), ("journal_id", S), ("account_number", L), ("account_code", S), ("date", DATE),
    ("currency", S), ("amount", D), ("ix_code", D), ("entity_code", S), ("territory", S),
    ("business_unit", S), ("consolidation_group", S), ("is_adjustment_entry", B), ("is_manual", B),
)
JOURNAL_ENTRIES = _struct(
    ("journal_id", S), ("source_system", S), ("posted_by", S), ("status", S), ("posted_at", TS),
)
FX_RATES = _struct(("month", S), ("currency", S), ("rate_to_eur", D))
ACCOUNTS = _struct(
    ("account_code", S), ("account_name", S), ("account_type", S), ("reporting_group", S),
    ("is_pl_account", B),
)
SALESFORCE_CUSTOMERS = _struct(
    ("id", S), ("is_deleted", B), ("account_number", L), ("name", S), ("billing_country", S),
    ("capacity_s", I), ("capacity_m", I), ("capacity_l", I),
)
BUSINESS_CENTRAL_CUSTOMERS = _struct(
    ("id", S), ("account_number", L), ("currency", S), ("country_code", S),
)
ENTITY_CODES = _struct(("entity_code", S), ("description", S), ("created_at", DATE))
TERRITORIES = _struct(("territory", S), ("description", S), ("region", S), ("country_group", S))
BUSINESS_UNITS = _struct(("business_unit", S), ("description", S), ("unit_type", S), ("manager", S))
CONSOLIDATION_GROUPS = _struct(
    ("consolidation_group", S), ("description", S), ("group_type", S), ("lead_entity", S),
)
IX_CODES = _struct(
    ("ix_code", D), ("description", S), ("category", S), ("is_active", B), ("created_date", DATE),
)
LANDING_BATCHES = _struct(("batch_id", L), ("file_name", S), ("received_at", TS), ("payload", S))

SOURCE_EXTRACTS = _struct(("extract_id", L), ("file_name", S), ("received_at", TS), ("payload", S))
JOURNAL_POSTINGS = _struct(
    ("posting_id", S), ("journal_id", S), ("entity_code", S), ("account_code", S), ("date", DATE),
    ("currency", S), ("side", S), ("amount", D),
)

SOURCES: dict[str, T.StructType] = {
    "ledger": LEDGER,
    "journal_entries": JOURNAL_ENTRIES,
    "fx_rates": FX_RATES,
    "accounts": ACCOUNTS,
    "salesforce_customers": SALESFORCE_CUSTOMERS,
    "business_central_global_customers": BUSINESS_CENTRAL_CUSTOMERS,
    "entity_codes": ENTITY_CODES,
    "territories": TERRITORIES,
    "business_units": BUSINESS_UNITS,
    "consolidation_groups": CONSOLIDATION_GROUPS,
    "ix_codes": IX_CODES,
}

# Tables beside those that a landing load fills.
OTHER_TABLES = {"landing_batches": LANDING_BATCHES, "journal_postings": JOURNAL_POSTINGS,
                "source_extracts": SOURCE_EXTRACTS}

# Primary key of each keyed table; fx_rates has none (a keyless append table).
KEYS: dict[str, str | None] = {
    "ledger": "id",
    "journal_entries": "journal_id",
    "fx_rates": None,
    "accounts": "account_code",
    "salesforce_customers": "id",
    "business_central_global_customers": "id",
    "entity_codes": "entity_code",
    "territories": "territory",
    "business_units": "business_unit",
    "consolidation_groups": "consolidation_group",
    "ix_codes": "ix_code",
    "journal_postings": "posting_id",
}

# VARCHAR limits (characters) of the source database, per table and column.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "ledger": {
        "id": 64, "journal_id": 64, "account_code": 16, "currency": 3, "entity_code": 16,
        "territory": 8, "business_unit": 16, "consolidation_group": 16,
    },
    "journal_entries": {"journal_id": 64, "source_system": 32, "posted_by": 32, "status": 16},
    "salesforce_customers": {"id": 64, "billing_country": 2},
    "business_central_global_customers": {"currency": 3, "country_code": 2},
    "fx_rates": {"month": 7, "currency": 3},
}

# The five organisation and intercompany dimensions of a ledger line:
# (ledger column, dimension table).
DIMENSIONS: list[tuple[str, str]] = [
    ("entity_code", "entity_codes"),
    ("territory", "territories"),
    ("business_unit", "business_units"),
    ("consolidation_group", "consolidation_groups"),
    ("ix_code", "ix_codes"),
]

# Money types: amounts carry cents, rates four decimals, EUR amounts six.
AMOUNT = T.DecimalType(20, 2)
RATE = T.DecimalType(20, 4)
MONEY = T.DecimalType(38, 6)
PCT1 = T.DecimalType(10, 1)
PCT2 = T.DecimalType(10, 2)

# Grain of the monthly P&L fact.
FACT_GRAIN = [
    "entity_id", "territory_id", "business_unit_id", "consolidation_group_id",
    "ix_code_id", "salesforce_customer_id", "pnl_month",
]
