"""Small source folders built by the tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import tempfile

from pnlforge import schemas

D = dt.date
TS = dt.datetime

ACCOUNTS = [
    ("4000", "Room revenue", "Revenue", "Revenue", True),
    ("4001", "Subscription revenue", "Revenue", "Revenue", True),
    ("5000", "Operating expense", "Expense", "Expenses", True),
    ("1000", "Bank and cash", "Asset", "Balance Sheet", False),
    ("2000", "Trade payables", "Liability", "Balance Sheet", False),
]


def line(lid, journal, customer, account, date, currency, amount):
    return (lid, journal, customer, account, date, currency, amount, 1.74, "ENT1", "CZ", "BU1", "GroupA", False, False)


def golden_tables() -> dict[str, list[tuple]]:
    """A nine-line ledger with known results (made-up rows)."""
    return {
        "ledger": [
            line("L1", "J1", 10001, "4000", D(2026, 2, 1), "EUR", 100.0),
            line("L2", "J1", 10001, "4001", D(2026, 2, 28), "USD", 200.0),
            line("L3", "J1", 10001, "5000", D(2026, 2, 15), "EUR", 50.0),
            line("L4", "J1", 10001, "1000", D(2026, 2, 15), "EUR", 999.0),
            line("L5", "J2", 10001, "4000", D(2026, 2, 15), "EUR", 777.0),
            line("L6", "J3", 10001, "4000", D(2026, 2, 15), "EUR", 888.0),
            line("L7", "J1", 10002, "5000", D(2026, 3, 1), "USD", 100.0),
            line("L8", "J1", 12001, "4000", D(2026, 3, 10), "JPY", 1600.0),
            line("L9", "J1", 12002, "4000", D(2026, 3, 31), "USD", 10.0),
        ],
        "journal_entries": [
            ("J1", "BC", "system", "posted", TS(2026, 3, 31, 12)),
            ("J2", "BC", "user", "unposted", TS(2026, 3, 31, 12)),
            ("J3", "BC", "api", "error", TS(2026, 3, 31, 12)),
        ],
        "fx_rates": [("2026-02", "EUR", 1.0), ("2026-02", "USD", 1.08), ("2026-03", "USD", 1.10),
                     ("2026-03", "JPY", 160.0)],
        "accounts": list(ACCOUNTS),
        "salesforce_customers": [
            ("SF1", False, 10001, "Hotel One", "CZ", 10, 20, 30),
            ("SF2", True, 10002, "Hotel Two", "DE", None, None, None),
        ],
        "business_central_global_customers": [
            ("6f1c2a52-0b7e-4a8c-9d3e-1f2a3b4c5d6e", 10001, "EUR", "CZ"),
            ("7a2d3b63-1c8f-4b9d-8e4f-2a3b4c5d6e7f", 10002, "EUR", "AT"),
            ("8b3e4c74-2d9a-4cae-9f5a-3b4c5d6e7f80", 12001, "JPY", "JP"),
            ("9c4f5d85-3eab-4dbf-8a6b-4c5d6e7f8091", 12001, "JPY", "JP"),
            ("AD5A6E96-4FBC-4EC0-9B7C-5D6E7F8091A2", 12002, "USD", "US"),
        ],
        "entity_codes": [("ENT1", "Entity 1", D(2020, 1, 1))],
        "territories": [("CZ", "Czechia", "EMEA", "EU")],
        "business_units": [("BU1", "Unit 1", "Sales", "M")],
        "consolidation_groups": [("GroupA", "Group A", "Internal", "ENT1")],
        "ix_codes": [(1.74, "IX 1.74", "Revenue", True, D(2020, 1, 1))],
        "landing_batches": [],
    }


def write_tables(spark, tables: dict[str, list[tuple]], folder: str | None = None) -> str:
    folder = folder or tempfile.mkdtemp(prefix="pnlforge-src-")
    for name, rows in tables.items():
        schema = schemas.LANDING_BATCHES if name == "landing_batches" else schemas.SOURCES[name]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
