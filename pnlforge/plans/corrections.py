"""Load landing batches so that corrected records replace stored ones, and rebuild the P&L from the result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlforge import schemas
from pnlforge.operators.keyed import last_row_per_key
from pnlforge.plans.models import pnl_monthly, posted_lines_eur
from pnlforge.sources import landing
from pnlforge.sources.sinks import publish_version
from pnlforge.sources.tables import Sources, TableSet

#: What identifies a record that a later one replaces.
CORRECTED_KEYS = {"ledger": ["id"], "journal_entries": ["journal_id"], "fx_rates": ["month", "currency"], "salesforce_customers": ["id"]}


def classified_corrections(parsed: DataFrame, table: str) -> DataFrame:
    """Landing records with the reason for refusal; text limits hold for ledger lines only, rates need both parts of their key."""
    rows = landing.classified_records(parsed, table, landing.REFUSAL_LIMITS["ledger"] if table == "ledger" else {})
    lacks_key = F.greatest(*[F.col(f"_t_{k}").isNull() for k in CORRECTED_KEYS[table]]) if len(CORRECTED_KEYS[table]) > 1 else F.lit(False)
    return rows.withColumn("reason", F.when(F.col("is_record") & lacks_key, F.lit("null_key")).otherwise(F.col("reason")))


def apply_corrections(src: Sources, batches: DataFrame, out: str) -> str:
    """Write the corrected tables, what was refused and the fact over them below ``out``; return the fact's folder.

    Stored rows come first, then accepted records in load order, and the last row of a key replaces all before it.
    """
    spark = src.spark
    staged = landing.stage_records(landing.parse_batches(batches), f"{out}/_staging", classify=classified_corrections)
    tables = {"accounts": src.accounts}
    for table, keys in CORRECTED_KEYS.items():
        rows = landing.stored_rows(src.raw_in_file_order(table), table).unionByName(landing.staged_accepted(staged[table], table))
        last = last_row_per_key(rows, keys, landing.ORDER).select(*schemas.SOURCES[table].names)
        tables[table] = spark.read.parquet(publish_version(last, f"{out}/{table}"))
    publish_version(landing.staged_quarantine(staged), f"{out}/quarantine")
    return publish_version(pnl_monthly(posted_lines_eur(TableSet(spark, tables))), f"{out}/pnl_monthly", "pnl_month")
