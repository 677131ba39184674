"""Load complete source extracts into all eleven source tables.

Extracts are parsed like landing documents, but records must also meet the typed tables' contract:
every text limit, and well-formed ids of ERP customers. Per key the stored row wins, then the first
accepted record; rates have no key and are all added.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pnlforge import schemas
from pnlforge.operators.joins import broadcast_if_small
from pnlforge.operators.keyed import first_row_per_key
from pnlforge.plans.controls import UUID_PATTERN, source_contract_violations
from pnlforge.plans.models import pnl_monthly_of
from pnlforge.sources import landing
from pnlforge.sources.sinks import publish_table
from pnlforge.sources.tables import Sources, TableSet

ERP_CUSTOMERS = "business_central_global_customers"


def classified_records(parsed: DataFrame, table: str) -> DataFrame:
    """Records of ``table`` with the reason for which the typed table would refuse them."""
    reason = landing.refusal_reason(table, schemas.TEXT_LIMITS.get(table, {}))
    if table == ERP_CUSTOMERS:
        reason = F.coalesce(reason, F.when(~F.col("id").rlike(UUID_PATTERN), F.lit("bad_uuid")))
    return landing.landing_records(parsed, table).where(~F.col("is_empty")).withColumn("reason", reason)


def compared_key(table: str) -> Column:
    """The key as it is compared: ids of ERP customers without regard to case."""
    key = F.col(schemas.KEYS[table])
    return F.lower(key) if table == ERP_CUSTOMERS else key


def new_rows(accepted: DataFrame, stored: DataFrame, table: str) -> DataFrame:
    """The accepted records that a load adds to the stored table."""
    if schemas.KEYS[table] is None:
        return accepted
    firsts = first_row_per_key(accepted.withColumn("_key", compared_key(table)), "_key", landing.ORDER)
    known = stored.select(compared_key(table).alias("_key")).join(broadcast_if_small(firsts.select("_key")), "_key", "left_semi")
    return firsts.join(known, "_key", "left_anti").drop("_key")


def load_extracts(src: Sources, extracts: DataFrame, out: str) -> DataFrame:
    """Write all tables, the quarantine and the fact below ``out``; return one row per record added.

    New rows are written aside and held against the source contract before any table is written.
    """
    spark, tables = src.spark, tuple(landing.EXTRACT_PATHS)
    parsed = landing.parse_batches(extracts.withColumnRenamed("extract_id", "batch_id"), landing.EXTRACT_PATHS)
    staged = landing.stage_records(parsed, f"{out}/_staging", tables, classified_records)
    added = {}
    for table in tables:
        new_rows(landing.staged_accepted(staged[table], table), src.raw(table), table).write.parquet(f"{out}/_added/{table}")
        added[table] = spark.read.parquet(f"{out}/_added/{table}")
    if not source_contract_violations(TableSet(spark, added)).isEmpty():
        raise ValueError("new rows break the source contract; no table was written")
    for table in tables:
        columns = schemas.SOURCES[table].names
        src.loaded(table).select(*columns).unionByName(added[table].select(*columns)).write.parquet(f"{out}/{table}")
    landing.staged_quarantine(staged, tables).withColumnRenamed("batch_id", "extract_id").write.parquet(f"{out}/quarantine")
    loaded = TableSet(spark, {table: spark.read.parquet(f"{out}/{table}") for table in tables})
    publish_table(pnl_monthly_of(loaded), f"{out}/pnl_monthly", "pnl_month")
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(table).alias("source_table"), F.col("_o_batch").alias("extract_id"),
                    F.col("_o_pos").cast("int").alias("record_index")) for table, rows in added.items()])
