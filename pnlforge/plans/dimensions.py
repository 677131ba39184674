"""Dimension members as used by the ledger: derive, add missing, enrich territories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pnlforge import schemas
from pnlforge.operators.joins import broadcast_if_small
from pnlforge.sources.sinks import latest_version, publish_version
from pnlforge.sources.tables import Sources

MEMBER_COLUMNS = ["dimension", "member_text", "member_code"]


def derive_dimension_members(ledger: DataFrame) -> DataFrame:
    """Distinct non-NULL values of the five dimensions, in one scan and one shuffle.

    Text dimensions fill ``member_text``; the IX code fills ``member_code``.
    Values are exploded per line and de-duplicated with a partial+final
    aggregation, so a hot value is combined before the shuffle.
    """
    arr = F.array(*[
        F.struct(F.lit(c).alias("dimension"), F.col(c).alias("member_text"),
                 F.lit(None).cast(T.DoubleType()).alias("member_code"))
        for c, _ in schemas.DIMENSIONS if c != "ix_code"
    ], F.struct(F.lit("ix_code").alias("dimension"), F.lit(None).cast(T.StringType()).alias("member_text"),
                F.col("ix_code").alias("member_code")))
    return (
        ledger.select(F.inline(arr))
        .where(F.col("member_text").isNotNull() | F.col("member_code").isNotNull())
        .distinct()
    )


def dimension_keys(dim_tables: dict[str, DataFrame]) -> DataFrame:
    """Existing keys of the five dimension tables in member form."""
    parts = []
    for col, table in schemas.DIMENSIONS:
        df = dim_tables[table]
        if col == "ix_code":
            parts.append(df.select(F.lit(col).alias("dimension"), F.lit(None).cast(T.StringType()).alias("member_text"),
                                   F.col(col).alias("member_code")))
        else:
            parts.append(df.select(F.lit(col).alias("dimension"), F.col(col).alias("member_text"),
                                   F.lit(None).cast(T.DoubleType()).alias("member_code")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("member_text").isNotNull() | F.col("member_code").isNotNull())


def missing_dimension_members(ledger: DataFrame, dim_tables: dict[str, DataFrame]) -> DataFrame:
    """Ledger dimension values with no row in their dimension table (exact match)."""
    members = derive_dimension_members(ledger)
    keys = broadcast_if_small(dimension_keys(dim_tables).distinct())
    cond = (
        (members["dimension"] == keys["dimension"])
        & members["member_text"].eqNullSafe(keys["member_text"])
        & members["member_code"].eqNullSafe(keys["member_code"])
    )
    return members.join(keys, cond, "left_anti").select(*MEMBER_COLUMNS)


def add_missing_members(src: Sources, out: str) -> DataFrame:
    """Append missing members, without attributes, to the dimension tables in ``out``; return those added.

    A table that is not there yet starts as a copy of the source's.
    """
    spark, dims = src.spark, {}
    for _, table in schemas.DIMENSIONS:
        if latest_version(spark, f"{out}/{table}") is None:
            publish_version(src.raw(table), f"{out}/{table}")
        dims[table] = spark.read.schema(schemas.SOURCES[table]).parquet(latest_version(spark, f"{out}/{table}"))
    added = spark.read.parquet(publish_version(missing_dimension_members(src.ledger, dims), f"{out}/_added"))
    for column, table in schemas.DIMENSIONS:
        value = F.col("member_code") if column == "ix_code" else F.col("member_text")
        new = added.where(F.col("dimension") == column).select(value.alias(column))
        if not new.isEmpty():
            publish_version(dims[table].unionByName(new, allowMissingColumns=True), f"{out}/{table}")
    return added


def territory_enrichment(ledger: DataFrame, territories: DataFrame) -> DataFrame:
    """Region, country group and description of every territory code used by the ledger."""
    used = ledger.select("territory").where(F.col("territory").isNotNull()).distinct()
    t = territories.select(
        F.col("territory").alias("_t"), "region", "country_group", "description", F.lit(True).alias("_hit")
    )
    j = used.join(broadcast_if_small(t), F.col("territory") == F.col("_t"), "left")
    return j.select(
        "territory",
        F.when(F.col("_hit"), F.col("region")).otherwise(F.lit("UNKNOWN")).alias("region"),
        F.when(F.col("_hit"), F.col("country_group")).otherwise(F.lit("UNKNOWN")).alias("country_group"),
        "description",
    )
