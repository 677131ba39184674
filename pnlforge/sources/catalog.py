"""Typed source tables in the session catalog, created when absent."""

from __future__ import annotations

from pyspark.sql import SparkSession

from pnlforge import schemas


def create_sources(spark: SparkSession, database: str, location: str) -> list[str]:
    """Create the eleven source tables as Parquet tables under ``location``.

    Existing tables are left as they are (create-if-absent); returns the
    names of the tables created by this call.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    created = []
    for name, schema in schemas.SOURCES.items():
        full = f"{database}.{name}"
        if spark.catalog.tableExists(full):
            continue
        spark.catalog.createTable(full, path=f"{location.rstrip('/')}/{name}", source="parquet", schema=schema)
        created.append(name)
    return created
