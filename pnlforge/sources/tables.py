"""Source tables from a folder of Parquet data sets.

``Sources(spark, path)`` reads ``<path>/<name>.parquet`` for each declared
table. ``raw(name)`` is the table as given; ``loaded(name)`` is the table as
a keyed load would store it (NULL keys skipped, first row per key in file
order). Only the ledger and journal headers are loaded this way by the
models; the other tables are used as given.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlforge import schemas
from pnlforge.operators.keyed import drop_order, first_row_per_key, with_file_order


def declared_schema(name: str):
    return schemas.SOURCES.get(name) or schemas.OTHER_TABLES.get(name)


def scan(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A source data set read with its declared schema (no footer-reading job
    to infer it; columns are matched by name, a missing one reads as NULL)."""
    declared = declared_schema(name)
    reader = spark.read if declared is None else spark.read.schema(declared)
    return reader.parquet(f"{path}/{name}.parquet")


def read_source(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Full scan of a source data set by logical name, in its declared columns."""
    df = scan(spark, path, name)
    declared = declared_schema(name)
    if declared is None:
        return df
    return df.select(*[F.col(f.name) for f in declared.fields])


class Sources:
    """The source tables under one folder, read lazily."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def raw(self, name: str) -> DataFrame:
        return read_source(self.spark, self.path, name)

    def raw_in_file_order(self, name: str) -> DataFrame:
        """The table as given plus its file-order columns ``_src_file``, ``_src_row``."""
        df = with_file_order(scan(self.spark, self.path, name))
        declared = declared_schema(name)
        if declared is None:
            return df
        return df.select(*[f.name for f in declared.fields], "_src_file", "_src_row")

    def loaded(self, name: str) -> DataFrame:
        """The keyed load of a table: NULL keys skipped, first row per key in file order."""
        key = schemas.KEYS[name]
        df = self.raw_in_file_order(name)
        return drop_order(first_row_per_key(df, key)) if key else drop_order(df)

    @cached_property
    def ledger(self) -> DataFrame:
        return self.loaded("ledger")

    @cached_property
    def journal_entries(self) -> DataFrame:
        return self.loaded("journal_entries")

    @property
    def fx_rates(self) -> DataFrame:
        return self.raw("fx_rates")

    @property
    def accounts(self) -> DataFrame:
        return self.raw("accounts")

    @property
    def salesforce_customers(self) -> DataFrame:
        return self.raw("salesforce_customers")

    @property
    def business_central_customers(self) -> DataFrame:
        return self.raw("business_central_global_customers")


class TableSet(Sources):
    """Source tables given as DataFrames (e.g. the result of a landing load).

    ``ledger`` and ``journal_entries`` must already be loaded (one row per
    key); the others are used as given.
    """

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame]):
        self.spark = spark
        self.path = ""
        self._tables = tables

    def raw(self, name: str) -> DataFrame:
        return self._tables[name]

    def loaded(self, name: str) -> DataFrame:
        return self._tables[name]

    @cached_property
    def ledger(self) -> DataFrame:
        return self._tables["ledger"]

    @cached_property
    def journal_entries(self) -> DataFrame:
        return self._tables["journal_entries"]
