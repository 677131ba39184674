"""Generic data-quality checks. Each returns the violations; no rows means pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, cols: str | Sequence[str]) -> DataFrame:
    """Non-NULL values seen more than once, with their counts (column ``count``)."""
    cols = [cols] if isinstance(cols, str) else list(cols)
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond).groupBy(*cols).count().where(F.col("count") > 1)


def check_grain(df: DataFrame, cols: Sequence[str], count_name: str = "row_count") -> DataFrame:
    """Key combinations occurring more than once, NULLs comparing equal."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` has no parent row with ``field`` equal."""
    parents = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return child.where(F.col(col).isNotNull()).join(
        parents, F.col(col) == F.col("_parent_key"), "left_anti"
    )


def column_faults(df: DataFrame, plain: Sequence[str], unique: Sequence[str], parents: dict[str, DataFrame]) -> DataFrame:
    """Faults per column in one scan: ``null_rows``, ``repeated_values`` and ``orphan_rows``.

    Repeated values are counted for ``unique`` columns, rows whose value is not in the one
    column of their parent for those in ``parents``; ``plain`` columns are only checked for NULL.
    Values are combined before they are shuffled, and parents meet them in the same aggregate.
    """
    def text(frame: DataFrame, column: str) -> Column:
        kind = frame.schema[column].dataType.typeName()
        return (F.col(column) + F.lit(0.0) if kind == "double" else F.col(column)).cast("string")  # 0.0 and -0.0 are equal

    values = {c: F.when(F.col(c).isNotNull(), F.lit("")) for c in plain} | {c: text(df, c) for c in [*unique, *parents]}
    seen = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), v.alias("value")) for c, v in values.items()])))
    seen = seen.select("*", F.lit(1).alias("n"), F.lit(False).alias("known"))
    for column, parent in parents.items():
        key = parent.columns[0]
        seen = seen.unionByName(parent.where(F.col(key).isNotNull()).select(
            F.lit(column).alias("column_name"), text(parent, key).alias("value"), F.lit(0).alias("n"), F.lit(True).alias("known")))
    by_value = seen.groupBy("column_name", "value").agg(F.sum("n").alias("n"), F.max("known").alias("known"))
    given = F.col("value").isNotNull()
    return by_value.groupBy("column_name").agg(
        F.sum(F.when(~given, F.col("n"))).alias("null_rows"), F.count_if(given & (F.col("n") > 1)).alias("repeated_values"),
        F.sum(F.when(given & ~F.col("known"), F.col("n"))).alias("orphan_rows"))


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Non-NULL values outside ``values`` (exact match), with counts."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        .groupBy(col).count()
    )


def compare_totals(
    expected: DataFrame, actual: DataFrame, exp_col: str, act_col: str, null_safe: bool = False
) -> DataFrame:
    """One row (expected, actual) when two one-row totals differ.

    The two totals meet through a union and one global aggregate, not a
    cross join. With ``null_safe`` False a NULL on either side passes.
    """
    both = expected.select(F.col(exp_col).alias("_e"), F.lit(None).alias("_a")).unionByName(
        actual.select(F.lit(None).alias("_e"), F.col(act_col).alias("_a")), allowMissingColumns=True
    )
    out = both.agg(F.max("_e").alias(exp_col), F.max("_a").alias(act_col))
    e, a = F.col(exp_col), F.col(act_col)
    differ: Column = ~e.eqNullSafe(a) if null_safe else (e.isNotNull() & a.isNotNull() & (e != a))
    return out.where(differ)
