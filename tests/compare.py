"""Compare a Spark result with a DuckDB reference query over the same Parquet folder."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from pnlforge import schemas

VIEWS = [*schemas.SOURCES, *schemas.OTHER_TABLES]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in VIEWS:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("n", format(v.normalize(), "f") if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("n", format(decimal.Decimal(repr(round(v, 6))).normalize(), "f") if v != 0 else "0")
    if isinstance(v, int):
        return ("n", str(v))
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def compare(spark_df, folder: str, sql: str) -> list[str]:
    """Differences between the Spark rows and the SQL rows (column names and multisets)."""
    cols, ref = duckdb_rows(folder, sql)
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        problems.append(f"columns differ: spark={spark_df.columns} sql={cols}")
        return problems
    got = multiset(tuple(r) for r in spark_df.collect())
    want = multiset(ref)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        problems.append(f"rows differ: spark-only={extra} sql-only={missing} (spark {sum(got.values())}, sql {sum(want.values())})")
    return problems
