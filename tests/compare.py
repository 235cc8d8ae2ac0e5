"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = [
    "landed_rows",
    "landed_files",
    "run_requests",
    "partner_accounts",
    "ref_codes",
    "dim_versions",
    "dim_updates",
    "customer",
    "orders",
    "events",
    "recurring_deliveries",
    "documents",
]


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql: str) -> int:
    """Assert equal column names and equal multisets of rows; returns the row count."""
    names = [c[0] for c in con.execute(f"DESCRIBE {sql}").fetchall()]
    assert df.columns == names, (df.columns, names)
    got = rows_of_spark(df)
    want = rows_of_sql(con, sql)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())} vs sql {sum(want.values())}; "
            f"only in spark {extra}; only in sql {missing}"
        )
    return sum(got.values())


def plan_text(spark, df) -> str:
    """The formatted physical plan of ``df``, read through SQL EXPLAIN."""
    name = f"plan_{abs(hash(id(df)))}"
    df.createOrReplaceTempView(name)
    try:
        return spark.sql(f"EXPLAIN FORMATTED SELECT * FROM {name}").first()[0]
    finally:
        spark.catalog.dropTempView(name)
