"""Bag comparison of a Spark result with a DuckDB reference statement."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

from fulltime.sources.tables import TABLE_NAMES as TABLES


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return float(round(value, 9)) if value != value.to_integral_value() else int(value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def duckdb_rows(tables_dir: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})")
    return [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def spark_rows(df):
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def assert_same_bag(df, tables_dir: str, sql: str):
    columns = df.columns
    got = Counter(spark_rows(df))
    want = Counter(duckdb_rows(tables_dir, sql, columns))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
