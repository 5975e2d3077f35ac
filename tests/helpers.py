"""Shared test helpers: DuckDB views over the input tables and order-free row comparison."""

from __future__ import annotations

import datetime
import os

import duckdb

TABLES = ("raw_logs", "wallet_labels", "opening_balances")


def data_dir(scale: str) -> str:
    """A folder of input tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=_key)


def assert_same_rows(df, con, sql: str) -> None:
    result = con.sql(sql)
    assert list(result.columns) == df.columns
    expected = rows_of(result.fetchall())
    actual = rows_of(df.collect())
    assert len(actual) == len(expected)
    assert actual == expected
