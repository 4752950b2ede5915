"""Comparing a Spark result with the same result computed by DuckDB from plain SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

INPUT_TABLES = ("raw_events", "event_drops", "drop_manifest", "product_catalog", "events", "part")


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(value):
    """One comparable Python value: dates as midnight datetimes, integral floats as ints."""
    if value is None or value is pd.NaT or value is pd.NA:
        return None
    if hasattr(value, "item") and not isinstance(value, (pd.Timestamp, dt.datetime, dt.date)):
        value = value.item()
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return int(value) if value.is_integer() and abs(value) < 2**53 else round(value, 9)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    if isinstance(value, bool):
        return int(value)
    return value


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in rec) for rec in df.astype(object).itertuples(index=False)]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def same_multiset(left: list[tuple], right: list[tuple]) -> tuple[bool, str]:
    a, b = sorted(left, key=_key), sorted(right, key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            return False, f"first difference: {x} vs {y}"
    return True, ""


def spark_rows(df) -> list[tuple]:
    pdf = df.toPandas()
    return rows_of(pdf)
