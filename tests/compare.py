"""Comparing a Spark result with a DuckDB reference result, row for row."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

LANDED_TABLES = ["index_prices", "fund_flows", "quotes", "source_preferences", "forecasts", "ticks", "vendor_panel"]


def duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in LANDED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm_value(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm_value(v.item(), digits)
    return v


def normalize(rows, digits: int = 7) -> Counter:
    return Counter(tuple(_norm_value(v, digits) for v in row) for row in rows)


def spark_rows(df):
    out = []
    for r in df.collect():
        vals = []
        for v in r:
            if hasattr(v, "toArray"):
                v = list(v.toArray())
            vals.append(v)
        out.append(tuple(vals))
    return out


def differences(spark_df, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 7):
    """Rows only in Spark's result and rows only in DuckDB's, after rounding floats."""
    expected = con.execute(sql).fetchall()
    got = spark_rows(spark_df)
    g, e = normalize(got, digits), normalize(expected, digits)
    return g - e, e - g
