"""Run an expected-result SQL query in DuckDB over a folder of tables and compare."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("tickets", "account_totals", "accounts", "lookup_requests", "cut_points")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def sql_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base_dir}/{t}.parquet'")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, sorted(repr(tuple(_norm(x) for x in r)) for r in res.fetchall())


def spark_rows(df):
    return df.columns, sorted(repr(tuple(_norm(x) for x in r)) for r in df.collect())


def assert_same(df, base_dir: str, sql: str):
    cols, rows = spark_rows(df)
    ocols, orows = sql_rows(base_dir, sql)
    assert cols == ocols
    assert len(rows) == len(orows)
    assert rows == orows
