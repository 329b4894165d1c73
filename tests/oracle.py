"""Run a reference SQL statement in DuckDB and compare it with a Spark result."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os

import duckdb


def run_sql(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(data_dir)):
        table, kind = os.path.splitext(name)
        if kind == ".parquet":
            con.execute(f"CREATE VIEW \"{table}\" AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, bytearray):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def compare(spark_df, sql: str, data_dir: str):
    """Return a short description of differences (empty when equal as multisets)."""
    scols, srows = rows_of(spark_df)
    dcols, drows = run_sql(sql, data_dir)
    if scols != dcols:
        return f"columns differ: spark {scols} vs sql {dcols}"
    drows = [tuple(_norm(v) for v in r) for r in drows]
    a, b = collections.Counter(srows), collections.Counter(drows)
    if a == b:
        return ""
    only_s = list((a - b).elements())[:5]
    only_d = list((b - a).elements())[:5]
    return f"{sum((a - b).values())} rows only in spark, e.g. {only_s}; " \
           f"{sum((b - a).values())} only in sql, e.g. {only_d}"
