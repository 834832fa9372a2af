"""Compare a Spark result with an independent DuckDB statement as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("listings", "listing_messages", "listing_cards", "econ_indicators")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of_spark(df, columns):
    out = []
    for r in df.select(*[f"`{c}`" for c in columns]).collect():
        out.append(tuple(r.asDict(recursive=True)[c] for c in columns))
    return out


def compare(spark_df, con, sql: str, digits: int = 9):
    """Return (ok, message) comparing the two results as multisets of rows."""
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    expected = res.fetchall()
    missing = [c for c in cols if c not in spark_df.columns]
    if missing:
        return False, f"columns missing from the job result: {missing}"
    got = rows_of_spark(spark_df, cols)
    e = sorted((tuple(_norm(x, digits) for x in r) for r in expected), key=_key)
    g = sorted((tuple(_norm(x, digits) for x in r) for r in got), key=_key)
    if e == g:
        return True, f"{len(e)} rows equal"
    only_e = [r for r in e if r not in g][:5]
    only_g = [r for r in g if r not in e][:5]
    return False, f"rows {len(g)} vs {len(e)}; only in SQL: {only_e}; only in job: {only_g}"
