"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "order_lines",
    "order_messages",
    "order_corrections",
    "shipment_history",
    "supplier_registry",
    "scoring_requests",
    "whatif_scenarios",
    "feature_weights",
)


def duck_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, dp):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, dp)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, dp) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, dp) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, dp) for x in v.values())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalised(rows, dp=9):
    out = [tuple(_norm(v, dp) for v in r) for r in rows]
    return sorted(out, key=_key)


def diff_rows(spark_df, sql: str, data_dir: str, dp: int = 9, ordered: bool = False):
    """Differences between a Spark result and a DuckDB statement (empty when equal)."""
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duck_rows(sql, data_dir)
    problems = []
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        problems.append(f"columns differ: {s_cols} vs {d_cols}")
        return problems
    if len(s_rows) != len(d_rows):
        problems.append(f"row counts differ: spark {len(s_rows)} duckdb {len(d_rows)}")
    if ordered:
        a = [tuple(_norm(v, dp) for v in r) for r in s_rows]
        b = [tuple(_norm(v, dp) for v in r) for r in d_rows]
    else:
        a, b = normalised(s_rows, dp), normalised(d_rows, dp)
    sa, sb = set(a), set(b)
    only_s = [r for r in a if r not in sb][:5]
    only_d = [r for r in b if r not in sa][:5]
    if only_s or only_d:
        problems.append(f"only in spark: {only_s}")
        problems.append(f"only in duckdb: {only_d}")
    elif ordered and a != b:
        problems.append("same rows, different order")
    return problems
