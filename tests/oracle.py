"""Running reference SQL in DuckDB and comparing it with a Spark result."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = ["products", "customers", "order_headers", "order_items", "payments", "order_status_history",
          "price_changes", "order_requests", "stock_movements", "payment_arrivals"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral() else v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_sql(con, sql):
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def compare(df, con, sql, float_tol=1e-9):
    """Assert the Spark DataFrame and the SQL return the same columns and multiset of rows."""
    s_cols, s_rows = rows_of_spark(df)
    d_cols, d_rows = rows_of_sql(con, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    assert len(s_rows) == len(d_rows), f"row counts differ: {len(s_rows)} vs {len(d_rows)}"
    s_sorted, d_sorted = sorted(s_rows, key=_key), sorted(d_rows, key=_key)
    for a, b in zip(s_sorted, d_sorted):
        for c, x, y in zip(s_cols, a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= float_tol, f"{c}: {x} vs {y} in {a} / {b}"
            else:
                assert x == y, f"{c}: {x!r} vs {y!r} in {a} / {b}"
