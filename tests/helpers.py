"""Shared test helpers: DuckDB views over a table folder and tolerant row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["pos_transactions", "pos_messages", "store_days", "store_info", "daily_sales",
          "forecast_requests", "demand_forecasts", "anomaly_log", "recent_sales"]


def duck(root: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6e}" if isinstance(v, (int, float)) else str(v))
                 for v in row)


def _close(a, b, rel=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(float(a) - float(b)) <= rel * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_same_rows(spark_rows, other_rows, rel=1e-6):
    a = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_key)
    b = sorted([tuple(_norm(v) for v in r) for r in other_rows], key=_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y) and all(_close(u, v, rel) for u, v in zip(x, y)), f"{x} != {y}"


def sales_frame(spark, rows, start=dt.date(2024, 1, 1), store_id=1, product_id=1, avg_price=2.0, gaps=None,
                first_id=1):
    """A small sales table built for a test: one series of quantities from Monday 2024-01-01."""
    from tillcast.schemas import SALES
    days = gaps or list(range(len(rows)))
    data = []
    for i, (q, d) in enumerate(zip(rows, days)):
        data.append((first_id + i, product_id, store_id, start + dt.timedelta(days=d), q, None,
                     None if avg_price is None else decimal.Decimal(str(avg_price)), None, None, None, None, None))
    return spark.createDataFrame(data, SALES)
