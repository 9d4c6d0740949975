"""Comparing result rows as multisets, with DuckDB as the second engine."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb


def norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=False))
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return con


def assert_same(df, con, sql: str) -> None:
    rows = df.collect()
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    assert df.columns == cols
    expected = res.fetchall()
    a, b = bag(rows), bag(expected)
    extra, missing = list((a - b).elements())[:3], list((b - a).elements())[:3]
    assert a == b, f"{len(rows)} vs {len(expected)} rows; only ours: {extra}; only expected: {missing}"
