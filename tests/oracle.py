"""Comparing Spark results with DuckDB statements of the same result over the same files."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["candle_history", "topic_log", "market_snapshots", "catalog_responses", "lookup_responses",
          "candle_responses"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6e}"))
        else:
            out.append((2, str(v)))
    return out


def _same(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= max(1e-12, tol * max(abs(a), abs(b)))
    return a == b


def rows_of(df, columns=None):
    cols = columns or df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def duck_rows(con, sql, columns):
    res = con.execute(f"SELECT {', '.join(columns)} FROM ({sql}) q").fetchall()
    return [tuple(_norm(v) for v in r) for r in res]


def assert_same_rows(got, want, key_len=None, tol=1e-6, label=""):
    assert len(got) == len(want), f"{label}: {len(got)} rows, expected {len(want)}"
    k = key_len
    g = sorted(got, key=lambda r: _sort_key(r[:k] if k else r))
    w = sorted(want, key=lambda r: _sort_key(r[:k] if k else r))
    bad = []
    for a, b in zip(g, w):
        if len(a) != len(b) or not all(_same(x, y, tol) for x, y in zip(a, b)):
            bad.append((a, b))
    assert not bad, f"{label}: {len(bad)} rows differ, first: {bad[:3]}"


def compare(df, con, sql, key_len=None, tol=1e-6, label=""):
    cols = df.columns
    assert_same_rows(rows_of(df, cols), duck_rows(con, sql, cols), key_len, tol, label)
