"""Comparing a Spark result with a DuckDB result row by row."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["minute_bars", "trade_ticks", "bar_polls", "bar_csv_lines", "param_sets", "backtest_requests"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row, idx):
    return tuple((row[i] is None, row[i] if row[i] is not None else 0) for i in idx)


def same(a, b, rel=1e-9, abs_=1e-12) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_df, con, sql: str, key: list[str], rel=1e-9, abs_=1e-12):
    cols = spark_df.columns
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want_raw = res.fetchall()
    assert [n.lower() for n in names] == [c.lower() for c in cols], (names, cols)
    want = [tuple(_norm(v) for v in r) for r in want_raw]
    idx = [cols.index(k) for k in key]
    got.sort(key=lambda r: _key(r, idx))
    want.sort(key=lambda r: _key(r, idx))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for c, x, y in zip(cols, g, w):
            assert same(x, y, rel, abs_), f"column {c}: {x!r} != {y!r} in row {g}"
