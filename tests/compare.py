"""Compare a Spark result with a DuckDB result of reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(root: str, sql: str) -> pd.DataFrame:
    con = duck_connection(root)
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, np.bool_):
        return bool(v)
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row: tuple, float_pos: set[int]):
    key = []
    for i, v in enumerate(row):
        if v is None:
            key.append((0, ""))
        elif i in float_pos:
            key.append((1, round(v, 6)))
        else:
            key.append((1, str(v) if not isinstance(v, (int, float)) else v))
    return key


def assert_same(spark_df, expected: pd.DataFrame, rtol: float = 1e-7, atol: float = 1e-9, keys=None):
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert list(expected.columns) == cols, f"columns differ: {list(expected.columns)} vs {cols}"
    assert len(got) == len(expected), f"row counts differ: spark {len(got)} vs SQL {len(expected)}"
    float_pos = {i for i, c in enumerate(cols) if got[c].dtype.kind == "f" or expected[c].dtype.kind == "f"}
    order = [cols.index(k) for k in keys] if keys else list(range(len(cols)))

    def sort(rows):
        return sorted(rows, key=lambda r: [_sort_key(r, float_pos)[i] for i in order])

    a, b = sort(_rows(got, cols)), sort(_rows(expected, cols))
    for ra, rb in zip(a, b):
        for i, (x, y) in enumerate(zip(ra, rb)):
            if x is None or y is None:
                assert x is None and y is None, f"{cols[i]}: {x} vs {y} in {ra} / {rb}"
            elif i in float_pos:
                x, y = float(x), float(y)
                if math.isinf(x) or math.isinf(y):
                    assert x == y, f"{cols[i]}: {x} vs {y}"
                else:
                    assert abs(x - y) <= atol + rtol * max(abs(x), abs(y)), f"{cols[i]}: {x} vs {y} in {ra} / {rb}"
            else:
                assert x == y, f"{cols[i]}: {x!r} vs {y!r} in {ra} / {rb}"
