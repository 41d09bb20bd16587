"""Comparison helpers: turn rows from Spark or DuckDB into plain comparable values."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import numpy as np
import pandas as pd


def plain(v):
    """A comparable plain value: ints, rounded floats, tuples, epoch micros, ISO dates."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(f"{float(v):.9g}")
    if isinstance(v, (np.floating, float)):
        f = float(v)
        if math.isnan(f):
            return None
        return float(f"{f:.9g}")
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is None:
            ts = ts.tz_localize("UTC")
        return int(ts.value // 1000)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, plain(x)) for k, x in v.items()))
    return v


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    """Sorted plain rows of the given columns."""
    out = [tuple(plain(x) for x in r) for r in pdf[cols].itertuples(index=False, name=None)]
    return sorted(out, key=repr)


def spark_rows(df, cols=None) -> list[tuple]:
    cols = cols or df.columns
    return sorted((tuple(plain(r[c]) for c in cols) for r in df.select(*cols).collect()), key=repr)


def duck_rows(con, sql: str, cols: list[str]) -> list[tuple]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in cols]
    return sorted((tuple(plain(r[i]) for i in idx) for r in cur.fetchall()), key=repr)
