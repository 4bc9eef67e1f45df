"""Compare a Spark DataFrame with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, tuple):
        return tuple(map(_norm, v))
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        rec = tuple(tuple(x) if isinstance(x, (list, np.ndarray)) else x for x in rec)
        out.append(tuple(_norm(None if (x is pd.NaT or (not isinstance(x, str) and pd.isna(x) if not isinstance(x, (list, dict, tuple)) else False)) else x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def compare(df, sql: str, root: str, columns: list[str] | None = None) -> tuple[int, list]:
    """Return (rows, differences) between a Spark DataFrame and SQL."""
    columns = columns or df.columns
    got = rows_of(df.toPandas(), columns)
    want = rows_of(duck(root).sql(sql).df(), columns)
    diffs = []
    if got != want:
        gs, ws = set(got), set(want)
        diffs = [("spark only", r) for r in sorted(gs - ws, key=str)[:5]] + \
                [("sql only", r) for r in sorted(ws - gs, key=str)[:5]]
        if not diffs:
            diffs = [("multiplicity", len(got), len(want))]
    return len(got), diffs
