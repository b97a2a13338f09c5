"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if v is pd.NaT:
        return None
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, repr(v)))
    return tuple(out)


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    pdf = pdf[list(columns)]
    rows = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=_key)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def diff(spark_df, sql: str, con) -> str | None:
    """None when the Spark result equals the SQL result as a multiset of rows."""
    got_pdf = spark_df.toPandas()
    want_pdf = con.execute(sql).df()
    cols = list(got_pdf.columns)
    if sorted(cols) != sorted(want_pdf.columns):
        return f"columns differ: {cols} vs {list(want_pdf.columns)}"
    got, want = rows_of(got_pdf, cols), rows_of(want_pdf, cols)
    if len(got) != len(want):
        return f"row count {len(got)} vs {len(want)}"
    for g, w in zip(got, want):
        if not all(_close(x, y) for x, y in zip(g, w)):
            return f"first difference: {g} vs {w}"
    return None
