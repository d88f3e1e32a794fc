"""Compare a Spark result with DuckDB SQL run over the same parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (pd.Timestamp,)):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _rows(df: pd.DataFrame, columns):
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        import datetime as _dt

        pure_date = not isinstance(a, _dt.datetime) or not isinstance(b, _dt.datetime)
        n = 10 if pure_date else 19
        return str(a)[:n] == str(b)[:n]
    return a == b


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same(spark_df, oracle: pd.DataFrame, key=None, tol: float = 1e-9) -> None:
    """Rows of the Spark result equal the oracle rows (as multisets), floats within ``tol``."""
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert sorted(c.lower() for c in cols) == sorted(c.lower() for c in oracle.columns), (cols, list(oracle.columns))
    oracle = oracle.rename(columns={c: next(g for g in cols if g.lower() == c.lower()) for c in oracle.columns})
    key_cols = list(key) if key else cols
    a = sorted(_rows(got, cols), key=lambda r: _key([r[cols.index(k)] for k in key_cols]) + _key(r))
    b = sorted(_rows(oracle, cols), key=lambda r: _key([r[cols.index(k)] for k in key_cols]) + _key(r))
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        assert all(_close(x, y, tol) for x, y in zip(ra, rb)), f"row differs:\n spark  {ra}\n oracle {rb}"
