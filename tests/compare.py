"""Helpers to compare a Spark job with its DuckDB reference SQL."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("tracking_log", "scoring_log", "model_runs", "fold_scores", "member_probs", "tree_splits")


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def spark_result(df) -> pd.DataFrame:
    return df.toPandas()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").value if v.tzinfo else v.tz_localize("UTC").value
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and (isinstance(a, float) or isinstance(b, float)):
        a, b = float(a), float(b)
        return abs(a - b) <= abs_ + rel * max(abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def compare_frames(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9) -> list[str]:
    """Multiset comparison of rows (column names must match). Returns the problems found."""
    problems = []
    if list(got.columns) != list(want.columns):
        return [f"columns differ: {list(got.columns)} != {list(want.columns)}"]
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    cols = list(got.columns)
    g = [tuple(_norm(v) for v in row) for row in got[cols].itertuples(index=False)]
    w = [tuple(_norm(v) for v in row) for row in want[cols].itertuples(index=False)]
    def fmt(x):
        if isinstance(x, float) and x.is_integer():
            return str(int(x))
        if isinstance(x, float):
            return f"{x:.6g}"
        return str(x)

    def key(r):
        return tuple((x is None, fmt(x)) for x in r)

    g.sort(key=key)
    w.sort(key=key)
    bad = 0
    for a, b in zip(g, w):
        if not all(_close(x, y, rel, abs_) for x, y in zip(a, b)):
            bad += 1
            if bad <= 3:
                problems.append(f"row mismatch:\n  got  {a}\n  want {b}")
    if bad:
        problems.append(f"{bad} mismatching rows")
    return problems
