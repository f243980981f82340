"""Comparison of Spark results with DuckDB results of the same SQL statement."""

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("engine_runs", "service_cycles", "rul_truth", "raw_lines")


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return None
        return float(v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, float(f"{v:.6g}")))
        elif isinstance(v, (int, bool)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return tuple(out)


def rows_of(df: pd.DataFrame, columns) -> list:
    rows = [tuple(_norm(v) for v in r) for r in df[list(columns)].itertuples(index=False, name=None)]
    return sorted(rows, key=_key)


def close(a, b, rel=1e-6, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel=1e-6):
    cols = list(spark_pdf.columns)
    assert [c.lower() for c in cols] == [c.lower() for c in duck_pdf.columns], (cols, list(duck_pdf.columns))
    duck_pdf = duck_pdf.set_axis(cols, axis=1)
    left, right = rows_of(spark_pdf, cols), rows_of(duck_pdf, cols)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} duckdb {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        assert all(close(x, y, rel) for x, y in zip(a, b)), f"row {i} differs:\nspark  {a}\nduckdb {b}"
