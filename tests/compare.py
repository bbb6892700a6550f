"""Helpers that run reference SQL in DuckDB over the Parquet tables and compare frames."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("user_actions", "behavior_log", "log_lines", "item_catalog", "candidate_pairs")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def _norm(v):
    import datetime as dt

    import numpy as np

    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.date().isoformat() if ts == ts.normalize() else ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v).__name__), v if v is not None else 0) for v in row)


def assert_same_rows(spark_pdf: pd.DataFrame, expected_pdf: pd.DataFrame, rel: float = 1e-6) -> None:
    assert list(spark_pdf.columns) == list(expected_pdf.columns), (list(spark_pdf.columns), list(expected_pdf.columns))
    a = sorted(rows(spark_pdf), key=_key)
    b = sorted(rows(expected_pdf), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs expected {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                assert u is not None and v is not None, (x, y)
                assert math.isclose(float(u), float(v), rel_tol=rel, abs_tol=1e-6), (x, y)
            else:
                assert u == v, (x, y)
