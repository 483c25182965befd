"""Helpers to compare a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "telemetry_packets", "trucks", "truck_changes", "series_standards",
    "battery_standards", "trip_store", "queue_offsets",
]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, dict):
        v = tuple(v.values())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return int(v.tz_convert("UTC").value // 1000) if v.tzinfo else int(v.value // 1000)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)):
        return int(v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.floating):
        return None if np.isnan(v) else round(float(v), 6)
    if isinstance(v, np.bool_):
        return bool(v)
    return v


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def diff(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, tol: float = 1e-6) -> str | None:
    """None when equal as multisets (floats to 6 decimals), else a short report."""
    cols = list(duck_pdf.columns)
    missing = [c for c in cols if c not in spark_pdf.columns]
    if missing:
        return f"columns missing in Spark result: {missing}"
    a, b = rows(spark_pdf, cols), rows(duck_pdf, cols)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if u == v:
                continue
            if isinstance(u, (int, float)) and isinstance(v, (int, float)) and abs(u - v) <= tol * max(1.0, abs(v)):
                continue
            return f"first differing row: spark {x} vs sql {y}"
    return None
