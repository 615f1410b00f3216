"""Helpers to compare a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as _dt
import math

import duckdb
import pandas as pd

TABLES = [
    "sites", "site_list", "reaches", "zones", "dataset_types", "series_summary", "daily_values", "consents",
    "restrictions", "meter_readings", "met_stations", "met_observations",
]


def duck_result(base: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB over the folder's tables registered as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if v is pd.NaT:
        return None
    return v


def _key(row):
    def part(x):
        if x is None:
            return (0, "")
        if isinstance(x, float):
            return (1, f"{x:.6g}")
        if isinstance(x, _dt.date):
            return (1, str(_as_datetime(x)))
        return (1, str(x))

    return tuple(part(x) for x in row)


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        row = []
        for v in rec:
            row.append(_norm(v))
        out.append(tuple(row))
    return out


def _same(a, b, rel=1e-7, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b) and all(
            _same(x, y, rel, abs_tol) for x, y in zip(a, b)
        )
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, _dt.date) or isinstance(b, _dt.date):
        return _as_datetime(a) == _as_datetime(b)
    return a == b


def _as_datetime(v):
    if isinstance(v, _dt.datetime):
        return v
    if isinstance(v, _dt.date):
        return _dt.datetime(v.year, v.month, v.day)
    return v


def assert_same_rows(spark_rows: list[tuple], duck_rows: list[tuple], label: str = "") -> None:
    assert len(spark_rows) == len(duck_rows), f"{label}: {len(spark_rows)} rows vs {len(duck_rows)} expected"
    s = sorted(spark_rows, key=_key)
    d = sorted(duck_rows, key=_key)
    for i, (a, b) in enumerate(zip(s, d)):
        if not all(_same(x, y) for x, y in zip(a, b)):
            raise AssertionError(f"{label}: row {i} differs: {a} vs {b}")
