"""Comparison of Spark results with reference SQL run by DuckDB over the same landed tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("access_raw", "service_raw", "stress_raw", "withdrawal_raw", "export_files", "geo_areas",
          "indicator_catalog")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (pd.Timestamp,)):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return str(v)
    if hasattr(v, "isoformat"):
        return str(pd.Timestamp(v).tz_localize(None) if getattr(v, "tzinfo", None) is None else
                   pd.Timestamp(v).tz_convert("UTC").tz_localize(None))
    return v


def _plain(v):
    """Nested values as tuples, whichever engine they come from."""
    if isinstance(v, (list, np.ndarray)):
        return tuple(map(_plain, v))
    if isinstance(v, dict):
        return tuple(map(_plain, v.values()))
    if isinstance(v, tuple):
        return tuple(map(_plain, v))
    return None if isinstance(v, float) and math.isnan(v) else v


def frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys=None, ordered: bool = False,
                 rtol: float = 1e-9, atol: float = 1e-9, skip=()) -> list[str]:
    """Differences between two result frames (empty when they match), ignoring row order unless ``ordered``."""
    problems = []
    acols = [c for c in actual.columns if c not in skip]
    ecols = [c for c in expected.columns if c not in skip]
    if acols != ecols:
        return [f"columns differ: {acols} vs {ecols}"]
    if len(actual) != len(expected):
        problems.append(f"row counts differ: {len(actual)} vs {len(expected)}")
        return problems
    a = actual[acols].copy()
    e = expected[ecols].copy()
    for frame in (a, e):
        for c in acols:
            if frame[c].map(lambda v: isinstance(v, (list, np.ndarray))).any():
                frame[c] = frame[c].map(_plain)
    if not ordered:
        sort = list(keys) if keys else acols
        a = a.sort_values(sort, kind="mergesort", na_position="first").reset_index(drop=True)
        e = e.sort_values(sort, kind="mergesort", na_position="first").reset_index(drop=True)
    for c in acols:
        x, y = a[c], e[c]
        if x.dtype.kind in "fiu" and y.dtype.kind in "fiu" and (x.dtype.kind == "f" or y.dtype.kind == "f"):
            xv, yv = x.to_numpy(float), y.to_numpy(float)
            ok = np.isclose(xv, yv, rtol=rtol, atol=atol, equal_nan=True)
            if not ok.all():
                i = int(np.argmin(ok))
                problems.append(f"{c}: {int((~ok).sum())} values differ, e.g. row {i}: {xv[i]!r} vs {yv[i]!r}")
        else:
            xs = [_norm(v) for v in x.astype(object).where(pd.notna(x), None)]
            ys = [_norm(v) for v in y.astype(object).where(pd.notna(y), None)]
            if x.dtype.kind == "f" or y.dtype.kind == "f":
                xs = [v if v is None else float(v) for v in xs]
                ys = [v if v is None else float(v) for v in ys]
            bad = [i for i in range(len(xs)) if xs[i] != ys[i] and not (xs[i] is None and ys[i] is None)]
            if bad:
                problems.append(f"{c}: {len(bad)} values differ, e.g. {xs[bad[0]]!r} vs {ys[bad[0]]!r}")
    return problems


def to_pandas(df) -> pd.DataFrame:
    return df.toPandas()
