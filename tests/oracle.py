"""Running the library's reference SQL in DuckDB and comparing results."""

from __future__ import annotations

import datetime

import duckdb
import numpy as np
import pandas as pd

from brand_affinity.plans import reference_sql as library_sql

TABLES = ["user_item_view", "user_pcid_map", "vip_user_info", "product", "dealteminfo"]


def reference_sql(name: str) -> str:
    return library_sql.statements()[name]


def run_duckdb(sql: str, source_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con.execute(sql).fetch_df()


def _normalize(df: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    out = df[columns].copy()
    for c in columns:
        col = out[c]
        if col.dtype == object:
            sample = next((v for v in col if v is not None and not (isinstance(v, float) and np.isnan(v))), None)
            if isinstance(sample, (list, np.ndarray)):
                out[c] = col.map(lambda v: None if v is None else tuple(v))
        if pd.api.types.is_datetime64_any_dtype(col):
            col = pd.to_datetime(col).dt.tz_localize(None) if getattr(col.dt, "tz", None) else col
            out[c] = col
        if col.dtype == object and any(isinstance(v, datetime.date) for v in col.head(5)):
            out[c] = pd.to_datetime(col)
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-9):
    """Compare two results as multisets of rows, floats within tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    cols = list(actual.columns)
    a = _normalize(actual, cols)
    e = _normalize(expected, cols)
    floats = [c for c in cols if pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(e[c])]
    keys = [c for c in cols if c not in floats]
    sort = keys + floats
    a = a.sort_values(sort, na_position="first", kind="mergesort").reset_index(drop=True)
    e = e.sort_values(sort, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in keys:
        av = a[c].astype(object).where(a[c].notna(), None).tolist()
        ev = e[c].astype(object).where(e[c].notna(), None).tolist()
        bad = [i for i, (x, y) in enumerate(zip(av, ev)) if str(x) != str(y)]
        assert not bad, f"column {c} differs at {len(bad)} rows, first {bad[:3]}: {[av[i] for i in bad[:3]]} vs {[ev[i] for i in bad[:3]]}"
    for c in floats:
        av = a[c].astype(float).to_numpy()
        ev = e[c].astype(float).to_numpy()
        ok = np.isclose(av, ev, rtol=rtol, atol=atol, equal_nan=True)
        assert ok.all(), f"column {c} differs at {(~ok).sum()} rows, e.g. {av[~ok][:3]} vs {ev[~ok][:3]}"
