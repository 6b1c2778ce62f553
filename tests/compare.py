"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ["price_curves", "price_obs", "forecast_curves", "forecast_obs", "forwards",
          "forward_prices", "forward_codes", "imports", "outages", "gas_storage",
          "settlement_feed", "renewable_feed", "settlement_files"]


def duckdb_result(base: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every raw table of ``base`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.execute(sql).df()


def _normalise(col: pd.Series) -> pd.Series:
    if pd.api.types.is_datetime64_any_dtype(col):
        col = col.dt.tz_localize(None) if getattr(col.dt, "tz", None) is not None else col
        return col.astype("datetime64[us]")
    if col.dtype == object:
        sample = col.dropna()
        if len(sample) and hasattr(sample.iloc[0], "year"):
            return pd.to_datetime(col).astype("datetime64[us]")
        return col.astype("string")
    if pd.api.types.is_bool_dtype(col):
        return col.astype("float64")
    if pd.api.types.is_numeric_dtype(col):
        return col.astype("float64")
    return col


def _sort_key(col: pd.Series) -> pd.Series:
    if pd.api.types.is_float_dtype(col):
        return col.round(4).fillna(-1e300)
    if pd.api.types.is_datetime64_any_dtype(col):
        return col.fillna(pd.Timestamp("1677-09-22"))
    return col.fillna("\x00")


def compare_frames(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel: float = 1e-6,
                   abs_: float = 1e-6) -> str | None:
    """None when the two frames hold the same multiset of rows, else why not.

    Floats compare with a tolerance and NaN equals null.
    """
    if list(spark_pdf.columns) != list(duck_pdf.columns):
        return f"columns differ: {list(spark_pdf.columns)} vs {list(duck_pdf.columns)}"
    if len(spark_pdf) != len(duck_pdf):
        return f"row counts differ: {len(spark_pdf)} vs {len(duck_pdf)}"
    if len(spark_pdf) == 0:
        return None
    cols = list(spark_pdf.columns)
    a = pd.DataFrame({c: _normalise(spark_pdf[c].reset_index(drop=True)) for c in cols})
    b = pd.DataFrame({c: _normalise(duck_pdf[c].reset_index(drop=True)) for c in cols})
    keys = [f"_k{i}" for i in range(len(cols))]
    a = a.assign(**{k: _sort_key(a[c]) for k, c in zip(keys, cols)}).sort_values(keys, kind="stable")
    b = b.assign(**{k: _sort_key(b[c]) for k, c in zip(keys, cols)}).sort_values(keys, kind="stable")
    for c in cols:
        x, y = a[c].to_numpy(), b[c].to_numpy()
        if pd.api.types.is_float_dtype(a[c]):
            ok = np.isclose(x, y, rtol=rel, atol=abs_, equal_nan=True)
        else:
            xn, yn = pd.isna(a[c]).to_numpy(), pd.isna(b[c]).to_numpy()
            ok = (xn & yn) | (~xn & ~yn & (a[c].fillna(a[c].iloc[0]).to_numpy() ==
                                          b[c].fillna(b[c].iloc[0]).to_numpy()))
        if not ok.all():
            i = int(np.argmin(ok))
            return (f"column {c}: {int((~ok).sum())} of {len(ok)} rows differ; first "
                    f"{a[cols].iloc[i].to_dict()} vs {b[cols].iloc[i].to_dict()}")
    return None
