"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame, digits: int) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]").astype(str)
        elif pd.api.types.is_float_dtype(s):
            out[c] = s.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else _sig(v, digits))
        elif s.dtype == object:
            out[c] = s.map(lambda v: _obj(v, digits))
        else:
            out[c] = s.map(lambda v: None if pd.isna(v) else (int(v) if isinstance(v, (bool, np.bool_)) is False and isinstance(v, (int, np.integer)) else v))
    return out


def _sig(v: float, digits: int):
    if v == 0 or math.isinf(v):
        return float(v)
    return float(f"{v:.{digits}g}")


def _obj(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else _sig(v, digits)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_obj(x, digits) for x in v)
    if isinstance(v, (pd.Timestamp,)):
        return str(v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v)
    return v


def _sorted_rows(df: pd.DataFrame) -> list[str]:
    return sorted(map(repr, df.itertuples(index=False, name=None)))


def frames_equal(spark_df, sql: str, tables_dir: str, digits: int = 9) -> tuple[bool, str]:
    """Multiset equality of the two results after rounding floats to ``digits`` significant digits."""
    left = spark_df.toPandas()
    right = duckdb_frame(tables_dir, sql)
    if list(left.columns) != list(right.columns):
        return False, f"columns differ: {list(left.columns)} vs {list(right.columns)}"
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    a = _normalise(left, digits)
    b = _normalise(right, digits)
    ka, kb = _sorted_rows(a), _sorted_rows(b)
    if ka != kb:
        diff = [(x, y) for x, y in zip(ka, kb) if x != y][:5]
        return False, f"rows differ, first: {diff}"
    return True, ""
