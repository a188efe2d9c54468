"""The numeric profile of tables with up to a few million rows, in one pass.

Tasks turn their rows into one array for each column, so that few rows are shuffled, and
each column is then sorted as a whole. Longer tables are profiled by
:func:`prepforge.operators.profile.numeric_profile`, where no task holds a whole column.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from prepforge.functions.columns import as_double
from prepforge.operators.profile import numeric_profile

#: Rows up to which a column is sorted as one array, of 32 MB at most.
SORTED_ROWS = 1 << 22

SCHEMA = (
    "position int, n long, missing long, mean double, std double, var_pop double, min double, max double, non_binary long, "
    "q1 double, median double, q3 double, lower double, upper double, iqr_outliers long, skew double, kurtosis double"
)
NAMES = [part.split()[0] for part in SCHEMA.split(", ")]
TYPES = pa.schema([(part.split()[0], {"int": pa.int32(), "long": pa.int64(), "double": pa.float64()}[part.split()[1]]) for part in SCHEMA.split(", ")])


def _quantile(x: np.ndarray, share: float) -> float:
    """NumPy's linear interpolation in the sorted ``x``; equal neighbours are taken as they are."""
    place = (len(x) - 1) * share
    low, high, t = float(x[int(np.floor(place))]), float(x[int(np.ceil(place))]), place - np.floor(place)
    if low == high:
        return low
    return high - (high - low) * (1 - t) if t >= 0.5 else low + (high - low) * t


def describe(x: np.ndarray) -> dict:
    """Statistics of the values ``x`` as :func:`numeric_profile` gives them; those that are not defined are left out."""
    n = len(x)
    if not n:
        return {"n": 0, "non_binary": 0, "iqr_outliers": 0}
    x = np.sort(x)
    with np.errstate(invalid="ignore", over="ignore", divide="ignore"):
        mean = float(x[0] if x[0] == x[-1] else x.sum() / n)
        away = np.zeros(n) if x[0] == x[-1] else x - mean
        square = away * away
        var = float(square.mean())
        q1, median, q3 = (_quantile(x, share) for share in (0.25, 0.5, 0.75))
        lower, upper = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        out = {
            "n": n, "mean": mean, "var_pop": var, "min": float(x[0]), "max": float(x[-1]), "non_binary": int(((x != 0) & (x != 1)).sum()),
            "q1": q1, "median": median, "q3": q3, "lower": lower, "upper": upper, "iqr_outliers": int(((x < lower) | (x > upper)).sum()),
        }
        if n > 1:
            out["std"] = float(np.sqrt(square.sum() / (n - 1)))
        if n > 2:
            out["skew"] = float((square * away).mean() / np.float64(var) ** 1.5 * np.sqrt(n * (n - 1.0)) / (n - 2)) if var != 0 else 0.0
        if n > 3:
            excess = float((square * square).mean() / np.float64(var) ** 2 - 3) if var != 0 else 0.0
            out["kurtosis"] = ((n + 1) * excess + 6) * (n - 1) / ((n - 2) * (n - 3)) if var != 0 else 0.0
    return out


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each column of a batch: its position, non-missing values and number of missing ones."""
    for batch in batches:
        values = [column.drop_null() for column in batch.columns]
        ends = np.cumsum([0, *map(len, values)])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.concat_arrays(values))
        missing = pa.array([column.null_count for column in batch.columns], pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(range(1, len(values) + 1), pa.int32()), lists, missing], ["position", "x", "missing"])


def _described(key: tuple, rows: pa.Table) -> pa.Table:
    x = np.concatenate([part.flatten().to_numpy(zero_copy_only=False) for part in rows["x"].chunks])
    found = {**describe(x), "position": key[0].as_py(), "missing": sum(rows["missing"].to_pylist())}
    return pa.Table.from_pylist([{name: found.get(name) for name in NAMES}], TYPES)


def numeric_columns_profile(df: DataFrame, names: list[str], rows: int) -> list[Row]:
    """The rows of the numeric profile of ``names``, in their order; ``df`` has ``rows`` rows."""
    if rows > SORTED_ROWS or not rows:
        return numeric_profile(df, names).collect()
    data = df.select(*[as_double(df, name).alias(f"c{i}") for i, name in enumerate(names)])
    packed = data.mapInArrow(_packed, "position int, x array<double>, missing long")
    found = packed.groupBy("position").applyInArrow(_described, SCHEMA).collect()
    return [Row(column=names[r["position"] - 1], **r.asDict()) for r in sorted(found, key=lambda r: r["position"])]
