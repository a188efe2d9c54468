"""Scaling: standard_scaler, minmax_scaler, robust_scaler, log_transform, keep.

Columns are independent and every fit uses the column's non-missing values of the
stage input: mean and population std, min and max, median and quartiles (linear), or
the minimum for the shifted log. A zero divisor counts as 1, so a constant column
maps to 0. Missing values stay missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepforge.functions import stats
from prepforge.functions.columns import NUMERICAL, as_double, kind_of, numeric_long
from prepforge.operators.base import APPLIED, StageModel, entries_from
from prepforge.operators.outliers import log_shift, shifted_log

MENU = {"standard_scaler", "minmax_scaler", "robust_scaler", "log_transform", "keep"}


def _divisor(v):
    return 1.0 if v is None or v == 0 else float(v)


class ScalingModel(StageModel):
    stage = "scaling"

    def apply(self, df: DataFrame) -> DataFrame:
        exprs = {}
        for e in self.applied():
            c, s, p = e.column, e.strategy, e.params
            if c not in df.columns or s == "keep":
                continue
            x = as_double(df, c)
            if s == "log_transform":
                exprs[c] = shifted_log(x, p["shift"])
            else:
                exprs[c] = (x - F.lit(p["center"])) / F.lit(p["scale"])
        return df.withColumns(exprs) if exprs else df


def fit_scaling(df: DataFrame, strategies, known: dict | None = None) -> ScalingModel:
    """Fit a scaling map on ``df``: one aggregate for moments and ranges, one for quantiles.

    ``known`` may hold rows of the numeric profile of ``df`` by column, which have both.
    """
    entries = entries_from(strategies, df.columns, MENU)
    for e in entries:
        if e.status == APPLIED and kind_of(df.schema[e.column].dataType) != NUMERICAL:
            e.status = "ignored"
            e.params["reason"] = "not numeric"
    active = [e for e in entries if e.status == APPLIED and e.strategy != "keep"]
    if not active:
        return ScalingModel(entries)
    cols = sorted({e.column for e in active})
    robust = sorted({e.column for e in active if e.strategy == "robust_scaler"})
    if known is not None and all(c in known for c in cols):
        mom = {c: {**known[c].asDict(), "std": known[c]["var_pop"] ** 0.5} for c in cols if known[c]["n"]}
        qs = {c: {"q0": m["q1"], "q1": m["median"], "q2": m["q3"]} for c, m in mom.items()}
    else:
        long_df = numeric_long(df, cols)
        seen = [F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max")]
        mom = {r["column"]: r for r in long_df.groupBy("column").agg(*seen).collect()}
        wanted = long_df.where(F.col("column").isin(robust))
        qs = {r["column"]: r for r in stats.exact_quantiles(wanted, ["column"], (0.25, 0.5, 0.75)).collect()} if robust else {}
    for e in active:
        m = mom.get(e.column)
        if e.strategy == "standard_scaler":
            e.params.update(center=m["mean"] if m else None, scale=_divisor(m["std"] if m else None))
        elif e.strategy == "minmax_scaler":
            lo, hi = (m["min"], m["max"]) if m else (None, None)
            e.params.update(center=lo, scale=_divisor(None if lo is None else hi - lo))
        elif e.strategy == "robust_scaler":
            q = qs.get(e.column)
            e.params.update(
                center=q["q1"] if q else None,
                scale=_divisor(None if q is None else q["q2"] - q["q0"]),
                q1=q["q0"] if q else None,
                q3=q["q2"] if q else None,
            )
        elif e.strategy == "log_transform":
            e.params.update(min=m["min"] if m else None, shift=log_shift(m["min"] if m else None))
    return ScalingModel(entries)


def scale(df: DataFrame, strategies) -> DataFrame:
    """Fit and apply a scaling map in one call."""
    return fit_scaling(df, strategies).apply(df)
