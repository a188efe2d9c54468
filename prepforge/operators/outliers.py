"""Outlier treatment: winsorize, log_transform, drop_rows, keep.

IQR fences ``Q1 - 1.5*IQR`` and ``Q3 + 1.5*IQR`` are fitted once on the stage input
(linear quartiles) and rounded to 4 decimals before they are used. A log transform's
minimum is taken over the rows that earlier ``drop_rows`` entries leave.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepforge.functions import stats
from prepforge.functions.columns import NUMERICAL, as_double, kind_of, numeric_long
from prepforge.operators.base import APPLIED, StageModel, entries_from

MENU = {"winsorize", "log_transform", "drop_rows", "keep"}


def log_shift(minimum: float | None) -> float:
    """0 when every value is positive, else ``|min| + 1`` so that the minimum maps to ln 1."""
    if minimum is None or minimum > 0:
        return 0.0
    return abs(minimum) + 1.0


def shifted_log(x: Column, shift: float) -> Column:
    """Natural log of ``x + shift``; null for a missing or non-positive argument."""
    arg = x + F.lit(float(shift)) if shift else x
    return F.when(arg > 0, F.log(arg))


def clip(x: Column, lower: float, upper: float) -> Column:
    """Clip to [lower, upper]; a missing value stays missing."""
    return F.when(x < F.lit(lower), F.lit(lower)).when(x > F.lit(upper), F.lit(upper)).otherwise(x)


class OutlierModel(StageModel):
    stage = "outliers"

    def apply(self, df: DataFrame) -> DataFrame:
        for e in self.applied():
            c, s, p = e.column, e.strategy, e.params
            if c not in df.columns or s == "keep":
                continue
            x = as_double(df, c)
            if s == "winsorize":
                df = df.withColumn(c, clip(x, p["lower"], p["upper"]))
            elif s == "log_transform":
                df = df.withColumn(c, shifted_log(x, p["shift"]))
            elif s == "drop_rows":
                df = df.where(x.between(F.lit(p["lower"]), F.lit(p["upper"])))
        return df


def fit_outliers(df: DataFrame, strategies, known: dict | None = None) -> OutlierModel:
    """Fit an ordered outlier map on ``df`` (fences for every treated column in one pass).

    ``known`` may hold rows of the numeric profile of ``df`` by column, which have the quartiles.
    """
    entries = entries_from(strategies, df.columns, MENU)
    for e in entries:
        if e.status == APPLIED and kind_of(df.schema[e.column].dataType) != NUMERICAL:
            e.status = "ignored"
            e.params["reason"] = "not numeric"
    fenced = sorted({e.column for e in entries if e.status == APPLIED and e.strategy in ("winsorize", "drop_rows")})
    if fenced:
        if known is not None and all(c in known for c in fenced):
            qs = {c: (known[c]["q1"], known[c]["q3"]) for c in fenced if known[c]["n"]}
        else:
            found = stats.exact_quantiles(numeric_long(df, fenced), ["column"], (0.25, 0.75)).collect()
            qs = {r["column"]: (r["q0"], r["q1"]) for r in found}
        for e in entries:
            if e.status == APPLIED and e.column in qs:
                q1, q3 = qs[e.column]
                e.params.update(
                    q1=q1, q3=q3, lower=round(q1 - 1.5 * (q3 - q1), 4), upper=round(q3 + 1.5 * (q3 - q1), 4)
                )
            elif e.status == APPLIED and e.strategy in ("winsorize", "drop_rows"):
                e.status = "ignored"
                e.params["reason"] = "no values"
    keep: Column = F.lit(True)
    mins = []
    for i, e in enumerate(entries):
        if e.status != APPLIED:
            continue
        if e.strategy == "log_transform":
            mins.append((i, F.min(F.when(keep, as_double(df, e.column)))))
        elif e.strategy == "drop_rows" and "lower" in e.params:
            x = as_double(df, e.column)
            keep = keep & x.between(F.lit(e.params["lower"]), F.lit(e.params["upper"]))
    if mins:
        row = df.agg(*[m.alias(f"m{i}") for i, m in mins]).first()
        for i, _ in mins:
            entries[i].params["min"] = row[f"m{i}"]
            entries[i].params["shift"] = log_shift(row[f"m{i}"])
    return OutlierModel(entries)


def treat_outliers(df: DataFrame, strategies) -> DataFrame:
    """Fit and apply an outlier map in one call."""
    return fit_outliers(df, strategies).apply(df)
