"""Missing-value imputation: mean, median, mode, constant, drop_column, drop_rows.

Entries are applied in order, and ``drop_rows`` changes what later entries see: a
fill after a row removal is fitted on the surviving rows only. All fills of a stage
are still fitted in one pass each for moments, quantiles and modes, by making every
statistic conditional on the row filters that precede its entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prepforge.functions import stats
from prepforge.functions.columns import NUMERICAL, as_double, col, is_missing, kind_of
from prepforge.functions.ranking import top_k
from prepforge.operators.base import APPLIED, Entry, StageModel, entries_from

MENU = {"mean", "median", "mode", "constant", "drop_column", "drop_rows"}
CONSTANT_FILL = "Unknown"


class ImputationModel(StageModel):
    stage = "imputation"

    def apply(self, df: DataFrame) -> DataFrame:
        drops = []
        for e in self.applied():
            c = e.column
            if c not in df.columns:
                continue
            s = e.strategy
            if s == "drop_rows":
                df = df.where(~is_missing(df, c))
            elif s == "drop_column":
                drops.append(c)
            elif s == "constant":
                df = df.withColumn(c, F.coalesce(col(c).cast("string"), F.lit(CONSTANT_FILL)))
            elif s in ("mean", "median"):
                v = e.params.get("fill_number")
                df = df.withColumn(c, F.coalesce(as_double(df, c), F.lit(v).cast("double")))
            elif s == "mode" and "fill_number" in e.params:
                v = e.params.get("fill_number")
                filled = F.coalesce(as_double(df, c), F.lit(v).cast("double"))
                if isinstance(df.schema[c].dataType, T.IntegralType):
                    filled = filled.cast(df.schema[c].dataType)
                df = df.withColumn(c, filled)
            elif s == "mode":
                v = e.params.get("fill_text")
                df = df.withColumn(c, F.coalesce(col(c), F.lit(v).cast("string")))
        return df.drop(*[d for d in drops if d in df.columns])


def fit_imputation(df: DataFrame, strategies, known: dict | None = None) -> ImputationModel:
    """Fit an ordered imputation map on ``df``.

    ``known`` may hold rows of the numeric profile of ``df`` by column; means and medians
    that no earlier row removal changes are taken from it.

    ``strategies`` is a dict or a list of ``(column, strategy)`` or
    ``(position, column, strategy)``. Unknown columns and strategies are recorded as
    ignored. The mode of an all-missing column is left null.
    """
    entries = entries_from(strategies, df.columns, MENU)
    keep: Column = F.lit(True)
    all_rows = True
    means, medians, text_modes, num_modes = [], [], [], []
    for i, e in enumerate(entries):
        if e.status != APPLIED:
            continue
        c, s = e.column, e.strategy
        numeric = kind_of(df.schema[c].dataType) == NUMERICAL
        if s in ("mean", "median"):
            if not numeric:
                e.status = "ignored"
                e.params["reason"] = "not numeric"
                continue
            if all_rows and known and c in known:
                e.params["fill_number"] = known[c][s]
                continue
            (means if s == "mean" else medians).append((i, F.when(keep, as_double(df, c))))
        elif s == "mode":
            if numeric:
                num_modes.append((i, F.when(keep, as_double(df, c))))
            else:
                text_modes.append((i, F.when(keep, col(c).cast("string"))))
        elif s == "constant":
            e.params["fill_text"] = CONSTANT_FILL
        elif s == "drop_rows":
            keep, all_rows = keep & ~is_missing(df, c), False
    if means:
        row = df.agg(*[F.avg(x).alias(f"m{i}") for i, x in means]).first()
        for i, _ in means:
            entries[i].params["fill_number"] = row[f"m{i}"]
    if medians:
        long_df = _long(df, medians)
        qs = stats.exact_quantiles(long_df, ["entry"], (0.5,)).collect()
        found = {r["entry"]: r["q0"] for r in qs}
        for i, _ in medians:
            entries[i].params["fill_number"] = found.get(i)
    for family, items in (("text", text_modes), ("number", num_modes)):
        if not items:
            continue
        counts = _long(df, items).where(F.col("value").isNotNull()).groupBy("entry", "value").agg(F.count(F.lit(1)).alias("count"))
        best = top_k(counts, ["entry"], [F.col("count").desc(), F.col("value").asc()], 1, salt_col="value").collect()
        found = {r["entry"]: r["value"] for r in best}
        for i, _ in items:
            v = found.get(i)
            if family == "text":
                entries[i].params["fill_text"] = v
            else:
                entries[i].params["fill_number"] = v
            if v is None:
                entries[i].params["reason"] = "no value to take the mode of"
    return ImputationModel(entries)


def _long(df: DataFrame, items: list[tuple[int, Column]]) -> DataFrame:
    structs = [F.struct(F.lit(i).alias("entry"), x.alias("value")) for i, x in items]
    return df.select(F.explode(F.array(*structs)).alias("_e")).select("_e.entry", "_e.value")


def impute(df: DataFrame, strategies) -> DataFrame:
    """Fit and apply an imputation map in one call."""
    return fit_imputation(df, strategies).apply(df)
