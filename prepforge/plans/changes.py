"""What cleaning did to single values and rows, for review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepforge.functions.columns import NUMERICAL, as_double, col, is_missing, kind_of
from prepforge.operators.base import Entry, StageModel

CHANGE = "struct<stage:string,column:string,action:string,before:double,after:double,after_text:string>"


def _stays(df: DataFrame, stage: str, entry: Entry) -> Column:
    """Whether a row survives an entry that removes rows."""
    if stage == "imputation":
        return ~is_missing(df, entry.column)
    return F.coalesce(as_double(df, entry.column).between(entry.params["lower"], entry.params["upper"]), F.lit(False))


def cell_changes(df: DataFrame, models: list[StageModel], keep: list[str]) -> DataFrame:
    """List each value that fitted imputation and outlier ``models`` fill or clip, and each row that they remove.

    One row per change, with the ``keep`` columns, stage, column, action (filled, clipped
    or removed), the number before and after, and after_text for a text fill. The models
    are replayed entry by entry over ``df`` in one pass: a removed row keeps its earlier
    changes and gets no later ones. Changes to whole columns (drops, logarithms) aren't listed.
    """
    rows = df.select(F.struct(*map(col, keep)).alias("_key"), *map(col, df.columns), F.lit(True).alias("_stays"), F.array().cast(f"array<{CHANGE}>").alias("_changes"))
    for model in models:
        for entry in model.applied():
            name, strategy = entry.column, entry.strategy
            if strategy in ("drop_column", "keep") or name not in rows.columns:
                continue
            before = as_double(rows, name) if kind_of(rows.schema[name].dataType) == NUMERICAL else F.lit(None).cast("double")
            removes = strategy == "drop_rows"
            hit = ~_stays(rows, model.stage, entry) if removes else is_missing(rows, name)
            rows = rows.select("*", before.alias("_before"), hit.alias("_hit"))
            value, text = F.lit(None).cast("double"), F.lit(None).cast("string")
            if removes:
                action, happened = "removed", F.col("_hit")
            else:
                rows = type(model)([entry]).apply(rows)
                if kind_of(rows.schema[name].dataType) == NUMERICAL:
                    value = col(name).cast("double")
                else:
                    text = col(name).cast("string")
                if strategy == "log_transform":
                    rows = rows.drop("_before", "_hit")
                    continue
                clips = strategy == "winsorize"
                action, happened = ("clipped", F.col("_before") != value) if clips else ("filled", F.col("_hit") & col(name).isNotNull())
            change = F.struct(F.lit(model.stage), F.lit(name), F.lit(action), F.col("_before"), value, text).cast(CHANGE)
            changes = F.when(F.col("_stays") & happened, F.concat("_changes", F.array(change))).otherwise(F.col("_changes"))
            stays = F.col("_stays") & ~F.col("_hit") if removes else F.col("_stays")
            rows = rows.withColumns({"_changes": changes, "_stays": stays}).drop("_before", "_hit")
    return rows.where(F.size("_changes") > 0).select("_key", F.explode("_changes").alias("_change")).select("_key.*", "_change.*")
