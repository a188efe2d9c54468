"""How far new rows have moved from those that a recipe was fitted on.

The distance of two distributions is the largest difference between the shares of values
up to any x (the Kolmogorov-Smirnov statistic). Values are counted first, so that a
frequent one is a single row, and dealt out by ranges; each range knows how many values lie
before it and adds up only its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prepforge.functions import stats
from prepforge.functions.columns import numeric_long
from prepforge.session import stored


def distances(long_df: DataFrame, keys: list[str]) -> DataFrame:
    """``(*keys, distance)`` between the values with and without ``is_new``; null if either has none."""
    sides = [F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")]
    counts = long_df.where("value is not null").groupBy(*keys, "value").agg(*sides)
    ranged = stored(counts.repartitionByRange(*keys, "value").withColumn("range", F.spark_partition_id()), "value-ranges")
    before = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    ranges = ranged.groupBy(*keys, "range").agg(F.sum("old").alias("old_in"), F.sum("new").alias("new_in"))
    ranges = ranges.select(*keys, "range", *[
        column for side in ("old", "new") for column in (
            F.coalesce(F.sum(f"{side}_in").over(before), F.lit(0)).alias(f"{side}_before"), F.sum(f"{side}_in").over(whole).alias(f"{side}_all")
        )
    ])
    upto = Window.partitionBy(*keys, "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    share = lambda side: F.try_divide(F.col(f"{side}_before") + F.sum(side).over(upto), F.col(f"{side}_all"))
    gaps = ranged.join(ranges, [*keys, "range"]).select(*keys, F.abs(share("old") - share("new")).alias("gap"))
    return gaps.groupBy(*keys).agg(F.max("gap").alias("distance"))


def drift(df: DataFrame, is_new: Column, names: list[str]) -> DataFrame:
    """Compare the rows of ``df`` where ``is_new`` holds with the others, column by column.

    Returns ``(column, n_old, n_new, missing_pct_old, missing_pct_new, outside_new, distance)``:
    non-missing values and the percentage missing on each side, new values outside the old
    ones' IQR fences, and the distance of the two distributions. NaN counts as missing.
    """
    flagged = df.withColumn("is_new", is_new)
    values = numeric_long(flagged, names, ["is_new"], keep_null=True).drop("position")
    old = values.where("value is not null and not is_new")
    quartiles = stats.exact_quantiles(old, ["column"], (0.25, 0.75))
    lower, upper = stats.fences(F.col("q0"), F.col("q1"))
    fenced = values.join(quartiles.select("column", lower.alias("lower"), upper.alias("upper")), "column", "left")
    present, new = F.col("value").isNotNull(), F.col("is_new")
    outside = (F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))
    counts = fenced.groupBy("column").agg(
        F.count_if(present & ~new).alias("n_old"), F.count_if(present & new).alias("n_new"),
        F.count_if(~new).alias("rows_old"), F.count_if(new).alias("rows_new"), F.count_if(new & outside).alias("outside"),
    )
    missing = lambda side: F.try_divide(100.0 * (F.col(f"rows_{side}") - F.col(f"n_{side}")), F.col(f"rows_{side}"))
    return counts.join(distances(values, ["column"]), "column", "left").select(
        "column", "n_old", "n_new", missing("old").alias("missing_pct_old"), missing("new").alias("missing_pct_new"),
        F.when((F.col("n_old") > 0) & (F.col("n_new") > 0), F.col("outside")).alias("outside_new"), "distance",
    )
