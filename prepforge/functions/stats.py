"""Moments, exact and approximate quantiles, and IQR fences.

Everything works on the long form ``(*keys, column, value)`` produced by
:func:`prepforge.functions.columns.numeric_long`, so one aggregation serves every
column (and every group, when ``keys`` holds grouping columns) at once.

Exact quantiles have two plans:

- ``digits`` (the default): selection digit by digit. Values are counted by sign and
  magnitude first; the bins that hold a wanted rank are then cut into ever finer ones
  until each holds a single value. Only counts of bins are shuffled, never values, and
  nothing per group has to fit in one task. The two order statistics next to a quantile
  are interpolated with NumPy's linear formula, so results equal pandas' bit for bit.
- ``buffer``: Spark's ``percentile`` aggregate, whose buffer maps each distinct value
  to its count, merged per (group, column) in one task. Fewer stages, but its
  interpolation formula can differ from pandas in the last bit, which matters when
  a fence is rounded at exactly half a unit. Chosen with
  ``spark.prepforge.quantile.method=buffer``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from prepforge.session import stored

METHOD_CONF = "spark.prepforge.quantile.method"
APPROX_ACCURACY = 10_000
#: Parts into which a bin that holds a wanted rank is cut.
FINER_BINS = 4096


def _keys(keys) -> list[Column]:
    return [F.col(k) for k in keys]


def moment_aggs() -> list[Column]:
    """Aggregates over ``value`` for the moment statistics."""
    v = F.col("value")
    return [
        F.count(v).alias("n"),
        F.count_if(v.isNull()).alias("missing"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.var_pop(v).alias("var_pop"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.count_if(~v.isin(0.0, 1.0)).alias("non_binary"),
        F.skewness(v).alias("_g1"),
        F.kurtosis(v).alias("_g2"),
    ]


def corrected_skew(n: Column, var_pop: Column, g1: Column) -> Column:
    """pandas' bias-corrected skew G1 from Spark's population skewness g1."""
    n = n.cast("double")
    return (
        F.when(n < 3, F.lit(None).cast("double"))
        .when(var_pop == 0, F.lit(0.0))
        .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2))
    )


def corrected_kurtosis(n: Column, var_pop: Column, g2: Column) -> Column:
    """pandas' bias-corrected excess kurtosis G2 from Spark's population excess g2."""
    n = n.cast("double")
    return (
        F.when(n < 4, F.lit(None).cast("double"))
        .when(var_pop == 0, F.lit(0.0))
        .otherwise(((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))
    )


def with_shape_stats(stats: DataFrame) -> DataFrame:
    """Add ``skew`` and ``kurtosis`` and drop the raw population moments."""
    return stats.withColumn("skew", corrected_skew(F.col("n"), F.col("var_pop"), F.col("_g1"))).withColumn(
        "kurtosis", corrected_kurtosis(F.col("n"), F.col("var_pop"), F.col("_g2"))
    ).drop("_g1", "_g2")


def _method(spark) -> str:
    return spark.conf.get(METHOD_CONF, "digits")


def quantile_names(probs) -> list[str]:
    return [f"q{i}" for i in range(len(probs))]


def _buffer_quantiles(long_df: DataFrame, keys, probs) -> DataFrame:
    qs = F.percentile(F.col("value"), F.array(*[F.lit(float(p)) for p in probs]))
    out = long_df.groupBy(*_keys(keys)).agg(qs.alias("_qs"))
    return out.select(*_keys(keys), *[F.col("_qs")[i].alias(n) for i, n in enumerate(quantile_names(probs))])


def _magnitude(v: Column) -> Column:
    """Bin of a value by sign and size, 16 for each power of two; grows with the value."""
    size = F.floor(F.least(F.log2(F.abs(v)), F.lit(2000.0)) * 16) + 20_000
    return F.when(v == 0, F.lit(0)).otherwise(F.signum(v).cast("bigint") * size)


def _bins_with_ranks(counts: DataFrame, keys: list[str], within: list[str]) -> DataFrame:
    """Keep the bins of ``counts`` that hold one of their wanted ``ranks``.

    ``counts`` has ``(*keys, *within, digit, n, lo, hi, size, below, ranks)``; ``within``
    names the coarser bin that was cut. ``below`` becomes the number of values under the bin.
    """
    upto = Window.partitionBy(*_keys(keys), *within).orderBy("digit").rowsBetween(Window.unboundedPreceding, 0)
    placed = counts.withColumn("_end", F.col("below") + F.sum("n").over(upto)).withColumn("below", F.col("_end") - F.col("n"))
    held = F.filter("ranks", lambda r: (r >= F.col("below")) & (r < F.col("_end")))
    return placed.withColumn("ranks", held).where(F.size("ranks") > 0).select(*_keys(keys), "size", "lo", "hi", "below", "ranks")


def _digit_quantiles(long_df: DataFrame, keys, probs) -> DataFrame:
    keys = list(keys)
    kc = _keys(keys)
    v = F.col("value")
    bounds = [F.count(F.lit(1)).alias("n"), F.min(v).alias("lo"), F.max(v).alias("hi")]
    counts = long_df.groupBy(*kc, _magnitude(v).alias("digit")).agg(*bounds)
    places = [(F.col("size") - 1) * F.lit(float(p)) for p in probs]
    ranks = F.array_distinct(F.array(*[f(x) for x in places for f in (F.floor, F.ceil)]))
    counts = counts.withColumn("size", F.sum("n").over(Window.partitionBy(*kc))).withColumns({"below": F.lit(0).cast("bigint"), "ranks": ranks})
    held, wide = _store_bins(_bins_with_ranks(counts, keys, []))
    found = held.where("lo = hi")
    while wide:
        cut = held.where("lo < hi").withColumnsRenamed({"lo": "_lo", "hi": "_hi"})
        inside = long_df.join(cut, on=keys).where(v.between(F.col("_lo"), F.col("_hi")))
        digit = F.floor((v - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * FINER_BINS)
        carried = [F.any_value(c).alias(c) for c in ("size", "below", "ranks")]
        counts = inside.groupBy(*kc, "_lo", digit.alias("digit")).agg(*bounds, *carried)
        held, wide = _store_bins(_bins_with_ranks(counts, keys, ["_lo"]))
        found = found.unionByName(held.where("lo = hi"))
    values = F.map_from_entries(F.collect_list(F.struct("rank", "lo")))
    ranked = found.select(*kc, "size", "lo", F.explode("ranks").alias("rank"))
    ranked = ranked.groupBy(*kc).agg(F.any_value("size").alias("size"), values.alias("_at"))
    return ranked.select(*kc, *[_between(F.col("_at"), x).alias(n) for x, n in zip(places, quantile_names(probs))])


def _store_bins(bins: DataFrame) -> tuple[DataFrame, int]:
    """Write the bins (a few for each group) and say how many hold more than one value."""
    seen = Observation()
    written = stored(bins.observe(seen, F.count_if(F.col("lo") < F.col("hi")).alias("wide")), "quantile-bins")
    return written, seen.get.get("wide", 0)


def _between(values: Column, place: Column) -> Column:
    """NumPy's linear interpolation (as pandas uses it), bit for bit."""
    low, high = F.element_at(values, F.floor(place)), F.element_at(values, F.ceil(place))
    t = place - F.floor(place)
    lerp = F.when(t >= 0.5, high - (high - low) * (1 - t)).otherwise(low + (high - low) * t)
    return F.when(low == high, low).otherwise(lerp)


def exact_quantiles(long_df: DataFrame, keys, probs, method: str | None = None) -> DataFrame:
    """Linear-interpolated quantiles of ``value`` per ``keys``; columns ``q0``, ``q1``, ...

    Groups without values give no row.
    """
    spark = long_df.sparkSession
    long_df = long_df.where(F.col("value").isNotNull())
    method = method or _method(spark)
    if method == "buffer":
        return _buffer_quantiles(long_df, keys, probs)
    if method == "digits":
        return _digit_quantiles(long_df, keys, probs)
    raise ValueError(f"unknown quantile method {method!r}")


def approx_quantiles(long_df: DataFrame, keys, probs, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Quantiles from Spark's sketch: each is a value of the column whose rank is
    within ``n / accuracy`` of the exact rank. One pass, bounded memory per group."""
    qs = F.percentile_approx(F.col("value"), [float(p) for p in probs], accuracy)
    out = long_df.groupBy(*_keys(keys)).agg(qs.alias("_qs"))
    return out.select(*_keys(keys), *[F.col("_qs")[i].alias(n) for i, n in enumerate(quantile_names(probs))])


def fences(q1: Column, q3: Column) -> tuple[Column, Column]:
    iqr = q3 - q1
    return q1 - 1.5 * iqr, q3 + 1.5 * iqr


def count_outside(long_df: DataFrame, bounds: DataFrame, keys, lower: str = "lower", upper: str = "upper") -> DataFrame:
    """Count values strictly outside ``[lower, upper]`` per ``keys``.

    ``bounds`` holds one row per key; it is joined to the long values (Spark picks a
    broadcast at run time when it is small).
    """
    keys = list(keys)
    joined = long_df.join(bounds.select(*keys, lower, upper), on=keys)
    v = F.col("value")
    return joined.groupBy(*_keys(keys)).agg(
        F.count_if((v < F.col(lower)) | (v > F.col(upper))).alias("outliers")
    )
