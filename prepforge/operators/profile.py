"""Profiling reports: each takes a DataFrame and returns a small report DataFrame.

All column statistics are computed on the long form ``(column, value)`` so that one
aggregation covers every column; only per-column results (bounded by the schema
width) ever reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prepforge.functions import stats
from prepforge.functions.columns import (
    CATEGORICAL,
    NUMERICAL,
    OTHER,
    as_double,
    cardinality_class,
    col,
    is_floating,
    is_missing,
    kind_of,
    nan_to_null,
    numeric_columns,
    numeric_long,
    string_columns,
    string_long,
)
from prepforge.functions.ranking import DIGEST, repeated_digests, top_k, with_digest
from prepforge.session import stored

#: Values that a frequency sketch keeps for each column.
SKETCHED_VALUES = 65_536


def select_by_kind(df: DataFrame, kind: str | None = None) -> DataFrame:
    """``(column, position, data_type, kind)`` from the schema; projects nothing."""
    rows = [
        (f.name, i + 1, f.dataType.simpleString(), kind_of(f.dataType))
        for i, f in enumerate(df.schema.fields)
        if kind is None or kind_of(f.dataType) == kind
    ]
    return df.sparkSession.createDataFrame(rows, "column string, position int, data_type string, kind string")


def missing_profile(df: DataFrame, include_complete: bool = False) -> DataFrame:
    """``(column, position, missing_count, rows, missing_pct)``; NaN counts as missing.

    One aggregation over the table. Columns without missing values are left out unless
    ``include_complete``. ``missing_pct`` is unrounded.
    """
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(is_missing(df, n)).alias(f"_m{i}") for i, n in enumerate(names)
    ]
    wide = df.agg(*aggs)
    items = [F.struct(F.lit(n).alias("column"), F.lit(i + 1).alias("position"), F.col(f"_m{i}").alias("missing_count")) for i, n in enumerate(names)]
    out = wide.select(F.col("_rows").alias("rows"), F.explode(F.array(*items)).alias("_i")).select(
        "_i.column", "_i.position", "_i.missing_count", "rows"
    )
    out = out.withColumn(
        "missing_pct",
        F.when(F.col("rows") > 0, 100.0 * F.col("missing_count") / F.col("rows")),
    )
    return out if include_complete else out.where(F.col("missing_count") > 0)


def duplicate_count(df: DataFrame) -> DataFrame:
    """``(rows, duplicate_rows)``: rows minus distinct rows; null equals null, NaN equals null.

    Counted, never removed. Rows are grouped by digest first; only rows whose digests
    meet are compared as a whole.
    """
    clean = nan_to_null(df)
    repeated, rows = repeated_digests(clean)
    met = with_digest(clean).join(repeated, DIGEST, "left_semi")
    groups = met.groupBy(*[col(c) for c in clean.columns]).agg(F.count(F.lit(1)).alias("_c"))
    return groups.agg(F.lit(rows).cast("bigint").alias("rows"), F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def dataset_summary(df: DataFrame) -> DataFrame:
    """One row: shape, column counts by kind, missing cells and columns, duplicate rows.

    Two aggregations (missing counts, duplicate groups); their single-row results and
    the schema counts are put together on the driver.
    """
    kinds = [kind_of(f.dataType) for f in df.schema.fields]
    miss = missing_profile(df, include_complete=True).agg(
        F.coalesce(F.sum("missing_count"), F.lit(0)).alias("missing_cells"),
        F.count_if(F.col("missing_count") > 0).alias("missing_columns"),
    ).first()
    dup = duplicate_count(df).first()
    row = (
        int(dup["rows"]),
        len(df.columns),
        kinds.count(NUMERICAL),
        kinds.count(CATEGORICAL),
        kinds.count(OTHER),
        int(miss["missing_cells"]),
        int(miss["missing_columns"]),
        int(dup["duplicate_rows"]),
    )
    return df.sparkSession.createDataFrame(
        [row],
        "rows bigint, columns int, numeric_columns int, categorical_columns int, other_columns int, "
        "missing_cells bigint, missing_columns int, duplicate_rows bigint",
    )


def numeric_profile(df: DataFrame, names: list[str] | None = None, keys: list[str] | tuple = (), method: str | None = None) -> DataFrame:
    """Per (keys, column): n, missing, mean, std, var_pop, min, max, skew, kurtosis,
    q1, median, q3, lower, upper (unrounded IQR fences) and iqr_outliers.

    Every listed column gets a row (an all-missing column has n 0 and null statistics).
    Skew and kurtosis are bias-corrected as pandas reports them.
    """
    names = names if names is not None else numeric_columns(df)
    keys = list(keys)
    if not names:
        return df.sparkSession.createDataFrame([], "column string, position int")
    # joins match structs with equal nulls inside, so a null key is a group of its own
    long_all = numeric_long(df, names, keys, keep_null=True).withColumns({k: F.struct(col(k).alias("key")) for k in keys})
    gk = [*keys, "column", "position"]
    present = long_all.where(F.col("value").isNotNull())
    qs = stats.exact_quantiles(present, gk, (0.25, 0.5, 0.75), method).toDF(*gk, "q1", "median", "q3")
    lower, upper = stats.fences(F.col("q1"), F.col("q3"))
    fenced = long_all.join(qs.withColumns({"lower": lower, "upper": upper}), on=gk, how="left")
    outside = F.count_if((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))).cast("bigint")
    same = [F.any_value(c).alias(c) for c in ("q1", "median", "q3", "lower", "upper")]
    prof = stats.with_shape_stats(fenced.groupBy(*gk).agg(*stats.moment_aggs(), *same, outside.alias("iqr_outliers")))
    return prof.withColumns({k: col(k)["key"] for k in keys})


def zscore_outliers(df: DataFrame, names: list[str] | None = None, threshold: float = 3.0) -> DataFrame:
    """``(column, position, mean, std, outliers)``: values with ``|x - mean| / std > threshold``.

    Zero when the sample std is 0 or undefined. Reported only; nothing is changed.
    """
    names = names if names is not None else numeric_columns(df)
    long_df = numeric_long(df, names, keep_null=True)
    gk = ["column", "position"]
    mom = long_df.groupBy(*gk).agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"))
    joined = long_df.join(F.broadcast(mom), on=gk)
    z = F.abs(F.col("value") - F.col("mean")) / F.col("std")
    counts = joined.groupBy(*gk).agg(
        F.count_if((F.col("std") > 0) & (z > threshold)).cast("bigint").alias("outliers")
    )
    return mom.join(counts, on=gk, how="left").select(
        *gk, "mean", "std", F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers")
    )


def iqr_outliers(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """``(column, position, n, q1, q3, iqr, lower, upper, outliers, outlier_pct)``.

    Columns without any value give no row. Counts use the unrounded fences.
    """
    prof = numeric_profile(df, names).where(F.col("n") > 0)
    return prof.select(
        "column",
        "position",
        "n",
        "q1",
        "q3",
        (F.col("q3") - F.col("q1")).alias("iqr"),
        "lower",
        "upper",
        F.col("iqr_outliers").alias("outliers"),
        (100.0 * F.col("iqr_outliers") / F.col("n")).alias("outlier_pct"),
        "skew",
        "min",
        "max",
    )


def value_counts(df: DataFrame, names: list[str] | None = None, keys: list[str] | tuple = ()) -> DataFrame:
    """``(keys, column, position, value, count)`` for every distinct non-null value.

    Values are compared exactly (case, spaces and Unicode distinguish them).
    """
    names = names if names is not None else string_columns(df)
    long_df = string_long(df, names, keys)
    return long_df.groupBy(*[col(k) for k in keys], "column", "position", "value").agg(
        F.count(F.lit(1)).alias("count")
    )


def top_values(df: DataFrame, names: list[str] | None = None, k: int = 5) -> DataFrame:
    """``(column, position, rank, value, count)``: the ``k`` most frequent values per
    column, ties to the smaller value in code-point order."""
    return _most_frequent(value_counts(df, names), k)


def _most_frequent(counts: DataFrame, k: int) -> DataFrame:
    order = [F.col("count").desc(), F.col("value").asc()]
    return top_k(counts, ["column", "position"], order, k, salt_col="value").select(
        "column", "position", F.col("rank").cast("int").alias("rank"), "value", "count"
    )


def frequent_values(df: DataFrame, names: list[str] | None = None, k: int = 5, tracked: int = SKETCHED_VALUES) -> DataFrame:
    """The result of :func:`top_values` for columns with very many distinct values.

    A sketch of at most ``tracked`` values names candidates, and only those are counted
    exactly. A value that it leaves out can occur in ``7 / tracked`` of the rows at most, or as
    often as the last candidate of a full list. Columns whose ``k``-th count is not above that
    are counted in full, so the result is always exact.
    """
    names = names if names is not None else string_columns(df)
    gk = ["column", "position"]
    values = string_long(df, names)
    listed = 4 * k
    sketch = stored(values.groupBy(*gk).agg(F.expr(f"approx_top_k(value, {listed}, {tracked})").alias("likely"), F.count(F.lit(1)).alias("n")), "frequent-values")
    likely = F.broadcast(sketch.select("column", F.explode("likely.item").alias("value")))
    top = stored(_most_frequent(values.join(likely, ["column", "value"]).groupBy(*gk, "value").agg(F.count(F.lit(1)).alias("count")), k), "frequent-values")
    last = top.groupBy("column").agg(F.count(F.lit(1)).alias("found"), F.min("count").alias("least"))
    left_out = F.greatest(7.0 * F.col("n") / tracked, F.when(F.size("likely") == listed, F.array_min("likely.count")).otherwise(0))
    sure = [r["column"] for r in sketch.join(last, "column").where((F.col("found") == k) & (F.col("least") > left_out)).select("column").collect()]
    if len(sure) == len(names):
        return top
    rest = values.where(~F.col("column").isin(sure)).groupBy(*gk, "value").agg(F.count(F.lit(1)).alias("count"))
    return top.where(F.col("column").isin(sure)).unionByName(_most_frequent(rest, k))


def category_distribution(df: DataFrame, names: list[str] | None = None, k: int = 12) -> DataFrame:
    """Top ``k`` values per column with ``height`` = count / the column's largest count."""
    top = top_values(df, names, k)
    w = Window.partitionBy("column")
    return top.withColumn("height", F.col("count") / F.max("count").over(w))


def distinct_counts(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """``(column, position, distinct_count, missing_count)`` over columns of any type.

    Exact: values are counted per (column, value) in long form. Floating columns treat
    NaN as missing; other non-string types are compared by value.
    """
    names = names if names is not None else df.columns
    spark = df.sparkSession
    # one value column per type family, so that numbers are compared as numbers
    items = []
    for i, n in enumerate(names):
        dt = df.schema[n].dataType
        as_num = as_double(df, n) if kind_of(dt) == NUMERICAL else F.lit(None).cast("double")
        as_txt = F.lit(None).cast("string") if kind_of(dt) == NUMERICAL else col(n).cast("string")
        items.append(
            F.struct(
                F.lit(n).alias("column"),
                F.lit(i + 1).alias("position"),
                as_num.alias("num"),
                as_txt.alias("txt"),
                is_missing(df, n).alias("miss"),
            )
        )
    if not items:
        return spark.createDataFrame([], "column string, position int, distinct_count bigint, missing_count bigint")
    long_df = df.select(F.explode(F.array(*items)).alias("_i")).select("_i.*")
    per_value = long_df.groupBy("column", "position", "miss", "num", "txt").agg(F.count(F.lit(1)).alias("c"))
    return per_value.groupBy("column", "position").agg(
        F.count_if(~F.col("miss")).cast("bigint").alias("distinct_count"),
        F.coalesce(F.sum(F.when(F.col("miss"), F.col("c"))), F.lit(0)).cast("bigint").alias("missing_count"),
    )


def categorical_profile(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """``(column, position, distinct_count, missing_count, cardinality)`` of string columns."""
    names = names if names is not None else string_columns(df)
    if not names:
        return df.sparkSession.createDataFrame(
            [], "column string, position int, distinct_count bigint, missing_count bigint, cardinality string"
        )
    prof = distinct_counts(df, names)
    return prof.withColumn("cardinality", cardinality_class(F.col("distinct_count")))


def approx_cardinality(df: DataFrame, names: list[str] | None = None, exact_below: int = 200, rsd: float = 0.05) -> DataFrame:
    """``(column, position, approx_distinct, cardinality)`` for very long tables.

    ``approx_count_distinct`` (HyperLogLog++) estimates every column in one pass. Columns
    whose estimate is at most ``exact_below`` are then counted exactly, so small
    cardinalities (and with them the class) are exact; a larger estimate is far above
    the 50-value class limit, so the class is exact there too.
    """
    names = names if names is not None else string_columns(df)
    est = df.agg(*[F.approx_count_distinct(col(n), rsd).alias(f"_a{i}") for i, n in enumerate(names)]).first()
    small = [n for i, n in enumerate(names) if est[f"_a{i}"] <= exact_below]
    exact = {}
    if small:
        for r in distinct_counts(df, small).collect():
            exact[r["column"]] = r["distinct_count"]
    rows = []
    for i, n in enumerate(names):
        value = exact.get(n, est[f"_a{i}"])
        rows.append((n, i + 1, int(value)))
    out = df.sparkSession.createDataFrame(rows, "column string, position int, approx_distinct bigint")
    return out.withColumn("cardinality", cardinality_class(F.col("approx_distinct")))


def target_candidates(df: DataFrame, max_classes: int = 10) -> DataFrame:
    """Columns of any type with 2 (binary) or 3..``max_classes`` (multiclass) distinct
    non-null values: ``(column, position, distinct_count, kind)``.

    Wide columns are discarded from a one-pass estimate first; only the rest are
    counted exactly.
    """
    names = df.columns
    if not names:
        return df.sparkSession.createDataFrame([], "column string, position int, distinct_count bigint, kind string")
    est = df.agg(*[F.approx_count_distinct(col(n)).alias(f"_a{i}") for i, n in enumerate(names)]).first()
    narrow = [n for i, n in enumerate(names) if est[f"_a{i}"] <= max(100, 4 * max_classes)]
    if not narrow:
        return df.sparkSession.createDataFrame([], "column string, position int, distinct_count bigint, kind string")
    pos = {n: i + 1 for i, n in enumerate(names)}
    counts = distinct_counts(df, narrow).drop("position", "missing_count")
    pos_df = df.sparkSession.createDataFrame([(n, pos[n]) for n in narrow], "column string, position int")
    out = counts.join(F.broadcast(pos_df), on="column")
    out = out.where((F.col("distinct_count") >= 2) & (F.col("distinct_count") <= max_classes))
    return out.select(
        "column",
        "position",
        "distinct_count",
        F.when(F.col("distinct_count") == 2, "binary").otherwise("multiclass").alias("kind"),
    )


def numeric_histogram(df: DataFrame, names: list[str] | None = None, bins: int = 12) -> DataFrame:
    """Equal-width histogram per numeric column: ``(column, position, bin, lo_edge, count, height)``.

    The range is [min, max] (widened by 0.5 on both sides when they are equal); bin i
    holds [lo + i*w, lo + (i+1)*w) and the last bin also holds the maximum, exactly as
    NumPy's ``histogram`` assigns edges. Empty bins are kept; an all-missing column
    gives no rows. ``height`` is count / the column's fullest bin.
    """
    names = names if names is not None else numeric_columns(df)
    long_df = numeric_long(df, names)
    gk = ["column", "position"]
    rng = long_df.groupBy(*gk).agg(F.min("value").alias("_mn"), F.max("value").alias("_mx"))
    rng = rng.select(
        *gk,
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("lo"),
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    joined = long_df.join(F.broadcast(rng), on=gk)
    # a value's bin is the number of inner edges that it reaches
    reached = [(F.col("value") >= F.col("lo") + float(i) * F.col("w")).cast("int") for i in range(1, bins)]
    counts = joined.select(*gk, sum(reached, F.lit(0)).alias("bin")).groupBy(*gk, "bin").agg(F.count(F.lit(1)).alias("count"))
    all_bins = rng.select(*gk, "lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = all_bins.join(counts, on=[*gk, "bin"], how="left").withColumn("count", F.coalesce("count", F.lit(0)).cast("bigint"))
    wmax = Window.partitionBy("column")
    return out.select(
        *gk,
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin").cast("double") * F.col("w")).alias("edge"),
        "count",
        (F.col("count") / F.max("count").over(wmax)).alias("height"),
    )


def class_balance(df: DataFrame, target: str) -> DataFrame:
    """``(class, count, percent, is_minority, is_majority, ratio, imbalanced)``.

    Classes are the distinct non-null target values; percentages divide by all rows,
    missing targets included. Minority and majority ties go to the smaller value.
    ``ratio`` is majority / minority rounded to 2 decimals; imbalanced if above 1.5.
    """
    t = col(target)
    if is_floating(df.schema[target].dataType):
        t = F.when(F.isnan(t), F.lit(None)).otherwise(t)
    groups = df.groupBy(t.alias("_class")).agg(F.count(F.lit(1)).alias("count"))
    classes = groups.where(F.col("_class").isNotNull())
    extremes = F.when(F.col("_class").isNotNull(), F.struct("count", "_class")), F.when(F.col("_class").isNotNull(), F.struct(-F.col("count"), "_class"))
    whole = groups.agg(F.sum("count").alias("rows"), *[F.min(x).alias(n) for x, n in zip(extremes, ("least", "most"))]).first()
    if whole["least"] is None:
        rows, fewest, most, minority, majority = 1, 1, 1, None, None
    else:
        (fewest, minority), (most, majority), rows = whole["least"], whole["most"], whole["rows"]
    ratio = F.round(F.lit(-float(most)) / F.lit(fewest), 2)
    return classes.select(
        F.col("_class").alias("class"),
        F.col("count").cast("bigint").alias("count"),
        F.round(100.0 * F.col("count") / F.lit(rows), 2).alias("percent"),
        (F.col("_class") == F.lit(minority)).alias("is_minority"),
        (F.col("_class") == F.lit(majority)).alias("is_majority"),
        ratio.alias("ratio"),
        (ratio > 1.5).alias("imbalanced"),
    )
