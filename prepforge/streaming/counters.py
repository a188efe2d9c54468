"""Running statistics of a stream: missing values, class counts and numeric moments.

All are global streaming aggregations in complete mode: Spark keeps the running
totals in its checkpointed state store, and every micro-batch writes the full
current result as a snapshot table (overwritten, so a replayed batch after a
restart writes the same snapshot again instead of counting twice).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from prepforge.functions import stats
from prepforge.functions.columns import col, is_missing, numeric_long


def missing_counts(stream: DataFrame) -> DataFrame:
    """Running ``rows`` and ``m_<i>`` (missing in the i-th column) over a stream."""
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.sum(is_missing(stream, n).cast("long")).alias(f"m_{i}") for i, n in enumerate(stream.columns)
    ]
    return stream.agg(*aggs)


def missing_snapshot(totals: DataFrame, names: list[str]) -> DataFrame:
    """``(column, position, missing_count, rows, missing_pct)`` from the running totals."""
    items = [
        F.struct(F.lit(n).alias("column"), F.lit(i + 1).alias("position"), F.coalesce(F.col(f"m_{i}"), F.lit(0)).alias("missing_count"))
        for i, n in enumerate(names)
    ]
    out = totals.select("rows", F.explode(F.array(*items)).alias("_i")).select("_i.*", "rows")
    return out.withColumn("missing_pct", F.round(100.0 * F.col("missing_count") / F.col("rows"), 2))


def class_counts(stream: DataFrame, target: str) -> DataFrame:
    """Running row count per target value (null included, for the percentages)."""
    return stream.groupBy(col(target).alias("class")).agg(F.count(F.lit(1)).alias("count"))


def balance_snapshot(counts: DataFrame) -> DataFrame:
    """``(class, count, percent, ratio, imbalanced)`` from the running class counts
    (one row per class, so the windows below run over a handful of rows)."""
    everything = Window.partitionBy()
    with_total = counts.withColumn("rows", F.sum("count").over(everything))
    classes = with_total.where(F.col("class").isNotNull())
    ext = classes.withColumn("mx", F.max("count").over(everything)).withColumn("mn", F.min("count").over(everything))
    ratio = F.round(F.col("mx") / F.col("mn"), 2)
    return ext.select(
        "class",
        F.col("count").cast("bigint").alias("count"),
        F.round(100.0 * F.col("count") / F.col("rows"), 2).alias("percent"),
        ratio.alias("ratio"),
        (ratio > 1.5).alias("imbalanced"),
    )


def numeric_moments(stream: DataFrame, names: list[str], keys: list[str]) -> DataFrame:
    """Running moments of each numeric column per ``keys``.

    The state holds the count, the mean and the central moments up to the fourth. Spark
    merges those of a micro-batch into the earlier ones without going back to raw power
    sums, so no digits are lost however the rows are cut into batches.
    """
    return numeric_long(stream, names, keys, keep_null=True).groupBy(*[col(k) for k in keys], "column").agg(*stats.moment_aggs())


def moments_snapshot(moments: DataFrame, keys: list[str]) -> DataFrame:
    """``(*keys, column, n, missing, mean, std, skew, kurtosis)`` from the running moments."""
    return stats.with_shape_stats(moments).select(*[col(k) for k in keys], "column", "n", "missing", "mean", "std", "skew", "kurtosis")


def start_snapshot(aggregated: DataFrame, snapshot, out_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Run a complete-mode aggregation, writing ``snapshot(batch)`` to ``out_path`` each batch."""

    def write(batch: DataFrame, _epoch: int) -> None:
        snapshot(batch).write.mode("overwrite").parquet(out_path)

    writer = aggregated.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()
