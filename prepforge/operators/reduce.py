"""Dimensionality reduction: ANOVA and regression F scores, k-best selection, PCA.

Scores come from grouped moments on the long form, so every feature is scored in
one aggregation. PCA adds up centred products on the executors, so only one d x d
matrix reaches the driver, whatever the size of the table; the eigen-decomposition runs
on that small matrix and the projection is plain column arithmetic.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prepforge.functions.columns import as_double, col, numeric_long
from prepforge.operators.base import Entry, StageModel

MAX_DOUBLE = sys.float_info.max


def f_classif(df: DataFrame, features: list[str], target: str) -> DataFrame:
    """One-way ANOVA F score per feature: ``(feature, position, score)``.

    score = (SSB / (g - 1)) / (SSW / (n - g)); null when there are fewer than two
    classes or SSW is 0. Rows with a missing target are left out.
    """
    clean = df.where(col(target).isNotNull())
    long_df = numeric_long(clean, features, keys=[target])
    per_class = long_df.groupBy("column", "position", target).agg(
        F.count(F.lit(1)).alias("nc"), F.avg("value").alias("mc"), F.var_pop("value").alias("vc")
    )
    w = Window.partitionBy("column")
    with_all = per_class.withColumn("n", F.sum("nc").over(w)).withColumn(
        "m", F.sum(F.col("nc") * F.col("mc")).over(w) / F.col("n")
    )
    agg = with_all.groupBy("column", "position").agg(
        F.first("n").alias("n"),
        F.count(F.lit(1)).alias("g"),
        F.sum(F.col("nc") * (F.col("mc") - F.col("m")) ** 2).alias("ssb"),
        F.sum(F.col("nc") * F.col("vc")).alias("ssw"),
    )
    score = F.when((F.col("g") < 2) | (F.col("ssw") == 0), F.lit(None).cast("double")).otherwise(
        (F.col("ssb") / (F.col("g") - 1)) / (F.col("ssw") / (F.col("n") - F.col("g")))
    )
    return agg.select(F.col("column").alias("feature"), F.col("position").cast("int").alias("position"), score.alias("score"))


def f_regression(df: DataFrame, features: list[str], target: str) -> DataFrame:
    """Univariate regression F score per feature: r^2 / (1 - r^2) * (n - 2).

    A constant feature (or target) scores 0; a perfect correlation scores the
    largest finite double.
    """
    long_df = numeric_long(df.where(as_double(df, target).isNotNull()), features, keys=[target]).withColumn(
        "_y", F.col(target).cast("double")
    )
    agg = long_df.groupBy("column", "position").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("value", "_y").alias("cov"),
        F.var_pop("value").alias("vx"),
        F.var_pop("_y").alias("vy"),
    )
    r2 = F.col("cov") * F.col("cov") / (F.col("vx") * F.col("vy"))
    score = (
        F.when((F.col("vx") == 0) | (F.col("vy") == 0) | F.col("vx").isNull(), F.lit(0.0))
        .when(r2 >= 1.0, F.lit(MAX_DOUBLE))
        .otherwise(r2 / (1 - r2) * (F.col("n") - 2))
    )
    return agg.select(F.col("column").alias("feature"), F.col("position").cast("int").alias("position"), score.alias("score"))


def default_k(columns_with_target: int, features: int) -> int:
    """k = max(5, columns // 2), capped at the number of features."""
    return min(max(5, columns_with_target // 2), features)


def select_k_best(scores: DataFrame, k: int) -> DataFrame:
    """Mark the ``k`` highest scores; null ranks below every number and among equal
    scores the later feature ranks higher. The score table has one row per feature."""
    order = Window.orderBy(F.col("score").desc_nulls_last(), F.col("position").desc())
    return scores.withColumn("_r", F.row_number().over(order)).withColumn("selected", F.col("_r") <= k).drop("_r")


def keep_selected(df: DataFrame, selected: list[str], target: str, keep: list[str] = ()) -> DataFrame:
    """The reduced table: ``keep`` columns, selected features in original order, then the target."""
    chosen = [c for c in df.columns if c in set(selected)]
    return df.select(*[col(c) for c in keep], *[col(c) for c in chosen], col(target))


@dataclass
class PCAModel:
    features: list[str]
    mean: list[float]
    components: list[list[float]]  # k rows of d loadings
    explained_variance: list[float]
    explained_ratio: list[float]

    def project(self, df: DataFrame, keep: list[str] = (), last: list[str] = (), prefix: str = "PC") -> DataFrame:
        """``keep`` columns, ``PC1 .. PCk`` (centred features times loadings), then ``last``."""
        centred = [as_double(df, f) - F.lit(m) for f, m in zip(self.features, self.mean)]
        pcs = []
        for j, comp in enumerate(self.components):
            expr = None
            for x, w in zip(centred, comp):
                term = x * F.lit(float(w))
                expr = term if expr is None else expr + term
            pcs.append(expr.alias(f"{prefix}{j + 1}"))
        return df.select(*[col(c) for c in keep], *pcs, *[col(c) for c in last])


def _summed(
    data: DataFrame, sums: Callable[[np.ndarray], dict[str, np.ndarray]], names: list[str], shape: tuple[int, int] | None = None
) -> dict[str, np.ndarray]:
    """Add up the matrices (d x d unless another ``shape`` is given) that ``sums`` makes of the rows.

    Each partition adds up its own, and Spark those of all partitions, cell by cell, so
    the driver gets one row for each cell whatever the number of partitions.
    """
    shape = shape or (len(data.columns), len(data.columns))
    size = shape[0] * shape[1]

    def cells(batches):
        total = {k: np.zeros(shape) for k in names}
        for batch in batches:
            for k, part in sums(batch.to_numpy(dtype=float)).items():
                total[k] += part
        yield pd.DataFrame({"cell": np.arange(size), **{k: m.ravel() for k, m in total.items()}})

    schema = ", ".join(["cell int", *(f"{k} double" for k in names)])
    out = {k: np.zeros(size) for k in names}
    for r in data.mapInPandas(cells, schema).groupBy("cell").agg(*[F.sum(k).alias(k) for k in names]).collect():
        for k in names:
            out[k][r["cell"]] = r[k]
    return {k: m.reshape(shape) for k, m in out.items()}


def gram_moments(df: DataFrame, features: list[str]) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count, mean vector and centred sum-of-squares matrix of ``features``.

    One pass for the means, one for the products of centred values. Rows with a missing
    feature are skipped.
    """
    data = df.select(*[as_double(df, f).alias(f"f{i}") for i, f in enumerate(features)]).dropna()
    n, *means = data.agg(F.count(F.lit(1)), *[F.avg(c) for c in data.columns]).first()
    mean = np.array([m or 0.0 for m in means])
    return n, mean, _summed(data, lambda x: {"m2": (x - mean).T @ (x - mean)}, ["m2"])["m2"]


def fit_pca(df: DataFrame, features: list[str], n_components: float | int = 0.95) -> PCAModel:
    """Principal components of the centred (unscaled) features.

    ``n_components`` is a count, or a fraction: the smallest k whose cumulative share
    of variance is strictly above it. Each component is signed so that its loading
    of largest magnitude is positive.
    """
    n, mean, m2 = gram_moments(df, features)
    if n < 2:
        raise ValueError("PCA needs at least two complete rows")
    cov = m2 / (n - 1)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals = np.clip(vals[order], 0.0, None)
    vecs = vecs[:, order].T
    for i in range(vecs.shape[0]):
        j = int(np.argmax(np.abs(vecs[i])))
        if vecs[i, j] < 0:
            vecs[i] = -vecs[i]
    total = vals.sum()
    ratio = vals / total if total > 0 else np.zeros_like(vals)
    if isinstance(n_components, float) and 0 < n_components < 1:
        k = int(np.searchsorted(np.cumsum(ratio), n_components, side="right") + 1)
    else:
        k = int(n_components)
    k = max(1, min(k, len(features)))
    return PCAModel(list(features), mean.tolist(), vecs[:k].tolist(), vals[:k].tolist(), ratio[:k].tolist())


def fit_pca_wide(df: DataFrame, features: list[str], count: int, extra: int = 10, seed: int = 42) -> PCAModel:
    """The first ``count`` principal components of thousands of features, nearly exact.

    The covariance matrix is never formed. One pass multiplies it by ``count + extra`` random
    vectors, which turns them towards the directions of largest variance; a second finds the
    components in the space that they span. They are the more exact the faster variances
    fall off behind them. Needs as many cells on the driver as features times vectors.
    """
    data = df.select(*[as_double(df, f).alias(f"f{i}") for i, f in enumerate(features)]).dropna()
    items = F.posexplode(F.array(*data.columns)).alias("at", "x")
    stats = {r["at"]: r for r in data.select(items).groupBy("at").agg(F.count("x").alias("n"), F.avg("x").alias("mean"), F.var_samp("x").alias("var")).collect()}
    if not stats or stats[0]["n"] < 2:
        raise ValueError("PCA needs at least two complete rows")
    mean, total = np.array([stats[i]["mean"] for i in range(len(features))]), sum(r["var"] for r in stats.values())
    width = min(count + extra, len(features))
    start = np.random.default_rng(seed).standard_normal((len(features), width))
    turned = _summed(data, lambda x: {"m": (x - mean).T @ ((x - mean) @ start)}, ["m"], start.shape)["m"]
    basis = np.linalg.qr(turned)[0]
    inside = _summed(data, lambda x: {"m": ((x - mean) @ basis).T @ ((x - mean) @ basis)}, ["m"], (width, width))["m"]
    values, axes = np.linalg.eigh(inside / (stats[0]["n"] - 1))
    values, axes = np.clip(values[::-1][:count], 0.0, None), (basis @ axes[:, ::-1][:, :count]).T
    largest = axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)]
    axes = axes * np.where(largest < 0, -1.0, 1.0)[:, None]
    ratio = values / total if total > 0 else np.zeros_like(values)
    return PCAModel(list(features), mean.tolist(), axes.tolist(), values.tolist(), ratio.tolist())


def pairwise_correlations(df: DataFrame, features: list[str]) -> np.ndarray:
    """Pearson r of every feature pair over the rows where both are present.

    One pass for the means (used as shifts against cancellation) and one for the pair
    counts, sums, sums of squares and cross products. Constant pairs give NaN.
    """
    data = df.select(*[as_double(df, f).alias(f"f{i}") for i, f in enumerate(features)])
    shift = np.array([m or 0.0 for m in data.agg(*[F.avg(c) for c in data.columns]).first()])

    def sums(x):
        x = x - shift
        m = (~np.isnan(x)).astype(float)
        x0 = np.nan_to_num(x)
        return {"n": m.T @ m, "sx": x0.T @ m, "sxx": (x0 * x0).T @ m, "sxy": x0.T @ x0}

    tot = _summed(data, sums, ["n", "sx", "sxx", "sxy"])
    n, sx, sxx, sxy = tot["n"], tot["sx"], tot["sxx"], tot["sxy"]
    sy, syy = sx.T, sxx.T
    with np.errstate(invalid="ignore", divide="ignore"):
        cov = sxy - sx * sy / n
        vx = sxx - sx * sx / n
        vy = syy - sy * sy / n
        r = cov / np.sqrt(vx * vy)
    r[(vx <= 0) | (vy <= 0) | (n < 2)] = np.nan
    return r


class ReductionModel(StageModel):
    """A fitted reduction. Its one entry holds the features it replaces, the target, and
    either the principal components or the names of the features that stay."""

    stage = "reduction"

    def apply(self, df: DataFrame) -> DataFrame:
        """Other columns first, then components or chosen features, then the target if ``df`` has it."""
        for entry in self.applied():
            fitted = entry.params
            last = [c for c in df.columns if c == fitted["target"]]
            keep = [c for c in df.columns if c not in fitted["features"] and c not in last]
            if entry.strategy == "pca":
                df = PCAModel(fitted["features"], **fitted["components"]).project(df, keep, last)
            else:
                df = df.select(*[col(c) for c in [*keep, *fitted["selected"], *last]])
        return df


def fit_reduction(df: DataFrame, strategy: str, features: list[str], target: str, regression: bool = False) -> ReductionModel:
    """Fit ``pca`` (95 % of the variance) or ``select_k_best`` to ``features``."""
    fitted = {"features": list(features), "target": target}
    if strategy == "pca":
        components = dict(fit_pca(df, features, 0.95).__dict__)
        del components["features"]
        fitted["components"] = components
    elif strategy == "select_k_best":
        scores = (f_regression if regression else f_classif)(df, features, target)
        best = select_k_best(scores, default_k(len(features) + 1, len(features))).where("selected").collect()
        chosen = {r["feature"] for r in best}
        fitted["selected"] = [c for c in df.columns if c in chosen]
    else:
        raise ValueError(f"unknown reduction {strategy!r}")
    return ReductionModel([Entry("all", strategy, 1, params=fitted)])
