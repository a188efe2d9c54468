"""Missing numbers filled with what the other numbers of their row lead to expect.

The columns are taken as jointly normal. One aggregation sums values and products for
each pattern of missing columns; expectation maximisation then finds the most likely
means and covariances from these sums alone, so its steps cost the same for any number
of rows. A fill is the expected value given the known numbers of its own row.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepforge.functions.columns import as_double, col

#: There are 2 ** columns patterns, each with its own formula.
MOST_COLUMNS = 12
TOLERANCE = 1e-9
MOST_STEPS = 10_000


def _known(df: DataFrame, name: str, sentinel: float | None) -> Column:
    """The finite value of a column, null where it is missing."""
    x = as_double(df, name)
    good = F.abs(x) < float("inf")
    return F.when(good if sentinel is None else good & (x != sentinel), x)


def _pattern(values: list[Column]) -> Column:
    """A number whose bit i says that value i is known."""
    return reduce(add, (F.when(x.isNotNull(), 1 << i).otherwise(0) for i, x in enumerate(values)))


def _places(pattern: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    known = np.array([bool(pattern >> i & 1) for i in range(size)])
    return np.flatnonzero(known), np.flatnonzero(~known)


def _expectation(pattern: int, mean: np.ndarray, cov: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights and constants that give a whole row from its known values, and the covariance left around it."""
    known, missing = _places(pattern, len(mean))
    weights, constant, rest = np.zeros((len(mean), len(mean))), np.zeros(len(mean)), np.zeros_like(cov)
    slopes = cov[np.ix_(missing, known)] @ np.linalg.pinv(cov[np.ix_(known, known)], hermitian=True)
    weights[known, known] = 1
    weights[np.ix_(missing, known)] = slopes
    constant[missing] = mean[missing] - slopes @ mean[known]
    rest[np.ix_(missing, missing)] = cov[np.ix_(missing, missing)] - slopes @ cov[np.ix_(known, missing)]
    return weights, constant, rest


@dataclass
class JointModel:
    """Means, standard deviations and, in their units, the fitted centre and covariance of ``columns``."""

    columns: list[str]
    sentinel: float | None
    mean: np.ndarray
    std: np.ndarray
    centre: np.ndarray
    cov: np.ndarray

    def apply(self, df: DataFrame, count_col: str = "n_filled") -> DataFrame:
        """``df`` with missing values of the columns filled, and their number in each row as ``count_col``.

        Columns that had no value when the model was fitted are left as they are. The
        formulas, one row for each pattern, are small enough to be sent to every task.
        """
        if not self.columns:
            return df.withColumn(count_col, F.lit(0))
        formulas = []
        for pattern in range(1 << len(self.columns)):
            weights, constant, _ = _expectation(pattern, self.centre, self.cov)
            formulas.append((pattern, np.column_stack([weights, constant]).tolist()))
        table = df.sparkSession.createDataFrame(formulas, "_pattern int, _formula array<array<double>>")
        values = [_known(df, c, self.sentinel) for c in self.columns]
        scaled = [F.coalesce((x - float(m)) / float(s), F.lit(0.0)) for x, m, s in zip(values, self.mean, self.std)]
        filled = {}
        for i, name in enumerate(self.columns):
            formula = F.col("_formula")[i]
            guess = reduce(add, (formula[j] * z for j, z in enumerate(scaled)), formula[len(scaled)])
            filled[name] = F.coalesce(values[i], guess * float(self.std[i]) + float(self.mean[i]))
        number = reduce(add, (x.isNull().cast("int") for x in values))
        joined = df.withColumn("_pattern", _pattern(values)).join(F.broadcast(table), "_pattern")
        return joined.select(*(filled[c].alias(c) if c in filled else col(c) for c in df.columns if c != count_col), number.alias(count_col))


def fit_joint(df: DataFrame, columns: list[str], sentinel: float | None = None) -> JointModel:
    """Fit the joint normal distribution under which the known values of ``columns`` are most likely.

    Null, NaN, infinite values and ``sentinel`` are missing. Columns without any known
    value are left out; constant ones and sums of others are allowed.
    """
    if len(columns) > MOST_COLUMNS:
        raise ValueError(f"at most {MOST_COLUMNS} columns can be filled jointly, not {len(columns)}")
    values = {c: _known(df, c, sentinel) for c in columns}
    row = df.agg(*(f(x).alias(f"{name}{i}") for i, x in enumerate(values.values()) for name, f in (("m", F.avg), ("s", F.stddev_pop)))).first()
    used = [(c, row[f"m{i}"], row[f"s{i}"] or 1.0) for i, c in enumerate(columns) if row[f"m{i}"] is not None]
    names, size = [c for c, _, _ in used], len(used)
    mean, std = np.array([m for _, m, _ in used]), np.array([s for _, _, s in used])
    if not used:
        return JointModel([], sentinel, mean, std, mean, np.zeros((0, 0)))
    rows = df.select(_pattern([values[c] for c in names]).alias("pattern"), *(((values[c] - m) / s).alias(f"z{i}") for i, (c, m, s) in enumerate(used)))
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = rows.where("pattern > 0").groupBy("pattern").agg(
        F.count("*"), *(F.sum(f"z{i}") for i in range(size)), *(F.sum(F.col(f"z{i}") * F.col(f"z{j}")) for i, j in pairs)
    )
    patterns = []
    for pattern, n, *rest in sums.collect():
        numbers = np.array([x or 0.0 for x in rest])
        products = np.zeros((size, size))
        for (i, j), x in zip(pairs, numbers[size:]):
            products[i, j] = products[j, i] = x
        patterns.append((pattern, n, numbers[:size], products))
    total = sum(n for _, n, _, _ in patterns)
    centre, cov = np.zeros(size), np.eye(size)
    for _ in range(MOST_STEPS):
        first, second = np.zeros(size), np.zeros((size, size))
        for pattern, n, single, products in patterns:
            weights, constant, left = _expectation(pattern, centre, cov)
            mapped = weights @ single
            cross = np.outer(mapped, constant)
            first += mapped + n * constant
            second += weights @ products @ weights.T + cross + cross.T + n * (np.outer(constant, constant) + left)
        before = centre, cov
        centre = first / total
        cov = second / total - np.outer(centre, centre)
        if max(np.abs(centre - before[0]).max(), np.abs(cov - before[1]).max()) < TOLERANCE:
            break
    return JointModel(names, sentinel, mean, std, centre, cov)
