"""Whitening of vectors: projections on their principal components, scaled to unit variance.

Each task reduces its centred rows to a triangular matrix by blockwise QR; these are stacked
and reduced again, sixteen at a time, until one is left. Only that matrix, as wide and high as
the vectors are long, reaches the driver. There Householder reflections make it bidiagonal,
the differential qd algorithm with shifts finds its singular values to high relative accuracy,
and twisted factorisations give the directions. Vectors hold whole numbers, so their sums are
exact and do not depend on the order of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepforge.llm.tables import stored

COMPONENTS = 8
#: Triangular matrices that one task stacks.
STACKED = 16
#: Components with less than this share of the largest variance have none but rounding errors.
NO_VARIANCE = 1e-20
EPS = np.finfo(float).eps
CLOSE = 1e-3


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and V of r = U B V' by Householder reflections."""
    a, size = r.astype(float), len(r)
    v = np.eye(size)
    for k in range(size):
        for rows, at in ((True, k), (False, k + 1)):
            x = a[at:, k].copy() if rows else a[k, at:].copy()
            if len(x) < 2 or not np.linalg.norm(x[1:]):
                continue
            x[0] += np.copysign(np.linalg.norm(x), x[0])
            x /= np.linalg.norm(x)
            if rows:
                a[at:, k:] -= 2 * np.outer(x, x @ a[at:, k:])
            else:
                a[k:, at:] -= 2 * np.outer(a[k:, at:] @ x, x)
                v[:, at:] -= 2 * np.outer(v[:, at:] @ x, x)
    return np.diagonal(a).copy(), np.diagonal(a, 1).copy(), v


def _shift(q: list[float], e: list[float]) -> float:
    """Laguerre's bound, which lies below the smallest value and soon close to it."""
    d, d1, d2, first, second = q[0], -1.0, 0.0, 0.0, 0.0
    for i, ei in enumerate([*e, 0.0]):
        top = d + ei
        slope = d1 / top
        first -= slope
        second += slope * slope - d2 / top
        if i < len(e):
            share = q[i + 1] * ei / (top * top)
            d, d1, d2 = q[i + 1] * d / top, share * d1 - 1, share * (d2 - 2 * d1 * slope)
    n = len(q)
    return n / (first + max((n - 1) * (n * second - first * first), 0.0) ** 0.5)


def _transform(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One differential qd step; None if the shift is too large."""
    out_q, out_e, d = [], [], q[0] - shift
    for i, ei in enumerate(e):
        if d < 0:
            return None
        top = d + ei
        out_q.append(top)
        ratio = q[i + 1] / top
        out_e.append(ei * ratio)
        d = d * ratio - shift
    return None if d < 0 else (out_q + [d], out_e)


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix without zeros on its diagonal, largest first."""
    found, open_parts = [], [([float(x) ** 2 for x in diagonal], [float(x) ** 2 for x in above], 0.0)]
    while open_parts:
        q, e, moved = open_parts.pop()
        small = (10 * EPS) ** 2
        cut = next((i for i in reversed(range(len(e))) if e[i] <= small * (moved + q[i + 1]) or e[i] <= small * q[i]), None)
        if cut is not None:
            open_parts += [(q[:cut + 1], e[:cut], moved), (q[cut + 1:], e[cut + 1:], moved)]
        elif not e:
            found.append(moved + q[0])
        else:
            shift = _shift(q, e) * (1 - 4 * EPS)
            while (new := _transform(q, e, shift)) is None:
                shift = shift * 0.75 if shift > EPS * moved else 0.0
            open_parts.append((*new, moved + shift))
    return np.array(sorted(found, reverse=True))


def _twisted(diagonal: np.ndarray, above: np.ndarray, value: float):
    """Factors of B'B - value from both ends, meeting where the remainder is smallest."""
    d, l, n = diagonal ** 2, above / diagonal[:-1], len(diagonal)
    nonzero = lambda x: x if abs(x) > EPS * value else EPS * value
    s, top, lower = np.empty(n), np.empty(n), np.empty(n)
    s[0] = -value
    for i in range(n - 1):
        top[i] = nonzero(d[i] + s[i])
        lower[i] = l[i] * d[i] / top[i]
        s[i + 1] = lower[i] * l[i] * s[i] - value
    p, bottom, upper = np.empty(n), np.empty(n), np.empty(n)
    p[-1] = d[-1] - value
    for i in range(n - 2, -1, -1):
        bottom[i + 1] = nonzero(d[i] * l[i] * l[i] + p[i + 1])
        upper[i] = l[i] * d[i] / bottom[i + 1]
        p[i] = p[i + 1] * d[i] / bottom[i + 1] - value
    rest = s + p + value
    k = int(np.argmin(np.abs(rest)))
    return k, np.concatenate([top[:k], [nonzero(rest[k])], bottom[k + 1:]]), lower, upper


def _solve(factors, b: np.ndarray) -> np.ndarray:
    k, middle, lower, upper = factors
    x, n = b.copy(), len(b)
    for i in range(1, k + 1):
        x[i] -= lower[i - 1] * x[i - 1]
    for i in range(n - 2, k - 1, -1):
        x[i] -= upper[i] * x[i + 1]
    x /= middle
    for i in range(k - 1, -1, -1):
        x[i] -= lower[i] * x[i + 1]
    for i in range(k, n - 1):
        x[i + 1] -= upper[i] * x[i]
    return x / np.linalg.norm(x)


def directions(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of B'B for ``values``, its largest eigenvalues in falling order, as columns."""
    out = np.empty((len(diagonal), len(values)))
    start = np.random.default_rng(0).standard_normal(len(diagonal))
    for j, value in enumerate(values):
        factors = _twisted(diagonal, above, value)
        near = out[:, :j][:, values[:j] - value < CLOSE * value]
        x = start
        for _ in range(4):
            x = _solve(factors, x)
            for _ in range(2):  # once more, as the first time may leave little
                x = x - near @ (near.T @ x)
            x /= np.linalg.norm(x)
        out[:, j] = x
    return out


def principal_components(r: np.ndarray, n: int, count: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of r'r / n, and their unit eigenvectors as columns."""
    diagonal, above, v = bidiagonal(r)
    size = max(np.abs(diagonal).max(), np.abs(above).max(initial=0.0))
    if not size:
        return np.zeros(min(count, len(r))), np.eye(len(r))[:, :count]
    diagonal = np.where(np.abs(diagonal) < EPS * EPS * size, EPS * EPS * size, diagonal)
    values = squared_singular_values(diagonal / size, above / size)[:count]
    return values * size * size / n, v @ directions(diagonal / size, above / size, values)


def _centre(vectors: pd.Series, mean: np.ndarray, rest: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Whole and exact distances from the rounded-down mean, and distances from the mean."""
    whole = np.stack(vectors.to_numpy()).astype(np.int64) - mean
    return whole, whole - rest / n


def _partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    n, total = 0, 0
    for batch in batches:
        if len(batch):
            n += len(batch)
            total = total + np.stack(batch["vector"].to_numpy()).astype(object).sum(axis=0)
    if n:
        yield pd.DataFrame({"at": range(-1, len(total)), "total": [str(x) for x in (n, *total)]})


def _stack(parts: pd.DataFrame) -> pd.DataFrame:
    wide = [np.frombuffer(x).reshape(-1, width) for x, width in zip(parts["r"], parts["width"])]
    r = np.linalg.qr(np.vstack(wide), mode="r")
    return pd.DataFrame({"place": [parts["place"].iloc[0] // STACKED], "width": [r.shape[1]], "r": [r.tobytes()]})


def _triangle(vectors: DataFrame, mean: np.ndarray, rest: np.ndarray, n: int) -> np.ndarray:
    """R of the QR factorisation of all centred vectors."""

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        r = np.empty((0, len(mean)))
        for batch in batches:
            if len(batch):
                r = np.linalg.qr(np.vstack([r, _centre(batch["vector"], mean, rest, n)[1]]), mode="r")
        if len(r):
            yield pd.DataFrame({"place": [TaskContext.get().partitionId()], "width": [len(mean)], "r": [r.tobytes()]})

    shape = "place long, width long, r binary"
    parts = stored(vectors.select("vector").mapInPandas(reduce, shape), "triangles")
    while True:
        parts = stored(parts.groupBy(F.floor(F.col("place") / STACKED)).applyInPandas(_stack, shape), "triangles")
        if parts.count() == 1:
            r = np.frombuffer(parts.first().r).reshape(-1, len(mean))
            return np.vstack([r, np.zeros((len(mean) - len(r), len(mean)))])


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "vector", count: int = COMPONENTS) -> DataFrame:
    """Project ``vectors``, arrays of whole numbers, on their first ``count`` principal components.

    Returns (key, component, n, deviation, whitened, explained, identity_error), a row for each
    vector and component: the number n of vectors, the sum of (n * x - sum of all x) squared over
    the dimensions (null beyond a long), the projection of x less the mean over the standard deviation,
    the component's share of the total variance, and the largest difference of the whitened
    values' covariance from the identity. Covariances divide by n. Vectors that are null, hold
    a null or have another length than most are left out; repeated ones count each time.
    ``whitened`` is null where a component has no variance, ``explained`` where none has.
    Entries and their distances from the mean must fit 62 bits.
    """
    id_type = vectors.schema[key].dataType.simpleString()
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    rows = rows.where(F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull()) & (F.size("vector") > 0))
    shape = f"{key} {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    usual = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], shape)
    rows = rows.where(F.size("vector") == usual.width)
    sums = rows.select("vector").mapInPandas(_partial_sums, "at int, total string").groupBy("at").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    n, *total = [int(r.total) for r in sorted(sums.collect())]
    mean, rest = np.array([t // n for t in total], dtype=np.int64), np.array([t % n for t in total], dtype=np.int64)
    r = _triangle(rows, mean, rest, n)
    variances, axes = principal_components(r, n, count)
    total_variance = float((r ** 2).sum() / n)
    real = variances > NO_VARIANCE * variances[0]
    scaled = axes / np.sqrt(np.where(real, variances, 1.0))
    explained = variances / total_variance if total_variance else np.full(len(variances), np.nan)

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros((len(variances) + 1, len(variances)))
        for batch in batches:
            if len(batch):
                white = _centre(batch["vector"], mean, rest, n)[1] @ scaled
                seen += np.vstack([white.T @ white, white.sum(axis=0)])
        yield pd.DataFrame({"at": range(seen.size), "total": seen.ravel()})

    seen = rows.select("vector").mapInPandas(products, "at int, total double").groupBy("at").agg(F.sum("total")).collect()
    seen = np.array([x for _, x in sorted(seen)]).reshape(-1, len(variances)) / n
    error = np.abs(seen[:-1] - np.outer(seen[-1], seen[-1]) - np.eye(len(variances)))[np.ix_(real, real)].max(initial=0.0)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            whole, centred = _centre(batch["vector"], mean, rest, n)
            fits = float(np.abs(whole).max() + 1) * n * len(mean) ** 0.5 < 2 ** 31.5
            exact = whole if fits else whole.astype(object)
            squares = ((exact * n - rest) ** 2).sum(axis=1)
            deviation = [int(x) if x < 2 ** 63 else None for x in squares]
            white = np.where(real, centred @ scaled, np.nan)
            times = len(variances)
            yield pd.DataFrame({
                key: batch["id"].repeat(times).to_numpy(), "component": np.tile(np.arange(1, times + 1), len(batch)), "n": n,
                "deviation": pd.array(deviation, dtype="Int64").repeat(times), "whitened": white.ravel(),
                "explained": np.tile(explained, len(batch)), "identity_error": error,
            })

    out = rows.mapInPandas(project, shape)
    return out.withColumns({c: F.nanvl(c, F.lit(None).cast("double")) for c in ("whitened", "explained")})
