"""Whitening against NumPy's eigenvectors. All vectors are made up for the test."""

import numpy as np
import pytest

from prepforge.llm import whitening
from prepforge.llm.whitening import whiten


def frame(spark, table, start=0):
    return spark.createDataFrame([(start + i, [int(x) for x in row], "x") for i, row in enumerate(table)], "vec_id long, vector array<long>, n string")


def check(got, table, k):
    x = np.array(table, dtype=float)
    n, centred = len(x), x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    assert len(got) == n * k
    white = np.zeros((n, k))
    for r in got:
        white[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.identity_error < 1e-10
        assert abs(r.explained - values[r.component - 1] / values.sum()) < 1e-12
        total = [n * int(a) - int(s) for a, s in zip(table[r.vec_id], np.array(table, dtype=object).sum(axis=0))]
        assert r.deviation == sum(t * t for t in total)
    return white, centred @ axes[:, :k] / np.sqrt(values[:k])


def test_whitened_values_equal_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "STACKED", 3)
    rng = np.random.default_rng(3)
    table = np.floor(rng.normal(size=(700, 20)) @ rng.normal(size=(20, 20)) * 300) + 100_000
    got = whiten(frame(spark, table).repartition(11)).collect()
    white, want = check(got, table, 8)
    assert np.allclose(white * np.sign((white * want).sum(axis=0)), want, atol=1e-9)


def test_equal_variances_and_few_vectors(spark):
    """Directions of equal variance are free, but whitened values still have unit covariance."""
    table = np.vstack([np.eye(6) * 50, -np.eye(6) * 50, np.zeros((1, 6))]) + 100_000
    white, _ = check(whiten(frame(spark, table)).collect(), table, 6)
    assert np.allclose(white.T @ white / len(table), np.eye(6), atol=1e-9)
    few = whiten(frame(spark, [[1, 2, 3], [1, 4, 9]])).collect()
    assert {(r.component, None if r.whitened is None else round(abs(r.whitened), 9)) for r in few} == {(1, 1.0), (2, None), (3, None)}


def test_odd_rows(spark):
    rows = [(1, [5, 7]), (None, [6, 7]), (3, None), (4, [None, 1]), (5, []), (6, [1]), (7, [5, 7])]
    got = whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>")).collect()
    assert sorted({r.vec_id or 0 for r in got}) == [0, 1, 7] and {r.n for r in got} == {3}
    same = whiten(spark.createDataFrame(rows[:1] * 3, "vec_id long, vector array<long>")).collect()
    assert len(same) == 6 and {(r.deviation, r.whitened, r.explained) for r in same} == {(0, None, None)}
    assert whiten(spark.createDataFrame(rows[2:5], "vec_id long, vector array<long>")).count() == 0


@pytest.mark.parametrize("size", [1, 2, 5, 64])
def test_singular_values(size):
    rng = np.random.default_rng(size)
    for spread in (1, 12):
        r = np.triu(rng.normal(size=(size, size))) * 10.0 ** -rng.uniform(0, spread, size)
        diagonal, above, v = whitening.bidiagonal(r)
        got = whitening.squared_singular_values(diagonal, above) ** 0.5
        b = np.diag(diagonal) + np.diag(above, 1)
        want = np.linalg.svd(b, compute_uv=False)
        assert np.allclose(got, want, rtol=1e-8, atol=1e-15 * want[0]) and np.allclose(v.T @ v, np.eye(size))
        assert np.allclose(np.linalg.svd(r, compute_uv=False), want, atol=1e-13 * want[0])
