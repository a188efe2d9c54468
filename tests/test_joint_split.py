"""Joint imputation against regression and the likelihood itself; laws of the split into parts."""

import numpy as np
import pandas as pd

from prepforge.jobs import modelling, stages
from prepforge.operators.joint_impute import fit_joint
from prepforge.operators.split import stratified_split


def _log_likelihood(rows, mean, cov):
    total = 0.0
    for row in rows:
        known = np.flatnonzero(~np.isnan(row))
        if len(known):
            part, off = cov[np.ix_(known, known)], row[known] - mean[known]
            total -= 0.5 * (np.linalg.slogdet(part)[1] + off @ np.linalg.solve(part, off))
    return total


def test_a_column_missing_beside_a_full_one_is_filled_by_regression(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(5, 2, 400)
    y = np.where(rng.random(400) < 0.3, np.nan, 3 * x + rng.normal(0, 1, 400))
    slope, start = np.polyfit(x[~np.isnan(y)], y[~np.isnan(y)], 1)
    df = spark.createDataFrame(pd.DataFrame({"id": range(400), "x": x, "y": y}))
    out = fit_joint(df, ["x", "y"]).apply(df).toPandas().sort_values("id")
    assert np.allclose(out.y, np.where(np.isnan(y), start + slope * x, y), atol=1e-5)
    assert (out.n_filled == np.isnan(y)).all() and np.array_equal(out.x, x)


def test_the_fitted_distribution_is_the_most_likely_one(spark):
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(300, 4)) @ rng.normal(size=(4, 4)) + [1, 20, -3, 0]
    rows[rng.random(rows.shape) < 0.25] = np.nan
    table = pd.DataFrame(rows, columns=list("abcd"))
    model = fit_joint(spark.createDataFrame(table.fillna(-999.0)), list("abcd"), -999.0)
    scaled = (rows - model.mean) / model.std
    best = _log_likelihood(scaled, model.centre, model.cov)
    for i in range(4):
        for step in (-0.003, 0.003):
            assert _log_likelihood(scaled, model.centre + step * np.eye(4)[i], model.cov) < best
            for j in range(i, 4):
                change = np.zeros((4, 4))
                change[i, j] = change[j, i] = step
                assert _log_likelihood(scaled, model.centre, model.cov + change) < best


def test_joint_fills_of_odd_columns(spark):
    rows = [(1.0, 2.0, 7.0, None), (2.0, 4.0, 7.0, None), (3.0, None, None, None), (None, None, None, None), (float("nan"), 8.0, 7.0, None), (5.0, 10.0, 7.0, None)]
    df = spark.createDataFrame(rows, "a double, b double, same double, none double")
    out = fit_joint(df, df.columns).apply(df).collect()
    assert abs(out[2].b - 6) < 1e-3 and out[2].same == 7 and out[2].n_filled == 2 and abs(out[4].a - 4) < 1e-3
    assert out[3].n_filled == 3 and out[3].same == 7 and all(r.none is None for r in out)
    assert fit_joint(df.limit(0), df.columns).apply(df.limit(0)).count() == 0


def test_readings_keep_what_was_measured(spark, odd_dir):
    before = spark.read.parquet(f"{odd_dir}/sensor_readings.parquet").select("reading_id", *stages.MEASUREMENTS).toPandas()
    after = stages.impute_jointly_readings(spark, odd_dir).toPandas()
    assert len(after) == len(before) and after[stages.MEASUREMENTS].notna().all(axis=None)
    missing = (before[stages.MEASUREMENTS].isna() | (before[stages.MEASUREMENTS] == -999.0)).sum().sum()
    assert after.n_filled.sum() == missing > 0


def test_parts_hold_equal_shares_and_whole_keys(spark):
    rows = [(i % 500, "a" if i % 500 < 333 else None, i) for i in range(900)] + [(None, "b", 0)]
    df = spark.createDataFrame(rows, "k long, cls string, part long")
    out = stratified_split(df, "k", "cls").toPandas()
    assert len(out) == 901 and (out.groupby("k", dropna=False).part.nunique() == 1).all()
    keys = out.drop_duplicates("k").fillna({"cls": "none"}).groupby(["cls", "part"]).size().to_dict()
    assert keys == {("a", "train"): 235, ("a", "validation"): 49, ("a", "test"): 49, ("none", "train"): 117, ("none", "validation"): 25, ("none", "test"): 25, ("b", "train"): 1}
    again = stratified_split(df.repartition(7), "k", "cls").toPandas()
    assert set(zip(again.k.fillna(-1), again.part)) == set(zip(out.k.fillna(-1), out.part))
    drawn = out[out.part != "train"].k
    assert 200 < drawn.mean() < 300


def test_loan_parts_keep_all_rows(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/loan_applications.parquet").select("application_id", "defaulted")
    out = modelling.split_loans(spark, odd_dir)
    assert out.columns == ["application_id", "defaulted", "part"] and out.drop("part").exceptAll(rows).count() == 0 and out.count() == rows.count()
