"""Stage operators on small hand-made inputs and against pandas."""

import math

import numpy as np
import pandas as pd
import pytest

from prepforge.functions import stats
from prepforge.functions.columns import numeric_long
from prepforge.jobs import recipes, stages
from prepforge.operators import encode, impute, outliers, profile, scale
from prepforge.plans.recipe import Recipe


def one_col(spark, values, name="x", dtype="double"):
    if dtype == "double":
        values = [None if v is None else float(v) for v in values]
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def test_moments_and_quartiles(spark):
    df = one_col(spark, [1, 2, 2, 3, 4, 5, 100])
    r = profile.numeric_profile(df).first()
    assert round(r["mean"], 4) == 16.7143
    assert round(r["std"], 4) == 36.7501
    assert round(math.sqrt(r["var_pop"]), 4) == 34.024
    assert round(r["skew"], 4) == 2.6383
    assert round(r["kurtosis"], 4) == 6.97
    assert (r["q1"], r["median"], r["q3"]) == (2.0, 3.0, 4.5)
    assert (r["lower"], r["upper"]) == (-1.75, 8.25)
    assert r["iqr_outliers"] == 1
    z = profile.zscore_outliers(df).first()
    assert z["outliers"] == 0


@pytest.mark.parametrize("method", ["digits", "buffer"])
def test_quantile_plans_agree_with_numpy(spark, method):
    rng = np.random.default_rng(7)
    vals = np.round(rng.lognormal(2, 1, 3001), 2).tolist() + [5.0] * 400
    df = one_col(spark, vals)
    got = stats.exact_quantiles(numeric_long(df, ["x"]), ["column"], (0.1, 0.25, 0.5, 0.75, 0.9), method).first()
    want = np.quantile(np.array(vals), [0.1, 0.25, 0.5, 0.75, 0.9])
    for i, w in enumerate(want):
        assert got[f"q{i}"] == pytest.approx(w, rel=1e-12)


def test_selected_quantiles_are_exact_like_pandas(spark, odd_dir):
    df = spark.read.parquet(f"{odd_dir}/passengers.parquet")
    got = stats.exact_quantiles(numeric_long(df, ["fare"]), ["column"], (0.25, 0.75), "digits").first()
    s = pd.read_parquet(f"{odd_dir}/passengers.parquet")["fare"].dropna()
    assert (got["q0"], got["q1"]) == (s.quantile(0.25), s.quantile(0.75))


def test_constant_and_tiny_columns(spark):
    r = profile.numeric_profile(one_col(spark, [5, 5, 5, 5])).first()
    assert r["skew"] == 0 and r["kurtosis"] == 0
    h = profile.numeric_histogram(one_col(spark, [5, 5, 5, 5])).orderBy("bin").collect()
    assert round(h[0]["edge"], 4) == 4.5 and [x["count"] for x in h].index(4) == 6
    two = profile.numeric_profile(one_col(spark, [1, 2])).first()
    three = profile.numeric_profile(one_col(spark, [1, 2, 3])).first()
    assert two["skew"] is None and three["kurtosis"] is None
    empty = profile.numeric_profile(one_col(spark, [None, None])).first()
    assert empty["n"] == 0 and empty["mean"] is None and empty["iqr_outliers"] == 0


def test_histogram_counts_infinite_values(spark):
    h = profile.numeric_histogram(one_col(spark, [1.0, 2.0, float("inf")])).orderBy("bin").collect()
    assert [r["count"] for r in h] == [2, *[0] * 10, 1]


def test_histogram_edges(spark):
    h = profile.numeric_histogram(one_col(spark, [1, 2, 2, 3, 4, 5, 100])).orderBy("bin").collect()
    assert h[0]["count"] == 6 and h[-1]["count"] == 1 and len(h) == 12


def test_nan_counts_as_missing(spark):
    df = one_col(spark, [1.0, float("nan"), None, 3.0])
    m = profile.missing_profile(df).first()
    assert m["missing_count"] == 2


def test_mode_label_frequency(spark):
    df = one_col(spark, ["b", "b", "a", "a", "c"], dtype="string")
    model = impute.fit_imputation(df.union(one_col(spark, [None], dtype="string")), [("x", "mode")])
    assert model.entries[0].params["fill_text"] == "a"
    lab = encode.encode(df, [("x", "label")]).collect()
    assert sorted({(r["x"]) for r in lab}) == [0, 1, 2]
    freq = dict(zip(["b", "b", "a", "a", "c"], [r["x"] for r in encode.encode(df, [("x", "frequency")]).collect()]))
    assert freq == {"b": 0.4, "a": 0.4, "c": 0.2}


def test_onehot_order_nulls_and_case_collision(spark):
    df = one_col(spark, ["b", None, "a", "B"], dtype="string")
    model = encode.fit_encoding(df, [("x", "onehot")])
    assert model.entries[0].params["values"] == ["B", "a", "b"]
    names = model.entries[0].params["names"]
    assert len({n.lower() for n in names}) == 3
    rows = model.apply(df).collect()
    assert [sum(r) for r in rows] == [1, 0, 1, 1]


def test_log_shift(spark):
    for values, shift in (([-3, 0, 4], 4.0), ([0, 1], 1.0), ([1, 2], 0.0)):
        m = outliers.fit_outliers(one_col(spark, values), [("x", "log_transform")])
        assert m.entries[0].params["shift"] == shift


def test_outlier_strategies_and_missing(spark):
    df = one_col(spark, [1, 2, 2, 3, 4, 5, 100, None])
    assert outliers.treat_outliers(df, [("x", "winsorize")]).where("x is null").count() == 1
    assert outliers.treat_outliers(df, [("x", "log_transform")]).where("x is null").count() == 1
    kept = outliers.treat_outliers(df, [("x", "drop_rows")])
    assert kept.count() == 6 and kept.where("x is null").count() == 0


def test_imputation_order_matters(spark):
    df = spark.createDataFrame([(1.0, 10.0), (None, 100.0), (3.0, None)], "a double, b double")
    first = impute.impute(df, [("a", "drop_rows"), ("b", "mean")]).collect()
    second = impute.impute(df, [("b", "mean"), ("a", "drop_rows")]).collect()
    assert sorted(r["b"] for r in first) == [10.0, 10.0]
    assert sorted(r["b"] for r in second) == [10.0, 55.0]


def test_scalers_on_constant_column(spark):
    df = one_col(spark, [5, 5, 5, 5])
    for s in ("standard_scaler", "minmax_scaler", "robust_scaler"):
        assert {r["x"] for r in scale.scale(df, [("x", s)]).collect()} == {0.0}


def test_winsorize_matches_pandas_on_odd_rows(spark, odd_dir):
    got = stages.outlier_winsorize(spark, odd_dir).toPandas().sort_values("passenger_id").reset_index(drop=True)
    raw = pd.read_parquet(f"{odd_dir}/passengers.parquet")
    s = raw["fare"].where(~raw["fare"].isna())
    q1, q3 = s.quantile(0.25), s.quantile(0.75)
    lo, hi = round(float(q1 - 1.5 * (q3 - q1)), 4), round(float(q3 + 1.5 * (q3 - q1)), 4)
    want = raw.assign(fare=s.clip(lo, hi))[["passenger_id", "fare"]].sort_values("passenger_id").reset_index(drop=True)
    assert sorted(zip(got.passenger_id, got.fare.fillna(-1))) == sorted(zip(want.passenger_id, want.fare.fillna(-1)))


def test_passengers_recipe_shape_on_odd_rows(spark, odd_dir):
    out = recipes.prepare_passengers_recipe(spark, odd_dir)
    raw = spark.read.parquet(f"{odd_dir}/passengers.parquet")
    assert out.count() == raw.count()
    assert out.columns == ["passenger_id", "survived", "pclass", "sex", "age", "sibsp", "parch", "fare", "embarked_C", "embarked_Q", "embarked_S"]


def test_recipe_round_trip(spark, sf_small, tmp_path):
    import os
    from prepforge.session import run_dir

    out = run_dir(spark, "test_recipe")
    recipe, path = recipes.fit_air_quality_recipe(spark, sf_small, out)
    again = Recipe.load(spark, path)
    assert again.to_json() == recipe.to_json()
    later = recipes.later_readings(spark.read.parquet(os.path.join(sf_small, "sensor_readings.parquet")))
    a, b = recipe.apply(later), again.apply(later)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("cached", [False, True])
def test_quartiles_equal_pandas_on_cached_tables_and_groups(spark, odd_dir, cached):
    df = spark.read.parquet(f"{odd_dir}/loan_applications.parquet").repartition(13)
    df = df.persist() if cached else df
    table = pd.read_parquet(f"{odd_dir}/loan_applications.parquet")
    for r in profile.numeric_profile(df).collect():
        assert (r.q1, r.median, r.q3) == tuple(table[r.column].dropna().quantile([0.25, 0.5, 0.75])), r.column
    by_grade = profile.numeric_profile(df, ["annual_income", "dti"], ["grade"]).collect()
    assert len(by_grade) == 2 * table.grade.nunique(dropna=False)
    for r in by_grade:
        part = table[table.grade.isna() if r.grade is None else table.grade == r.grade]
        assert (r.q1, r.median, r.q3) == tuple(part[r.column].dropna().quantile([0.25, 0.5, 0.75]))
    df.unpersist()


def test_quantiles_of_extreme_values(spark):
    vals = [0.0, -0.0, 5e-324, 1e308, -1e308, -1.5, 2.0, 3.0, 1e-300, 7.0, np.nextafter(7.0, 8.0), np.nextafter(2.0, 0.0)]
    got = stats.exact_quantiles(numeric_long(one_col(spark, vals), ["x"]), ["column"], (0.0, 0.3, 0.5, 0.77, 1.0)).first()
    assert [got[f"q{i}"] for i in range(5)] == np.quantile(vals, [0.0, 0.3, 0.5, 0.77, 1.0]).tolist()
    none = spark.createDataFrame([], "x double")
    assert stats.exact_quantiles(numeric_long(none, ["x"]), ["column"], (0.5,)).count() == 0
