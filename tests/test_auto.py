"""Automatic preparation produces a model-ready table."""

import os

import pytest
from prepforge.operators.encode import fit_encoding
from prepforge.operators.impute import fit_imputation
from prepforge.plans.prepare import run_stages
from prepforge.plans.recommend import TableProfile
from prepforge.session import run_dir, stored


def test_carried_profiles_equal_fresh_ones(spark, sf_small):
    df = spark.read.parquet(os.path.join(sf_small, "passengers.parquet"))
    raw = TableProfile(df)
    filled = stored(fit_imputation(df, [("age", "mean"), ("embarked", "mode"), ("cabin", "drop_column")], raw.numeric).apply(df), "filled")
    coded = stored(fit_encoding(df, [("sex", "label"), ("embarked", "onehot")]).apply(df), "coded")
    fewer = stored(df.where("age is not null"), "fewer")
    for table, changed in ((filled, {"age", "embarked", "cabin"}), (coded, {"sex", "embarked"}), (fewer, set())):
        carried, fresh = raw.after(table, changed, table.count()), TableProfile(table)
        assert carried.rows == fresh.rows and carried.columns == fresh.columns
        for part in ("missing", "numeric", "strings"):
            a, b = getattr(carried, part), getattr(fresh, part)
            assert a.keys() == b.keys()
            for name in a:
                left, right = a[name].asDict(), b[name].asDict()
                assert {k: v for k, v in left.items() if k != "position"} == pytest.approx({k: v for k, v in right.items() if k != "position"}), name


def test_rows_are_counted_while_stages_are_written(spark):
    df = spark.createDataFrame([(i, None if i % 4 == 0 else float(i)) for i in range(100)], "id long, x double")
    run = run_stages(df, {"imputation": [(1, "x", "drop_rows")], "scaling": [(1, "x", "minmax_scaler")]}, run_dir(spark, "counted"))
    assert [(r.rows_before, r.rows_after, r.missing_after) for r in run.runs] == [(100, 75, 0), (75, 75, 0)]
    none = run_stages(df.where("id < 0"), {"imputation": [(1, "x", "mean")]}, run_dir(spark, "counted"))
    assert [(r.rows_before, r.rows_after) for r in none.runs] == [(0, 0)]
