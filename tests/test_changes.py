"""The list of changes against single rows and against the cleaned table."""

from prepforge.jobs import recipes
from prepforge.operators.impute import fit_imputation
from prepforge.operators.outliers import fit_outliers
from prepforge.plans.changes import cell_changes


def test_changes_are_listed_in_the_order_of_the_steps(spark):
    nan = float("nan")
    rows = [(1, 1.0, "x", 5), (2, nan, None, None), (3, 3.0, "x", None), (4, 2.0, None, 7), (4, 2.0, None, 7)] + [(9, 2.0, "x", 6)] * 15 + [(5, 90.0, "x", 900), (6, None, "x", 6)]
    df = spark.createDataFrame(rows, "id long, v double, city string, n long")
    first = fit_imputation(df, [("v", "median"), ("n", "drop_rows"), ("city", "constant")])
    second = fit_outliers(first.apply(df), [("v", "winsorize"), ("n", "drop_rows"), ("v", "log_transform")])
    found = sorted(tuple(r) for r in cell_changes(df, [first, second], ["id"]).collect())
    assert found == sorted([
        (1, "outliers", "v", "clipped", 1.0, 2.0, None), (1, "outliers", "n", "removed", 5.0, None, None),
        (2, "imputation", "v", "filled", None, 2.0, None), (2, "imputation", "n", "removed", None, None, None), (3, "imputation", "n", "removed", None, None, None),
        *[(4, "imputation", "city", "filled", None, None, "Unknown"), (4, "outliers", "n", "removed", 7.0, None, None)] * 2,
        (5, "outliers", "v", "clipped", 90.0, 2.0, None), (5, "outliers", "n", "removed", 900.0, None, None), (6, "imputation", "v", "filled", None, 2.0, None),
    ], key=lambda r: r)


def test_removed_readings_and_cleaned_ones_are_all(spark, odd_dir):
    changes = recipes.cell_changes_readings(spark, odd_dir)
    removed = changes.where("action = 'removed'").count()
    assert removed > 0 and changes.where("action <> 'removed'").count() > 0
    assert spark.read.parquet(f"{odd_dir}/sensor_readings.parquet").count() - removed == recipes.prepare_air_quality(spark, odd_dir).count()
