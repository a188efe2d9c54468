"""Rows that are rare in real tables: nulls, very wide vocabularies, long integers, odd quotes. All are made up."""

import pandas as pd

from prepforge.functions.ranking import number_by_hash, rank_sorted
from prepforge.operators import profile
from prepforge.operators.encode import fit_encoding
from prepforge.sources.csv_records import scan_records


def test_one_hot_gives_every_value_a_column(spark):
    df = spark.createDataFrame([(i, f"v{i:04d}") for i in range(1500)], "id long, word string")
    wide = fit_encoding(df, [("word", "onehot")]).apply(df)
    assert len(wide.columns) == 1501 and "word_v1499" in wide.columns


def test_long_integers_and_text_behind_quotes_are_kept(spark):
    rows = [(1, 0, "big,text,huge"), (1, 1, '1234567890123456789,"abc"def,1'), (1, 2, '-5,"a,b",99999999999999999999')]
    table = scan_records(spark.createDataFrame(rows, "upload_id long, record_no long, record string"))
    assert dict(table.dtypes)["big"] == "bigint" and dict(table.dtypes)["huge"] == "double"
    got = {r.record_no: r for r in table.collect()}
    assert got[1].big == 1234567890123456789 and got[1].text == '"abc"def' and got[2].text == "a,b"


def test_ranks_are_whole_on_many_partitions(spark):
    df = spark.range(0, 300_000, 1, 16).selectExpr("(id * 7919) % 300007 / 3.0 as x", "id % 2 as g")
    ranked = rank_sorted(df, "x", ["g"])
    assert ranked.select("g", "_rank").distinct().count() == 300_000
    assert ranked.groupBy("g").agg({"_rank": "max"}).collect()[0][1] == 149_999


def test_random_order_tells_null_places_apart(spark):
    rows = [(None, "a"), ("a", None)]
    orders = {tuple(r.x for r in number_by_hash(spark.createDataFrame(rows[::way], "x string, y string"), 42).orderBy("_rank").collect()) for way in (1, -1)}
    assert len(orders) == 1


def test_null_groups_and_empty_columns_are_profiled(spark):
    rows = [(None, float(v), None) for v in (1, 2, 3, 4, 100)] + [("s", 1.0, None)]
    df = spark.createDataFrame(rows, "station string, x double, none double")
    got = {(r.station, r.column): r for r in profile.numeric_profile(df, keys=["station"]).collect()}
    assert got[None, "x"].median == 3.0 and got[None, "x"].iqr_outliers == 1 and got["s", "none"].n == 0
    assert {r.column: r.outliers for r in profile.zscore_outliers(df).collect()} == {"x": 0, "none": 0}


def test_correlations_equal_pandas(spark, sf_small):
    from prepforge.jobs.profiling import SENSOR_MEASURES, correlation_matrix

    want = pd.read_parquet(f"{sf_small}/sensor_readings.parquet")[SENSOR_MEASURES].corr()
    got = correlation_matrix(spark, sf_small).collect()
    assert len(got) == 64 and all(abs(r.r - want.loc[r.column_a, r.column_b]) < 1e-9 for r in got)


def test_repeated_rows_with_nulls_nan_and_zeros_are_counted(spark):
    rows = [(1.0, None), (1.0, None), (float("nan"), "a"), (None, "a"), (0.0, "b"), (-0.0, "b"), (None, None), (2.0, "c")]
    df = spark.createDataFrame(rows, "x double, y string")
    assert tuple(profile.duplicate_count(df).first()) == (8, 3)
    assert tuple(profile.duplicate_count(df.where("x = 2")).first()) == (1, 0)
    assert tuple(profile.duplicate_count(df.where("x between 3 and 4")).first()) == (0, 0)


def test_frequent_values_equal_the_full_count(spark):
    """One column has clear leaders among many values, the others tie or have too few values for the sketch to decide."""
    rows = [(f"lead{i % 4}" if i % 3 == 0 else f"v{i}", f"w{i // 2}", "same" if i else None) for i in range(20_000)]
    df = spark.createDataFrame(rows, "a string, b string, c string").repartition(7)
    for tracked in (64, 1024, 65_536):
        got = sorted(map(tuple, profile.frequent_values(df, k=4, tracked=tracked).collect()))
        assert got == sorted(map(tuple, profile.top_values(df, k=4).collect()))
    assert profile.frequent_values(df.where("a is null")).count() == 0


def test_class_balance_of_odd_targets(spark):
    df = spark.createDataFrame([("b",), ("a",), ("a",), ("c",), (None,)], "y string")
    got = {r["class"]: tuple(r)[1:] for r in profile.class_balance(df, "y").collect()}
    assert got == {"a": (2, 40.0, False, True, 2.0, True), "b": (1, 20.0, True, False, 2.0, True), "c": (1, 20.0, False, False, 2.0, True)}
    assert profile.class_balance(df.where("y is null"), "y").count() == 0
