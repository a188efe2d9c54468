"""Drift between two parts of a table, and running moments of a stream, against pandas."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from prepforge.jobs.recipes import DRIFT_COLUMNS, recipe_drift_readings
from prepforge.jobs.streams import POLLUTANTS, numeric_profile_stream, stream_numeric_profile
from prepforge.operators.drift import drift
from prepforge.session import run_dir


def expected_drift(old: pd.Series, new: pd.Series):
    a, b = np.sort(old.dropna()), np.sort(new.dropna())
    missing = [100 * s.isna().sum() / len(s) if len(s) else None for s in (old, new)]
    if not len(a) or not len(b):
        return (len(a), len(b), *missing, None, None)
    at = np.concatenate([a, b])
    q1, q3 = np.quantile(a, [0.25, 0.75])
    outside = ((b < q1 - 1.5 * (q3 - q1)) | (b > q3 + 1.5 * (q3 - q1))).sum()
    gap = np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()
    return (len(a), len(b), *missing, outside, gap)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_drift_of_readings(spark, request, folder):
    tables = request.getfixturevalue(folder)
    table = pd.read_parquet(f"{tables}/sensor_readings.parquet")
    late = pd.to_datetime(table.read_at, utc=True) >= dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)
    got = {r.column: tuple(r)[1:] for r in recipe_drift_readings(spark, tables).collect()}
    assert sorted(got) == sorted(DRIFT_COLUMNS)
    for name in DRIFT_COLUMNS:
        assert got[name] == pytest.approx(expected_drift(table[name][~late], table[name][late]), rel=1e-12)


def test_drift_of_ties_and_empty_parts(spark):
    rows = [(i % 2 == 0, float(i // 2 % 3), None if i % 2 else 1.0, float("nan")) for i in range(60)] + [(True, 9.0, None, None)] * 4
    df = spark.createDataFrame(rows, "late boolean, x double, y double, z double")
    table = df.toPandas()
    for name, r in {r.column: tuple(r)[1:] for r in drift(df, df.late, ["x", "y", "z"]).collect()}.items():
        assert r == pytest.approx(expected_drift(table[name][~table.late], table[name][table.late])), name
    alone = drift(df.where("late"), df.late, ["x"]).first()
    assert alone.missing_pct_old is None and alone.distance is None and alone.outside_new is None


def expected_moments(table: pd.DataFrame, name: str) -> pd.DataFrame:
    groups = table.groupby("station")[name]
    out = pd.DataFrame({"n": groups.count(), "mean": groups.mean(), "std": groups.std(), "skew": groups.skew(), "kurtosis": groups.apply(pd.Series.kurt)})
    return out.assign(missing=groups.size() - out.n)


def compare_moments(got: pd.DataFrame, table: pd.DataFrame, names: list[str]):
    assert len(got) == table.station.nunique() * len(names)
    for name in names:
        ours = got[got.column == name].set_index("station").sort_index()
        want = expected_moments(table, name)
        for c in want:
            assert np.allclose(ours[c].astype(float), want[c].astype(float), rtol=1e-9, atol=1e-9, equal_nan=True), (name, c)


def test_streamed_moments_survive_stops(spark, sf_small, tmp_path):
    """Rows far from zero arrive in small files; the stream stops and starts again twice."""
    table = pd.read_parquet(f"{sf_small}/sensor_readings.parquet")[["station", "pm25", "no2"]]
    table["pm25"] += 1e6
    df = spark.createDataFrame(table)
    parts = np.array_split(np.arange(len(table)), 7)
    source, work = tmp_path / "arriving", run_dir(spark, "moments")
    source.mkdir()
    for stop in (range(3), range(3, 4), range(4, 7)):
        for i in stop:
            table.iloc[parts[i]].to_parquet(source / f"{i}.parquet", index=False)
        got = numeric_profile_stream(spark, str(source), df.schema, ["pm25", "no2"], ["station"], work, max_files=1)
    compare_moments(got.toPandas(), table, ["pm25", "no2"])
    again = numeric_profile_stream(spark, str(source), df.schema, ["pm25", "no2"], ["station"], work)
    assert again.toPandas().n.sum() == table[["pm25", "no2"]].count().sum()


def test_streamed_readings(spark, odd_dir):
    compare_moments(stream_numeric_profile(spark, odd_dir).toPandas(), pd.read_parquet(f"{odd_dir}/sensor_readings.parquet"), POLLUTANTS)
