"""The profile of short tables against the one that suits any length, and the work it takes."""

import numpy as np
import pytest

from prepforge.operators.profile import numeric_profile
from prepforge.plans.recommend import TableProfile

ROWS = [(i, None if i % 7 == 0 else i * 0.1, 5, None, float("nan") if i % 5 == 0 else float(i % 2)) for i in range(101)]


def test_short_profile_equals_the_general_one_in_few_jobs(spark):
    df = spark.createDataFrame(ROWS, "a long, b double, same int, empty double, flag double").repartition(3).localCheckpoint()
    expected = {r["column"]: r.asDict() for r in numeric_profile(df).collect()}
    spark.sparkContext.setJobGroup("short-profile", "profile of a short table")
    found = TableProfile(df).numeric
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("short-profile"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs <= 6
    assert set(found) == set(expected)
    for name, row in expected.items():
        for key, value in row.items():
            same = found[name][key]
            assert same == value if not isinstance(value, float) else same == pytest.approx(value, rel=1e-9, abs=1e-12), (name, key)
        assert [found[name][q] for q in ("q1", "median", "q3")] == [row[q] for q in ("q1", "median", "q3")]
