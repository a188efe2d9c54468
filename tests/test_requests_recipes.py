"""Stage logs of requests, the reduction recipe and types of uploads, against plain versions."""

import re

import numpy as np
import pandas as pd
import pytest
from prepforge.jobs.recipes import apply_pca_recipe_loans, audit_log_requests
from prepforge.plans.stage_log import run_logged
from prepforge.session import run_dir


def test_log_of_the_requests(spark, sf_small):
    log = {(r.job_id, r.stage): r for r in audit_log_requests(spark, sf_small).collect()}
    rows = len(pd.read_parquet(f"{sf_small}/passengers.parquet"))
    assert len(log) == 6 * 6 and {s.position for s in log.values()} == set(range(1, 7))
    first = [(log[1, s].status, log[1, s].applied, log[1, s].ignored, log[1, s].columns_before, log[1, s].columns_after) for s in ("imputation", "outliers", "encoding", "scaling")]
    assert first == [("completed", 3, 0, 12, 11), ("completed", 3, 0, 11, 11), ("completed", 4, 0, 11, 11), ("completed", 3, 0, 11, 11)]
    assert log[1, "scaling"].rows_after == rows and log[1, "sampling"].reason == "No strategy given"
    assert log[3, "imputation"].rows_after < log[3, "imputation"].rows_before
    assert (log[4, "sampling"].reason, log[4, "sampling"].ignored) == ("Regression task — sampling not needed", 1)
    assert (log[5, "imputation"].applied, log[5, "imputation"].ignored) == (2, 2)


def test_reasons_for_skipping(spark):
    df = spark.createDataFrame([(i, float(i % 5), i % 3 == 0) for i in range(30)], "id long, x double, y boolean")
    maps = {"imputation": [(1, "x", "mean")], "outliers": [(1, "x", "winsorize")], "encoding": [(1, "id", "label")],
            "reduction": [(1, "all", "unheard of")], "sampling": [(1, "y", "undersample")]}
    out, log = run_logged(df, maps, "classification", "y", ["id"], run_dir(spark, "reasons"))
    assert [r[3] for r in log] == ["No missing values in dataset", "No outliers detected", "No categorical columns found", "No strategy given", None, None]
    assert [r[4:6] for r in log] == [(0, 1), (0, 1), (0, 1), (0, 0), (0, 1), (1, 0)] and out.count() == 20 == log[-1][8]
    texts = spark.createDataFrame([("a",), (None,)], "t string")
    _, log = run_logged(texts, {"scaling": [(1, "t", "keep")], "imputation": [(1, "t", "mode")]}, "", None, [], run_dir(spark, "reasons"))
    assert log[0][2] == "completed" and log[3][3] == "No numerical columns found"


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_later_loans_are_reduced_by_the_saved_recipe(spark, request, folder):
    tables = request.getfixturevalue(folder)
    loans = pd.read_parquet(f"{tables}/loan_applications.parquet")
    early = pd.to_datetime(loans.applied_on) < "2025-10-01"
    skip = ("application_id", "interest_rate", "months_since_last_delinq", "defaulted")
    x = loans.select_dtypes("number").drop(columns=list(skip)).astype(float)
    x = x.fillna(x[early].median())
    for name in ("emp_title", "district"):
        text = loans[name].fillna("Unknown")
        x[name] = text.map(text[early].value_counts(normalize=True)).fillna(0.0)
    x = (x - x[early].mean()) / x[early].std(ddof=0).replace(0, 1)
    values, axes = np.linalg.eigh(np.cov(x[early].to_numpy().T))
    values, axes = values[::-1], axes[:, ::-1]
    k = int(np.argmax(np.cumsum(values) / values.sum() > 0.95)) + 1
    axes = axes[:, :k] * np.sign(axes[np.abs(axes[:, :k]).argmax(axis=0), range(k)])
    want = np.column_stack([loans.application_id[~early], loans.interest_rate[~early], x[~early].to_numpy() @ axes])
    got = np.array([(r.application_id, r.interest_rate, *r.components) for r in apply_pca_recipe_loans(spark, tables).collect()])
    order = lambda a: a[np.lexsort(np.round(a[:, :3], 6).T[::-1])]
    assert got.shape == want.shape and np.allclose(order(got), order(want), atol=1e-7)
