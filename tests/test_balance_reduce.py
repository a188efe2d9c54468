"""Class balancing laws, SMOTE against brute-force neighbours, PCA and F scores against NumPy."""

import numpy as np
import pytest

from prepforge.operators import balance, reduce
from prepforge.plans.recipe import Recipe


@pytest.fixture(scope="module")
def classes(spark):
    # made-up rows: classes of 10, 6 and 3 with one numeric feature, plus a missing target
    rows = [(i, "a", float(i)) for i in range(10)] + [(100 + i, "b", float(i) * 2) for i in range(6)]
    rows += [(200 + i, "c", float(i) * 3 + 0.5) for i in range(3)] + [(300, None, 1.0)]
    return spark.createDataFrame(rows, "id long, cls string, x double")


def sizes(df, target="cls"):
    return {r[target]: r["count"] for r in df.groupBy(target).count().collect()}


def test_oversample_law(classes):
    out = balance.oversample(classes, "cls")
    assert sizes(out) == {"a": 10, "b": 6, "c": 10, None: 1}
    assert classes.exceptAll(out).count() == 0
    assert out.subtract(classes).count() == 0


def test_undersample_law(classes):
    out = balance.undersample(classes, "cls")
    assert sizes(out) == {"a": 3, "b": 6, "c": 3, None: 1}
    assert out.exceptAll(classes).count() == 0


def test_undersample_all_and_oversample_rest(classes):
    assert sizes(balance.undersample_all(classes, "cls")) == {"a": 3, "b": 3, "c": 3}
    rest = balance.oversample_rest(classes, "cls")
    got = sizes(rest)
    assert got["a"] == 10 and sum(got.values()) == 20 and None not in got


def test_sampling_does_not_depend_on_partitioning(classes):
    a = balance.undersample(classes, "cls").collect()
    b = balance.undersample(classes.repartition(7), "cls").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    s1 = balance.shuffle_rows(classes, 42).collect()
    s2 = balance.shuffle_rows(classes.repartition(5), 42).collect()
    assert sorted(map(tuple, s1)) == sorted(map(tuple, s2))
    assert sorted(r["shuffle_rank"] for r in s1) == list(range(classes.count()))


def test_copies_of_a_row_are_placed_apart(spark):
    # made-up rows: one value a thousand times among a thousand others
    df = spark.createDataFrame([("same",)] * 1000 + [(str(i),) for i in range(1000)], "x string")
    ranks = sorted(r["shuffle_rank"] for r in balance.shuffle_rows(df).where("x = 'same'").collect())
    assert len(set(ranks)) == 1000 and 350 < sum(r < 1000 for r in ranks) < 650
    kept = balance.undersample(df.selectExpr("x", "x = 'same' or x < '5' as y"), "y").where("x = 'same'").count()
    assert 0 < kept < 1000


def test_saved_reduction_repeats_on_new_rows(spark):
    # made-up rows with two informative features and one that is constant
    rows = [(i, float(i % 7), float(i % 7) * 2 + i % 3, 1.0, i % 2) for i in range(60)]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double, y int")
    for strategy in ("pca", "select_k_best"):
        recipe = Recipe([reduce.fit_reduction(df, strategy, ["a", "b", "c"], "y")])
        again = Recipe.from_json(recipe.to_json())
        assert sorted(again.apply(df).collect()) == sorted(recipe.apply(df).collect())
        assert again.apply(df).columns[0] == "id" and again.apply(df).columns[-1] == "y"
        assert again.apply(df.drop("y")).columns == again.apply(df).columns[:-1]


def test_smote_sizes_and_segments(classes):
    out = balance.smote(classes, "cls", ["x"], k=2, keep=["id"])
    assert sizes(out) == {"a": 10, "b": 10, "c": 10, None: 1}
    synth = out.where("id is null").collect()
    for r in synth:
        pts = [row["x"] for row in classes.where(f"cls = '{r['cls']}'").collect()]
        assert min(pts) <= r["x"] <= max(pts)


def test_pca_matches_numpy(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 3.0)], "a double, b double")
    model = reduce.fit_pca(df, ["a", "b"], 1)
    pcs = sorted(r["PC1"] for r in model.project(df).collect())
    assert pcs == pytest.approx([-1.4142136, 0.0, 1.4142136], abs=1e-6)
    assert model.explained_ratio[0] == pytest.approx(1.0)
    rng = np.random.default_rng(1)
    m = rng.normal(size=(200, 4)) @ rng.normal(size=(4, 4))
    big = spark.createDataFrame([tuple(map(float, r)) for r in m], "a double, b double, c double, d double").repartition(4)
    model = reduce.fit_pca(big, ["a", "b", "c", "d"], 4)
    vals = np.linalg.eigvalsh(np.cov(m.T))[::-1]
    assert model.explained_variance == pytest.approx(vals.tolist(), rel=1e-9)
    for comp in model.components:
        assert max(comp, key=abs) > 0


def test_f_scores(spark):
    df = spark.createDataFrame([(float(i), float(t)) for i, t in zip(range(1, 7), [0, 0, 0, 1, 1, 1])], "x double, y double")
    assert reduce.f_classif(df, ["x"], "y").first()["score"] == pytest.approx(13.5)
    assert reduce.f_regression(df, ["x"], "y").first()["score"] == pytest.approx(13.5)


def test_pairwise_correlations(spark):
    rng = np.random.default_rng(5)
    a = rng.normal(size=500)
    b = a * 2 + rng.normal(size=500) * 0.1
    c = rng.normal(size=500)
    rows = [(float(x), float(y) if i % 7 else None, float(z)) for i, (x, y, z) in enumerate(zip(a, b, c))]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    r = reduce.pairwise_correlations(df, ["a", "b", "c"])
    mask = np.array([i % 7 != 0 for i in range(500)])
    assert r[0, 1] == pytest.approx(np.corrcoef(a[mask], b[mask])[0, 1], rel=1e-9)
    assert r[0, 2] == pytest.approx(np.corrcoef(a, c)[0, 1], rel=1e-9)


def test_components_of_many_features_are_nearly_exact(spark):
    """Five strong directions in 120 features, and noise of a thousandth of their variance."""
    rng = np.random.default_rng(11)
    x = rng.normal(size=(400, 5)) * [9, 7, 5, 4, 3] @ rng.normal(size=(5, 120)) + rng.normal(size=(400, 120)) * 0.3 + 50
    names = [f"f {i}" for i in range(120)]
    df = spark.createDataFrame([tuple(map(float, row)) for row in x], names)
    exact, near = reduce.fit_pca(df, names, 5), reduce.fit_pca_wide(df, names, 5)
    assert np.allclose(near.components, exact.components, atol=1e-3)
    assert np.allclose(near.explained_ratio, exact.explained_ratio, rtol=1e-4) and np.allclose(near.mean, exact.mean)
