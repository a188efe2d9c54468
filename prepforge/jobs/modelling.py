"""Feature scoring, PCA and class balancing jobs over the project's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepforge.operators import balance, reduce
from prepforge.operators.split import stratified_split
from prepforge.plans.prepare import write_and_read
from prepforge.session import run_dir
from prepforge.sources.tables import read_table

# always-filled numeric loan features, in schema order
LOAN_FEATURES = [
    "loan_amount", "interest_rate", "installment", "delinq_2yrs", "inquiries_6m", "open_accounts",
    "total_accounts", "public_records", "revolving_balance", "credit_history_months",
]
LOAN_FEATURES_NO_RATE = [f for f in LOAN_FEATURES if f != "interest_rate"]


def f_classif(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ANOVA F score of each always-filled numeric loan feature against grade."""
    df = read_table(spark, tables_dir, "loan_applications")
    return reduce.f_classif(df, LOAN_FEATURES, "grade").select("feature", "position", F.round("score", 4).alias("score"))


def _anova_sql(target: str, features: list[str], rounded: bool) -> str:
    parts = []
    for i, f in enumerate(features):
        parts.append(f"SELECT '{f}' AS feature, {i + 1} AS position, CAST({target} AS VARCHAR) AS cls, CAST({f} AS DOUBLE) AS x FROM loan_applications")
    score = "(ssb / (g - 1)) / (ssw / (n - g))"
    score = f"round({score}, 4)" if rounded else score
    return f"""
WITH long AS ({' UNION ALL '.join(parts)}),
c AS (SELECT feature, position, cls, count(*) AS nc, avg(x) AS mc FROM long GROUP BY ALL),
t AS (SELECT feature, sum(nc) AS n, sum(nc * mc) / sum(nc) AS m, count(*) AS g FROM c GROUP BY feature),
w AS (SELECT l.feature, sum((l.x - c.mc) * (l.x - c.mc)) AS ssw FROM long l JOIN c ON l.feature = c.feature AND l.cls = c.cls GROUP BY l.feature),
b AS (SELECT c.feature, c.position, sum(c.nc * (c.mc - t.m) * (c.mc - t.m)) AS ssb FROM c JOIN t ON c.feature = t.feature GROUP BY ALL),
s AS (SELECT b.feature, CAST(b.position AS INTEGER) AS position,
             CASE WHEN t.g < 2 OR w.ssw = 0 THEN NULL ELSE {score} END AS score
      FROM b JOIN t ON b.feature = t.feature JOIN w ON b.feature = w.feature)
"""


F_CLASSIF_SQL = _anova_sql("grade", LOAN_FEATURES, True) + "SELECT feature, position, score FROM s"


def f_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regression F score of each always-filled numeric loan feature against interest rate."""
    df = read_table(spark, tables_dir, "loan_applications")
    return reduce.f_regression(df, LOAN_FEATURES_NO_RATE, "interest_rate").select(
        "feature", "position", F.round("score", 4).alias("score")
    )


F_REGRESSION_SQL = (
    "WITH long AS ("
    + " UNION ALL ".join(
        f"SELECT '{f}' AS feature, {i + 1} AS position, CAST({f} AS DOUBLE) AS x, interest_rate AS y FROM loan_applications"
        for i, f in enumerate(LOAN_FEATURES_NO_RATE)
    )
    + """),
a AS (SELECT feature, position, count(*) AS n, covar_pop(x, y) AS cov, var_pop(x) AS vx, var_pop(y) AS vy FROM long GROUP BY ALL)
SELECT feature, CAST(position AS INTEGER) AS position,
       round(CASE WHEN vx = 0 OR vy = 0 THEN 0.0
                  WHEN cov * cov / (vx * vy) >= 1 THEN 1.7976931348623157e308
                  ELSE (cov * cov / (vx * vy)) / (1 - cov * cov / (vx * vy)) * (n - 2) END, 4) AS score
FROM a
"""
)


def select_k_best(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score loan features against default with ANOVA F and mark the k best.

    k = max(5, columns // 2) with the target counted; the reduced table (id, the
    selected features in original order, then the target) is written."""
    df = read_table(spark, tables_dir, "loan_applications")
    k = reduce.default_k(len(LOAN_FEATURES) + 1, len(LOAN_FEATURES))
    scores = reduce.select_k_best(reduce.f_classif(df, LOAN_FEATURES, "defaulted"), k)
    chosen = [r["feature"] for r in scores.where("selected").collect()]
    write_and_read(reduce.keep_selected(df, chosen, "defaulted", ["application_id"]), f"{run_dir(spark, 'select_k_best')}/reduced")
    return scores.select("feature", "position", "score", "selected")


SELECT_K_BEST_SQL = (
    _anova_sql("defaulted", LOAN_FEATURES, False)
    + "SELECT feature, position, score, row_number() OVER (ORDER BY score DESC NULLS LAST, position DESC) <= 5 AS selected FROM s"
)


def pca(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project loan features onto their first three principal components, keeping the
    id first and the interest-rate target last; explained variance is written."""
    df = read_table(spark, tables_dir, "loan_applications")
    model = reduce.fit_pca(df, LOAN_FEATURES_NO_RATE, 3)
    out_dir = run_dir(spark, "pca")
    variance = spark.createDataFrame(
        [(f"PC{i + 1}", float(v), float(r)) for i, (v, r) in enumerate(zip(model.explained_variance, model.explained_ratio))],
        "component string, variance double, ratio double",
    )
    write_and_read(variance, f"{out_dir}/explained_variance")
    return model.project(df, keep=["application_id"], last=["interest_rate"])


def oversample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Oversample the smallest survival class to the size of the largest, with replacement."""
    return balance.oversample(read_table(spark, tables_dir, "passengers"), "survived")


def undersample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undersample the largest default class to the size of the smallest, without replacement."""
    return balance.undersample(read_table(spark, tables_dir, "loan_applications"), "defaulted")


def undersample_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut every air-quality band class to the size of the smallest class."""
    return balance.undersample_all(read_table(spark, tables_dir, "sensor_readings"), "aqi_band")


def oversample_rest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace all non-majority grade rows by a majority-sized draw with replacement."""
    return balance.oversample_rest(read_table(spark, tables_dir, "loan_applications"), "grade")


def shuffle_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded random permutation of the passengers rows (seed 42)."""
    return balance.shuffle_rows(read_table(spark, tables_dir, "passengers"), seed=42)


def smote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Synthetic same-class rows until every default class matches the largest."""
    df = read_table(spark, tables_dir, "loan_applications")
    return balance.smote(df, "defaulted", LOAN_FEATURES, k=5, keep=["application_id"])


def split_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training, validation and test parts of the loan applications with equal default shares.

    Copies of an application stay in one part. Whole rows are written, one folder per part.
    """
    out_dir = run_dir(spark, "split_loans")
    stratified_split(read_table(spark, tables_dir, "loan_applications"), "application_id", "defaulted").write.partitionBy("part").parquet(out_dir)
    return spark.read.parquet(out_dir).select("application_id", "defaulted", "part")
