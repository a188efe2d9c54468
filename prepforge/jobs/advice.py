"""Recommendation jobs: target inference, stage routing and per-column strategies for
the submitted preparation requests (the ``prep_jobs`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prepforge.plans import recommend
from prepforge.sources.tables import read_table

TABLE_DATASETS = ("passengers", "sensor_readings", "loan_applications")


def requests(spark: SparkSession, tables_dir: str) -> list:
    """The submitted requests, ordered by job id (a small, user-sized table)."""
    return sorted(read_table(spark, tables_dir, "prep_jobs").collect(), key=lambda r: r["job_id"])


def request(spark: SparkSession, tables_dir: str, job_id: int):
    for r in requests(spark, tables_dir):
        if r["job_id"] == job_id:
            return r
    raise KeyError(f"no request {job_id}")


def dataset_frame(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table a request names; raw CSV uploads are parsed first."""
    if name == "csv_records":
        from prepforge.sources.csv_records import scan_records

        return scan_records(read_table(spark, tables_dir, "csv_records"))
    return read_table(spark, tables_dir, name)


def resolve_target(df: DataFrame, job) -> tuple[str | None, str]:
    return recommend.infer_target(df, job["objective"], job["target"])


def _job_context(spark: SparkSession, tables_dir: str, job_id: int):
    job = request(spark, tables_dir, job_id)
    df = dataset_frame(spark, tables_dir, job["dataset"])
    target, _ = resolve_target(df, job)
    return job, df, target, list(job["key_cols"] or [])


def recommend_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imputation strategy per sensor_readings column with missing values (request 3)."""
    job, df, target, keys = _job_context(spark, tables_dir, 3)
    return recommend.recommend_imputation(df, target).select("column", "missing_pct", "strategy", "reason")


def recommend_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlier treatment per sensor_readings column with IQR outliers (request 3)."""
    job, df, target, keys = _job_context(spark, tables_dir, 3)
    return recommend.recommend_outliers(df, target, keys).select("column", "outliers", "outlier_pct", "strategy")


def recommend_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoding per loan_applications string column (request 6)."""
    job, df, target, keys = _job_context(spark, tables_dir, 6)
    return recommend.recommend_encoding(df, target, keys).select("column", "distinct_count", "strategy")


def recommend_scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaler per loan_applications numeric column (request 6)."""
    job, df, target, keys = _job_context(spark, tables_dir, 6)
    return recommend.recommend_scaling(df, job["objective"], target, keys).select("column", "strategy")


def recommend_reduction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PCA, k-best selection or no reduction for loan_applications (request 6)."""
    job, df, target, keys = _job_context(spark, tables_dir, 6)
    return recommend.recommend_reduction(df, target, keys)


def recommend_sampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-balancing strategy for request 6's default target."""
    job, df, target, keys = _job_context(spark, tables_dir, 6)
    return recommend.recommend_sampling(df, target, job["objective"], keys)


def infer_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The target column of each request on passengers, sensor readings or loans, and the rule that chose it."""
    rows = []
    frames = {}
    for job in requests(spark, tables_dir):
        if job["dataset"] not in TABLE_DATASETS:
            continue
        df = frames.setdefault(job["dataset"], read_table(spark, tables_dir, job["dataset"]))
        target, rule = resolve_target(df, job)
        rows.append((job["job_id"], target, rule))
    return spark.createDataFrame(rows, "job_id bigint, target string, rule string")


def recommend_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of the seven stages each request on passengers, sensor readings or loans needs."""
    rows = []
    profiles = {}
    for job in requests(spark, tables_dir):
        if job["dataset"] not in TABLE_DATASETS:
            continue
        df = read_table(spark, tables_dir, job["dataset"])
        if job["dataset"] not in profiles:
            profiles[job["dataset"]] = recommend.TableProfile(df)
        prof = profiles[job["dataset"]]
        target, _ = recommend.infer_target(df, job["objective"], job["target"], prof)
        keys = list(job["key_cols"] or [])
        for stage, pos, needed in recommend.stages_needed(df, job["objective"], target, keys, prof):
            rows.append((job["job_id"], stage, pos, needed))
    return spark.createDataFrame(rows, "job_id bigint, stage string, position int, needed boolean")


ENCODE_RULES_SQL = """
SELECT "column", CAST(d AS BIGINT) AS distinct_count,
       CASE WHEN "column" = 'application_id' THEN 'keep'
            WHEN "column" = 'defaulted' OR d <= 2 THEN 'label'
            WHEN d > 20 AND d * 1.0 / v > 0.5 THEN 'drop'
            WHEN d > 20 THEN 'frequency' ELSE 'onehot' END AS strategy
FROM (SELECT "column", count(DISTINCT value) AS d, count(value) AS v FROM ({long}) GROUP BY 1)
"""

RECOMMEND_ENCODING_SQL = ENCODE_RULES_SQL.format(
    long=" UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", {c} AS value FROM loan_applications"
        for c in ["term", "grade", "sub_grade", "emp_title", "emp_length", "home_ownership", "verification_status", "purpose", "district"]
    )
)

RECOMMEND_SAMPLING_SQL = """
WITH c AS (SELECT defaulted, count(*) AS n FROM loan_applications WHERE defaulted IS NOT NULL GROUP BY 1),
s AS (SELECT min(n) AS mn, max(n) AS mx, round(max(n) * 1.0 / min(n), 2) AS ratio FROM c),
t AS (SELECT count(*) AS rows FROM loan_applications)
SELECT CAST(rows AS BIGINT) AS rows, CAST(mn AS BIGINT) AS minority_count, CAST(mx AS BIGINT) AS majority_count, ratio,
       CASE WHEN ratio <= 1.5 THEN 'none' WHEN mn >= 100000 THEN 'undersample'
            WHEN rows < 500 THEN 'oversample' ELSE 'smote' END AS strategy
FROM s, t
"""


