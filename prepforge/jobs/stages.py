"""Single-strategy jobs: one imputation, outlier, encoding or scaling step on one column.

Each fits the step on the whole table and applies it, returning the key column and
the treated column (or the whole table when the step removes rows or columns).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepforge.functions import stats
from prepforge.functions.columns import as_double, numeric_long
from prepforge.operators.encode import fit_encoding
from prepforge.operators.impute import fit_imputation
from prepforge.operators.joint_impute import fit_joint
from prepforge.operators.outliers import fit_outliers
from prepforge.operators.scale import fit_scaling
from prepforge.sources.tables import read_table


def _one(df: DataFrame, fitter, column: str, strategy: str, key: str) -> DataFrame:
    return fitter(df, [(column, strategy)]).apply(df).select(key, column)


def impute_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill missing passenger ages with the mean age."""
    return _one(read_table(spark, tables_dir, "passengers"), fit_imputation, "age", "mean", "passenger_id")


IMPUTE_MEAN_SQL = """
SELECT passenger_id,
       coalesce(CASE WHEN isnan(age) THEN NULL ELSE age END,
                (SELECT avg(age) FROM passengers WHERE NOT isnan(age))) AS age
FROM passengers
"""


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill missing pm25 readings with the median reading."""
    return _one(read_table(spark, tables_dir, "sensor_readings"), fit_imputation, "pm25", "median", "reading_id")


IMPUTE_MEDIAN_SQL = """
SELECT reading_id,
       coalesce(CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END,
                (SELECT quantile_cont(pm25, 0.5) FROM sensor_readings WHERE NOT isnan(pm25))) AS pm25
FROM sensor_readings
"""


def approx_median_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill missing pm25 with an approximate median: a reading whose rank is within
    n/10000 of the middle, from Spark's quantile sketch in one bounded-memory pass."""
    df = read_table(spark, tables_dir, "sensor_readings")
    m = stats.approx_quantiles(numeric_long(df, ["pm25"]), ["column"], (0.5,)).first()
    fill = m["q0"] if m else None
    return df.select("reading_id", F.coalesce(as_double(df, "pm25"), F.lit(fill).cast("double")).alias("pm25"))


def impute_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill missing employment lengths with the most frequent value."""
    return _one(read_table(spark, tables_dir, "loan_applications"), fit_imputation, "emp_length", "mode", "application_id")


IMPUTE_MODE_SQL = """
SELECT application_id,
       coalesce(emp_length, (SELECT emp_length FROM loan_applications WHERE emp_length IS NOT NULL
                             GROUP BY emp_length ORDER BY count(*) DESC, emp_length LIMIT 1)) AS emp_length
FROM loan_applications
"""


def impute_constant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill missing city names with the constant Unknown."""
    return _one(read_table(spark, tables_dir, "sensor_readings"), fit_imputation, "city", "constant", "reading_id")


IMPUTE_CONSTANT_SQL = "SELECT reading_id, coalesce(city, 'Unknown') AS city FROM sensor_readings"


def impute_drop_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop the mostly empty note column from sensor readings."""
    df = read_table(spark, tables_dir, "sensor_readings")
    return fit_imputation(df, [("note", "drop_column")]).apply(df)


IMPUTE_DROP_COLUMN_SQL = "SELECT * EXCLUDE (note) FROM sensor_readings"


def impute_drop_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove loan applications whose dti is missing."""
    return _one(read_table(spark, tables_dir, "loan_applications"), fit_imputation, "dti", "drop_rows", "application_id")


IMPUTE_DROP_ROWS_SQL = "SELECT application_id, dti FROM loan_applications WHERE dti IS NOT NULL AND NOT isnan(dti)"


def encode_onehot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the port of embarkation by one 0/1 column per port."""
    df = read_table(spark, tables_dir, "passengers").select("passenger_id", "embarked")
    return fit_encoding(df, [("embarked", "onehot")]).apply(df)


def encode_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace each loan grade by its rank among the distinct grades."""
    return _one(read_table(spark, tables_dir, "loan_applications"), fit_encoding, "grade", "label", "application_id")


ENCODE_LABEL_SQL = """
WITH v AS (SELECT grade, CAST(row_number() OVER (ORDER BY grade) - 1 AS INTEGER) AS code
           FROM (SELECT DISTINCT grade FROM loan_applications WHERE grade IS NOT NULL))
SELECT l.application_id, v.code AS grade FROM loan_applications l LEFT JOIN v ON l.grade = v.grade
"""


def encode_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace each employment title by the share of rows having exactly that title."""
    return _one(read_table(spark, tables_dir, "loan_applications"), fit_encoding, "emp_title", "frequency", "application_id")


ENCODE_FREQUENCY_SQL = """
WITH v AS (SELECT emp_title, count(*) * 1.0 / (SELECT count(emp_title) FROM loan_applications) AS share
           FROM loan_applications WHERE emp_title IS NOT NULL GROUP BY emp_title)
SELECT l.application_id, CAST(v.share AS DOUBLE) AS emp_title FROM loan_applications l LEFT JOIN v ON l.emp_title = v.emp_title
"""


def encode_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop the free-text columns name and ticket from passengers."""
    df = read_table(spark, tables_dir, "passengers")
    return fit_encoding(df, [("name", "drop"), ("ticket", "drop")]).apply(df)


ENCODE_DROP_SQL = "SELECT * EXCLUDE (name, ticket) FROM passengers"


def scale_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardise passenger age with its mean and population standard deviation."""
    return _one(read_table(spark, tables_dir, "passengers"), fit_scaling, "age", "standard_scaler", "passenger_id")


SCALE_STANDARD_SQL = """
WITH p AS (SELECT passenger_id, CASE WHEN isnan(age) THEN NULL ELSE age END AS age FROM passengers),
s AS (SELECT avg(age) AS m, CASE WHEN coalesce(stddev_pop(age), 0) = 0 THEN 1.0 ELSE stddev_pop(age) END AS sd FROM p)
SELECT passenger_id, (age - m) / sd AS age FROM p, s
"""


def scale_minmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rescale sensor humidity to the range 0 to 1."""
    return _one(read_table(spark, tables_dir, "sensor_readings"), fit_scaling, "humidity", "minmax_scaler", "reading_id")


SCALE_MINMAX_SQL = """
WITH p AS (SELECT reading_id, CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity FROM sensor_readings),
s AS (SELECT min(humidity) AS lo, CASE WHEN coalesce(max(humidity) - min(humidity), 0) = 0 THEN 1.0
                                      ELSE max(humidity) - min(humidity) END AS rng FROM p)
SELECT reading_id, (humidity - lo) / rng AS humidity FROM p, s
"""


def scale_robust(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scale passenger fares by their median and interquartile range."""
    return _one(read_table(spark, tables_dir, "passengers"), fit_scaling, "fare", "robust_scaler", "passenger_id")


SCALE_ROBUST_SQL = """
WITH p AS (SELECT passenger_id, CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare FROM passengers),
s AS (SELECT quantile_cont(fare, 0.5) AS med,
             CASE WHEN quantile_cont(fare, 0.75) - quantile_cont(fare, 0.25) = 0 THEN 1.0
                  ELSE quantile_cont(fare, 0.75) - quantile_cont(fare, 0.25) END AS iqr FROM p)
SELECT passenger_id, (fare - med) / iqr AS fare FROM p, s
"""


def scale_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-transform annual income, shifting only when it has non-positive values."""
    return _one(read_table(spark, tables_dir, "loan_applications"), fit_scaling, "annual_income", "log_transform", "application_id")


def _log_sql(table: str, key: str, column: str) -> str:
    return f"""
WITH p AS (SELECT {key}, CASE WHEN isnan({column}) THEN NULL ELSE {column} END AS x FROM {table}),
s AS (SELECT CASE WHEN min(x) > 0 THEN 0.0 ELSE abs(min(x)) + 1 END AS shift FROM p)
SELECT {key}, CASE WHEN x + shift > 0 THEN ln(x + shift) END AS {column} FROM p, s
"""


SCALE_LOG_SQL = _log_sql("loan_applications", "application_id", "annual_income")


def outlier_winsorize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clip passenger fares to their IQR fences (rounded to 4 decimals)."""
    return _one(read_table(spark, tables_dir, "passengers"), fit_outliers, "fare", "winsorize", "passenger_id")


OUTLIER_WINSORIZE_SQL = """
WITH p AS (SELECT passenger_id, CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare FROM passengers),
q AS (SELECT quantile_cont(fare, 0.25) AS q1, quantile_cont(fare, 0.75) AS q3 FROM p),
f AS (SELECT CAST(round(CAST(q1 - 1.5 * (q3 - q1) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS lo, CAST(round(CAST(q3 + 1.5 * (q3 - q1) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS hi FROM q)
SELECT passenger_id, CASE WHEN fare < lo THEN lo WHEN fare > hi THEN hi ELSE fare END AS fare FROM p, f
"""


def outlier_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-transform pm25, shifting when the column has non-positive values."""
    return _one(read_table(spark, tables_dir, "sensor_readings"), fit_outliers, "pm25", "log_transform", "reading_id")


OUTLIER_LOG_SQL = _log_sql("sensor_readings", "reading_id", "pm25")


def outlier_drop_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove loan applications whose annual income lies outside its IQR fences."""
    return _one(read_table(spark, tables_dir, "loan_applications"), fit_outliers, "annual_income", "drop_rows", "application_id")


OUTLIER_DROP_ROWS_SQL = """
WITH p AS (SELECT application_id, CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END AS x FROM loan_applications),
q AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM p),
f AS (SELECT CAST(round(CAST(q1 - 1.5 * (q3 - q1) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS lo, CAST(round(CAST(q3 + 1.5 * (q3 - q1) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS hi FROM q)
SELECT application_id, x AS annual_income FROM p, f WHERE x BETWEEN lo AND hi
"""


MEASUREMENTS = ["pm25", "pm10", "no2", "o3", "co", "temperature", "humidity", "wind_speed"]
#: What some sensors send instead of a measurement.
NO_MEASUREMENT = -999.0


def impute_jointly_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill each missing measurement with the value that the reading's other measurements lead to expect."""
    df = read_table(spark, tables_dir, "sensor_readings").select("reading_id", *MEASUREMENTS)
    return fit_joint(df, MEASUREMENTS, NO_MEASUREMENT).apply(df)
