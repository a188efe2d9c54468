"""Profiling jobs over the project's tables.

Each job takes ``(spark, tables_dir)`` and returns a report ``DataFrame``. The
``*_SQL`` constants state the same results in DuckDB SQL over views named after the
tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepforge.functions import stats
from prepforge.functions.columns import as_double, cardinality_class, numeric_columns, numeric_long
from prepforge.operators import profile
from prepforge.session import run_dir
from prepforge.sources.tables import read_table

SENSOR_MEASURES = ["pm25", "pm10", "no2", "o3", "co", "temperature", "humidity", "wind_speed"]
POLLUTANTS = ["pm25", "pm10", "no2", "o3", "co"]


def select_by_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of loan_applications with Spark type name and kind."""
    return profile.select_by_kind(read_table(spark, tables_dir, "loan_applications"))


SELECT_BY_KIND_SQL = """
SELECT column_name AS "column", CAST(column_index AS INTEGER) AS position,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                      WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' ELSE lower(data_type) END AS data_type,
       CASE WHEN data_type IN ('BIGINT', 'INTEGER', 'DOUBLE', 'FLOAT', 'SMALLINT', 'TINYINT', 'HUGEINT')
                 OR data_type LIKE 'DECIMAL%' THEN 'numerical'
            WHEN data_type = 'VARCHAR' THEN 'categorical' ELSE 'other' END AS kind
FROM duckdb_columns() WHERE table_name = 'loan_applications'
"""


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row overview of sensor_readings."""
    return profile.dataset_summary(read_table(spark, tables_dir, "sensor_readings"))


DATASET_SUMMARY_SQL = """
WITH clean AS (
  SELECT reading_id, station, city, read_at, loaded_at,
         CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END AS pm25,
         CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END AS pm10,
         CASE WHEN isnan(no2) THEN NULL ELSE no2 END AS no2,
         CASE WHEN isnan(o3) THEN NULL ELSE o3 END AS o3,
         CASE WHEN isnan(co) THEN NULL ELSE co END AS co,
         CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
         CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
         CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END AS wind_speed,
         sensor_model, aqi_band, note
  FROM sensor_readings),
miss AS (
  SELECT count(*) - count(reading_id) AS c1, count(*) - count(station) AS c2, count(*) - count(city) AS c3,
         count(*) - count(read_at) AS c4, count(*) - count(loaded_at) AS c5, count(*) - count(pm25) AS c6,
         count(*) - count(pm10) AS c7, count(*) - count(no2) AS c8, count(*) - count(o3) AS c9,
         count(*) - count(co) AS c10, count(*) - count(temperature) AS c11, count(*) - count(humidity) AS c12,
         count(*) - count(wind_speed) AS c13, count(*) - count(sensor_model) AS c14,
         count(*) - count(aqi_band) AS c15, count(*) - count(note) AS c16, count(*) AS n
  FROM clean),
d AS (SELECT count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM clean))
SELECT CAST(n AS BIGINT) AS rows, 16 AS columns, 9 AS numeric_columns, 5 AS categorical_columns, 2 AS other_columns,
       CAST(c1+c2+c3+c4+c5+c6+c7+c8+c9+c10+c11+c12+c13+c14+c15+c16 AS BIGINT) AS missing_cells,
       CAST((c1>0)::INT+(c2>0)::INT+(c3>0)::INT+(c4>0)::INT+(c5>0)::INT+(c6>0)::INT+(c7>0)::INT+(c8>0)::INT
            +(c9>0)::INT+(c10>0)::INT+(c11>0)::INT+(c12>0)::INT+(c13>0)::INT+(c14>0)::INT+(c15>0)::INT
            +(c16>0)::INT AS INTEGER) AS missing_columns,
       CAST(n - distinct_rows AS BIGINT) AS duplicate_rows
FROM miss, d
"""


def missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing count and percent of each sensor_readings column that has any."""
    out = profile.missing_profile(read_table(spark, tables_dir, "sensor_readings"))
    return out.select("column", "missing_count", F.round("missing_pct", 2).alias("missing_pct"))


_SENSOR_MISSING_LONG = """
  SELECT 'reading_id' AS "column", count(*) FILTER (WHERE reading_id IS NULL) AS m, count(*) AS n FROM sensor_readings
  UNION ALL SELECT 'station', count(*) FILTER (WHERE station IS NULL), count(*) FROM sensor_readings
  UNION ALL SELECT 'city', count(*) FILTER (WHERE city IS NULL), count(*) FROM sensor_readings
  UNION ALL SELECT 'read_at', count(*) FILTER (WHERE read_at IS NULL), count(*) FROM sensor_readings
  UNION ALL SELECT 'loaded_at', count(*) FILTER (WHERE loaded_at IS NULL), count(*) FROM sensor_readings
  UNION ALL SELECT 'pm25', count(*) FILTER (WHERE pm25 IS NULL OR isnan(pm25)), count(*) FROM sensor_readings
  UNION ALL SELECT 'pm10', count(*) FILTER (WHERE pm10 IS NULL OR isnan(pm10)), count(*) FROM sensor_readings
  UNION ALL SELECT 'no2', count(*) FILTER (WHERE no2 IS NULL OR isnan(no2)), count(*) FROM sensor_readings
  UNION ALL SELECT 'o3', count(*) FILTER (WHERE o3 IS NULL OR isnan(o3)), count(*) FROM sensor_readings
  UNION ALL SELECT 'co', count(*) FILTER (WHERE co IS NULL OR isnan(co)), count(*) FROM sensor_readings
  UNION ALL SELECT 'temperature', count(*) FILTER (WHERE temperature IS NULL OR isnan(temperature)), count(*) FROM sensor_readings
  UNION ALL SELECT 'humidity', count(*) FILTER (WHERE humidity IS NULL OR isnan(humidity)), count(*) FROM sensor_readings
  UNION ALL SELECT 'wind_speed', count(*) FILTER (WHERE wind_speed IS NULL OR isnan(wind_speed)), count(*) FROM sensor_readings
  UNION ALL SELECT 'sensor_model', count(*) FILTER (WHERE sensor_model IS NULL), count(*) FROM sensor_readings
  UNION ALL SELECT 'aqi_band', count(*) FILTER (WHERE aqi_band IS NULL), count(*) FROM sensor_readings
  UNION ALL SELECT 'note', count(*) FILTER (WHERE note IS NULL), count(*) FROM sensor_readings
"""

MISSING_PROFILE_SQL = f"""
SELECT "column", CAST(m AS BIGINT) AS missing_count, round(100.0 * m / n, 2) AS missing_pct
FROM ({_SENSOR_MISSING_LONG}) WHERE m > 0
"""


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated rows of each raw table; counted, never removed."""
    parts = []
    for name in ["sensor_readings", "passengers", "loan_applications"]:
        counts = profile.duplicate_count(read_table(spark, tables_dir, name))
        parts.append(counts.select(F.lit(name).alias("table"), "rows", "duplicate_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DUPLICATE_ROWS_SQL = """
WITH s AS (
  SELECT reading_id, station, city, read_at, loaded_at,
         CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END, CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END,
         CASE WHEN isnan(no2) THEN NULL ELSE no2 END, CASE WHEN isnan(o3) THEN NULL ELSE o3 END,
         CASE WHEN isnan(co) THEN NULL ELSE co END, CASE WHEN isnan(temperature) THEN NULL ELSE temperature END,
         CASE WHEN isnan(humidity) THEN NULL ELSE humidity END, CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END,
         sensor_model, aqi_band, note FROM sensor_readings),
p AS (SELECT passenger_id, survived, pclass, name, sex, CASE WHEN isnan(age) THEN NULL ELSE age END,
             sibsp, parch, ticket, CASE WHEN isnan(fare) THEN NULL ELSE fare END, cabin, embarked FROM passengers),
l AS (SELECT * FROM loan_applications)
SELECT 'sensor_readings' AS "table", CAST((SELECT count(*) FROM s) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM s) - (SELECT count(*) FROM (SELECT DISTINCT * FROM s)) AS BIGINT) AS duplicate_rows
UNION ALL
SELECT 'passengers', (SELECT count(*) FROM p), (SELECT count(*) FROM p) - (SELECT count(*) FROM (SELECT DISTINCT * FROM p))
UNION ALL
SELECT 'loan_applications', (SELECT count(*) FROM l), (SELECT count(*) FROM l) - (SELECT count(*) FROM (SELECT DISTINCT * FROM l))
"""


def _r4(name: str):
    return F.round(name, 4).alias(name)


def _rounded_profile(prof: DataFrame) -> DataFrame:
    r = _r4
    return prof.select(
        "column", "n", r("mean"), r("median"), r("std"), r("min"), r("max"), r("skew"), r("kurtosis"), "iqr_outliers"
    )


def numeric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moments, median, range, skew, kurtosis and IQR outliers of each numeric loan column."""
    df = read_table(spark, tables_dir, "loan_applications")
    return _rounded_profile(profile.numeric_profile(df))


LOAN_NUMERIC = [
    "application_id", "loan_amount", "interest_rate", "installment", "annual_income", "dti", "delinq_2yrs",
    "inquiries_6m", "open_accounts", "total_accounts", "public_records", "bankruptcies", "revolving_balance",
    "revolving_util", "credit_history_months", "mortgage_accounts", "months_since_last_delinq", "defaulted",
]


def _long_sql(table: str, cols: list[str], keys: list[str] = (), include_nulls: bool = True) -> str:
    """DuckDB long form (keys, column, value) of numeric columns as doubles, NaN as null."""
    sel = ", ".join(list(keys) + [f'CASE WHEN isnan(CAST("{c}" AS DOUBLE)) THEN NULL ELSE CAST("{c}" AS DOUBLE) END AS "{c}"' for c in cols])
    on = ", ".join(f'"{c}"' for c in cols)
    nulls = " INCLUDE NULLS" if include_nulls else ""
    return f'(SELECT * FROM (SELECT {sel} FROM {table}) UNPIVOT{nulls} (value FOR "column" IN ({on})))'


def _profile_sql(table: str, cols: list[str], keys: list[str] = ()) -> str:
    k = "".join(f"{x}, " for x in keys)
    on = " AND ".join(["l.\"column\" = s.\"column\""] + [f"l.{x} IS NOT DISTINCT FROM s.{x}" for x in keys])
    return f"""
WITH long AS (SELECT * FROM {_long_sql(table, cols, keys)}),
s AS (
  SELECT {k}"column", count(value) AS n, count(*) - count(value) AS missing, avg(value) AS mean,
         quantile_cont(value, 0.5) AS median, stddev_samp(value) AS std, min(value) AS min, max(value) AS max,
         CASE WHEN count(value) < 3 THEN NULL WHEN var_pop(value) = 0 THEN 0.0 ELSE skewness(value) END AS skew,
         CASE WHEN count(value) < 4 THEN NULL WHEN var_pop(value) = 0 THEN 0.0 ELSE kurtosis(value) END AS kurtosis,
         quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM long GROUP BY ALL),
o AS (
  SELECT {''.join(f's.{x}, ' for x in keys)}s."column",
         count(l.value) FILTER (WHERE l.value < s.q1 - 1.5 * (s.q3 - s.q1) OR l.value > s.q3 + 1.5 * (s.q3 - s.q1)) AS outl
  FROM s LEFT JOIN long l ON {on} GROUP BY ALL)
SELECT s.*, CAST(coalesce(o.outl, 0) AS BIGINT) AS iqr_outliers
FROM s JOIN o ON s."column" = o."column" {''.join(f' AND s.{x} IS NOT DISTINCT FROM o.{x}' for x in keys)}
"""


NUMERIC_PROFILE_SQL = f"""
SELECT "column", CAST(n AS BIGINT) AS n, round(mean, 4) AS mean, round(median, 4) AS median, round(std, 4) AS std,
       round(min, 4) AS min, round(max, 4) AS max, round(skew, 4) AS skew, round(kurtosis, 4) AS kurtosis, iqr_outliers
FROM ({_profile_sql('loan_applications', LOAN_NUMERIC)})
"""

SENSOR_NUMERIC = ["reading_id", *SENSOR_MEASURES]


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The describe table of each numeric sensor_readings column, unrounded."""
    df = read_table(spark, tables_dir, "sensor_readings")
    prof = profile.numeric_profile(df)
    return prof.select(
        "column",
        F.col("n").cast("bigint").alias("count"),
        "mean",
        "std",
        "min",
        F.col("q1").alias("q25"),
        F.col("median").alias("q50"),
        F.col("q3").alias("q75"),
        "max",
    )


DESCRIBE_NUMERIC_SQL = f"""
SELECT "column", CAST(n AS BIGINT) AS count, mean, std, min, q1 AS q25, median AS q50, q3 AS q75, max
FROM ({_profile_sql('sensor_readings', SENSOR_NUMERIC)})
"""


def categorical_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values, missing values and cardinality class of each loan string column."""
    df = read_table(spark, tables_dir, "loan_applications")
    return profile.categorical_profile(df).select("column", "distinct_count", "missing_count", "cardinality")


LOAN_STRINGS = ["term", "grade", "sub_grade", "emp_title", "emp_length", "home_ownership", "verification_status", "purpose", "district"]


def _string_long_sql(table: str, cols: list[str]) -> str:
    return "(" + " UNION ALL ".join(f"SELECT '{c}' AS \"column\", \"{c}\" AS value FROM {table}" for c in cols) + ")"


CATEGORICAL_PROFILE_SQL = f"""
SELECT "column", CAST(count(DISTINCT value) AS BIGINT) AS distinct_count,
       CAST(count(*) - count(value) AS BIGINT) AS missing_count,
       CASE WHEN count(DISTINCT value) <= 2 THEN 'binary' WHEN count(DISTINCT value) <= 10 THEN 'low'
            WHEN count(DISTINCT value) <= 50 THEN 'medium' ELSE 'high' END AS cardinality
FROM {_string_long_sql('loan_applications', LOAN_STRINGS)} GROUP BY "column"
"""


def top_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five most frequent values of each sensor_readings string column."""
    df = read_table(spark, tables_dir, "sensor_readings")
    return profile.top_values(df, k=5).select("column", "rank", "value", "count")


SENSOR_STRINGS = ["station", "city", "sensor_model", "aqi_band", "note"]

TOP_VALUES_SQL = f"""
SELECT "column", CAST(rank AS INTEGER) AS rank, value, count FROM (
  SELECT "column", value, CAST(count(*) AS BIGINT) AS count,
         row_number() OVER (PARTITION BY "column" ORDER BY count(*) DESC, value) AS rank
  FROM {_string_long_sql('sensor_readings', SENSOR_STRINGS)} WHERE value IS NOT NULL GROUP BY "column", value)
WHERE rank <= 5
"""


def target_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passenger columns with 2 or 3 to 10 distinct values."""
    return profile.target_candidates(read_table(spark, tables_dir, "passengers"))


PASSENGER_COLUMNS = ["passenger_id", "survived", "pclass", "name", "sex", "age", "sibsp", "parch", "ticket", "fare", "cabin", "embarked"]

TARGET_CANDIDATES_SQL = """
WITH d AS (
  SELECT 'passenger_id' AS "column", 1 AS position, count(DISTINCT passenger_id) AS n FROM passengers
  UNION ALL SELECT 'survived', 2, count(DISTINCT survived) FROM passengers
  UNION ALL SELECT 'pclass', 3, count(DISTINCT pclass) FROM passengers
  UNION ALL SELECT 'name', 4, count(DISTINCT name) FROM passengers
  UNION ALL SELECT 'sex', 5, count(DISTINCT sex) FROM passengers
  UNION ALL SELECT 'age', 6, count(DISTINCT CASE WHEN isnan(age) THEN NULL ELSE age END) FROM passengers
  UNION ALL SELECT 'sibsp', 7, count(DISTINCT sibsp) FROM passengers
  UNION ALL SELECT 'parch', 8, count(DISTINCT parch) FROM passengers
  UNION ALL SELECT 'ticket', 9, count(DISTINCT ticket) FROM passengers
  UNION ALL SELECT 'fare', 10, count(DISTINCT CASE WHEN isnan(fare) THEN NULL ELSE fare END) FROM passengers
  UNION ALL SELECT 'cabin', 11, count(DISTINCT cabin) FROM passengers
  UNION ALL SELECT 'embarked', 12, count(DISTINCT embarked) FROM passengers)
SELECT "column", CAST(position AS INTEGER) AS position, CAST(n AS BIGINT) AS distinct_count,
       CASE WHEN n = 2 THEN 'binary' ELSE 'multiclass' END AS kind
FROM d WHERE n BETWEEN 2 AND 10
"""


def numeric_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve equal-width bins of each numeric sensor_readings column."""
    df = read_table(spark, tables_dir, "sensor_readings")
    h = profile.numeric_histogram(df, bins=12)
    return h.select("column", "bin", F.round("edge", 2).alias("label"), "count", F.round("height", 4).alias("height"))


def _histogram_sql(long_sql: str, keys: list[str] = (), bins: int = 12) -> str:
    k = "".join(f"{x}, " for x in keys)
    join_keys = " AND ".join(['l."column" = rw."column"'] + [f"l.{x} = rw.{x}" for x in keys])
    return f"""
WITH long AS (SELECT * FROM {long_sql} WHERE value IS NOT NULL),
r0 AS (SELECT {k}"column", min(value) AS mn, max(value) AS mx FROM long GROUP BY ALL),
r AS (SELECT {k}"column", CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
             CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi FROM r0),
rw AS (SELECT *, (hi - lo) / {bins} AS w FROM r),
b0 AS (SELECT {''.join(f'l.{x}, ' for x in keys)}l."column", l.value, rw.lo, rw.hi, rw.w,
              LEAST(CAST(floor((l.value - rw.lo) * ({float(bins)} / (rw.hi - rw.lo))) AS INTEGER), {bins - 1}) AS raw
       FROM long l JOIN rw ON {join_keys}),
b1 AS (SELECT *, CASE WHEN value < (CASE WHEN raw >= {bins} THEN hi ELSE lo + CAST(raw AS DOUBLE) * w END)
                      THEN raw - 1 ELSE raw END AS dec FROM b0),
b2 AS (SELECT *, CASE WHEN value >= (CASE WHEN dec + 1 >= {bins} THEN hi ELSE lo + CAST(dec + 1 AS DOUBLE) * w END)
                       AND dec <> {bins - 1} THEN dec + 1 ELSE dec END AS bin FROM b1),
c AS (SELECT {k}"column", bin, count(*) AS cnt FROM b2 GROUP BY ALL),
allb AS (SELECT {k}"column", lo, w, CAST(unnest(range(0, {bins})) AS INTEGER) AS bin FROM rw),
j AS (SELECT {''.join(f'a.{x}, ' for x in keys)}a."column", a.bin, a.lo + CAST(a.bin AS DOUBLE) * a.w AS edge,
             CAST(coalesce(c.cnt, 0) AS BIGINT) AS count
      FROM allb a LEFT JOIN c ON a."column" = c."column" AND a.bin = c.bin {''.join(f' AND a.{x} = c.{x}' for x in keys)})
SELECT *, count / max(count) OVER (PARTITION BY {k}"column") AS height FROM j
"""


NUMERIC_HISTOGRAM_SQL = f"""
SELECT "column", CAST(bin AS INTEGER) AS bin, round(edge, 2) AS label, count, round(height, 4) AS height
FROM ({_histogram_sql(_long_sql('sensor_readings', SENSOR_NUMERIC))})
"""


def category_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve most frequent values of each passengers string column, with heights."""
    df = read_table(spark, tables_dir, "passengers")
    d = profile.category_distribution(df, k=12)
    return d.select("column", "rank", "value", "count", F.round("height", 4).alias("height"))


PASSENGER_STRINGS = ["name", "sex", "ticket", "cabin", "embarked"]

CATEGORY_DISTRIBUTION_SQL = f"""
SELECT "column", CAST(rank AS INTEGER) AS rank, value, count, round(count / max(count) OVER (PARTITION BY "column"), 4) AS height
FROM (
  SELECT "column", value, CAST(count(*) AS BIGINT) AS count,
         row_number() OVER (PARTITION BY "column" ORDER BY count(*) DESC, value) AS rank
  FROM {_string_long_sql('passengers', PASSENGER_STRINGS)} WHERE value IS NOT NULL GROUP BY "column", value)
WHERE rank <= 12
"""


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class counts, percentages and imbalance ratio of the air-quality band."""
    return profile.class_balance(read_table(spark, tables_dir, "sensor_readings"), "aqi_band")


def class_balance_sql(table: str, target: str) -> str:
    return f"""
WITH c AS (SELECT CAST({target} AS VARCHAR) AS class, count(*) AS cnt FROM {table} WHERE {target} IS NOT NULL GROUP BY 1),
t AS (SELECT count(*) AS rows FROM {table}),
mn AS (SELECT class FROM c ORDER BY cnt, class LIMIT 1),
mx AS (SELECT class FROM c ORDER BY cnt DESC, class LIMIT 1),
r AS (SELECT round(max(cnt) * 1.0 / min(cnt), 2) AS ratio FROM c)
SELECT c.class, CAST(c.cnt AS BIGINT) AS count, round(100.0 * c.cnt / t.rows, 2) AS percent,
       c.class = (SELECT class FROM mn) AS is_minority, c.class = (SELECT class FROM mx) AS is_majority,
       r.ratio, r.ratio > 1.5 AS imbalanced
FROM c, t, r
"""


CLASS_BALANCE_SQL = class_balance_sql("sensor_readings", "aqi_band")


def outlier_iqr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IQR fences and outlier counts for each numeric sensor_readings column."""
    df = read_table(spark, tables_dir, "sensor_readings")
    o = profile.iqr_outliers(df)
    r = _r4
    return o.select(
        "column", r("q1"), r("q3"), r("iqr"), r("lower"), r("upper"), "outliers", F.round("outlier_pct", 2).alias("outlier_pct")
    )


OUTLIER_IQR_SQL = f"""
SELECT "column", round(q1, 4) AS q1, round(q3, 4) AS q3, round(q3 - q1, 4) AS iqr,
       round(q1 - 1.5 * (q3 - q1), 4) AS lower, round(q3 + 1.5 * (q3 - q1), 4) AS upper,
       iqr_outliers AS outliers, round(100.0 * iqr_outliers / n, 2) AS outlier_pct
FROM ({_profile_sql('sensor_readings', SENSOR_NUMERIC)}) WHERE n > 0
"""


def outlier_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values more than three sample standard deviations from the mean, per column."""
    df = read_table(spark, tables_dir, "sensor_readings")
    return profile.zscore_outliers(df).select("column", "mean", "std", "outliers")


OUTLIER_ZSCORE_SQL = f"""
WITH long AS (SELECT * FROM {_long_sql('sensor_readings', SENSOR_NUMERIC, include_nulls=False)}),
s AS (SELECT "column", avg(value) AS mean, stddev_samp(value) AS std FROM long GROUP BY 1)
SELECT s."column", s.mean, s.std,
       CAST(count(*) FILTER (WHERE s.std > 0 AND abs(l.value - s.mean) / s.std > 3) AS BIGINT) AS outliers
FROM s JOIN long l ON l."column" = s."column" GROUP BY s."column", s.mean, s.std
"""


def profile_passengers_table(df: DataFrame) -> DataFrame:
    """Full per-column profile as the profiling stage reports it (see profile_passengers)."""
    kinds = profile.select_by_kind(df).select("column", "position", "kind")
    miss = profile.missing_profile(df, include_complete=True).select("column", "missing_count", "missing_pct")
    distinct = profile.distinct_counts(df).select("column", "distinct_count")
    nums = numeric_columns(df)
    num_prof = profile.numeric_profile(df, nums) if nums else None
    out = kinds.join(miss, "column").join(distinct, "column")
    r = _r4
    if num_prof is not None:
        num_prof = num_prof.select("column", r("mean"), r("median"), r("std"), r("min"), r("max"), r("skew"), r("kurtosis"), "iqr_outliers")
        out = out.join(num_prof, "column", "left")
    return out.select(
        "column",
        F.col("position").cast("int").alias("position"),
        F.when(F.col("kind").isin("numerical", "categorical"), F.col("kind")).otherwise("other").alias("kind"),
        "missing_count",
        F.round("missing_pct", 2).alias("missing_pct"),
        "distinct_count",
        "mean", "median", "std", "min", "max", "skew", "kurtosis",
        F.when(F.col("kind") == "numerical", F.col("iqr_outliers")).cast("bigint").alias("iqr_outliers"),
        F.when(F.col("kind") == "categorical", cardinality_class(F.col("distinct_count"))).alias("cardinality"),
    )


def profile_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile every passengers column and write the profile table."""
    df = read_table(spark, tables_dir, "passengers")
    out_path = run_dir(spark, "profile_passengers")
    profile_passengers_table(df).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


PROFILE_PASSENGERS_SQL = f"""
WITH num AS ({_profile_sql('passengers', ['passenger_id', 'survived', 'pclass', 'age', 'sibsp', 'parch', 'fare'])}),
cols AS (SELECT * FROM (VALUES ('passenger_id', 1, 'numerical'), ('survived', 2, 'numerical'), ('pclass', 3, 'numerical'),
          ('name', 4, 'categorical'), ('sex', 5, 'categorical'), ('age', 6, 'numerical'), ('sibsp', 7, 'numerical'),
          ('parch', 8, 'numerical'), ('ticket', 9, 'categorical'), ('fare', 10, 'numerical'), ('cabin', 11, 'categorical'),
          ('embarked', 12, 'categorical')) v("column", position, kind)),
cat AS (SELECT "column", count(DISTINCT value) AS d, count(*) - count(value) AS m, count(*) AS rows
        FROM {_string_long_sql('passengers', PASSENGER_STRINGS)} GROUP BY 1),
nd AS (SELECT "column", count(DISTINCT value) AS d FROM {_long_sql('passengers', ['passenger_id', 'survived', 'pclass', 'age', 'sibsp', 'parch', 'fare'])} GROUP BY 1),
t AS (SELECT count(*) AS rows FROM passengers)
SELECT c."column", CAST(c.position AS INTEGER) AS position, c.kind,
       CAST(coalesce(num.missing, cat.m) AS BIGINT) AS missing_count,
       round(100.0 * coalesce(num.missing, cat.m) / t.rows, 2) AS missing_pct,
       CAST(coalesce(nd.d, cat.d) AS BIGINT) AS distinct_count,
       round(num.mean, 4) AS mean, round(num.median, 4) AS median, round(num.std, 4) AS std,
       round(num.min, 4) AS min, round(num.max, 4) AS max, round(num.skew, 4) AS skew,
       round(num.kurtosis, 4) AS kurtosis, num.iqr_outliers,
       CASE WHEN c.kind = 'categorical' THEN
         CASE WHEN cat.d <= 2 THEN 'binary' WHEN cat.d <= 10 THEN 'low' WHEN cat.d <= 50 THEN 'medium' ELSE 'high' END
       END AS cardinality
FROM cols c CROSS JOIN t LEFT JOIN num ON num."column" = c."column" LEFT JOIN cat ON cat."column" = c."column"
     LEFT JOIN nd ON nd."column" = c."column"
"""


def numeric_profile_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-station profile of each pollutant against the station's own fences."""
    df = read_table(spark, tables_dir, "sensor_readings")
    prof = profile.numeric_profile(df, POLLUTANTS, keys=["station"])
    return prof.select("station", "column", "n", "missing", "mean", "median", "std", "iqr_outliers")


NUMERIC_PROFILE_BY_STATION_SQL = f"""
SELECT station, "column", CAST(n AS BIGINT) AS n, CAST(missing AS BIGINT) AS missing, mean, median, std, iqr_outliers
FROM ({_profile_sql('sensor_readings', POLLUTANTS, keys=['station'])})
"""


def approx_category_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct counts and exact cardinality classes of loan string columns."""
    df = read_table(spark, tables_dir, "loan_applications")
    return profile.approx_cardinality(df).select("column", "approx_distinct", "cardinality")


def approx_outlier_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IQR fences from approximate quartiles (rank error at most n/10000) and exact counts."""
    df = read_table(spark, tables_dir, "sensor_readings")
    long_df = numeric_long(df, SENSOR_MEASURES, keep_null=True)
    gk = ["column", "position"]
    n = long_df.groupBy(*gk).agg(F.count("value").alias("n"))
    long_df = long_df.where("value is not null")
    qs = stats.approx_quantiles(long_df, gk, (0.25, 0.75)).select(*gk, F.col("q0").alias("q1"), F.col("q1").alias("q3"))
    lower, upper = stats.fences(F.col("q1"), F.col("q3"))
    qs = qs.withColumn("lower", lower).withColumn("upper", upper)
    counts = stats.count_outside(long_df, F.broadcast(qs), gk)
    out = n.join(qs, gk, "left").join(counts, gk, "left")
    return out.select("column", "n", "q1", "q3", "lower", "upper", F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers"))


def profile_loans_by_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric profile of every loan feature within each grade, against the grade's own fences."""
    df = read_table(spark, tables_dir, "loan_applications")
    names = [c for c in numeric_columns(df) if c != "application_id"]
    return profile.numeric_profile(df, names, keys=["grade"]).select(
        "grade", "column", "n", "missing", "mean", "median", "std", "min", "max", "skew", "kurtosis", "iqr_outliers"
    )


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of sensor measurements, over the rows that have both."""
    df = read_table(spark, tables_dir, "sensor_readings")
    value = {c: as_double(df, c) for c in SENSOR_MEASURES}
    found = []
    for i, a in enumerate(SENSOR_MEASURES):
        for b in SENSOR_MEASURES[i:]:
            r = F.nanvl(F.corr(value[a], value[b]), F.lit(None).cast("double"))
            r = F.when(r.isNotNull(), F.lit(1.0)) if a == b else F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0))
            n = F.count(F.when(value[a].isNotNull() & value[b].isNotNull(), 1))
            found += [F.struct(F.lit(x).alias("column_a"), F.lit(y).alias("column_b"), n.alias("n"), r.alias("r")) for x, y in {(a, b), (b, a)}]
    return df.agg(F.array(*found).alias("pairs")).select(F.inline("pairs"))


def frequent_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most frequent ticket codes and names of passengers, columns in which nearly every value differs."""
    df = read_table(spark, tables_dir, "passengers")
    return profile.frequent_values(df, ["ticket", "name"], 10).select("column", "rank", "value", "count")


FREQUENT_TICKETS_SQL = """
WITH v AS (
  SELECT 'ticket' AS "column", ticket AS value FROM passengers UNION ALL SELECT 'name', name FROM passengers
), c AS (SELECT "column", value, count(*) AS "count" FROM v WHERE value IS NOT NULL GROUP BY ALL)
SELECT "column", CAST(row_number() OVER (PARTITION BY "column" ORDER BY "count" DESC, value) AS INTEGER) AS rank, value, "count"
FROM c QUALIFY rank <= 10
"""
