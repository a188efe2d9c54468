"""Jobs that apply users' strategy maps from the overrides table.

Request 1 prepares passengers for survival modelling (imputation, outliers,
encoding, scaling); request 3 cleans sensor readings for air-quality modelling
(imputation, outliers, scaling). Each stage is fitted on the previous stage's
output; the prepared table, the per-entry audit log and the quality score are
written under the run folder in the shared file system.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepforge.functions.columns import CATEGORICAL, NUMERICAL, columns_of_kind
from prepforge.jobs.advice import requests
from prepforge.operators import quality
from prepforge.operators.drift import drift
from prepforge.operators.encode import fit_encoding
from prepforge.operators.impute import fit_imputation
from prepforge.operators.profile import missing_profile, numeric_histogram
from prepforge.operators.reduce import fit_reduction
from prepforge.operators.scale import fit_scaling
from prepforge.plans.changes import cell_changes
from prepforge.plans.prepare import PrepRun, missing_cells, run_stages, total_iqr_outliers, write_and_read
from prepforge.plans.recipe import Recipe
from prepforge.plans.stage_log import LOG_SCHEMA, run_logged
from prepforge.plans.strategies import maps_for_job
from prepforge.session import run_dir
from prepforge.sources.tables import read_table

PASSENGERS_JOB = 1
AIR_QUALITY_JOB = 3
TRAIN_CUTOFF = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)


def job_maps(spark: SparkSession, tables_dir: str, job_id: int) -> dict:
    return maps_for_job(read_table(spark, tables_dir, "strategy_overrides"), job_id)


def prepare_with_maps(spark: SparkSession, raw: DataFrame, maps: dict, out_dir: str, stages=None) -> PrepRun:
    stages = stages or ("imputation", "outliers", "encoding", "scaling")
    return run_stages(raw, maps, f"{out_dir}/stages", stages)


def quality_inputs(raw: DataFrame, run: PrepRun, imbalance_ratio: float | None = None, sampling_done: bool = False) -> quality.QualityInputs:
    """Measure what the quality score needs from the raw table and a preparation run."""
    out_stage = run.stage("outliers")
    return quality.QualityInputs(
        rows=raw.count(),
        columns=len(raw.columns),
        missing_before=missing_cells(raw),
        missing_after=missing_cells(run.output),
        outliers_before=total_iqr_outliers(out_stage.before) if out_stage else 0,
        outlier_status=quality.COMPLETED if out_stage else quality.NOT_RUN,
        categorical_columns=len(columns_of_kind(raw, CATEGORICAL)),
        numeric_columns=len(columns_of_kind(raw, NUMERICAL)),
        encoding_done=run.stage("encoding") is not None,
        scaling_done=run.stage("scaling") is not None,
        imbalance_ratio=imbalance_ratio,
        sampling_status=quality.COMPLETED if sampling_done else quality.NOT_RUN,
    )


def _write_outputs(spark: SparkSession, raw: DataFrame, run: PrepRun, out_dir: str) -> DataFrame:
    table = write_and_read(run.output, f"{out_dir}/table")
    write_and_read(run.audit(spark), f"{out_dir}/audit")
    dims = quality.quality_dimensions(spark, quality_inputs(raw, run))
    write_and_read(dims, f"{out_dir}/quality_dimensions")
    write_and_read(quality.quality_total(dims), f"{out_dir}/quality_total")
    return table


# ---------------------------------------------------------------- request 1: passengers


def _passengers_run(spark: SparkSession, tables_dir: str, name: str):
    raw = read_table(spark, tables_dir, "passengers")
    out_dir = run_dir(spark, name)
    run = prepare_with_maps(spark, raw, job_maps(spark, tables_dir, PASSENGERS_JOB), out_dir)
    return raw, run, out_dir


def prepare_passengers_recipe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepare passengers with request 1's maps; write table, audit log and quality score."""
    raw, run, out_dir = _passengers_run(spark, tables_dir, "prepare_passengers_recipe")
    return _write_outputs(spark, raw, run, out_dir)


def audit_log_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One audit row per entry of request 1's maps, with fitted values and stage shapes."""
    _, run, out_dir = _passengers_run(spark, tables_dir, "audit_log_passengers")
    return write_and_read(run.audit(spark), f"{out_dir}/audit")


def quality_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heuristic quality scores on four dimensions before and after request 1's preparation."""
    raw, run, _ = _passengers_run(spark, tables_dir, "quality_dimensions")
    return quality.quality_dimensions(spark, quality_inputs(raw, run)).select("dimension", "before", "after")


def quality_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total quality score before and after request 1's preparation, with grades."""
    raw, run, _ = _passengers_run(spark, tables_dir, "quality_total")
    return quality.quality_total(quality.quality_dimensions(spark, quality_inputs(raw, run)))


def final_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Original and final shape, final column names and missing cells left."""
    raw, run, _ = _passengers_run(spark, tables_dir, "final_summary")
    out = run.output
    row = (raw.count(), len(raw.columns), out.count(), len(out.columns), out.columns, missing_cells(out))
    return spark.createDataFrame(
        [row],
        "original_rows bigint, original_columns int, final_rows bigint, final_columns int, "
        "final_column_names array<string>, missing_left bigint",
    )


# ---------------------------------------------------------------- request 3: sensor readings


def impute_mixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request 3's ordered imputation map on sensor readings."""
    df = read_table(spark, tables_dir, "sensor_readings")
    return fit_imputation(df, job_maps(spark, tables_dir, AIR_QUALITY_JOB)["imputation"]).apply(df)


def remaining_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-column missing counts left after request 3's imputation."""
    prof = missing_profile(impute_mixed(spark, tables_dir), include_complete=True)
    return prof.select("column", "missing_count", "rows")


def outlier_mixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request 3's ordered outlier map on raw sensor readings; rows before and after
    are written with the stage's audit log."""
    df = read_table(spark, tables_dir, "sensor_readings")
    out_dir = run_dir(spark, "outlier_mixed")
    run = run_stages(df, {"outliers": job_maps(spark, tables_dir, AIR_QUALITY_JOB)["outliers"]}, f"{out_dir}/stages", ("outliers",))
    write_and_read(run.audit(spark), f"{out_dir}/audit")
    return run.output


def scale_mixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request 3's scaling map on raw sensor readings."""
    df = read_table(spark, tables_dir, "sensor_readings")
    model = fit_scaling(df, job_maps(spark, tables_dir, AIR_QUALITY_JOB)["scaling"])
    return model.apply(df).select("reading_id", "pm10", "no2", "wind_speed")


def _air_quality_run(spark: SparkSession, tables_dir: str, name: str, raw: DataFrame | None = None):
    raw = raw if raw is not None else read_table(spark, tables_dir, "sensor_readings")
    out_dir = run_dir(spark, name)
    run = prepare_with_maps(spark, raw, job_maps(spark, tables_dir, AIR_QUALITY_JOB), out_dir)
    return raw, run, out_dir


def prepare_air_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean sensor readings with request 3's maps; write the table and the audit log."""
    raw, run, out_dir = _air_quality_run(spark, tables_dir, "prepare_air_quality")
    return _write_outputs(spark, raw, run, out_dir)


def cell_changes_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value that request 3's cleaning fills or clips and every reading it removes; the table is written."""
    raw, out_dir = read_table(spark, tables_dir, "sensor_readings"), run_dir(spark, "cell_changes_readings")
    run = prepare_with_maps(spark, raw, job_maps(spark, tables_dir, AIR_QUALITY_JOB), out_dir, ("imputation", "outliers"))
    return write_and_read(cell_changes(raw, [r.model for r in run.runs], ["reading_id"]), f"{out_dir}/changes")


def distribution_before_after(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histograms of the columns request 3's outlier stage treats, before and after it."""
    _, run, _ = _air_quality_run(spark, tables_dir, "distribution_before_after")
    stage = run.stage("outliers")
    treated = [e.column for e in stage.model.entries]
    parts = []
    for phase, table in (("before", stage.before), ("after", stage.after)):
        cols = [c for c in treated if c in table.columns]
        if not cols:
            continue
        h = numeric_histogram(table, cols, bins=12)
        parts.append(
            h.select(
                F.lit(phase).alias("phase"),
                "column",
                "bin",
                F.round("edge", 2).alias("label"),
                "count",
                F.round("height", 4).alias("height"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fit_air_quality_recipe(spark: SparkSession, tables_dir: str, out_dir: str) -> tuple[Recipe, str]:
    """Fit request 3's recipe on readings before the cut-off and save it; returns the
    recipe and where it was saved."""
    raw = read_table(spark, tables_dir, "sensor_readings")
    train = raw.where(F.col("read_at") < F.lit(TRAIN_CUTOFF))
    run = prepare_with_maps(spark, train, job_maps(spark, tables_dir, AIR_QUALITY_JOB), out_dir)
    path = f"{out_dir}/recipe"
    run.recipe.save(spark, path)
    write_and_read(run.audit(spark), f"{out_dir}/audit")
    return run.recipe, path


def later_readings(df: DataFrame) -> DataFrame:
    return df.where(F.col("read_at") >= F.lit(TRAIN_CUTOFF))


def apply_recipe_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit request 3's recipe on readings before October 2025, save it, reload it and
    apply the frozen recipe to the later readings; the applied table is written."""
    out_dir = run_dir(spark, "apply_recipe_readings")
    _, path = fit_air_quality_recipe(spark, tables_dir, out_dir)
    recipe = Recipe.load(spark, path)
    later = later_readings(read_table(spark, tables_dir, "sensor_readings"))
    return write_and_read(recipe.apply(later), f"{out_dir}/applied")


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _air_quality_sql(train_filter: str = "TRUE", apply_filter: str | None = None) -> dict[str, str]:
    """CTE bodies of request 3's chain; fits use rows passing ``train_filter`` and the
    frozen recipe is applied to rows passing ``apply_filter`` (default: the same rows)."""
    apply_filter = apply_filter or train_filter
    cols = "reading_id, station, city, read_at, loaded_at, pm25, pm10, no2, o3, co, temperature, humidity, wind_speed, sensor_model, aqi_band"
    return {
        "train": f"SELECT * REPLACE ({_nan('pm25')} AS pm25, {_nan('pm10')} AS pm10, {_nan('co')} AS co) FROM sensor_readings WHERE {train_filter}",
        "target": f"SELECT * REPLACE ({_nan('pm25')} AS pm25, {_nan('pm10')} AS pm10, {_nan('co')} AS co) FROM sensor_readings WHERE {apply_filter}",
        "f1": "SELECT quantile_cont(pm25, 0.5) AS pm25_fill, avg(pm10) AS pm10_fill FROM train",
        "f2": "SELECT quantile_cont(co, 0.5) AS co_fill FROM train WHERE aqi_band IS NOT NULL",
        "imp_train": f"SELECT {cols.replace('city', 'coalesce(city, \'Unknown\') AS city').replace('pm25, pm10', 'coalesce(pm25, pm25_fill) AS pm25, coalesce(pm10, pm10_fill) AS pm10').replace(' co,', ' coalesce(co, co_fill) AS co,')} FROM train, f1, f2 WHERE aqi_band IS NOT NULL",
        "imp": f"SELECT {cols.replace('city', 'coalesce(city, \'Unknown\') AS city').replace('pm25, pm10', 'coalesce(pm25, pm25_fill) AS pm25, coalesce(pm10, pm10_fill) AS pm10').replace(' co,', ' coalesce(co, co_fill) AS co,')} FROM target, f1, f2 WHERE aqi_band IS NOT NULL",
        "q": f"""SELECT CAST(round(CAST(quantile_cont(pm25, 0.25) - 1.5 * (quantile_cont(pm25, 0.75) - quantile_cont(pm25, 0.25)) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS p_lo,
                      CAST(round(CAST(quantile_cont(pm25, 0.75) + 1.5 * (quantile_cont(pm25, 0.75) - quantile_cont(pm25, 0.25)) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS p_hi,
                      CAST(round(CAST(quantile_cont(t, 0.25) - 1.5 * (quantile_cont(t, 0.75) - quantile_cont(t, 0.25)) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS t_lo,
                      CAST(round(CAST(quantile_cont(t, 0.75) + 1.5 * (quantile_cont(t, 0.75) - quantile_cont(t, 0.25)) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS t_hi,
                      CASE WHEN min(co) > 0 THEN 0.0 ELSE abs(min(co)) + 1 END AS co_shift
               FROM (SELECT *, {_nan('temperature')} AS t FROM imp_train)""",
        "out_train": """SELECT * REPLACE (CASE WHEN pm25 < p_lo THEN p_lo WHEN pm25 > p_hi THEN p_hi ELSE pm25 END AS pm25,
                               CASE WHEN co + co_shift > 0 THEN ln(co + co_shift) END AS co)
                        FROM imp_train, q WHERE temperature BETWEEN t_lo AND t_hi""",
        "outl": """SELECT imp.* REPLACE (CASE WHEN pm25 < p_lo THEN p_lo WHEN pm25 > p_hi THEN p_hi ELSE pm25 END AS pm25,
                          CASE WHEN co + co_shift > 0 THEN ln(co + co_shift) END AS co)
                   FROM imp, q WHERE temperature BETWEEN t_lo AND t_hi""",
        "s": f"""SELECT min(x10) AS p10_min, CASE WHEN coalesce(max(x10) - min(x10), 0) = 0 THEN 1.0 ELSE max(x10) - min(x10) END AS p10_rng,
                        avg(xn) AS no2_mean, CASE WHEN coalesce(stddev_pop(xn), 0) = 0 THEN 1.0 ELSE stddev_pop(xn) END AS no2_sd,
                        CASE WHEN min(xw) > 0 THEN 0.0 ELSE abs(min(xw)) + 1 END AS w_shift
                 FROM (SELECT {_nan('pm10')} AS x10, {_nan('no2')} AS xn, {_nan('wind_speed')} AS xw FROM out_train)""",
        "final": f"""SELECT outl.* REPLACE ((({_nan('pm10')}) - p10_min) / p10_rng AS pm10, (({_nan('no2')}) - no2_mean) / no2_sd AS no2,
                            CASE WHEN {_nan('wind_speed')} + w_shift > 0 THEN ln({_nan('wind_speed')} + w_shift) END AS wind_speed)
                     FROM outl, s""",
    }


def _with(ctes: dict[str, str], names: list[str], body: str) -> str:
    return "WITH " + ",\n".join(f"{n} AS ({ctes[n]})" for n in names) + "\n" + body


_AQ = _air_quality_sql()
_CHAIN = ["train", "target", "f1", "f2", "imp_train", "imp", "q", "out_train", "outl", "s", "final"]

IMPUTE_MIXED_SQL = _with(_AQ, ["train", "target", "f1", "f2", "imp"], "SELECT * FROM imp")

REMAINING_MISSING_SQL = _with(
    _AQ,
    ["train", "target", "f1", "f2", "imp"],
    """SELECT "column", CAST(m AS BIGINT) AS missing_count, CAST(n AS BIGINT) AS rows FROM (
  SELECT 'reading_id' AS "column", count(*) FILTER (WHERE reading_id IS NULL) AS m, count(*) AS n FROM imp
  UNION ALL SELECT 'station', count(*) FILTER (WHERE station IS NULL), count(*) FROM imp
  UNION ALL SELECT 'city', count(*) FILTER (WHERE city IS NULL), count(*) FROM imp
  UNION ALL SELECT 'read_at', count(*) FILTER (WHERE read_at IS NULL), count(*) FROM imp
  UNION ALL SELECT 'loaded_at', count(*) FILTER (WHERE loaded_at IS NULL), count(*) FROM imp
  UNION ALL SELECT 'pm25', count(*) FILTER (WHERE pm25 IS NULL OR isnan(pm25)), count(*) FROM imp
  UNION ALL SELECT 'pm10', count(*) FILTER (WHERE pm10 IS NULL OR isnan(pm10)), count(*) FROM imp
  UNION ALL SELECT 'no2', count(*) FILTER (WHERE no2 IS NULL OR isnan(no2)), count(*) FROM imp
  UNION ALL SELECT 'o3', count(*) FILTER (WHERE o3 IS NULL OR isnan(o3)), count(*) FROM imp
  UNION ALL SELECT 'co', count(*) FILTER (WHERE co IS NULL OR isnan(co)), count(*) FROM imp
  UNION ALL SELECT 'temperature', count(*) FILTER (WHERE temperature IS NULL OR isnan(temperature)), count(*) FROM imp
  UNION ALL SELECT 'humidity', count(*) FILTER (WHERE humidity IS NULL OR isnan(humidity)), count(*) FROM imp
  UNION ALL SELECT 'wind_speed', count(*) FILTER (WHERE wind_speed IS NULL OR isnan(wind_speed)), count(*) FROM imp
  UNION ALL SELECT 'sensor_model', count(*) FILTER (WHERE sensor_model IS NULL), count(*) FROM imp
  UNION ALL SELECT 'aqi_band', count(*) FILTER (WHERE aqi_band IS NULL), count(*) FROM imp)""",
)

OUTLIER_MIXED_SQL = """
WITH r AS (SELECT * REPLACE (CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END AS pm25,
                             CASE WHEN isnan(co) THEN NULL ELSE co END AS co) FROM sensor_readings),
q AS (SELECT CAST(round(CAST(quantile_cont(pm25, 0.25) - 1.5 * (quantile_cont(pm25, 0.75) - quantile_cont(pm25, 0.25)) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS p_lo,
             CAST(round(CAST(quantile_cont(pm25, 0.75) + 1.5 * (quantile_cont(pm25, 0.75) - quantile_cont(pm25, 0.25)) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS p_hi,
             CAST(round(CAST(quantile_cont(t, 0.25) - 1.5 * (quantile_cont(t, 0.75) - quantile_cont(t, 0.25)) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS t_lo,
             CAST(round(CAST(quantile_cont(t, 0.75) + 1.5 * (quantile_cont(t, 0.75) - quantile_cont(t, 0.25)) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS t_hi,
             CASE WHEN min(co) > 0 THEN 0.0 ELSE abs(min(co)) + 1 END AS co_shift
      FROM (SELECT *, CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS t FROM r))
SELECT r.* REPLACE (CASE WHEN pm25 < p_lo THEN p_lo WHEN pm25 > p_hi THEN p_hi ELSE pm25 END AS pm25,
                    CASE WHEN co + co_shift > 0 THEN ln(co + co_shift) END AS co)
FROM r, q WHERE temperature BETWEEN t_lo AND t_hi
"""

SCALE_MIXED_SQL = """
WITH r AS (SELECT reading_id, CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END AS pm10,
                  CASE WHEN isnan(no2) THEN NULL ELSE no2 END AS no2,
                  CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END AS w FROM sensor_readings),
s AS (SELECT min(pm10) AS lo, CASE WHEN coalesce(max(pm10) - min(pm10), 0) = 0 THEN 1.0 ELSE max(pm10) - min(pm10) END AS rng,
             avg(no2) AS m, CASE WHEN coalesce(stddev_pop(no2), 0) = 0 THEN 1.0 ELSE stddev_pop(no2) END AS sd,
             CASE WHEN min(w) > 0 THEN 0.0 ELSE abs(min(w)) + 1 END AS shift FROM r)
SELECT reading_id, (pm10 - lo) / rng AS pm10, (no2 - m) / sd AS no2, CASE WHEN w + shift > 0 THEN ln(w + shift) END AS wind_speed
FROM r, s
"""

PREPARE_AIR_QUALITY_SQL = _with(_AQ, _CHAIN, "SELECT * FROM final")

_AQ_SPLIT = _air_quality_sql("read_at < TIMESTAMPTZ '2025-10-01 00:00:00+00'", "read_at >= TIMESTAMPTZ '2025-10-01 00:00:00+00'")
APPLY_RECIPE_READINGS_SQL = _with(_AQ_SPLIT, _CHAIN, "SELECT * FROM final")

PREPARE_PASSENGERS_RECIPE_SQL = """
WITH p0 AS (SELECT * REPLACE (CASE WHEN isnan(age) THEN NULL ELSE age END AS age,
                              CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare) FROM passengers),
f AS (SELECT quantile_cont(age, 0.5) AS age_fill,
             (SELECT embarked FROM p0 WHERE embarked IS NOT NULL GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1) AS emb_fill
      FROM p0),
imp AS (SELECT passenger_id, survived, pclass, name, sex, coalesce(age, age_fill) AS age, sibsp, parch, ticket, fare,
               coalesce(embarked, emb_fill) AS embarked FROM p0, f),
q AS (SELECT CAST(round(CAST(quantile_cont(fare, 0.25) - 1.5 * (quantile_cont(fare, 0.75) - quantile_cont(fare, 0.25)) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS f_lo,
             CAST(round(CAST(quantile_cont(fare, 0.75) + 1.5 * (quantile_cont(fare, 0.75) - quantile_cont(fare, 0.25)) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS f_hi,
             CAST(round(CAST(quantile_cont(sibsp, 0.25) - 1.5 * (quantile_cont(sibsp, 0.75) - quantile_cont(sibsp, 0.25)) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS s_lo,
             CAST(round(CAST(quantile_cont(sibsp, 0.75) + 1.5 * (quantile_cont(sibsp, 0.75) - quantile_cont(sibsp, 0.25)) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS s_hi
      FROM imp),
outl AS (SELECT imp.* REPLACE (CASE WHEN fare < f_lo THEN f_lo WHEN fare > f_hi THEN f_hi ELSE fare END AS fare,
                               CAST(CASE WHEN sibsp < s_lo THEN s_lo WHEN sibsp > s_hi THEN s_hi ELSE sibsp END AS DOUBLE) AS sibsp)
         FROM imp, q),
sexv AS (SELECT sex, CAST(row_number() OVER (ORDER BY sex) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT sex FROM outl WHERE sex IS NOT NULL)),
enc AS (SELECT o.passenger_id, o.survived, o.pclass, v.code AS sex, o.age, o.sibsp, o.parch, o.fare,
               CAST(coalesce(o.embarked = 'C', false) AS INTEGER) AS embarked_C,
               CAST(coalesce(o.embarked = 'Q', false) AS INTEGER) AS embarked_Q,
               CAST(coalesce(o.embarked = 'S', false) AS INTEGER) AS embarked_S
        FROM outl o LEFT JOIN sexv v ON o.sex = v.sex),
s AS (SELECT avg(age) AS a_m, CASE WHEN coalesce(stddev_pop(age), 0) = 0 THEN 1.0 ELSE stddev_pop(age) END AS a_sd,
             quantile_cont(fare, 0.5) AS f_med,
             CASE WHEN quantile_cont(fare, 0.75) - quantile_cont(fare, 0.25) = 0 THEN 1.0
                  ELSE quantile_cont(fare, 0.75) - quantile_cont(fare, 0.25) END AS f_iqr FROM enc)
SELECT passenger_id, survived, pclass, sex, (age - a_m) / a_sd AS age, sibsp, parch, (fare - f_med) / f_iqr AS fare,
       embarked_C, embarked_Q, embarked_S
FROM enc, s
"""


DRIFT_COLUMNS = ["pm25", "pm10", "no2", "o3", "co", "temperature", "humidity", "wind_speed"]


def recipe_drift_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far readings since October 2025 have moved from those that the saved cleaning
    recipe was fitted on; a large distance or many new outliers call for a new fit."""
    return drift(read_table(spark, tables_dir, "sensor_readings"), F.col("read_at") >= F.lit(TRAIN_CUTOFF), DRIFT_COLUMNS)


# ---------------------------------------------------------------- all table requests


def audit_log_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the passenger and sensor requests with their users' maps alone and log every
    stage as completed or skipped, with the reason and the table's shape."""
    out_dir = run_dir(spark, "audit_log_requests")
    jobs = [j for j in requests(spark, tables_dir) if j["dataset"] in ("passengers", "sensor_readings")]

    def run(job) -> list[tuple]:
        table, maps = read_table(spark, tables_dir, job["dataset"]), job_maps(spark, tables_dir, job["job_id"])
        _, log = run_logged(table, maps, job["objective"], job["target"], list(job["key_cols"] or []), f"{out_dir}/job_{job['job_id']}")
        return [(job["job_id"], *row) for row in log]

    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        rows = [row for log in pool.map(run, jobs) for row in log]
    return write_and_read(spark.createDataFrame(rows, f"job_id bigint, {LOG_SCHEMA}"), f"{out_dir}/audit")


# ---------------------------------------------------------------- loan applications: reduction recipe


def fit_loan_reduction(spark: SparkSession, train: DataFrame, out_dir: str) -> Recipe:
    """Imputation, encoding, scaling and PCA for interest-rate regression, fitted on ``train`` and saved under ``out_dir``."""
    left_out = ("application_id", "interest_rate", "months_since_last_delinq", "defaulted")
    numbers = [c for c in columns_of_kind(train, NUMERICAL) if c not in left_out]
    texts = ["emp_title", "district"]
    filled = fit_imputation(train, [*((c, "median") for c in numbers), *((c, "constant") for c in texts)])
    recipe = Recipe([filled])
    recipe.add(fit_encoding(recipe.apply(train), [(c, "frequency") for c in texts], f"{out_dir}/vocabularies", unseen=0.0))
    coded = write_and_read(recipe.apply(train), f"{out_dir}/coded")
    scaling = fit_scaling(coded, [(c, "standard_scaler") for c in numbers + texts])
    recipe.add(scaling, fit_reduction(scaling.apply(coded), "pca", numbers + texts, "interest_rate"))
    recipe.save(spark, f"{out_dir}/recipe")
    return recipe


def apply_pca_recipe_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a reduction recipe on applications before October 2025, save it, and reduce later
    ones with the reloaded recipe. The variance that each component explains is written."""
    loans, out_dir = read_table(spark, tables_dir, "loan_applications"), run_dir(spark, "apply_pca_recipe_loans")
    cutoff = F.lit(TRAIN_CUTOFF.date())
    fit_loan_reduction(spark, loans.where(F.col("applied_on") < cutoff), out_dir)
    recipe = Recipe.load(spark, f"{out_dir}/recipe")
    ratios = recipe.stages[-1].entries[0].params["components"]["explained_ratio"]
    write_and_read(spark.createDataFrame(list(enumerate(ratios, 1)), "component int, explained_ratio double"), f"{out_dir}/explained")
    reduced = recipe.apply(loans.where(F.col("applied_on") >= cutoff))
    components = F.array(*[F.col(f"PC{i + 1}") for i in range(len(ratios))])
    return write_and_read(reduced.select("application_id", components.alias("components"), "interest_rate"), f"{out_dir}/reduced")
