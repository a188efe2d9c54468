"""Streaming jobs over sensor readings and raw CSV records.

Each job reads its table as a file stream, keeps its progress and state in a
checkpoint folder under the shared folder, runs until everything available has
been processed, and returns the resulting table. The folder belongs to the job and its
tables, so starting the same job again continues where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepforge.jobs.recipes import TRAIN_CUTOFF, fit_air_quality_recipe
from prepforge.plans.recipe import Recipe
from prepforge.session import job_dir
from prepforge.sources.tables import read_table, table_path
from prepforge.streaming import counters, pipelines

POLLUTANTS = ["pm25", "pm10", "no2", "o3", "co"]
CSV_NAMES = ["respondent", "region", "age", "income", "owns_car", "visits", "score", "joined", "comment"]
CSV_TYPES = {"respondent": "bigint", "age": "bigint", "income": "double", "score": "double"}


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.isFile(p)


def read_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A Parquet file stream from a folder (new files are picked up as they land) or
    from a single file (streamed from its folder, filtered to that file's name)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def missing_profile_stream(spark: SparkSession, source: str, schema, work: str, trigger: dict | None = None) -> DataFrame:
    stream = read_stream(spark, source, schema)
    names = stream.columns
    out = f"{work}/snapshot"
    q = counters.start_snapshot(counters.missing_counts(stream), lambda b: counters.missing_snapshot(b, names), out, f"{work}/checkpoint", trigger)
    q.awaitTermination()
    return spark.read.parquet(out)


def stream_missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running missing counts per sensor_readings column over a stream."""
    schema = read_table(spark, tables_dir, "sensor_readings").schema
    snap = missing_profile_stream(spark, table_path(tables_dir, "sensor_readings"), schema, job_dir(spark, "stream_missing_profile", tables_dir))
    return snap.select("column", "missing_count", "rows", "missing_pct")


def class_balance_stream(spark: SparkSession, source: str, schema, target: str, work: str, trigger: dict | None = None) -> DataFrame:
    stream = read_stream(spark, source, schema)
    out = f"{work}/snapshot"
    q = counters.start_snapshot(counters.class_counts(stream, target), counters.balance_snapshot, out, f"{work}/checkpoint", trigger)
    q.awaitTermination()
    return spark.read.parquet(out)


def stream_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running class counts of the air-quality band over streamed sensor readings."""
    schema = read_table(spark, tables_dir, "sensor_readings").schema
    return class_balance_stream(spark, table_path(tables_dir, "sensor_readings"), schema, "aqi_band", job_dir(spark, "stream_class_balance", tables_dir))


def numeric_profile_stream(
    spark: SparkSession, source: str, schema, names: list[str], keys: list[str], work: str, trigger: dict | None = None, max_files: int | None = None
) -> DataFrame:
    moments = counters.numeric_moments(read_stream(spark, source, schema, max_files), names, keys)
    out = f"{work}/snapshot"
    q = counters.start_snapshot(moments, lambda batch: counters.moments_snapshot(batch, keys), out, f"{work}/checkpoint", trigger)
    q.awaitTermination()
    return spark.read.parquet(out)


def stream_numeric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running moments of each pollutant per station over streamed sensor readings."""
    schema = read_table(spark, tables_dir, "sensor_readings").schema
    work = job_dir(spark, "stream_numeric_profile", tables_dir)
    return numeric_profile_stream(spark, table_path(tables_dir, "sensor_readings"), schema, POLLUTANTS, ["station"], work)


def csv_ingest_stream(spark: SparkSession, source: str, schema, work: str, trigger: dict | None = None) -> tuple[DataFrame, DataFrame]:
    stream = read_stream(spark, source, schema)
    rows, bad = pipelines.parse_stream(stream, CSV_NAMES, CSV_TYPES)
    q1 = pipelines.start_append(rows, f"{work}/rows", f"{work}/checkpoint_rows", trigger)
    q2 = pipelines.start_append(bad, f"{work}/quarantine", f"{work}/checkpoint_quarantine", trigger)
    q1.awaitTermination()
    q2.awaitTermination()
    return spark.read.parquet(f"{work}/rows"), spark.read.parquet(f"{work}/quarantine")


def stream_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of CSV records arriving as a stream; too-wide records go to a quarantine output."""
    schema = read_table(spark, tables_dir, "csv_records").schema
    rows, _ = csv_ingest_stream(spark, table_path(tables_dir, "csv_records"), schema, job_dir(spark, "stream_csv_ingest", tables_dir))
    return rows


def apply_recipe_stream(spark: SparkSession, source: str, schema, recipe: Recipe, work: str, trigger: dict | None = None) -> DataFrame:
    stream = read_stream(spark, source, schema)
    out = pipelines.apply_frozen(stream, recipe, F.col("read_at") >= F.lit(TRAIN_CUTOFF))
    q = pipelines.start_append(out, f"{work}/applied", f"{work}/checkpoint", trigger)
    q.awaitTermination()
    return spark.read.parquet(f"{work}/applied")


def stream_apply_recipe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request 3's frozen training recipe applied to sensor readings arriving as a stream."""
    work = job_dir(spark, "stream_apply_recipe", tables_dir)
    path = f"{work}/fit/recipe"
    if not _is_file(spark, f"{path}/_SUCCESS"):  # a restarted stream keeps its recipe
        fit_air_quality_recipe(spark, tables_dir, f"{work}/fit")
    recipe = Recipe.load(spark, path)
    schema = read_table(spark, tables_dir, "sensor_readings").schema
    return apply_recipe_stream(spark, table_path(tables_dir, "sensor_readings"), schema, recipe, work)
