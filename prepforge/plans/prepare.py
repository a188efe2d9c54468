"""Running the data-changing stages in order, with an audit trail.

Each stage is fitted on the previous stage's output and its output is written as
Parquet under the run folder (on the shared file system) and read back. That cuts
the lineage between stages, so a lost executor only recomputes the current stage,
and later fits scan columnar files instead of recomputing earlier stages.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from prepforge.functions.columns import CATEGORICAL, NUMERICAL, columns_of_kind, is_missing, numeric_columns
from prepforge.operators import encode, impute, outliers, scale
from prepforge.operators.base import APPLIED, StageModel
from prepforge.operators.profile import missing_profile, numeric_profile
from prepforge.plans.recipe import Recipe

FITTERS = {
    "imputation": impute.fit_imputation,
    "outliers": outliers.fit_outliers,
    "encoding": encode.fit_encoding,
    "scaling": scale.fit_scaling,
}

AUDIT_SCHEMA = (
    "stage string, position int, column string, strategy string, status string, fill_number double, "
    "fill_text string, lower double, upper double, center double, scale double, rows_before bigint, "
    "cols_before int, rows_after bigint, cols_after int"
)


@dataclass
class StageRun:
    stage: str
    model: StageModel
    before: DataFrame
    after: DataFrame
    rows_before: int
    rows_after: int
    missing_after: int


@dataclass
class PrepRun:
    input: DataFrame
    output: DataFrame
    recipe: Recipe
    runs: list[StageRun] = field(default_factory=list)

    def stage(self, name: str) -> StageRun | None:
        for r in self.runs:
            if r.stage == name:
                return r
        return None

    def audit(self, spark: SparkSession) -> DataFrame:
        rows = []
        for r in self.runs:
            for e in r.model.entries:
                rows.append(audit_row(r, e))
        return spark.createDataFrame(rows, AUDIT_SCHEMA)


def audit_row(run: StageRun, e) -> tuple:
    p = e.params
    s = e.strategy
    fill_number = p.get("fill_number") if run.stage == "imputation" and s in ("mean", "median", "mode") else None
    fill_text = p.get("fill_text") if run.stage == "imputation" and s in ("mode", "constant") else None
    lower = p.get("lower") if run.stage == "outliers" and s in ("winsorize", "drop_rows") else None
    upper = p.get("upper") if run.stage == "outliers" and s in ("winsorize", "drop_rows") else None
    center = p.get("center") if run.stage == "scaling" and s in ("standard_scaler", "robust_scaler") else None
    scl = p.get("scale") if run.stage == "scaling" and s in ("standard_scaler", "robust_scaler") else None
    if e.status != APPLIED:
        fill_number = fill_text = lower = upper = center = scl = None
    return (
        run.stage,
        int(e.position),
        e.column,
        s,
        e.status,
        None if fill_number is None else float(fill_number),
        fill_text,
        lower,
        upper,
        None if center is None else float(center),
        None if scl is None else float(scl),
        int(run.rows_before),
        len(run.before.columns),
        int(run.rows_after),
        len(run.after.columns),
    )


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_counted(df: DataFrame, path: str) -> tuple[DataFrame, int, int]:
    """Write ``df`` and read it back; its rows and missing cells are counted on the way."""
    seen = Observation()
    missing = [F.count_if(is_missing(df, c)) for c in df.columns]
    cells = reduce(lambda a, b: a + b, missing, F.lit(0))
    written = write_and_read(df.observe(seen, F.count(F.lit(1)).alias("rows"), cells.alias("missing")), path)
    return written, int(seen.get.get("rows", 0)), int(seen.get.get("missing", 0))


def run_stages(
    df: DataFrame,
    maps: dict,
    out_dir: str,
    stages=("imputation", "outliers", "encoding", "scaling"),
    rows: int | None = None,
    known: dict | None = None,
) -> PrepRun:
    """Fit and apply each stage's map in order; stages without a map are skipped.

    Rows are counted while each stage is written. ``rows`` of ``df`` and, for a single
    stage, ``known`` statistics of its numeric columns may be given if measured before.
    """
    recipe = Recipe()
    current = df
    run = PrepRun(input=df, output=df, recipe=recipe)
    for stage in stages:
        entries = maps.get(stage)
        if not entries:
            continue
        extra = {"known": known} if known is not None and stage != "encoding" else {}
        model = FITTERS[stage](current, entries, **extra)
        entering = Observation()
        source = current.observe(entering, F.count(F.lit(1)).alias("rows")) if rows is None else current
        after, rows_after, missing = write_counted(model.apply(source), f"{out_dir}/{stage}")
        rows = int(entering.get.get("rows", 0)) if rows is None else rows
        run.runs.append(StageRun(stage, model, current, after, rows, rows_after, missing))
        recipe.add(model)
        current, rows, known = after, rows_after, None
    run.output = current
    return run


def missing_cells(df: DataFrame) -> int:
    return int(missing_profile(df, include_complete=True).agg(F.sum("missing_count")).first()[0] or 0)


def total_iqr_outliers(df: DataFrame) -> int:
    names = numeric_columns(df)
    if not names:
        return 0
    return int(numeric_profile(df, names).agg(F.sum("iqr_outliers")).first()[0] or 0)


def kind_counts(df: DataFrame) -> tuple[int, int]:
    return len(columns_of_kind(df, CATEGORICAL)), len(columns_of_kind(df, NUMERICAL))
