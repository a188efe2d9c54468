"""Running a user's strategy maps with a log of every stage, skipped ones included.

A stage is skipped if the user gave no strategy for it or the table has nothing to treat.
The log says which entries were carried out, why a stage was skipped, and the shape of the
table before and after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from prepforge.functions.columns import CATEGORICAL, NUMERICAL, columns_of_kind
from prepforge.operators import balance, reduce
from prepforge.operators.profile import numeric_profile
from prepforge.plans.prepare import FITTERS, missing_cells, run_stages, write_counted
from prepforge.plans.strategies import STAGES, StrategyMap, table_wide_strategy

TABLE_WIDE = {"reduction": ("pca", "select_k_best", "none"), "sampling": ("smote", "oversample", "undersample", "none")}

LOG_SCHEMA = (
    "stage string, position int, status string, reason string, applied int, ignored int, "
    "rows_before bigint, columns_before int, rows_after bigint, columns_after int"
)


def skip_reason(stage: str, df: DataFrame, entries: StrategyMap | None, objective: str, missing: int, numeric: dict | None) -> str | None:
    """Why ``stage`` has nothing to do on ``df``, or None."""
    if not entries:
        return "No strategy given"
    if stage == "imputation" and not missing:
        return "No missing values in dataset"
    if stage == "outliers" and not any(r["iqr_outliers"] for r in numeric.values()):
        return "No outliers detected"
    if stage == "encoding" and not columns_of_kind(df, CATEGORICAL):
        return "No categorical columns found"
    if stage == "scaling" and not columns_of_kind(df, NUMERICAL):
        return "No numerical columns found"
    if stage == "sampling" and "regression" in (objective or "").lower():
        return "Regression task — sampling not needed"
    return None


def _table_wide(stage: str, df: DataFrame, strategy: str, objective: str, target: str | None, key_cols: list[str]) -> DataFrame | None:
    """``df`` reduced or balanced; None if the strategy is unknown or lacks its target."""
    if strategy not in TABLE_WIDE[stage] or (strategy != "none" and target not in df.columns):
        return None
    features = [c for c in columns_of_kind(df, NUMERICAL) if c != target and c not in key_cols]
    if strategy == "none":
        return df
    if stage == "reduction":
        return reduce.fit_reduction(df, strategy, features, target, "regression" in (objective or "").lower()).apply(df)
    if strategy == "smote":
        return balance.smote(df, target, features, keep=key_cols)
    return (balance.oversample if strategy == "oversample" else balance.undersample)(df, target)


def run_logged(df: DataFrame, maps: dict[str, StrategyMap], objective: str, target: str | None, key_cols: list[str], out_dir: str) -> tuple[DataFrame, list[tuple]]:
    """Apply ``maps`` stage by stage; returns the table and one ``LOG_SCHEMA`` row per stage."""
    current, rows, log = df, df.count(), []
    missing = missing_cells(df) if maps.get("imputation") else 0
    for position, stage in enumerate(STAGES, 1):
        entries = maps.get(stage)
        numeric = {r["column"]: r for r in numeric_profile(current).collect()} if entries and stage == "outliers" else None
        reason = skip_reason(stage, current, entries, objective, missing, numeric)
        before, applied = (rows, len(current.columns)), 0
        if reason is None and stage in FITTERS:
            run = run_stages(current, {stage: entries}, out_dir, (stage,), rows, numeric)
            applied, current, rows = len(run.runs[0].model.applied()), run.output, run.runs[0].rows_after
        elif reason is None:
            changed = _table_wide(stage, current, table_wide_strategy(entries), objective, target, key_cols)
            if changed is not None:
                current, rows, _ = write_counted(changed, f"{out_dir}/{stage}")
                applied = 1
        log.append((stage, position, "skipped" if reason else "completed", reason, applied, len(entries or []) - applied, *before, rows, len(current.columns)))
    return current, log
