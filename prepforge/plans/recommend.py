"""Deterministic strategy recommendations from profile statistics.

A :class:`TableProfile` is computed once per table on Spark (a handful of
aggregations over the long form); it holds one row of statistics per column, so it
is bounded by the schema width. Every rule table then runs over that profile: the
first matching rule wins, and the result is a ``(column, ..., strategy)`` table a
user can edit and feed back as a strategy map. Thresholds are module constants.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from prepforge.functions.columns import NUMERICAL, col, columns_of_kind, is_id_like, kind_of, string_columns
from prepforge.operators.balance import class_extremes
from prepforge.operators.column_profile import numeric_columns_profile
from prepforge.operators.profile import distinct_counts, missing_profile, target_candidates
from prepforge.operators.reduce import pairwise_correlations

MOSTLY_MISSING_PCT = 60.0
FEW_MISSING_PCT = 0.1
MANY_MISSING_PCT = 20.0
SKEW_LIMIT = 1.0
MANY_OUTLIERS_PCT = 20.0
FEW_OUTLIERS_PCT = 2.0
WIDE_VOCABULARY = 20
ID_LIKE_SHARE = 0.5
MIN_COLUMNS_FOR_REDUCTION = 15
MIN_COLUMNS_FOR_STAGE = 10
CORRELATION_LIMIT = 0.8
IMBALANCE_LIMIT = 1.5
LARGE_MINORITY = 100_000
SMALL_TABLE = 500
TINY_MINORITY = 5


class TableProfile:
    """The statistics every rule needs, measured once: rows, missing values per
    column, numeric moments/quartiles/outliers, exact distinct counts of string
    columns, and target candidates.

    After a stage, :meth:`after` measures again only the columns that it changed.
    """

    def __init__(self, df: DataFrame, earlier: TableProfile | None = None, kept: list[str] | tuple = ()):
        self.df = df
        self.columns = df.columns
        self.kinds = {f.name: kind_of(f.dataType) for f in df.schema.fields}
        new = df.select(*[col(c) for c in df.columns if c not in kept])
        miss = missing_profile(new, include_complete=True).collect() if new.columns else []
        self.rows = int(miss[0]["rows"]) if miss else earlier.rows if earlier else df.count()
        nums, strs = columns_of_kind(new, NUMERICAL), string_columns(new)
        numeric = numeric_columns_profile(new, nums, self.rows) if nums else []
        strings = distinct_counts(new, strs).collect() if strs else []
        carried = lambda name: {c: r for c, r in getattr(earlier, name).items() if c in kept} if earlier else {}
        self.missing = carried("missing") | {r["column"]: r for r in miss}
        self.numeric = carried("numeric") | {r["column"]: r for r in numeric}
        self.strings = carried("strings") | {r["column"]: r for r in strings}
        self._candidates = None

    def after(self, df: DataFrame, changed: set[str], rows: int) -> TableProfile:
        """The profile of ``df``, this table after a stage that changed the values of
        ``changed``. If it has other ``rows`` than before, all columns are measured."""
        same = [c for c in df.columns if c in self.kinds and c not in changed] if rows == self.rows else []
        return TableProfile(df, self, same)

    def position(self, name: str) -> int:
        return self.columns.index(name) + 1

    def candidates(self) -> list[tuple[int, str, str]]:
        if self._candidates is None:
            self._candidates = sorted((r["position"], r["column"], r["kind"]) for r in target_candidates(self.df).collect())
        return self._candidates

    def has_missing(self) -> bool:
        return any(r["missing_count"] > 0 for r in self.missing.values())

    def has_outliers(self) -> bool:
        return any((r["iqr_outliers"] or 0) > 0 for r in self.numeric.values())


def _profile(df: DataFrame, profile: TableProfile | None) -> TableProfile:
    return profile if profile is not None else TableProfile(df)


def imputation_rule(column: str, kind: str, pct: float, skew, outliers, target) -> tuple[str, str]:
    if column == target:
        return "drop_rows", "target"
    if pct > MOSTLY_MISSING_PCT:
        return "drop_column", "mostly_missing"
    if pct < FEW_MISSING_PCT:
        return "drop_rows", "few_missing"
    if kind == NUMERICAL and ((skew is not None and abs(skew) > SKEW_LIMIT) or (outliers or 0) > 0):
        return "median", "skewed"
    if kind == NUMERICAL:
        return "mean", "numeric"
    if pct > MANY_MISSING_PCT:
        return "constant", "many_missing"
    return "mode", "categorical"


def imputation_rows(p: TableProfile, target: str | None = None) -> list[tuple]:
    rows = []
    for c in p.columns:
        m = p.missing[c]
        if m["missing_count"] == 0:
            continue
        pct = float(m["missing_pct"])
        num = p.numeric.get(c)
        strategy, reason = imputation_rule(c, p.kinds[c], pct, num["skew"] if num else None, num["iqr_outliers"] if num else None, target)
        rows.append((c, p.position(c), pct, strategy, reason))
    return rows


def recommend_imputation(df: DataFrame, target: str | None = None, profile: TableProfile | None = None) -> DataFrame:
    """``(column, position, missing_pct, strategy, reason)`` for each column with missing values."""
    rows = imputation_rows(_profile(df, profile), target)
    return df.sparkSession.createDataFrame(rows, "column string, position int, missing_pct double, strategy string, reason string")


def outlier_rule(column: str, pct: float, iqr: float, skew, target, key_cols) -> str:
    if is_id_like(column, key_cols) or column == target or iqr == 0:
        return "keep"
    if pct > MANY_OUTLIERS_PCT:
        return "winsorize"
    if skew is not None and skew > SKEW_LIMIT:
        return "log_transform"
    if pct < FEW_OUTLIERS_PCT:
        return "drop_rows"
    return "winsorize"


def outlier_rows(p: TableProfile, target: str | None = None, key_cols=()) -> list[tuple]:
    rows = []
    for c in p.columns:
        r = p.numeric.get(c)
        if r is None or not r["iqr_outliers"]:
            continue
        pct = 100.0 * r["iqr_outliers"] / r["n"]
        rows.append((c, p.position(c), int(r["iqr_outliers"]), pct, outlier_rule(c, pct, r["q3"] - r["q1"], r["skew"], target, key_cols)))
    return rows


def recommend_outliers(df: DataFrame, target: str | None = None, key_cols=(), profile: TableProfile | None = None) -> DataFrame:
    """``(column, position, outliers, outlier_pct, strategy)`` for numeric columns with IQR outliers."""
    rows = outlier_rows(_profile(df, profile), target, key_cols)
    return df.sparkSession.createDataFrame(rows, "column string, position int, outliers long, outlier_pct double, strategy string")


def encoding_rule(column: str, distinct: int, present: int, target, key_cols) -> str:
    if column in key_cols:
        return "keep"
    if column == target or distinct <= 2:
        return "label"
    if distinct > WIDE_VOCABULARY and present and distinct / present > ID_LIKE_SHARE:
        return "drop"
    if distinct > WIDE_VOCABULARY:
        return "frequency"
    return "onehot"


def encoding_rows(p: TableProfile, target: str | None = None, key_cols=()) -> list[tuple]:
    rows = []
    for c in p.columns:
        r = p.strings.get(c)
        if r is None:
            continue
        d = int(r["distinct_count"])
        present = p.rows - int(r["missing_count"])
        rows.append((c, p.position(c), d, encoding_rule(c, d, present, target, key_cols)))
    return rows


def recommend_encoding(df: DataFrame, target: str | None = None, key_cols=(), profile: TableProfile | None = None) -> DataFrame:
    """``(column, position, distinct_count, strategy)`` for each string column."""
    rows = encoding_rows(_profile(df, profile), target, key_cols)
    return df.sparkSession.createDataFrame(rows, "column string, position int, distinct_count long, strategy string")


def scaling_rule(column: str, stats, objective: str, target, key_cols) -> str:
    only_01 = stats["n"] > 0 and stats["non_binary"] == 0
    if is_id_like(column, key_cols) or column == target or only_01:
        return "keep"
    if (stats["iqr_outliers"] or 0) > 0:
        return "robust_scaler"
    if stats["skew"] is not None and stats["skew"] > SKEW_LIMIT:
        return "log_transform"
    classification = "classification" in (objective or "").lower()
    if not classification and stats["min"] is not None and stats["min"] >= 0 and stats["kurtosis"] is not None and stats["kurtosis"] < -1:
        return "minmax_scaler"
    return "standard_scaler"


def scaling_rows(p: TableProfile, objective: str = "", target: str | None = None, key_cols=()) -> list[tuple]:
    return [(c, p.position(c), scaling_rule(c, p.numeric[c], objective, target, key_cols)) for c in p.columns if c in p.numeric]


def recommend_scaling(df: DataFrame, objective: str = "", target: str | None = None, key_cols=(), profile: TableProfile | None = None) -> DataFrame:
    """``(column, position, strategy)`` for each numeric column."""
    rows = scaling_rows(_profile(df, profile), objective, target, key_cols)
    return df.sparkSession.createDataFrame(rows, "column string, position int, strategy string")


def correlated_features(df: DataFrame, features: list[str], limit: float = CORRELATION_LIMIT) -> int:
    """Number of features having another feature with |Pearson r| > ``limit``, r over
    the rows where both are present (pairwise masked Gram sums, two passes)."""
    if len(features) < 2:
        return 0
    r = np.abs(pairwise_correlations(df, features))
    np.fill_diagonal(r, np.nan)
    with np.errstate(invalid="ignore"):
        return int(np.sum(np.nanmax(np.where(np.isnan(r), -1.0, r), axis=1) > limit))


def reduction_rule(columns: int, features: int, correlated: int, has_target: bool) -> str:
    if columns < MIN_COLUMNS_FOR_REDUCTION:
        return "none"
    return "pca" if (features and correlated >= features / 2) or not has_target else "select_k_best"


def recommend_reduction(df: DataFrame, target: str | None = None, key_cols=()) -> DataFrame:
    """One row ``(columns, features, correlated, strategy)``."""
    features = [c for c in columns_of_kind(df, NUMERICAL) if c != target and c not in key_cols]
    columns = len(df.columns)
    correlated = correlated_features(df, features)
    strategy = reduction_rule(columns, len(features), correlated, target in df.columns)
    return df.sparkSession.createDataFrame(
        [(columns, len(features), correlated, strategy)], "columns int, features int, correlated int, strategy string"
    )


def sampling_rule(rows: int, minority, ratio, objective: str, unusable: bool) -> str:
    if "regression" in (objective or "").lower() or ratio is None or ratio <= IMBALANCE_LIMIT:
        return "none"
    if minority >= LARGE_MINORITY:
        return "undersample"
    if rows < SMALL_TABLE and (minority <= TINY_MINORITY or unusable):
        return "oversample"
    return "smote"


def recommend_sampling(df: DataFrame, target: str | None, objective: str = "", key_cols=()) -> DataFrame:
    """One row ``(rows, minority_count, majority_count, ratio, strategy)``."""
    rows = df.count()
    found = class_extremes(df, target) if target and target in df.columns else None
    mn = mx = ratio = None
    if found:
        (_, mn), (_, mx), _ = found
        ratio = round(mx / mn, 2)
    others = [f for f in df.schema.fields if f.name != target and f.name not in key_cols]
    unusable = any(kind_of(f.dataType) != NUMERICAL for f in others)
    strategy = sampling_rule(rows, mn, ratio, objective, unusable)
    return df.sparkSession.createDataFrame(
        [(rows, mn, mx, ratio, strategy)], "rows long, minority_count long, majority_count long, ratio double, strategy string"
    )


def infer_target(
    df: DataFrame, objective: str, given: str | None = None, profile: TableProfile | None = None, exclude=()
) -> tuple[str | None, str]:
    """Choose the target column and the rule that chose it: given, classification,
    regression, candidate or last. A rule that finds no column passes to the next.
    Columns in ``exclude`` (identifiers) are never inferred as the target."""
    if given is not None and given in df.columns:
        return given, "given"
    text = (objective or "").lower()
    if profile is not None:
        cands = profile.candidates()
    else:
        cands = sorted((r["position"], r["column"], r["kind"]) for r in target_candidates(df).collect())
    cands = [c for c in cands if c[1] not in exclude]
    if "classification" in text:
        binary = [c for _, c, k in cands if k == "binary"]
        if binary:
            return binary[0], "classification"
    if "regression" in text:
        nums = [f.name for f in df.schema.fields if kind_of(f.dataType) == NUMERICAL and f.name not in exclude]
        if nums:
            return nums[-1], "regression"
    if cands:
        return cands[0][1], "candidate"
    rest = [c for c in df.columns if c not in exclude]
    if rest:
        return rest[-1], "last"
    return None, "none"


def stages_needed(df: DataFrame, objective: str, target: str | None, key_cols=(), profile: TableProfile | None = None) -> list[tuple[str, int, bool]]:
    """``[(stage, position, needed)]`` for the seven stages, in order."""
    p = _profile(df, profile)
    nums = [c for c in p.columns if p.kinds[c] == NUMERICAL]
    sca = any(c != target and c not in key_cols for c in nums)
    samp = False
    if "regression" not in (objective or "").lower() and target and target in df.columns:
        found = class_extremes(df, target)
        if found:
            (_, mn), (_, mx), _ = found
            samp = round(mx / mn, 2) > IMBALANCE_LIMIT
    flags = [True, p.has_missing(), p.has_outliers(), bool(p.strings), sca, len(p.columns) >= MIN_COLUMNS_FOR_STAGE, samp]
    names = ["profiling", "imputation", "outliers", "encoding", "scaling", "reduction", "sampling"]
    return [(n, i + 1, f) for i, (n, f) in enumerate(zip(names, flags))]
