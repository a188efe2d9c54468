"""Column kinds, safe name quoting and missing-value tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERICAL = "numerical"
CATEGORICAL = "categorical"
OTHER = "other"


def col(name: str) -> Column:
    """A column reference that survives spaces, dots and backticks in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def kind_of(dtype: T.DataType) -> str:
    """numerical for integer, decimal and floating types; categorical for strings; other."""
    if isinstance(dtype, T.NumericType):
        return NUMERICAL
    if isinstance(dtype, T.StringType):
        return CATEGORICAL
    return OTHER


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def columns_of_kind(df: DataFrame, kind: str) -> list[str]:
    return [f.name for f in df.schema.fields if kind_of(f.dataType) == kind]


def numeric_columns(df: DataFrame) -> list[str]:
    return columns_of_kind(df, NUMERICAL)


def string_columns(df: DataFrame) -> list[str]:
    return columns_of_kind(df, CATEGORICAL)


def dtype_of(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def is_missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN in a floating column."""
    c = col(name)
    if is_floating(dtype_of(df, name)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def as_double(df: DataFrame, name: str) -> Column:
    """The column as a double, with NaN turned into null."""
    c = col(name)
    if is_floating(dtype_of(df, name)):
        return F.when(F.isnan(c), F.lit(None)).otherwise(c.cast("double"))
    return c.cast("double")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN into null in every floating column, once, on entry to a stage."""
    exprs = []
    for f in df.schema.fields:
        c = col(f.name)
        if is_floating(f.dataType):
            exprs.append(F.when(F.isnan(c), F.lit(None).cast(f.dataType)).otherwise(c).alias(f.name))
        else:
            exprs.append(c)
    return df.select(*exprs)


def numeric_long(df: DataFrame, names: list[str], keys: list[str] | tuple = (), keep_null: bool = False) -> DataFrame:
    """Long form ``(*keys, column, position, value)`` of numeric columns as doubles.

    Only non-missing values are kept unless ``keep_null`` (then a missing value, NaN
    included, is a null ``value``). ``position`` is the column's place in ``names``
    (from 1), so results can be put back in column order.
    """
    if not names:
        raise ValueError("numeric_long needs at least one column")
    items = [
        F.struct(F.lit(n).alias("column"), F.lit(i + 1).alias("position"), as_double(df, n).alias("value"))
        for i, n in enumerate(names)
    ]
    out = df.select(*[col(k) for k in keys], F.explode(F.array(*items)).alias("_item"))
    out = out.select(*[col(k) for k in keys], "_item.column", "_item.position", "_item.value")
    return out if keep_null else out.where(F.col("value").isNotNull())


def string_long(df: DataFrame, names: list[str], keys: list[str] | tuple = (), keep_null: bool = False) -> DataFrame:
    """Long form ``(*keys, column, position, value)`` of string columns."""
    if not names:
        raise ValueError("string_long needs at least one column")
    items = [
        F.struct(F.lit(n).alias("column"), F.lit(i + 1).alias("position"), col(n).cast("string").alias("value"))
        for i, n in enumerate(names)
    ]
    out = df.select(*[col(k) for k in keys], F.explode(F.array(*items)).alias("_item"))
    out = out.select(*[col(k) for k in keys], "_item.column", "_item.position", "_item.value")
    return out if keep_null else out.where(F.col("value").isNotNull())


def cardinality_class(distinct: Column) -> Column:
    """binary if at most 2 values, low if at most 10, medium if at most 50, else high."""
    return (
        F.when(distinct <= 2, "binary")
        .when(distinct <= 10, "low")
        .when(distinct <= 50, "medium")
        .otherwise("high")
    )


def is_id_like(name: str, key_cols: list[str] | tuple = ()) -> bool:
    """Passed in ``key_cols``, or named ``id``, ``*_id``, ``*Id`` or ``*key``."""
    return name in key_cols or name == "id" or name.endswith("_id") or name.endswith("Id") or name.endswith("key")
