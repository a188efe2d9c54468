"""Categorical encoding: onehot, label, frequency, drop, keep.

- ``label``: the value's 0-based rank among the column's distinct non-null values in
  code-point order (Spark's binary string order); missing stays missing.
- ``frequency``: the value's share of the non-missing rows.
- ``onehot``: one 0/1 int column ``{column}_{value}`` per distinct value, sorted and
  appended after the other columns; a missing value gives all zeros. Its width is
  capped (``max_onehot``) with a clear error, because it widens the schema.
- ``drop`` removes the column after all other entries; ``keep`` does nothing.

Value counts for every encoded column come from one grouping over the long form
``(column, value)``. Small vocabularies become literal maps inside the projection;
large ones stay DataFrames, ranked without a single-task window, written to Parquet
and joined.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepforge.functions.columns import col, string_long
from prepforge.functions.ranking import rank_sorted
from prepforge.operators.base import APPLIED, StageModel, entries_from
from prepforge.session import run_dir

MENU = {"onehot", "label", "frequency", "drop", "keep"}
LITERAL_LIMIT = 1000


def _literal_map(pairs) -> F.Column:
    flat = []
    for k, v in pairs:
        flat.extend([F.lit(k), F.lit(v)])
    return F.create_map(*flat)


def onehot_names(column: str, values: list[str], taken: set[str]) -> list[str]:
    """``{column}_{value}`` names, with a suffix where Spark's case-insensitive names collide."""
    names = []
    for v in values:
        base = f"{column}_{v}"
        name, k = base, 2
        while name.lower() in taken:
            name = f"{base}_{k}"
            k += 1
        taken.add(name.lower())
        names.append(name)
    return names


class EncodingModel(StageModel):
    stage = "encoding"

    def apply(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        drops, appended = [], []
        for e in self.applied():
            c, s, p = e.column, e.strategy, e.params
            if c not in df.columns or s == "keep":
                continue
            if s == "drop":
                drops.append(c)
            elif s == "onehot":
                x = col(c).cast("string")
                for name, v in zip(p["names"], p["values"]):
                    appended.append((name, F.coalesce((x == F.lit(v)).cast("int"), F.lit(0))))
                drops.append(c)
            elif s in ("label", "frequency"):
                out_type = "int" if s == "label" else "double"
                unseen = F.when(col(c).isNotNull(), F.lit(p.get("unseen"))).cast(out_type)
                if "map" in p:
                    df = df.withColumn(c, F.coalesce(_literal_map(p["map"])[col(c).cast("string")].cast(out_type), unseen))
                else:
                    vocab = spark.read.parquet(p["vocab_path"]).select(
                        F.col("value").alias("_v"), F.col("code").cast(out_type).alias("_code")
                    )
                    order = df.columns
                    joined = df.join(vocab, col(c).cast("string") == F.col("_v"), "left")
                    df = joined.select(*[F.coalesce("_code", unseen).alias(x) if x == c else col(x) for x in order])
        if appended:
            df = df.select("*", *[expr.alias(name) for name, expr in appended])
        return df.drop(*[d for d in drops if d in df.columns])


def fit_encoding(df: DataFrame, strategies, store_dir: str | None = None, unseen: float | None = None) -> EncodingModel:
    """Fit an encoding map on ``df``; vocabularies of every encoded column in one grouping.

    ``unseen`` is the frequency of a text that ``df`` does not have; null unless given.
    """
    entries = entries_from(strategies, df.columns, MENU)
    active = [e for e in entries if e.status == APPLIED and e.strategy in ("onehot", "label", "frequency")]
    if not active:
        return EncodingModel(entries)
    cols = sorted({e.column for e in active})
    counts = string_long(df, cols).groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
    sizes = {r["column"]: (r["d"], r["n"]) for r in counts.groupBy("column").agg(F.count(F.lit(1)).alias("d"), F.sum("count").alias("n")).collect()}
    wide = {e.column for e in active if e.strategy == "onehot"}
    small = [c for c in cols if c in wide or sizes.get(c, (0, 0))[0] <= LITERAL_LIMIT]
    vocab = {}
    if small:
        for r in counts.where(F.col("column").isin(small)).collect():
            vocab.setdefault(r["column"], []).append((r["value"], r["count"]))
    taken = {c.lower() for c in df.columns}
    spark = df.sparkSession
    for e in active:
        c = e.column
        d, n = sizes.get(c, (0, 0))
        if e.strategy == "onehot":
            values = sorted(v for v, _ in vocab.get(c, []))
            e.params.update(values=values, names=onehot_names(c, values, taken))
        elif c in vocab:
            pairs = sorted(vocab[c])
            if e.strategy == "label":
                e.params["map"] = [(v, i) for i, (v, _) in enumerate(pairs)]
            else:
                e.params["map"] = [(v, cnt / n) for v, cnt in pairs]
        else:
            one = counts.where(F.col("column") == c)
            if e.strategy == "label":
                table = rank_sorted(one.select("value"), "value").select("value", F.col("_rank").alias("code"))
            else:
                table = one.select("value", (F.col("count") / F.lit(float(n))).alias("code"))
            path = f"{store_dir or run_dir(spark, 'vocabularies')}/{uuid.uuid4().hex}"
            table.write.mode("overwrite").parquet(path)
            e.params["vocab_path"] = path
        e.params["distinct"] = int(d)
        if e.strategy == "frequency" and unseen is not None:
            e.params["unseen"] = unseen
    return EncodingModel(entries)


def encode(df: DataFrame, strategies) -> DataFrame:
    """Fit and apply an encoding map in one call."""
    return fit_encoding(df, strategies).apply(df)
