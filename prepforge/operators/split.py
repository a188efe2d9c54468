"""Random parts of a table for training, validation and test."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepforge.functions.columns import col
from prepforge.functions.ranking import number_by_hash
from prepforge.session import stored

SHARES = {"validation": 15, "test": 15}


def stratified_split(
    df: DataFrame, key: str, target: str, shares: Mapping[str, int] = SHARES, rest: str = "train", seed: int = 42, part_col: str = "part"
) -> DataFrame:
    """Add ``part_col``: the part of each row, drawn per distinct ``key`` within its class of ``target``.

    Of a class with n keys, each part of ``shares`` gets floor(n * percent / 100) and
    ``rest`` the others, so classes keep their shares and all rows of a key stay
    together. A key whose rows differ in ``target`` counts to the least of its classes; a
    missing class is one of its own, a null key counts as a key. The draw depends on the
    seed and the keys only.
    """
    keys = df.groupBy(col(key).alias("_key")).agg(F.min(col(target)).cast("string").alias("_target"))
    keys = stored(keys.select("_key", F.coalesce("_target", F.lit("")).alias("_class"), F.col("_target").isNull().alias("_none")), "split-keys")
    sizes = keys.groupBy("_class", "_none").agg(F.count("*").alias("_n"))
    ranked = number_by_hash(keys, seed, group_cols=["_class", "_none"]).join(sizes, ["_class", "_none"])
    part, taken = F.lit(None).cast("string"), F.lit(0)
    for name, percent in shares.items():
        taken = taken + F.floor(F.col("_n") * percent / 100)
        part = F.coalesce(part, F.when(F.col("_rank") < taken, name))
    drawn = ranked.select("_key", F.coalesce(part, F.lit(rest)).alias("_part"))
    kept = [col(c) for c in df.columns if c != part_col]
    return df.join(drawn, col(key).eqNullSafe(F.col("_key"))).select(*kept, F.col("_part").alias(part_col))
