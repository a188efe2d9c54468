"""Intermediate tables in the shared folder, and components of a link graph."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepforge.session import run_dir

#: With this setting, Spark deletes the shuffle files of a query when it ends, not when the driver next frees memory.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage at a copy that every executor can reach, so a lost executor
    repeats one step only, and gives the planner the table's true size.
    """
    path = path or run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_lean(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Like ``stored``; the disk that shuffles on the way to ``df`` took is free once it is written."""
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES)
    conf.set(FREE_SHUFFLES, "true")
    try:
        return stored(df, name, path)
    finally:
        conf.set(FREE_SHUFFLES, before)


@contextmanager
def passing(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` as ``stored_lean`` keeps it, for this block only: its files give way to an empty table afterwards."""
    spark = df.sparkSession
    path = run_dir(spark, name)
    try:
        yield stored_lean(df, name, path)
    finally:
        spark.createDataFrame([], df.schema).write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _pull_to_minimum(edges: DataFrame) -> DataFrame:
    """Large star: every node's larger neighbours are tied to its smallest one."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _tie_smaller(edges: DataFrame) -> DataFrame:
    """Small star: every node and its smaller neighbours are tied to the smallest one."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def components(links: DataFrame, name: str = "components") -> DataFrame:
    """Connected components of undirected ``links`` (a, b).

    Returns (node, component) for each node that has a link to another one; component
    is the smallest node reachable. Alternates large-star and small-star steps until
    the links form stars; nodes with very many links are only ever aggregated or
    joined, never gathered. Null ends and self-links are ignored; no links give an
    empty table.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), name
    )
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = state
        edges = stored(_tie_smaller(_pull_to_minimum(edges)), name)
