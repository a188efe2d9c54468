"""Seeded hashing, distributed row numbering and top-k per group.

None of these sends a whole group to one task:

- :func:`number_by_hash` gives rows a seeded random order inside each group by hash
  buckets: rows are counted per (group, bucket), the small count table gives each
  bucket its offset, and rows are only ranked inside their bucket.
- :func:`top_k` ranks inside hash-salted sub-groups first and only the survivors of
  every sub-group inside the group.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from prepforge.functions.columns import col
from prepforge.session import run_dir, stored

ROWS_PER_BUCKET = 65_536
MAX_BUCKET_BITS = 24
#: Copies of a row that one task writes out.
COPIES_TOGETHER = 65_536


def row_hash(df: DataFrame, seed: int) -> Column:
    """A 64-bit hash of the row's values and ``seed``; equal rows hash equally.

    The hash skips nulls, so each column also says whether it is null.
    """
    return F.xxhash64(F.lit(int(seed)), *[x for n in df.columns for x in (col(n), col(n).isNull())])


def bucket_bits(rows: int) -> int:
    return min(MAX_BUCKET_BITS, max(1, math.ceil(math.log2(max(rows, 1) / ROWS_PER_BUCKET))))


DIGEST = ["_digest1", "_digest2"]


def with_digest(df: DataFrame) -> DataFrame:
    """``df`` with a 128-bit digest of each row."""
    return df.select("*", *[row_hash(df, seed).alias(name) for seed, name in enumerate(DIGEST, 1)])


def repeated_digests(df: DataFrame) -> tuple[DataFrame, int]:
    """The digests that more than one row has, and the number of rows.

    Only digests are shuffled, so this costs the same for narrow and wide rows.
    """
    seen = Observation()
    groups = with_digest(df).groupBy(*DIGEST).agg(F.count(F.lit(1)).alias("_n")).observe(seen, F.sum("_n").alias("rows"))
    repeated = stored(groups.where("_n > 1").select(*DIGEST), "repeated-rows")
    return repeated, int(seen.get.get("rows") or 0)


def _numbered_copies(df: DataFrame) -> DataFrame:
    """The rows of ``df`` with ``_copy``, which tells equal rows apart.

    Rows whose digest is their own pass through. The others are grouped as a whole,
    counted and written out again in blocks, so that one row which is repeated very often
    is spread over many tasks.
    """
    repeated, _ = repeated_digests(df)
    rows = with_digest(df)
    alone = rows.join(repeated, DIGEST, "left_anti").select(*[col(c) for c in df.columns], F.lit(0).cast("bigint").alias("_copy"))
    again = rows.join(repeated, DIGEST, "left_semi")
    counted = again.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    blocks = counted.withColumn("_block", F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / COPIES_TOGETHER))))
    spread = blocks.repartition(row_hash(df, 0), F.col("_block"))
    first = F.col("_block") * COPIES_TOGETHER
    copies = F.explode(F.sequence(first, F.least(first + COPIES_TOGETHER, F.col("_n")) - 1))
    return alone.unionByName(spread.withColumn("_copy", copies).drop("_n", "_block"))


def number_by_hash(
    df: DataFrame,
    seed: int,
    group_cols: list[str] | tuple = (),
    largest_group: int | None = None,
    rank_col: str = "_rank",
    below: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: 0-based place of each row in a seeded random order per group.

    The order depends only on the seed and the row values, not on partitioning or
    file order. Copies of a row are placed independently. ``largest_group`` (rows in
    the biggest group) sizes the buckets; it is counted when not given. With ``below``,
    only rows with a smaller rank are returned, and buckets behind it are never sorted.
    """
    group_cols = list(group_cols)
    if largest_group is None:
        if group_cols:
            largest_group = df.groupBy(*[col(g) for g in group_cols]).count().agg(F.max("count")).first()[0] or 0
        else:
            largest_group = df.count()
    bits = bucket_bits(int(largest_group))
    draw = lambda s: F.xxhash64(row_hash(df, s), F.col("_copy"))
    with_h = _numbered_copies(df).withColumn("_h", draw(seed)).withColumn("_h2", draw(seed + 7919))
    with_h = stored(with_h.withColumn("_bucket", F.shiftrightunsigned(F.col("_h"), 64 - bits)), "hashed-rows")
    gcols = [col(g) for g in group_cols]
    counts = with_h.groupBy(*gcols, "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    before = Window.partitionBy(*gcols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_boff", F.coalesce(F.sum("_bn").over(before), F.lit(0))).drop("_bn")
    if below is not None:
        offsets = offsets.where(F.col("_boff") < below)
    inner = Window.partitionBy(*gcols, F.col("_bucket")).orderBy(
        F.col("_h").bitwiseXOR(F.lit(-(2**63))), F.col("_h2")
    )
    ranked = with_h.join(offsets, on=[*group_cols, "_bucket"]).withColumn(
        rank_col, F.col("_boff") + F.row_number().over(inner) - 1
    )
    ranked = ranked.select(*[col(c) for c in df.columns], rank_col)
    return ranked if below is None else ranked.where(F.col(rank_col) < below)


def top_k(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    salt_col: str,
    salt_buckets: int = 64,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, ranked 1..k.

    ``salt_col`` spreads a group over ``salt_buckets`` sub-groups for the first round,
    so a group with many rows (a wide vocabulary) is ranked by many tasks.
    """
    gcols = [col(g) for g in group_cols]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(col(salt_col)), F.lit(salt_buckets)))
    first = Window.partitionBy(*gcols, F.col("_salt")).orderBy(*order)
    survivors = salted.withColumn("_r1", F.row_number().over(first)).where(F.col("_r1") <= k).drop("_r1", "_salt")
    final = Window.partitionBy(*gcols).orderBy(*order)
    return survivors.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)


def draw_with_replacement(spark, pool_sizes: DataFrame, seed: int) -> DataFrame:
    """Random draws with replacement from numbered pools.

    ``pool_sizes`` has ``(pool, size, draws)``: draw ``draws`` times uniformly from
    ranks ``0 .. size - 1`` of each pool. Returns ``(pool, _rank, times)``: how often
    each rank was drawn. The draws are generated on the executors from ``spark.range``.
    """
    rows = pool_sizes.where(F.col("draws") > 0).collect()
    out = None
    for r in rows:
        ids = spark.range(int(r["draws"]))
        picks = ids.select(
            F.lit(r["pool"]).alias("pool"),
            F.pmod(F.xxhash64(F.lit(int(seed)), F.lit(str(r["pool"])), F.col("id")), F.lit(int(r["size"]))).alias("_rank"),
        )
        counted = picks.groupBy("pool", "_rank").agg(F.count(F.lit(1)).alias("times"))
        out = counted if out is None else out.unionByName(counted)
    if out is None:
        return spark.createDataFrame([], "pool string, _rank bigint, times bigint")
    return out


def rank_sorted(df: DataFrame, order_col: str, group_cols: list[str] | tuple = (), rank_col: str = "_rank") -> DataFrame:
    """0-based rank of each row in ``order_col`` order (per group), without a
    single-task window.

    Rows are range partitioned on (group, order column) and written with their
    partition, as a second partitioning could draw other bounds. Each partition's row
    count per group gives its offset, and rows are numbered only inside their
    partition. The offset table has one row per (partition, group).
    """
    spark = df.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    gcols = [col(g) for g in group_cols]
    path = run_dir(spark, "ranges")
    df.repartitionByRange(parts, *gcols, col(order_col)).withColumn("_pid", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    sizes = ranged.groupBy("_pid", *gcols).agg(F.count(F.lit(1)).alias("_pn"))
    before = Window.partitionBy(*gcols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_pn").over(before), F.lit(0))).drop("_pn")
    inner = Window.partitionBy("_pid", *gcols).orderBy(col(order_col))
    joined = ranged.join(offsets, on=["_pid", *group_cols])
    out = joined.withColumn(rank_col, F.col("_off") + F.row_number().over(inner) - 1)
    return out.drop("_pid", "_off")
