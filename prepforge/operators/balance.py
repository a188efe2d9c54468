"""Class balancing: oversample, undersample, SMOTE, seeded shuffles and their variants.

Random choices come from seeded 64-bit hashes of the row values, so results do not
depend on partitioning or file order, and exact class sizes never need a window over
a whole class: rows are numbered inside hash buckets (see
:func:`prepforge.functions.ranking.number_by_hash`) and draws with replacement are
generated on the executors and joined to those numbers.

SMOTE finds exact same-class nearest neighbours without comparing all pairs, see
:mod:`prepforge.operators.neighbours`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepforge.functions.columns import as_double, col
from prepforge.functions.ranking import draw_with_replacement, number_by_hash
from prepforge.operators.neighbours import BLOCK_ROWS, nearest_neighbours
from prepforge.plans.prepare import write_and_read
from prepforge.session import run_dir

DEFAULT_SEED = 42


def class_counts(df: DataFrame, target: str) -> list[tuple]:
    """``[(class, count)]`` of the non-null target values (one row per class)."""
    rows = df.where(col(target).isNotNull()).groupBy(col(target).alias("c")).count().collect()
    return [(r["c"], int(r["count"])) for r in rows]


def class_extremes(df: DataFrame, target: str) -> tuple[tuple, tuple, int] | None:
    """(class, rows) of the smallest and of the largest class, and the number of classes;
    ties go to the smaller value. None without any class. Only these reach the driver, so
    a target with very many values does no harm."""
    counts = df.where(col(target).isNotNull()).groupBy(col(target).alias("c")).agg(F.count(F.lit(1)).alias("n"))
    least, most = F.min(F.struct("n", "c")).alias("least"), F.min(F.struct((-F.col("n")).alias("n"), "c")).alias("most")
    row = counts.agg(least, most, F.count(F.lit(1)).alias("classes")).first()
    if not row["classes"]:
        return None
    return (row["least"]["c"], row["least"]["n"]), (row["most"]["c"], -row["most"]["n"]), row["classes"]


def _draws(df: DataFrame, target: str, pools: dict, seed: int) -> DataFrame:
    """Rows drawn with replacement: ``pools`` maps a pool label to (filter, draws)."""
    spark = df.sparkSession
    out = None
    for label, (cond, draws) in pools.items():
        if draws <= 0:
            continue
        pool = df.where(cond)
        size = pool.count()
        if size == 0:
            continue
        numbered = number_by_hash(pool, seed, largest_group=size)
        sizes = spark.createDataFrame([(str(label), size, draws)], "pool string, size long, draws long")
        picks = draw_with_replacement(spark, sizes, seed).select("_rank", "times")
        drawn = numbered.join(picks, on="_rank").select(
            *[col(c) for c in df.columns], F.explode(F.sequence(F.lit(1), F.col("times"))).alias("_copy")
        )
        drawn = drawn.drop("_copy")
        out = drawn if out is None else out.unionByName(drawn)
    return out


def oversample(df: DataFrame, target: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Draw with replacement from the one smallest class until it matches the largest;
    every original row is kept (other classes and missing targets unchanged)."""
    found = class_extremes(df, target)
    if found is None or found[2] < 2:
        return df
    (s_val, s_n), (_, l_n), _ = found
    extra = _draws(df, target, {s_val: (col(target) == F.lit(s_val), l_n - s_n)}, seed)
    return df if extra is None else df.unionByName(extra)


def undersample(df: DataFrame, target: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Keep a seeded random subset of the one largest class, as large as the smallest
    class, without replacement; all other rows stay."""
    found = class_extremes(df, target)
    if found is None or found[2] < 2:
        return df
    (_, s_n), (l_val, l_n), _ = found
    is_l = col(target).isNotNull() & (col(target) == F.lit(l_val))
    rest = df.where(~is_l | col(target).isNull())
    kept = number_by_hash(df.where(is_l), seed, largest_group=l_n, below=s_n).drop("_rank")
    return rest.unionByName(kept)


def undersample_all(df: DataFrame, target: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Cut every class to the size of the smallest; rows with a missing target are dropped."""
    found = class_extremes(df, target)
    if found is None:
        return df.limit(0)
    (_, s_n), (_, l_n), _ = found
    present = df.where(col(target).isNotNull())
    return number_by_hash(present, seed, group_cols=[target], largest_group=l_n, below=s_n).drop("_rank")


def oversample_rest(df: DataFrame, target: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Keep the majority class and replace all other non-null classes by a
    majority-sized draw with replacement from their pooled rows."""
    found = class_extremes(df, target)
    if found is None:
        return df.limit(0)
    _, (m_val, m_n), _ = found
    is_m = col(target) == F.lit(m_val)
    majority = df.where(is_m)
    rest_cond = col(target).isNotNull() & ~is_m
    extra = _draws(df, target, {"rest": (rest_cond, m_n)}, seed)
    return majority if extra is None else majority.unionByName(extra)


def shuffle_rows(df: DataFrame, seed: int = DEFAULT_SEED, rank_col: str = "shuffle_rank") -> DataFrame:
    """Add ``rank_col``: each row's place (0 .. n-1) in a seeded random permutation."""
    return number_by_hash(df, seed, rank_col=rank_col).select(rank_col, *[col(c) for c in df.columns])


# --------------------------------------------------------------------------- SMOTE

def smote(
    df: DataFrame,
    target: str,
    features: list[str],
    k: int = 5,
    seed: int = DEFAULT_SEED,
    keep: list[str] = (),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Raise every class to the size of the largest with synthetic rows
    ``x + u * (y - x)``: x a random row of the class, y one of its ``k`` nearest
    same-class rows (Euclidean over the unscaled features), u in [0, 1).

    Output columns: ``keep`` (null on synthetic rows), the features as doubles, the
    target last. Every original row appears once.
    """
    base = df.select(*[col(c) for c in keep], *[as_double(df, f).alias(f) for f in features], col(target))
    present = base.where(col(target).isNotNull())
    counts = class_counts(present, target)
    if len(counts) < 2:
        return base
    l_n = max(n for _, n in counts)
    need = {c: l_n - n for c, n in counts if n < l_n}
    spark = df.sparkSession
    work = run_dir(spark, "smote")
    # rows usable as seeds and neighbours, written once so that every later plan
    # starts from a plain scan of (target, features)
    complete = write_and_read(
        present.dropna(subset=list(features)).select(col(target), *[col(f) for f in features]), f"{work}/complete"
    )
    numbered = number_by_hash(complete, seed, group_cols=[target], largest_group=l_n, rank_col="_rid_in")
    numbered = numbered.withColumn("_g", col(target).cast("string"))
    sizes = {r["_g"]: r["count"] for r in numbered.groupBy("_g").count().collect()}
    offset, offsets = 0, {}
    for g in sorted(sizes):
        offsets[g] = offset
        offset += sizes[g]
    off_df = df.sparkSession.createDataFrame(list(offsets.items()), "_g string, _off long")
    numbered = numbered.join(F.broadcast(off_df), on="_g").withColumn("_rid", F.col("_off") + F.col("_rid_in"))
    # materialise the numbered points as (group, id, vector): later plans start from
    # this short scan instead of re-deriving many aliased feature columns
    points = write_and_read(
        numbered.select("_g", "_rid", F.array(*[col(f) for f in features]).alias("_x")),
        f"{work}/points",
    )
    plan = [(str(c), sizes.get(str(c), 0), n) for c, n in need.items() if sizes.get(str(c), 0) > 0]
    if not plan:
        return base
    draws = None
    for g, size, n in plan:
        ids = spark.range(n).select(
            F.lit(g).alias("_g"),
            F.col("id").alias("_draw"),
            F.pmod(F.xxhash64(F.lit(seed), F.lit(g), F.col("id")), F.lit(size)).alias("_pick"),
            (F.pmod(F.xxhash64(F.lit(seed + 1), F.lit(g), F.col("id")), F.lit(1 << 30)) / float(1 << 30)).alias("_u"),
            F.pmod(F.xxhash64(F.lit(seed + 2), F.lit(g), F.col("id")), F.lit(max(1, min(k, size - 1)))).alias("_nn"),
        )
        draws = ids if draws is None else draws.unionByName(ids)
    draws = draws.join(F.broadcast(off_df), on="_g").withColumn("_rid", F.col("_off") + F.col("_pick")).drop("_off")
    seeds = draws.select("_g", "_rid").distinct()
    full = sorted(sizes.keys() - {g for g, _, _ in plan})
    nn = nearest_neighbours(points.where(~F.col("_g").isin(full)), seeds, len(features), k, "_g", block_rows)
    x = points.select("_rid", F.col("_x").alias("_xv"))
    y = points.select(F.col("_rid").alias("_nid"), F.col("_x").alias("_yv"))
    picked = draws.join(x, on="_rid").join(
        nn.select(F.col("_sid").alias("_rid"), "_nid", F.col("_nrank").alias("_nn")), on=["_rid", "_nn"], how="left"
    ).join(y, on="_nid", how="left")
    new_vec = F.when(
        F.col("_yv").isNull(), F.col("_xv")
    ).otherwise(F.zip_with("_xv", "_yv", lambda a, b: a + F.col("_u") * (b - a)))
    made = picked.select("_g", new_vec.alias("_v"))
    target_type = df.schema[target].dataType
    synth = made.select(
        *[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in keep],
        *[F.col("_v")[i].alias(f) for i, f in enumerate(features)],
        F.col("_g").cast(target_type).alias(target),
    )
    return base.unionByName(synth)
