"""Near-duplicate embeddings by cross-polytope hashing with verified pairs.

A vector is rotated by random signs and fast Hadamard transforms; the axis it then lies
closest to, with its sign, is its hash. Two rotations together name a bucket. A vector
also visits the buckets of its second-closest axes (multiprobe), in several independent
tables, so two vectors at cosine 0.93 in 64 dimensions miss each other in all tables
about once in 8,000 pairs. Vectors that share a bucket are compared in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepforge.llm.tables import components, stored

TABLES = 6
DEPTH = 2
PROBES = 2
BLOCK = 2048
SEED = 42
GROUP = ["label", "size", "bucket", "low", "high"]


def _hadamard(rows: np.ndarray) -> np.ndarray:
    width = 1
    while width < rows.shape[1]:
        pairs = rows.reshape(len(rows), -1, 2, width)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(rows), -1)
        width *= 2
    return rows


def bucket_codes(vectors: np.ndarray, tables: int = TABLES, depth: int = DEPTH) -> np.ndarray:
    """Buckets that each vector visits, as one row of ``tables * PROBES ** depth`` codes."""
    size = max(2, 1 << (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), size))
    padded[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng(SEED).choice([-1.0, 1.0], (tables, depth, 3, size))
    codes = []
    for table in range(tables):
        code = np.full((len(vectors), 1), table, np.int64)
        for level in range(depth):
            turned = padded
            for flip in signs[table, level]:
                turned = _hadamard(turned * flip)
            axis = np.argpartition(-np.abs(turned), PROBES - 1, axis=1)[:, :PROBES]
            near = 2 * axis + (np.take_along_axis(turned, axis, 1) > 0)
            code = (code[:, :, None] * (2 * size) + near[:, None, :]).reshape(len(vectors), -1)
        codes.append(code)
    return np.concatenate(codes, axis=1)


def _reachable(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest position reachable from each of ``n`` positions over the links a-b."""
    least = np.arange(n)
    while True:
        before = least.copy()
        np.minimum.at(least, a, before[b])
        np.minimum.at(least, b, before[a])
        least = least[least]
        if (least == before).all():
            return least


def _bucket_links(group: pd.DataFrame, threshold: float) -> pd.DataFrame | None:
    """Links that one bucket finds first: numbers of links, and a few links that connect the same vectors."""
    vectors = np.stack(group["vector"]).astype(np.float64)
    unit = vectors / np.sqrt((vectors**2).sum(1))[:, None]
    part, low, high = group["part"].to_numpy(), group["low"].iloc[0], group["high"].iloc[0]
    ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
    left, right = (np.arange(len(group)),) * 2 if low == high else (np.flatnonzero(part == low), np.flatnonzero(part == high))
    a, b = np.nonzero(unit[left] @ unit[right].T >= threshold)
    a, b = left[a], right[b]
    if low == high:
        a, b = a[a < b], b[a < b]
    if not len(a):
        return None
    codes = bucket_codes(vectors)
    first = np.zeros(len(a), bool)
    for start in range(0, len(a), 1 << 15):
        x, y = codes[a[start : start + (1 << 15)]], codes[b[start : start + (1 << 15)]]
        shared = np.where((x[:, :, None] == y[:, None, :]).any(2), x, np.iinfo(np.int64).max)
        first[start : start + (1 << 15)] = shared.min(1) == group["bucket"].iloc[0]
    a, b = a[first], b[first]
    links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    linked = np.flatnonzero(links)
    return pd.DataFrame({"a": ids[linked], "b": ids[_reachable(a, b, len(ids))[linked]], "links": links[linked].astype("int64")})


def _compare(threshold: float, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare the vectors of each bucket; the rows come sorted by bucket."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        keys = rows[GROUP]
        starts = np.flatnonzero((keys != keys.shift()).any(axis=1))
        found = [_bucket_links(rows.iloc[s:e], threshold) for s, e in zip(starts, starts[1:]) if e - s > 1]
        yield from (x for x in found if x is not None)
        rest = rows.iloc[starts[-1] :] if len(starts) else rows
    if rest is not None and len(rest) > 1:
        last = _bucket_links(rest, threshold)
        if last is not None:
            yield last


def near_duplicate_vectors(
    table: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", threshold: float = 0.93, block: int = BLOCK
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``.

    Returns for each row: ``key``, n_links (other rows linked directly), component_id
    (smallest key reachable) and kept (it is that key). Vectors that are null, empty or
    zero, hold null or non-finite components, or have a null label link with nothing;
    neither do vectors of different length. Equal vectors are compared once and counted
    as often as they occur. Buckets of over ``block`` vectors are split, and each pair
    of parts is compared on its own, so no task holds more than two parts.
    """
    rows = table.select(F.col(key).alias("id"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull()
    good = rows.where(usable)
    firsts = stored(good.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")

    @F.pandas_udf("array<long>")
    def visited(vectors: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(vectors), dtype=object)
        for _, same in vectors.groupby(vectors.map(len)):
            for place, codes in zip(same.index, bucket_codes(np.stack(same.to_numpy()).astype(np.float64))):
                out[place] = codes
        return out

    visits = firsts.withColumn("bucket", F.explode(visited("vector"))).withColumn("size", F.size("vector"))
    large = stored(
        visits.groupBy("label", "size", "bucket").count().where(F.col("count") > block)
        .select("label", "size", "bucket", F.ceil(F.col("count") / block).cast("int").alias("parts")),
        "vector-buckets",
    )
    spread = (
        visits.join(large, ["label", "size", "bucket"], "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("id", "copies", "vector", "label", "size", "bucket", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    )
    found = stored(
        spread.repartition(*GROUP).sortWithinPartitions(*GROUP).mapInPandas(partial(_compare, threshold), "a long, b long, links long"),
        "vector-links",
    )
    groups = components(found.select("a", "b"), "vector-groups")
    counts = found.groupBy("a").agg(F.sum("links").alias("links"))
    linked = (
        firsts.join(counts, firsts.id == counts.a, "left").join(groups, firsts.id == groups.node, "left")
        .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    out = good.join(linked, ["label", "vector"]).select("id", "n_links", "component_id").unionByName(alone)
    return out.select(F.col("id").alias(key), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
