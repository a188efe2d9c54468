"""Near-duplicate documents by SimHash fingerprints and anchor points.

Fingerprints that differ in few bits are found with a covering code. Two blocks of 23
bits each are covered by the perfect Golay code: every block value lies within 3 bits
of exactly one codeword, so a pair of codewords is the *home anchor* of a fingerprint.
A fingerprint is also copied to every anchor within the covering radius plus the
distance threshold. If two fingerprints differ in at most that many bits, one of the
copies of each meets the other at home, and only there are they compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepforge.llm.tables import components, stored

BLOCK_BITS = 23
RADIUS = 3
GOLAY_POLYNOMIAL = 0xAE3  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
MAX_DISTANCE = 2
CROWDED = 128
SEED = 42

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_CHUNK = 1 << 20


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text as a signed 64-bit integer; zero for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else iter([words])
    total = max(len(words) - shingle + 1, 1)
    hashes = map(partial(xxhash.xxh64_intdigest, seed=SEED), map(b" ".join, grams))
    ones = np.zeros(64, np.int64)
    for start in range(0, total, _CHUNK):
        block = np.fromiter(hashes, np.uint64, min(_CHUNK, total - start)).view(np.uint8).reshape(-1, 8)
        for byte in range(8):
            ones[8 * byte : 8 * byte + 8] += np.bincount(block[:, byte], minlength=256) @ _BYTE_BITS
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle: int = 3, to: str = "simhash") -> DataFrame:
    """Add the SimHash of ``text`` over word shingles as a long column."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, shingle) for x in texts], dtype="int64")

    return docs.withColumn(to, simhash(F.col(text)))


def _remainder(values: np.ndarray) -> np.ndarray:
    """Syndrome of 23-bit block values: the remainder of division by the code's polynomial."""
    rest = values.copy()
    for bit in range(BLOCK_BITS - 1, 10, -1):
        rest ^= np.where(rest >> bit & 1, GOLAY_POLYNOMIAL << (bit - 11), 0)
    return rest


@lru_cache(1)
def _patterns() -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each excess distance 0, 1, 2: bit patterns that lead from a block value to a
    codeword, ordered by syndrome, with the start and the number for each syndrome."""
    out = []
    for weights in (range(RADIUS + 1), [RADIUS + 1], [RADIUS + 2]):
        masks = np.array([sum(1 << b for b in c) for w in weights for c in combinations(range(BLOCK_BITS), w)])
        syndromes = _remainder(masks)
        order = np.argsort(syndromes, kind="stable")
        counts = np.bincount(syndromes, minlength=2048)
        out.append((masks[order], np.cumsum(counts) - counts, counts))
    return out


def anchors(prints: np.ndarray, distance: int = MAX_DISTANCE) -> tuple[np.ndarray, np.ndarray]:
    """Anchors within the covering radius plus ``distance`` (0 gives the home anchors).

    Returns the position of each fingerprint in ``prints`` and its anchor, once for
    each of its anchors. The distance is shared between both blocks.
    """
    bits = prints.view(np.uint64)
    mask = np.uint64((1 << BLOCK_BITS) - 1)
    low, high = ((bits >> np.uint64(s) & mask).astype(np.int64) for s in (0, BLOCK_BITS))
    low_rest, high_rest = _remainder(low), _remainder(high)
    rows, keys = [], []
    for more_low in range(distance + 1):
        for more_high in range(distance + 1 - more_low):
            (a, a_start, a_count), (b, b_start, b_count) = _patterns()[more_low], _patterns()[more_high]
            count = a_count[low_rest] * b_count[high_rest]
            row = np.repeat(np.arange(len(prints)), count)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            across = b_count[high_rest][row]
            code_low = low[row] ^ a[a_start[low_rest][row] + nth // across]
            code_high = high[row] ^ b[b_start[high_rest][row] + nth % across]
            rows.append(row)
            keys.append(code_low >> 11 << 12 | code_high >> 11)
    return np.concatenate(rows), np.concatenate(keys)


def _to_anchors(distance: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        prints = batch["simhash"].to_numpy()
        for start in range(0, len(prints), 4096):
            part = prints[start : start + 4096]
            row, key = anchors(part, distance)
            yield pd.DataFrame({"anchor": key.astype("int32"), "simhash": part[row]})


def fingerprint_links(prints: DataFrame, distance: int = MAX_DISTANCE, crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints (column ``simhash``) within ``distance`` <= 2 bits.

    Anchors that are home to over ``crowded`` fingerprints would need many comparisons.
    Their fingerprints use the densest code instead, in which every 64-bit word is an
    anchor: two words within 2 bits share a word within 1 bit of both. Members of such
    a word are linked to its smallest one, so the links grow with the fingerprints and
    still connect the same groups.
    """
    if not 0 <= distance <= 2:
        raise ValueError("distance must be 0, 1 or 2 bits")
    schema = "anchor int, simhash long"
    home = stored(prints.mapInPandas(partial(_to_anchors, 0), schema), "simhash-home")
    reach = prints.mapInPandas(partial(_to_anchors, distance), schema)
    full = stored(home.groupBy("anchor").count().where(F.col("count") > crowded).select("anchor"), "simhash-full")
    near = F.bit_count(F.col("h.simhash").bitwiseXOR(F.col("r.simhash"))) <= distance
    links = (
        home.join(full, "anchor", "left_anti").alias("h")
        .join(reach.alias("r"), (F.col("h.anchor") == F.col("r.anchor")) & (F.col("h.simhash") != F.col("r.simhash")) & near)
        .select(F.col("h.simhash").alias("a"), F.col("r.simhash").alias("b"))
    )
    if not full.head(1):
        return links
    members = stored(reach.join(full, "anchor", "left_semi").select("simhash").distinct(), "simhash-crowd")
    if distance < 2:  # words next to each other: one end is the other's neighbour
        flips = members.select(F.col("simhash").alias("a"), F.explode(F.array(*_one_bit_away())).alias("b"))
        return links.unionByName(flips.join(members.select(F.col("simhash").alias("b")), "b", "left_semi").select("a", "b"))
    around = members.select("simhash", F.explode(F.array(F.col("simhash"), *_one_bit_away())).alias("word"))
    least = around.groupBy("word").agg(F.min("simhash").alias("a"), F.count("*").alias("n")).where("n > 1").select("word", "a")
    stars = around.join(least, "word").where("simhash <> a").select("a", F.col("simhash").alias("b"))
    return links.unionByName(stars.distinct())


def _one_bit_away() -> list:
    return [F.col("simhash").bitwiseXOR(F.lit((1 << b) - (1 << 64 if b == 63 else 0))) for b in range(64)]


def near_duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = MAX_DISTANCE
) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``distance`` differing bits.

    Returns ``key``, fingerprint (16 hex digits) and component_id, the smallest key
    reachable by links, for each row. Null and empty texts have fingerprint zero and
    are linked like any other; documents with equal fingerprints are compared once.
    An empty table gives an empty result; other columns of ``docs`` are ignored.
    """
    prints = stored(with_fingerprint(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), "text", shingle).select("id", "simhash"), "simhash-prints")
    firsts = prints.groupBy("simhash").agg(F.min("id").alias("first"))
    groups = components(fingerprint_links(firsts.select("simhash"), distance), "simhash-groups")
    placed = firsts.join(groups, firsts.simhash == groups.node, "left").select(
        "simhash", "first", F.coalesce("component", "simhash").alias("component")
    )
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = placed.join(smallest, "component").select("simhash", "component_id")
    return prints.join(named, "simhash").select(
        F.col("id").alias(key), F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep one document of each group, the one with the smallest key, with all its columns."""
    groups = near_duplicate_groups(docs, key, text, shingle, distance)
    extra = stored(groups.where(F.col(key) != F.col("component_id")).select(key).distinct(), "simhash-extra")
    return docs.join(extra, key, "left_anti")
