"""Document fingerprints by consistent weighted sampling.

The terms of a text are its words, weighted by how often they occur. For each of the
``SAMPLES`` positions of a fingerprint, a term draws two gamma variates r and c and a
uniform b from its hash; with t = floor(ln(weight) / r + b), the term with the smallest
ln c - r * (t - b + 1) is sampled together with its t; that value stands for both. Two texts get the same sample with
a probability equal to their generalised Jaccard similarity, the sum of the smaller
weights over the sum of the larger ones. All work is done by DataFrame functions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prepforge.llm.tables import stored

#: With so many, the standard error of a likeness of 0.8 is 0.035.
SAMPLES = 128
#: Samples drawn in one pass over a row; wider rows no longer compile to fast code.
TOGETHER = 8
BLANKS = " \t\n\x0b\x0c\r"
#: Steps of the tabulated gamma distribution, and bits that choose one.
STEP_BITS = 12


def gamma_steps(bits: int = STEP_BITS) -> np.ndarray:
    """Values of the gamma distribution of shape 2 at the middle of equal steps of probability."""
    chance = (np.arange(1 << bits) + 0.5) / (1 << bits)
    low, high = np.zeros(len(chance)), np.full(len(chance), 64.0)
    for _ in range(60):
        middle = (low + high) / 2
        below = 1 - (1 + middle) * np.exp(-middle) < chance
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return low


def signatures(texts: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """Fingerprints of ``texts`` (id, part, text) as (id, part, signature array of long).

    A text without words counts as one empty word, so all such texts are alike.
    """
    steps = gamma_steps()
    rates, logs = F.lit(steps), F.lit(np.log(steps))
    step = lambda draw, shift: F.shiftrightunsigned(draw, shift).bitwiseAND(F.lit((1 << STEP_BITS) - 1)).cast("int")
    words = texts.select("id", "part", F.explode(F.split(F.btrim("text", F.lit(BLANKS)), "[ \\t-\\r]+")).alias("word"))
    terms = words.select("id", "part", F.xxhash64("word").alias("term")).groupBy("id", "part", "term").agg(F.log(F.count("*")).alias("weight"))
    each = range(min(TOGETHER, samples))
    drawn = terms.select("*", F.explode(F.sequence(F.lit(0), F.lit(-(-samples // TOGETHER) - 1))).alias("turn"))
    drawn = drawn.select("id", "part", "turn", "weight", *(F.xxhash64("term", "turn", F.lit(n)).alias(f"draw{n}") for n in each))
    drawn = drawn.select("id", "part", "turn", "weight", *(
        column for n in each for column in (
            F.get(rates, step(f"draw{n}", 0)).alias(f"r{n}"),
            F.get(logs, step(f"draw{n}", STEP_BITS)).alias(f"c{n}"),
            (F.shiftrightunsigned(f"draw{n}", 2 * STEP_BITS) * 2.0 ** (2 * STEP_BITS - 64)).alias(f"b{n}"),
        )
    ))
    value = lambda c, r, b: F.col(c) - F.col(r) * (F.floor(F.col("weight") / F.col(r) + F.col(b)) - F.col(b) + 1)
    least = drawn.groupBy("id", "part", "turn").agg(*(F.min(value(f"c{n}", f"r{n}", f"b{n}")).alias(f"s{n}") for n in each))
    names = F.array(*(F.xxhash64(f"s{n}").bitwiseAND(F.lit(0xFFFFFFFF)) for n in each))
    turns = least.select("id", "part", F.struct("turn", names.alias("names")).alias("some")).groupBy("id", "part").agg(F.sort_array(F.collect_list("some")).alias("all"))
    return turns.select("id", "part", F.slice(F.flatten("all.names"), 1, samples).alias("signature"))


def likeness(a: str, b: str, samples: int = SAMPLES) -> Column:
    """Share of equal samples of two signature columns."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / float(samples)


def spelled(signature: str) -> Column:
    """A signature as a string of eight hexadecimal digits for each sample."""
    return F.array_join(F.transform(signature, lambda x: F.lpad(F.lower(F.hex(x)), 8, "0")), "")


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """Add a fingerprint column to ``docs``; null texts count as empty, equal texts get equal fingerprints."""
    drawn = signatures(docs.select(F.col(key).alias("id"), F.lit(0).alias("part"), F.coalesce(text, F.lit("")).alias("text")), samples)
    named = drawn.select(F.col("id").alias(key), spelled("signature").alias("fingerprint"))
    return docs.drop("fingerprint").join(named, key, "left")


def _before(sizes: DataFrame) -> DataFrame:
    """For each id of ``sizes`` (id, n), the next smaller id and its n; for the first, the last ones.

    Rows are dealt by ranges of ids once and stored with their range, so that only one
    row of each range has to look beyond it.
    """
    ranged = stored(sizes.repartitionByRange("id").withColumn("range", F.spark_partition_id()), "id-ranges")
    last = ranged.groupBy("range").agg(F.max_by(F.struct("id", "n"), "id").alias("last"))
    order = Window.orderBy("range")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ahead = last.select("range", F.coalesce(F.lag("last").over(order), F.last("last").over(whole)).alias("ahead"))
    within = F.lag(F.struct("id", "n")).over(Window.partitionBy("range").orderBy("id"))
    return ranged.withColumn("within", within).join(ahead, "range").select("id", F.coalesce("within", "ahead").alias("before")).select(
        "id", F.col("before.id").alias("before_id"), F.col("before.n").alias("before_n")
    )


def compare_with_edits(docs: DataFrame, key: str = "doc_id", text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """Fingerprint each text and an edited copy, and compare them.

    The copy's last half, floor(n_chars / 2) code points, is replaced by as many from the
    start of the next document (by ``key``; the first follows the last), or all it has.
    Returns ``key``, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited
    and near_next: the likeness to the copy and to the next document. Null texts count
    as empty; an empty table gives an empty result. ``key`` must be unique.
    """
    rows = docs.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    before = stored(_before(rows.select("id", F.char_length("text").alias("n"))), "id-before")
    placed = rows.join(before.hint("merge"), "id")
    heads = placed.select(F.col("before_id").alias("id"), F.expr("substring(text, 1, before_n div 2)").alias("head"))
    edited = placed.select("id", "text").join(heads.hint("merge"), "id").select(
        "id", "text", F.concat(F.expr("substring(text, 1, char_length(text) - char_length(text) div 2)"), "head").alias("edited")
    )
    parts = edited.select("id", F.posexplode(F.array("text", "edited")).alias("part", "text"))
    digests = edited.select("id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    drawn = signatures(parts, samples).groupBy("id").agg(
        F.max(F.when(F.col("part") == 0, F.col("signature"))).alias("own"), F.max(F.when(F.col("part") == 1, F.col("signature"))).alias("copy")
    )
    found = stored(digests.join(drawn, "id"), "document-fingerprints")
    following = found.select(F.col("id").alias("next_id"), F.col("own").alias("next"))
    pairs = before.select(F.col("before_id").alias("id"), F.col("id").alias("next_id")).join(following, "next_id")
    return found.join(pairs, "id").select(
        F.col("id").alias(key), "n_chars", "edited_sha256", spelled("own").alias("fingerprint"), spelled("copy").alias("edited_fingerprint"),
        likeness("own", "copy", samples).alias("near_edited"), likeness("own", "next", samples).alias("near_next"),
    )
