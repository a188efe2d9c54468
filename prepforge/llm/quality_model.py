"""Text quality by the perplexity of a Kneser-Ney n-gram model of trusted text.

The model predicts each word from the one before it, with interpolation and modified
Kneser-Ney discounts. Its tables hold every word and word pair of the trusted text that
it is fitted to, so they grow with it; they are spread over the cluster and never gathered.

The logarithm of a text's chance is a sum of one value for each of its words and pairs:
a known word adds its own chance and the weight it leaves to unseen followers, a known
pair adds what it gains over that. Documents are therefore scored by one join of their
n-gram counts with the model and a sum for each document. Very frequent n-grams, of
which there can only be few, are looked up before that join, so no key of it is hot.
A bit table of fixed size keeps most n-grams that the model lacks, and which add nothing,
out of the join. Documents are scored in a few slices, one after the other, so that only
the n-grams of one slice take disk at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepforge.llm.tables import passing, stored, stored_lean

#: Share of trusted documents of a language that lie within the limit on either side if no poor ones are known.
KEPT = 0.998
#: Steps of the perplexity's logarithm in which limits are placed.
STEPS = 100
#: The most frequent word pairs, at most so many, are looked up before the join; pairs seen once are never among them.
FREQUENT_PAIRS = 1 << 21
#: The most frequent words, at most so many, are looked up likewise.
FREQUENT_WORDS = 1 << 16
#: Documents are scored in so many slices, chosen by a hash of the key.
SLICES = 4
#: The bit table has 64 times so many bits, 16 MB. In a model with more n-grams it only lets more pass.
BIT_WORDS = 1 << 21
BIT_RANGE = 1 << 14
START, END = 1, 2
_TURN = 21
_PIECE = 1 << 22


def _words(text: str | None) -> np.ndarray:
    """Hashes of the words between blanks, with a start and an end."""
    words = (text or "").encode().split()
    return np.fromiter((START, *map(xxhash.xxh3_64_intdigest, words), END), np.uint64, len(words) + 2)


def _pairs(words: np.ndarray) -> np.ndarray:
    """Each pair's hash: that of its first word turned by some bits, combined with the second one's."""
    return ((words[:-1] << np.uint64(_TURN)) | (words[:-1] >> np.uint64(64 - _TURN))) ^ words[1:]


def _pair(a: str, b: str) -> Column:
    """What ``_pairs`` gives, for two columns."""
    return F.shiftleft(a, _TURN).bitwiseOR(F.shiftrightunsigned(a, 64 - _TURN)).bitwiseXOR(F.col(b))


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Word pairs (a, b) of the texts and how often they occur."""

    def count(parts: list[np.ndarray]) -> pd.DataFrame:
        grams, a, b = (np.concatenate(x) for x in zip(*((_pairs(w), w[:-1], w[1:]) for w in parts)))
        _, place, n = np.unique(grams, return_index=True, return_counts=True)
        return pd.DataFrame({"a": a[place].view(np.int64), "b": b[place].view(np.int64), "n": n})

    for batch in batches:
        parts, size = [], 0
        for text in batch["text"]:
            parts.append(_words(text))
            size += len(parts[-1])
            if size > _PIECE:
                yield count(parts)
                parts, size = [], 0
        if parts:
            yield count(parts)


def _kinds(counts: DataFrame) -> pd.Series:
    """How many rows have each count ``n``; there are far fewer counts than rows."""
    kinds = counts.groupBy("n").agg(F.count("*").alias("rows")).toPandas()
    return kinds.set_index("n")["rows"].sort_index(ascending=False)


def _discount(kinds: pd.Series) -> Column:
    """What modified Kneser-Ney smoothing takes from a count ``n``: one amount each for 1, 2, and more."""
    seen = [int(kinds.get(k, 0)) for k in range(1, 5)]
    ratio = seen[0] / (seen[0] + 2 * seen[1]) if seen[0] and seen[1] else 0.5
    steps = [k - (k + 1) * ratio * seen[k] / seen[k - 1] if seen[k - 1] and seen[k] else 0.5 * k for k in (1, 2, 3)]
    one, two, more = (min(max(s, 0.05), k - 0.05) for k, s in enumerate(steps, 1))
    return F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)


def _least_frequent(kinds: pd.Series, most: int) -> int:
    """The least count above 1 that at most ``most`` rows reach."""
    reached = kinds.index[kinds.cumsum() <= most]
    return max(2, int(reached.min())) if len(reached) else int(kinds.index.max()) + 1 if len(kinds) else 2


@dataclass(frozen=True)
class Model:
    """Values of words and pairs (gram, value, frequent), and the logarithm of an unknown word's chance.

    A text's logarithm is that for each of its words and its end, plus the values of all its n-grams.
    """

    values: DataFrame
    unknown: float


def train(texts: DataFrame) -> Model:
    """Fit the model to all rows of a column ``text``. Without texts, it knows no word."""
    counted = texts.select("text").mapInPandas(_counted, "a long, b long, n long")
    summed = counted.groupBy("a", "b").agg(F.sum("n").alias("n")).sortWithinPartitions("a")
    with passing(summed, "quality-pairs") as pairs:
        kinds = _kinds(pairs)
        taken = _discount(kinds)
        contexts = pairs.groupBy("a").agg(F.sum("n").alias("total"), (F.sum(taken) / F.sum("n")).alias("rest"))
        followers = pairs.groupBy("b").agg(F.count("*").alias("n"), F.sum("n").alias("times"))
        both = followers.join(contexts, F.col("a") == F.col("b"), "full").select(F.coalesce("a", "b").alias("word"), "n", "times", "total", "rest")
        with passing(both, "quality-words") as words:
            return _valued(pairs, words, taken, _least_frequent(kinds, FREQUENT_PAIRS))


def _valued(pairs: DataFrame, words: DataFrame, taken: Column, least: int) -> Model:
    """The model of counted pairs (a, b, n) and of words with their counts before and after others."""
    less = _discount(_kinds(words.where("n is not null")))
    kinds, total, left = words.agg(F.count("n"), F.sum("n"), F.sum(F.when(F.col("n").isNotNull(), less))).first()
    unknown = (left / total if total else 1.0) / (kinds + 1)
    uses = F.coalesce("times", "total")
    common = _least_frequent(_kinds(words.select(uses.alias("n"))), FREQUENT_WORDS)
    words = words.select("word", ((F.col("n") - less) / float(total or 1) + unknown).alias("chance"), "total", "rest", (uses >= common).alias("frequent"))
    single = words.select(
        F.col("word").alias("gram"),
        (F.coalesce(F.log("chance") - float(np.log(unknown)), F.lit(0.0)) + F.coalesce(F.log("rest"), F.lit(0.0))).alias("value"), "frequent",
    )
    before = lambda rows: rows.select(F.col("word").alias("a"), "total", "rest")
    after = lambda rows: rows.select(F.col("word").alias("b"), "chance")
    head = words.where("frequent")
    near = pairs.join(F.broadcast(before(head)), "a", "left").join(F.broadcast(after(head)), "b", "left")
    far = near.where("total is null or chance is null").select("a", "b", "n")
    far = far.join(before(words).hint("merge"), "a").join(after(words).hint("merge"), "b")
    gain = (F.col("n") - taken) / F.col("total") / F.col("rest")
    double = near.where("total is not null and chance is not null").unionByName(far).select(
        _pair("a", "b").alias("gram"), F.log1p(gain / F.col("chance")).alias("value"), (F.col("n") >= least).alias("frequent")
    )
    return Model(stored_lean(single.unionByName(double), "quality-model"), float(np.log(unknown)))


def _bit_table(grams: DataFrame) -> np.ndarray:
    """One bit for each ``gram``, chosen by its hash, put together by ranges on the executors."""
    word, bit = F.col("gram").bitwiseAND(F.lit(BIT_WORDS - 1)), F.expr(f"shiftleft(1L, int(shiftrightunsigned(gram, {BIT_WORDS.bit_length() - 1}) & 63))")
    words = grams.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        part = np.zeros(BIT_RANGE, np.int64)
        part[rows["word"] % BIT_RANGE] = rows["bits"]
        return pd.DataFrame({"range": [rows["word"].iloc[0] // BIT_RANGE], "bits": [part.tobytes()]})

    table = np.zeros(BIT_WORDS, np.uint64)
    packed = words.groupBy(F.floor(F.col("word") / BIT_RANGE)).applyInPandas(pack, "range long, bits binary")
    for r in stored_lean(packed, "quality-bits").toLocalIterator():
        table[r["range"] * BIT_RANGE:][:BIT_RANGE] = np.frombuffer(r["bits"], np.uint64)
    return table


def _may_be_known(table: np.ndarray, grams: np.ndarray) -> np.ndarray:
    hashes = grams.view(np.uint64)
    bit = (hashes >> np.uint64(BIT_WORDS.bit_length() - 1)) & np.uint64(63)
    return (table[(hashes & np.uint64(BIT_WORDS - 1)).astype(np.int64)] >> bit) & np.uint64(1) == 1


def _looked_up(known, unknown: float, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """N-grams of each document that aren't frequent but may be known; its first row holds the sum of all others and its size."""
    grams, values, table = known.value

    def joined(rows: list[tuple], kind: np.dtype) -> pd.DataFrame:
        ids, *columns = zip(*rows)
        gram, n, score, size = map(np.concatenate, columns)
        return pd.DataFrame({"id": pd.Series(ids, dtype=kind).repeat(list(map(len, columns[0]))).array, "gram": gram, "n": n, "score": score, "size": size})

    for batch in batches:
        rows, held = [], 0
        for key, text in zip(batch["id"], batch["text"]):
            words = _words(text)
            gram, n = np.unique(np.concatenate([words, _pairs(words)]).view(np.int64), return_counts=True)
            place = np.minimum(np.searchsorted(grams, gram), len(grams) - 1)
            found = grams[place] == gram
            total = n[found] @ values[place[found]] + unknown * (len(words) - 1)
            left = ~found & _may_be_known(table, gram)
            gram, n = (gram[left], n[left]) if left.any() else (gram[:1], np.zeros(1, np.int64))
            score, size = np.zeros(len(gram)), np.zeros(len(gram), np.int64)
            score[0], size[0] = total, len(words) - 1
            rows.append((key, gram, n, score, size))
            held += len(gram)
            if held > _PIECE // 8:
                yield joined(rows, batch["id"].dtype)
                rows, held = [], 0
        if rows:
            yield joined(rows, batch["id"].dtype)


def perplexities(docs: DataFrame, model: Model) -> DataFrame:
    """Perplexity for each word of whole texts (id, text), as (id, perplexity, size).

    Size counts the words and the end. Rows with the same id are scored as one text.
    """
    head = model.values.where("frequent").select("gram", "value").toArrow()
    grams, values = (head[c].to_numpy() for c in ("gram", "value"))
    order = np.argsort(grams)
    arrays = (grams[order], values[order]) if len(order) else (np.zeros(1, np.int64), np.zeros(1))
    del head, grams, values, order
    rare = model.values.where("not frequent").select("gram", "value")
    known = docs.sparkSession.sparkContext.broadcast((*arrays, _bit_table(rare)))
    kind = docs.schema["id"].dataType.simpleString()

    def scored(part: DataFrame) -> DataFrame:
        grams = part.select("id", "text").mapInPandas(partial(_looked_up, known, model.unknown), f"id {kind}, gram long, n int, score double, size long")
        valued = grams.join(rare.hint("merge"), "gram", "left")
        sums = valued.groupBy("id").agg(F.sum(F.col("score") + F.col("n") * F.coalesce("value", F.lit(0.0))).alias("score"), F.sum("size").alias("size"))
        return sums.select("id", F.exp(-F.col("score") / F.col("size")).alias("perplexity"), "size")

    place = F.pmod(F.xxhash64("id"), F.lit(SLICES))
    return reduce(DataFrame.unionByName, [stored_lean(scored(docs.where(place == k)), "quality-scores") for k in range(SLICES)])


def _among(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows whose ``id`` is in ``keys``. A bit table of the keys keeps most other texts from being shuffled."""
    table = rows.sparkSession.sparkContext.broadcast(_bit_table(keys.select(F.xxhash64("id").alias("gram"))))
    likely = F.pandas_udf(lambda hashes: pd.Series(_may_be_known(table.value, hashes.to_numpy())), "boolean")
    return rows.where(likely(F.xxhash64("id"))).join(keys.hint("merge"), "id", "left_semi")


def _limits(kept: float, rows: pd.DataFrame) -> pd.DataFrame:
    """First and last step to keep (lang, low, high), from the counts (lang, step, good, unseen, poor) of one language."""
    rows = rows.sort_values("step")
    steps, poor = rows["step"].to_numpy(), rows["poor"].to_numpy()

    def edge(steps: np.ndarray, good: np.ndarray, poor: np.ndarray) -> int:
        """The first step to keep, if those before it are dropped."""
        lost = np.concatenate([[0], good.cumsum()]) / good.sum()
        caught = np.concatenate([[0], poor.cumsum()]) / max(poor.sum(), 1)
        start = np.argmax(caught - lost) if poor.any() else np.flatnonzero(lost <= 1 - kept)[-1]
        return steps[start:][good[start:] > 0][0]

    low = edge(steps, rows["good"].to_numpy(), poor)
    high = edge(steps[::-1], rows["unseen"].to_numpy()[::-1], poor[::-1])
    return pd.DataFrame({"lang": rows["lang"].iloc[:1], "low": [low], "high": [high]})


def judge(
    docs: DataFrame, trusted: DataFrame, poor: DataFrame | None = None,
    key: str = "doc_id", text: str = "text", lang: str = "lang", kept: float = KEPT,
) -> DataFrame:
    """Score documents and say which to keep: ``key``, ``lang``, perplexity and keep.

    ``trusted`` and ``poor`` hold the keys of documents known as good and as bad. The
    model is fitted to the whole texts of one half of the trusted ones, chosen by a hash
    of the key. The limits of each language are placed where the share of poor documents
    caught exceeds the share of trusted ones lost by most. Text above the upper limit is
    unlike the language; it is placed by the trusted documents that the model has not
    seen. Text below the lower one only repeats common words; it is placed by all trusted
    documents, as copies of those seen score low too. Without poor documents, a share
    ``kept`` of the trusted ones lies within each limit. A language that lacks unseen
    trusted documents, or poor ones while others have some, or null, takes the limits of all.

    The known keys grow with the documents, so they are never broadcast. Texts without
    words are kept, and so is all if no unseen document is trusted. Rows with the same
    key are scored as one text and each returned.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    good = trusted.select(F.col(key).alias("id")).distinct()
    bad = good.limit(0) if poor is None else poor.select(F.col(key).alias("id")).distinct()
    unseen = F.pmod(F.xxhash64("id"), F.lit(2)) == 1
    model = train(_among(rows.where(~unseen), good))
    found = perplexities(rows, model).withColumnRenamed("id", "scored")
    scored = rows.select("id", "lang").join(found, F.col("id").eqNullSafe(F.col("scored"))).drop("scored")
    scored = scored.withColumn("step", F.floor(F.log("perplexity") * STEPS))
    known = good.withColumn("good", F.lit(1)).unionByName(bad.withColumn("good", F.lit(0)))
    sample = scored.where("size > 1").join(known.hint("merge"), "id")
    counts = stored(sample.groupBy("lang", "step").agg(
        F.sum("good").alias("good"), F.sum(F.when(unseen, F.col("good")).otherwise(0)).alias("unseen"), F.sum(1 - F.col("good")).alias("poor")
    ), "quality-steps")
    total = counts.groupBy("step").agg(*(F.sum(c).alias(c) for c in ("good", "unseen", "poor"))).select(F.lit("").alias("lang"), "*").toPandas()
    if not total["unseen"].sum():
        return scored.select(F.col("id").alias(key), F.col("lang").alias(lang), "perplexity", F.lit(True).alias("keep"))
    overall = _limits(kept, total).iloc[0]
    kinds = counts.groupBy("lang").agg(F.sum("unseen").alias("u"), F.sum("poor").alias("p")).where(F.col("u") > 0)
    kinds = kinds.where("p > 0") if total["poor"].any() else kinds
    by_lang = counts.join(kinds.select("lang"), "lang", "left_semi").groupBy("lang").applyInPandas(
        lambda rows: _limits(kept, rows), f"lang {docs.schema[lang].dataType.simpleString()}, low long, high long"
    )
    inside = F.col("step").between(F.coalesce("low", F.lit(int(overall["low"]))), F.coalesce("high", F.lit(int(overall["high"]))))
    return scored.join(by_lang, "lang", "left").select(F.col("id").alias(key), F.col("lang").alias(lang), "perplexity", ((F.col("size") == 1) | inside).alias("keep"))
