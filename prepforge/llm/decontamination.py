"""Benchmark passages in documents, found by winnowing.

Words are runs of letters, digits and non-ASCII characters, in lower case. A passage is
``WINDOW`` successive words of a benchmark item, or the whole of a shorter item. Both sides
keep the smallest hash of ``GRAM`` successive words in each window of ``WINDOW`` words, once
for as long as it stays the smallest. Equal windows have equal smallest hashes, so a join of
these few fingerprints misses no shared window; each hit is then extended to the windows
around it, which must be equal as a whole. Items too short for a window are looked up at
every word. All work is done by DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepforge.llm.tables import stored

WINDOW = 10
GRAM = 5
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _count_words(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _hashed(name: str, first: Column, words: int) -> Column:
    """One hash of successive elements of an array."""
    return F.xxhash64(*(F.get(name, first + i) for i in range(words)))


def _passages(texts: DataFrame, short: list[int], winnow: bool) -> DataFrame:
    """Give the passages of ``text`` as (gram, start, width, windows) with the hashes of successive windows.

    With ``winnow``, successive windows with the same smallest gram share an entry; without
    it, each has its own. For each width in ``short``, every run of so many words is an entry.
    """
    low = F.translate(F.coalesce("text", F.lit("")), CAPITALS, CAPITALS.lower())
    words = texts.withColumn("_w", F.array_remove(F.split(low, BREAKS), "")).drop("text")
    hashed = words.withColumn("_w", F.transform("_w", lambda w: F.xxhash64(w)))
    grams = hashed.withColumn("_g", F.transform("_w", lambda _, i: _hashed("_w", i, GRAM)))
    whole = F.greatest(F.size("_w") - (WINDOW - 1), F.lit(0))
    within = range(WINDOW - GRAM + 1)
    least = grams.withColumn("_least", F.slice(F.transform("_g", lambda _, i: F.least(*(F.get("_g", i + k) for k in within))), F.lit(1), whole))
    places = F.filter(F.transform("_least", lambda x, i: F.when(F.lit(not winnow) | (i == 0) | (x != F.get("_least", i - 1)), i)), lambda i: i.isNotNull())
    begun = least.withColumn("_at", places)

    def entry(start: Column, number: Column) -> Column:
        length = F.coalesce(F.get("_at", number + 1), F.size("_least")) - start
        windows = F.transform(F.sequence(start, start + length - 1), lambda i: F.xxhash64(F.get("_g", i), F.get("_g", i + WINDOW - GRAM)))
        return F.struct(F.get("_least", start).alias("gram"), start.alias("start"), F.lit(WINDOW).alias("width"), windows.alias("windows"))

    def lone(width: int) -> Column:
        at = F.slice("_w", F.lit(1), F.greatest(F.size("_w") - (width - 1), F.lit(0)))
        one = lambda i: _hashed("_w", i, width)
        return F.transform(at, lambda _, i: F.struct(one(i).alias("gram"), i.alias("start"), F.lit(width).alias("width"), F.array(one(i)).alias("windows")))

    entries = begun.select(*hashed.columns[:-1], F.concat(F.transform("_at", entry), *map(lone, short)).alias("passages"))
    # the outer form, as Spark would compute the array once more to skip empty ones
    return entries.select(*hashed.columns[:-1], F.inline_outer("passages"))


def _windows(passages: DataFrame) -> DataFrame:
    """One row for each window: (..., gram, width, start, window)."""
    spread = passages.select("*", F.posexplode_outer("windows").alias("_i", "window"))
    return spread.withColumn("start", F.col("start") + F.col("_i")).drop("_i", "windows")


def benchmark_windows(items: DataFrame) -> DataFrame:
    """The distinct windows of ``items`` (item_id, text) as (gram, width, window, items), ``items`` in order of their text."""
    named = items.select(F.col("item_id").cast("string").alias("item"), "text", _count_words("text").alias("n")).where("n > 0")
    lengths = [r.n for r in named.where(F.col("n") < WINDOW).select("n").distinct().collect()]
    parts = [_passages(named.where(F.col("n") >= WINDOW).select("item", "text"), [], False)]
    parts += [_passages(named.where(F.col("n") == n).select("item", "text"), [n], False) for n in lengths]
    windows = _windows(reduce(DataFrame.unionByName, parts)).where("window is not null")
    return windows.groupBy("gram", "width", "window").agg(F.sort_array(F.collect_set("item")).alias("items"))


def _covered(spans: str) -> Column:
    """Number of words under ``spans``, an array of (start, width)."""
    none = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))

    def step(done: Column, span: Column) -> Column:
        end = span["start"] + span["width"]
        new = F.greatest(end - F.greatest(done["end"], span["start"]), F.lit(0))
        return F.struct(F.greatest(done["end"], end).alias("end"), (done["n"] + new).alias("n"))

    return F.aggregate(F.sort_array(spans), none, step)["n"]


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Words of ``docs`` (doc_id, text) that lie in passages of ``items`` (item_id, text).

    Returns (doc_id, n_words, n_hit, spans, items): one row for each document, with the number of
    words in passages, the passages' (start, width) in words and the ids of their items,
    sorted as text. Null texts have no words; items without an id mark words but are not
    listed. Repeated documents each get their row, repeated items count once. Other columns
    are ignored.
    """
    known = stored(benchmark_windows(items).withColumn("owners", F.md5(F.array_join("items", ","))), "benchmark-windows")
    short = [r.width for r in known.where(F.col("width") < WINDOW).select("width").distinct().collect()]
    own = docs.select("doc_id", F.xxhash64("text").alias("_text"), "text")
    prints = _passages(own, short, True)
    likely = prints.join(known.select("gram", "width").distinct(), ["gram", "width"], "left_semi")
    found = _windows(likely).join(known.drop("items"), ["gram", "width", "window"])
    hits = found.groupBy("doc_id", "_text").agg(
        F.collect_set(F.struct("start", "width")).alias("spans"), F.sort_array(F.collect_set("owners")).alias("_owners")
    )
    hits = stored(hits, "benchmark-hits")
    # documents with the same passages share the list of items
    lists = known.select("owners", "items").distinct()
    each = hits.select("_owners").distinct().withColumn("owners", F.explode("_owners"))
    named = each.join(lists, "owners").groupBy("_owners").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    marked = hits.join(named, "_owners").select(F.col("doc_id").alias("_doc"), F.col("_text").alias("_same"), "spans", "items")
    sizes = docs.select("doc_id", F.xxhash64("text").alias("_text"), _count_words("text").alias("n_words"))
    joined = sizes.join(marked, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_text") == F.col("_same")), "left")
    return joined.select("doc_id", "n_words", F.coalesce(_covered("spans"), F.lit(0)).alias("n_hit"), "spans", F.coalesce("items", F.array().cast("array<string>")).alias("items"))
