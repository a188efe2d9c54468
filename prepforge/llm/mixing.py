"""Sampling documents so that sources, languages and topics reach target shares.

Tokens are summed for each combination of source, language and topic. Iterative
proportional fitting then scales these weights until they match the target shares of all
three at once, and each document is drawn at the rate of its combination: sampled, or
repeated where the combination has fewer tokens than its share of the budget.
All work is done by DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prepforge.llm.tables import stored

#: Words that mark a text's topic, by how its lower-cased text matches; the first that fits counts.
TOPICS = {
    "licence": r"all rights reserved|copyright|licen[cs]e",
    "contact": r"[a-z0-9._]@[a-z0-9.]|https?://",
    "code": r"[{};]\s*\n|password|token\s*[:=]",
    "figures": r"\d{3}",
}
DIMENSIONS = ("source", "lang", "topic")
POWER = 0.7
TOLERANCE = 0.001
MOST_ROUNDS = 40
SEED = 42


def topic_of(text: str) -> Column:
    """The topic of a text column; ``prose`` if no pattern fits, null texts included."""
    low = F.lower(text)
    return F.coalesce(*(F.when(low.rlike(pattern), name) for name, pattern in TOPICS.items()), F.lit("prose"))


def tokens_of(text: str) -> Column:
    """Number of words between blanks; null and empty texts have none."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^ \t-\r]+")).cast("long")


def _with_targets(cells: DataFrame, targets: Mapping[str, Mapping[str, float]], power: float) -> DataFrame:
    """Add the target share of each value in each dimension: as given, else its tokens to ``power``."""
    for name in DIMENSIONS:
        within = F.sum("tokens").over(Window.partitionBy(name))
        given = targets.get(name)
        if given:
            chosen = reduce(lambda rest, kv: F.when(F.col(name) == kv[0], float(kv[1])).otherwise(rest), given.items(), F.lit(0.0))
        else:
            chosen = F.pow(within, F.lit(power))
        cells = cells.withColumn(f"want_{name}", chosen).withColumn(f"n_{name}", F.count("*").over(Window.partitionBy(name)))
    sums = cells.agg(*(F.sum(F.col(f"want_{d}") / F.col(f"n_{d}")) for d in DIMENSIONS)).first()
    return cells.select(*DIMENSIONS, "tokens", *((F.col(f"want_{d}") / (total or 1.0)).alias(f"want_{d}") for d, total in zip(DIMENSIONS, sums)))


def rake(cells: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, power: float = POWER) -> DataFrame:
    """Fit weights of ``cells`` (source, lang, topic, tokens) to target shares of each dimension.

    ``targets`` gives shares by value for some dimensions; a value it doesn't name gets
    none. For the others, tokens to the ``power`` flatten the shares found. Returns the
    cells with their weight, a share of the whole, after the last round: when no share
    is off by more than ``TOLERANCE``, or ``MOST_ROUNDS`` if the targets contradict.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 1
    table = stored(_with_targets(cells, targets or {}, power).withColumn("weight", F.col("tokens") / total), "mix-cells")
    share = lambda name: F.sum("weight").over(Window.partitionBy(name))
    for _ in range(MOST_ROUNDS):
        for name in DIMENSIONS:
            table = table.withColumn("weight", F.when(share(name) > 0, F.col("weight") * F.col(f"want_{name}") / share(name)).otherwise(0.0))
        table = stored(table.withColumn("off", F.greatest(*(F.abs(share(d) - F.col(f"want_{d}")) for d in DIMENSIONS))), "mix-cells")
        if (table.agg(F.max("off")).first()[0] or 0) <= TOLERANCE:
            break
        table = table.drop("off")
    return table.select(*DIMENSIONS, "tokens", "weight")


def mix(
    docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", lang: str = "lang",
    targets: Mapping[str, Mapping[str, float]] | None = None, power: float = POWER, seed: int = SEED, budget: int | None = None,
) -> DataFrame:
    """Draw rows of ``docs`` so that their tokens reach the target shares and add up to ``budget``; see ``rake``.

    Without ``budget``, as many tokens are drawn as ``docs`` has. Returns the drawn rows
    with all columns and n_tokens, topic, rate and draw added. The rate is the expected
    number of draws of each row of a combination: a row is drawn as often as its whole
    part says, and once more with the rest as probability; draw numbers them from 1. A
    scarce combination is thus repeated and doesn't lower the others. The last draw
    depends on ``seed`` and ``key`` only, so copies of a row share it. Null sources and
    languages are values of their own. Texts without words carry no weight; they take the
    rate of their combination, 1 at most, or are left out if it has no words.
    """
    kept = [c for c in docs.columns if c not in ("n_tokens", "topic", "rate", "draw")]
    rows = docs.select(*kept, topic_of(text).alias("topic"))
    cells = rows.groupBy(F.col(source).alias("source"), F.col(lang).alias("lang"), "topic").agg(F.sum(tokens_of(text)).alias("tokens"))
    fitted = rake(stored(cells, "mix-tokens"), targets, power).where("tokens > 0")
    tokens, weight = fitted.agg(F.sum("tokens"), F.sum("weight")).first()
    wanted = float((tokens if budget is None else budget) or 0) / (weight or 1.0)
    rates = stored(fitted.select(F.struct(*DIMENSIONS).alias("_cell"), (F.col("weight") * wanted / F.col("tokens")).alias("rate")), "mix-rates")
    own = F.struct(F.col(source).alias("source"), F.col(lang).alias("lang"), F.col("topic"))
    chance = F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(seed)), 11) / float(1 << 53)
    rate = F.when((F.col("rate") > 1) & ~F.coalesce(F.col(text), F.lit("")).rlike(r"[^ \t-\r]"), 1.0).otherwise(F.col("rate"))
    placed = rows.join(rates, own.eqNullSafe(F.col("_cell"))).drop("_cell").withColumn("rate", rate)
    times = (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")).cast("int")
    drawn = placed.withColumn("draw", times).where("draw > 0").withColumn("n_tokens", tokens_of(text))
    return drawn.select(*kept, "topic", "rate", "n_tokens", F.explode(F.sequence(F.lit(1), F.col("draw"))).alias("draw"))
