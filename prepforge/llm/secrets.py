"""Secrets in texts, found through a trigram index.

Each rule's regular expression is turned into a Boolean query over the trigrams that any
match must hold. The index lists, for the trigrams that some rule asks for, the
documents with them; intersecting the lists leaves few candidates, which the expression
itself then verifies. A rule whose matches need no particular trigram scans all texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepforge.llm.tables import stored

MOST_STRINGS = 64
#: Documents in one part of the index.
PART = 1 << 14
SPANS = "array<struct<kind:string,start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` are secrets if their ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    flags: int = re.ASCII


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, re.ASCII | re.IGNORECASE),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)


def trigram_query(pattern: str) -> list[list[list[str]]]:
    """What a match must hold: all entries, of each any alternative, of that all trigrams.

    Trigrams are lower-cased, as the index is. No entries: nothing is mandatory.
    """
    needs: list[list[list[str]]] = []

    def settle(strings: set[str]) -> set[str]:
        """Require the trigrams of the strings read so far, one of which stands in any match."""
        grams = [sorted({s[i : i + 3].lower() for i in range(len(s) - 2)}) for s in sorted(strings)]
        if all(grams):
            needs.append(grams)
        return {""}

    def read(items, strings: set[str]) -> set[str]:
        for kind, value in items:
            name, more = str(kind), None
            if name == "LITERAL":
                more = {chr(value)}
            elif name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
                more = {chr(v) for _, v in value}
            elif name == "SUBPATTERN":
                more = plain(value[3])
            elif name == "BRANCH":
                parts = [plain(branch) for branch in value[1]]
                more = None if None in parts else set().union(*parts)
            elif name == "MAX_REPEAT" and value[1] == 1:
                inner = plain(value[2])
                more = inner and inner | {""}
            if more is None or len(strings) * len(more) > MOST_STRINGS:
                strings = settle(strings)
                if name == "SUBPATTERN":
                    strings = settle(read(value[3], strings))
            else:
                strings = {a + b for a, b in product(strings, more)}
        return strings

    def plain(items) -> set[str] | None:
        """The few strings that a part of the expression stands for, if it does."""
        strings = {""}
        for item in items:
            before = len(needs)
            strings = read([item], strings)
            if str(item[0]) not in ("LITERAL", "IN", "SUBPATTERN", "BRANCH", "MAX_REPEAT") or strings == {""} or len(needs) > before:
                del needs[before:]
                return None
        return strings

    settle(read(re._parser.parse(pattern), {""}))
    return needs


def build_index(docs: DataFrame, wanted: list[str], part: int = PART) -> DataFrame:
    """Inverted index of ``docs`` (id, text): rows (part, gram, ids) list the documents that hold a wanted trigram.

    Documents are dealt by hash over parts of about ``part``, so that no list grows with the table.
    """
    codes = np.array([int.from_bytes(g.encode("ascii"), "big") for g in wanted])
    order = np.argsort(codes)

    @F.pandas_udf("array<int>")
    def held(texts: pd.Series) -> pd.Series:
        number = np.full(1 << 24, -1, np.int16)
        number[codes[order]] = order
        out = []
        for text in texts:
            data = np.frombuffer((text or "").encode().lower(), np.uint8).astype(np.uint32)
            found = number[data[:-2] << 16 | data[1:-1] << 8 | data[2:]] if len(data) > 2 else number[:0]
            out.append(np.unique(found[found >= 0]).astype(np.int32))
        return pd.Series(out, dtype=object)

    parts = docs.count() // part + 1
    grams = docs.select("id", F.explode(held("text")).alias("n")).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)))
    lists = grams.groupBy("part", "n").agg(F.collect_list("id").alias("ids"))
    return lists.select("part", F.element_at(F.array(*map(F.lit, wanted)), F.col("n") + 1).alias("gram"), "ids")


def find_candidates(index: DataFrame, queries: dict[str, list[list[list[str]]]]) -> DataFrame:
    """Documents (id, kinds) that meet the trigram query of some kind: its posting lists are intersected, those of alternatives united."""
    lists = index.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("gram", "ids"))).alias("lists"))
    none = F.array().cast(index.schema["ids"].dataType)
    holding = lambda gram: F.coalesce(F.col("lists")[gram], none)
    all_of = lambda grams: reduce(F.array_intersect, map(holding, grams))
    any_of = lambda need: reduce(F.array_union, map(all_of, need))
    found = F.array(*(F.struct(F.lit(kind).alias("kind"), reduce(F.array_intersect, map(any_of, needs)).alias("ids")) for kind, needs in queries.items()))
    pairs = lists.select(F.explode(found).alias("x")).select("x.kind", F.explode("x.ids").alias("id"))
    return pairs.groupBy("id").agg(F.collect_set("kind").alias("kinds"))


def _verified(rules: tuple[Rule, ...]):
    """A function that gives the spans of ``rules`` in a text, of those named in ``kinds`` if given."""
    compiled = [(r, re.compile(r.pattern, r.flags)) for r in rules]

    def spans(text: str | None, kinds: set[str] | None = None) -> list[tuple[str, int, int]]:
        return [
            (r.kind, m.start(), m.end())
            for r, pattern in compiled
            if text and (kinds is None or r.kind in kinds)
            for m in pattern.finditer(text)
            if m.end(r.group) - m.start(r.group) >= r.least
        ]

    return spans


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Spans of secrets in each text: ``key`` and spans (kind, start, end).

    Offsets count code points, the end is exclusive. Spans are ordered by start, then by
    the order of the rules. Within a rule they do not overlap; between rules they may.
    Null and empty texts have no spans; ``key`` must be unique. Whole texts are read.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    queries = {r: trigram_query(r.pattern) for r in rules}
    indexed = tuple(r for r in rules if queries[r])
    full = _verified(tuple(r for r in rules if not queries[r]))

    @F.pandas_udf(SPANS)
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([full(x) for x in texts], dtype=object)

    scanned = rows.select("id", scan("text").alias("scanned"))
    if indexed:
        wanted = sorted({g for r in indexed for need in queries[r] for grams in need for g in grams})
        index = stored(build_index(rows, wanted), "secret-index")
        candidates = stored(find_candidates(index, {r.kind: queries[r] for r in indexed}), "secret-candidates")
        check = _verified(indexed)

        @F.pandas_udf(SPANS)
        def verify(texts: pd.Series, kinds: pd.Series) -> pd.Series:
            return pd.Series([check(x, set(k)) for x, k in zip(texts, kinds)], dtype=object)

        verified = rows.join(candidates, "id").select("id", verify("text", "kinds").alias("verified"))
        scanned = scanned.join(verified, "id", "left")
    else:
        scanned = scanned.withColumn("verified", F.lit(None).cast(SPANS))
    place = F.create_map(*(F.lit(x) for n, r in enumerate(rules) for x in (r.kind, n)))
    both = F.concat("scanned", F.coalesce("verified", F.array().cast(SPANS)))
    ordered = F.array_sort(F.transform(both, lambda s: F.struct(s.start.alias("start"), place[s.kind].alias("place"), s.end.alias("end"), s.kind.alias("kind"))))
    return scanned.select(
        F.col("id").alias(key),
        F.transform(ordered, lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end"))).alias("spans"),
    )
