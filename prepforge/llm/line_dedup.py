"""Repeated passages of lines, found by content-defined chunks.

A rolling hash over the hashes of successive lines chooses where chunks start, so they
start alike in every text that holds the same lines, whatever stands before. A chunk
runs on until it has ``LEAST`` characters; a line of that length is a chunk of its own.
Chunks that stood earlier lead to the earlier text, whose lines are then compared
byte by byte around the chunk: all successive lines that agree are the repeated passage.
Blank lines belong to the line before them and are not compared.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType
from xxhash import xxh64_intdigest

from prepforge.llm.tables import stored

#: Least characters of a passage, line ends between its lines included.
LEAST = 80
#: One of so many successive lines starts a chunk.
SPAN = 3
#: Lines of an earlier text that are compared at once.
BLOCK = 32
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def line_chunks(text: str | None) -> list[list[str]]:
    """Each line that isn't blank, with the blank ones after it; in order, they hold all lines."""
    chunks: list[list[str]] = [[]]
    filled = False
    for line in (text or "").split("\n"):
        if line.strip():
            if filled:
                chunks.append([])
            filled = True
        chunks[-1].append(line)
    return chunks


def _filled(text: str | None) -> list[str]:
    return [line for line in (text or "").split("\n") if line.strip()]


def _is_passage(lines: list[str]) -> bool:
    """Long enough, and not just one short line again and again, as in a column of equal values."""
    return sum(map(len, lines)) + len(lines) - 1 >= LEAST and (len(lines[0]) >= LEAST or len(set(lines)) > 1)


def chunk_starts(lines: list[str]) -> list[int]:
    """Lines at which chunks start: the least rolling hash of each ``SPAN`` successive ones, long lines, and the first."""
    hashes = np.array([xxh64_intdigest(line.encode()) for line in lines], np.uint64)
    rolling = (hashes[:-1] * _FACTOR + hashes[1:])[::-1]
    starts = {0, *(n for n, line in enumerate(lines) if len(line) >= LEAST)}
    if len(rolling):
        span = min(SPAN, len(rolling))
        least = np.lib.stride_tricks.sliding_window_view(rolling, span).argmin(1)
        starts.update((len(rolling) - 1 - least - np.arange(len(least))).tolist())
    return sorted(starts)


def _chunks(text: str | None) -> Iterator[tuple[int, int, int, int]]:
    """Of each chunk: its first line, the lines from and before which a passage around it may reach, and its hash.

    Where a passage reaches further, or over a long line, it holds another chunk.
    """
    lines = _filled(text)
    if not lines:
        return
    sizes = [len(line) for line in lines]
    ends = [0, *accumulate(size + 1 for size in sizes)]
    for start in chunk_starts(lines):
        end = bisect_left(ends, ends[start] + LEAST + 1)
        if end > len(lines) or not _is_passage(lines[start:end]):
            continue
        low, high = start, end
        while low > max(start - SPAN, 0) and sizes[low - 1] < LEAST:
            low -= 1
        while high < len(lines) and sizes[high] < LEAST and (high < end + SPAN or ends[high + 1] <= ends[end + SPAN] + LEAST):
            high += 1
        yield start, low, high, xxh64_intdigest("\n".join(lines[start:end]).encode()) - (1 << 63)


def _hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [(key, *chunk) for key, text in zip(batch["id"], batch["text"]) for chunk in _chunks(text)]
        yield pd.DataFrame(rows, columns=["id", "line", "low", "high", "hash"])


@F.pandas_udf(ArrayType(StringType()))
def _passages(texts: pd.Series, ranges: pd.Series) -> pd.Series:
    """The lines of each range (low, high) of a text, blank ones left out."""
    out = []
    for text, wanted in zip(texts, ranges):
        lines = _filled(text)
        out.append(["\n".join(lines[r["low"] : r["high"]]) for r in wanted])
    return pd.Series(out, dtype=object)


@F.pandas_udf(StructType().add("text", StringType()).add("n_removed", IntegerType()))
def _without(texts: pd.Series, earlier: pd.Series) -> pd.DataFrame:
    """Texts without the passages that agree with lines of earlier texts; each of those says at which line to compare."""
    out = []
    for text, passages in zip(texts, earlier):
        lines, gone = _filled(text), set()
        for passage in () if passages is None else passages:
            same: list[int] = []
            for n, line in enumerate([*passage["lines"].split("\n"), None], passage["at"]):
                if 0 <= n < len(lines) and lines[n] == line:
                    same.append(n)
                    continue
                if same and _is_passage([lines[n] for n in same]):
                    gone.update(same)
                same = []
        kept = "\n".join(line for n, chunk in enumerate(line_chunks(text)) if n not in gone for line in chunk) if gone else text
        out.append((kept, len(gone)))
    return pd.DataFrame(out, columns=["text", "n_removed"])


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove passages of at least ``LEAST`` characters that stood earlier, in this or another document.

    Returns all rows and columns of ``docs`` with ``text`` shortened and the number of
    removed lines added as n_removed, blank ones not counted. Earlier means in a row with
    a smaller ``key`` or further up in the same text. Passages are whole lines; each of
    ``SPAN`` times ``LEAST`` characters or more is found, shorter ones if a chunk starts
    early enough in them. The first occurrence of every line stays, and so do shorter
    repeats, such as a few equal lines of code or figures. Null and empty texts and rows
    with a null ``key`` are returned as they are; a text that repeats whole becomes empty.
    ``key`` must be unique.
    """
    extra = [c for c in docs.columns if c != "n_removed"]
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).where("id is not null and text is not null")
    kind = docs.schema[key].dataType.simpleString()
    chunks = stored(rows.mapInPandas(_hashed, f"id {kind}, line int, low int, high int, hash long"), "line-chunks")
    firsts = chunks.groupBy("hash").agg(F.min(F.struct("id", "line", "low", "high")).alias("first"), F.count("*").alias("n")).where("n > 1")
    repeats = (
        chunks.select("id", "line", "hash").join(firsts.select("hash", "first.*").toDF("hash", "source", "first", "low", "high").hint("merge"), "hash")
        .where("id > source or id = source and line >= high")
    )
    ranges = stored(
        repeats.groupBy("id", "source", (F.col("line") - F.col("first")).alias("shift"), F.floor(F.col("first") / BLOCK).alias("block"))
        .agg(F.min("low").alias("low"), F.max("high").alias("high")).drop("block"),
        "line-ranges",
    )
    wanted = ranges.select("source", "low", "high").distinct().groupBy("source").agg(F.collect_list(F.struct("low", "high")).alias("ranges"))
    passages = (
        wanted.join(rows.hint("merge"), F.col("source") == F.col("id"))
        .select("source", F.explode(F.arrays_zip("ranges", _passages("text", "ranges").alias("lines"))).alias("x"))
        .select("source", "x.ranges.low", "x.ranges.high", "x.lines")
    )
    earlier = stored(
        ranges.join(passages.hint("merge"), ["source", "low", "high"])
        .groupBy("id").agg(F.collect_list(F.struct((F.col("low") + F.col("shift")).alias("at"), "lines")).alias("earlier")),
        "line-passages",
    )
    joined = docs.select(F.col(key).alias("row_id"), F.struct(*extra).alias("row")).join(earlier.hint("merge"), F.col("row_id") == F.col("id"), "left")
    cut = joined.select("row", "id", _without(F.when(F.col("id").isNotNull(), F.col("row")[text]), "earlier").alias("cut"))
    own = F.when(F.col("id").isNull(), F.col("row")[text]).otherwise(F.col("cut.text"))
    return cut.select(*(own.alias(c) if c == text else F.col("row")[c].alias(c) for c in extra), F.col("cut.n_removed").alias("n_removed"))
