"""Repeated byte strings across documents, by sorting suffixes where equal ones must meet.

Every position is a suffix of its text, compared by its first 50 bytes. The smallest
24-byte hash within these bytes is the position's mark: equal strings have equal marks, so
suffixes are dealt to the partitions by their marks, and each partition sorts its own.
Equal strings are neighbours then, and the first of them belongs to the earliest document.

Steps before the sort keep it small without changing its result. Texts are cut into
pieces at content-defined places; a piece that stands with the same 49 bytes behind it in
an earlier document is repeated whole, and only its first copy is sorted. Of the rest, only
positions whose mark also occurs in another document can repeat. Marks that very many
documents share are dealt out string by string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepforge.llm.tables import stored

LENGTH = 50
GRAM = 24
#: Documents that may share a mark before its strings are dealt out one by one.
CROWDED = 20_000
PIECE_BITS = 7
SEGMENT = 1 << 21
_ODD = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 24 bytes from each position on, each built from two shorter ones."""
    values = data.astype(np.uint64) + np.uint64(1)
    for odd, ahead in zip(_ODD, (1, 2, 4, 8, 8)):
        values = values[:-ahead] * odd + (values[ahead:] ^ values[ahead:] >> np.uint64(29))
    return (values ^ values >> np.uint64(32)) * _ODD[0]


def _least_within(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest of ``span`` neighbours from each position on."""
    width = 1
    while 2 * width <= span:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = span - width
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _segments(data: bytes) -> Iterator[tuple[int, np.ndarray, np.ndarray, list[int]]]:
    """Stretches of a text: offset, bytes, 24-byte hashes, and where its pieces start and end.

    Only positions that start a string of 50 bytes belong to a piece.
    """
    starts = len(data) - LENGTH + 1
    for base in range(0, max(starts, 0), SEGMENT):
        part = np.frombuffer(data, np.uint8, min(SEGMENT, starts - base) + LENGTH - 1, base)
        grams, size = _gram_hashes(part), len(part) - LENGTH + 1
        marks = grams[:size] >> np.uint64(64 - PIECE_BITS) == 0
        cuts = np.flatnonzero(marks[1:] & ~marks[:-1]) + 1
        yield base, part, grams, [0, *cuts.tolist(), size]


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The pieces of each text with a digest of the bytes that their strings cover."""
    for batch in batches:
        rows = []
        for key, text in zip(batch["id"], batch["text"]):
            for base, part, _, cuts in _segments((text or "").encode()):
                raw = part.tobytes()
                rows += [(key, base + a, b - a, xxhash.xxh3_128_digest(raw[a : b + LENGTH - 1])) for a, b in zip(cuts, cuts[1:])]
        yield pd.DataFrame(rows, columns=["id", "start", "size", "digest"])


def _marks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The different marks of each text."""
    for batch in batches:
        ids, marks = [], []
        for key, text in zip(batch["id"], batch["text"]):
            found = [least[np.flatnonzero(np.diff(least, prepend=~least[:1]))] for least in map(_least, _segments((text or "").encode()))]
            if found:
                marks.append(np.unique(np.concatenate(found)))
                ids.append(np.full(len(marks[-1]), key))
        if ids:
            yield pd.DataFrame({"id": np.concatenate(ids), "mark": np.concatenate(marks)})


def _least(segment: tuple) -> np.ndarray:
    return _least_within(segment[2], LENGTH - GRAM + 1).view(np.int64)


def _shared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of rows sorted by mark, those whose mark stands in another row, too."""
    last, repeats = None, False
    for batch in batches:
        rows = batch if last is None else pd.concat([last, batch], ignore_index=True)
        same = np.diff(rows["mark"].to_numpy()) == 0
        before = np.concatenate([[repeats], same])
        yield rows[:-1][before[:-1] | same]
        last, repeats = rows[-1:], bool(before[-1])
    if repeats:
        yield last


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs of positions whose mark is shared, with the bytes that their strings cover.

    Pieces that are repeated whole are left out. ``mark`` tells which runs must meet; for
    crowded marks each string stands alone, under its own hash.
    """
    for batch in batches:
        rows = []
        for key, text, known, marks, crowded in zip(batch["id"], batch["text"], batch["known"], batch["marks"], batch["crowded"]):
            if marks is None:
                continue
            data, marks, known, crowded = (text or "").encode(), np.sort(marks), set(() if known is None else known), set(crowded)
            for segment in _segments(data):
                base, _, _, pieces = segment
                least = _least(segment)
                change = np.diff(least, prepend=~least[:1]) != 0
                change[pieces[:-1]] = True
                cuts = np.flatnonzero(change)
                found = least[cuts]
                wanted = marks[np.minimum(np.searchsorted(marks, found), len(marks) - 1)] == found
                if known:
                    gone = np.array([base + a in known for a in pieces[:-1]])
                    wanted &= ~gone[np.searchsorted(pieces, cuts, "right") - 1]
                ends = np.append(cuts[1:], len(least))
                for a, b, mark in zip((base + cuts[wanted]).tolist(), (base + ends[wanted]).tolist(), found[wanted].tolist()):
                    if mark in crowded:
                        strings = [data[i : i + LENGTH] for i in range(a, b)]
                        rows += [(key, i, 1, xxhash.xxh3_64_intdigest(x) - (1 << 63), x) for i, x in enumerate(strings, a)]
                    else:
                        rows.append((key, a, b - a, mark, data[a : b + LENGTH - 1]))
        yield pd.DataFrame(rows, columns=["id", "start", "size", "mark", "bytes"])


def _sorted_suffixes(rows: pd.DataFrame) -> tuple[np.ndarray, ...]:
    """Of all positions in ``rows``: row, place in it, whether its string is the first of its
    kind, and whether a row of another id holds it earlier."""
    sizes = rows["size"].to_numpy()
    row = np.repeat(np.arange(len(rows)), sizes)
    within = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    raw = np.frombuffer(b"".join(rows["bytes"]), np.uint8)
    covered = sizes + LENGTH - 1
    suffixes = np.lib.stride_tricks.sliding_window_view(raw, LENGTH)[(np.cumsum(covered) - covered)[row] + within]
    suffixes = suffixes.view(f"S{LENGTH}").ravel()
    order = np.argsort(suffixes, kind="stable")
    new = np.append(True, suffixes[order[1:]] != suffixes[order[:-1]])
    ids = rows["id"].to_numpy()[row]
    first, later = np.empty(len(row), bool), np.empty(len(row), bool)
    first[order] = new
    later[order] = ids[order] != ids[order[new]][np.cumsum(new) - 1]
    return row, within, first, later


def _repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of runs sorted by mark and document, the positions whose string an earlier document holds.

    Only runs with the first copy of a string are kept for the batches that follow.
    """
    held = None
    for batch in batches:
        if not len(batch):
            continue
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        row, within, first, later = _sorted_suffixes(rows)
        later &= row >= len(rows) - len(batch)
        joined = np.append(False, later[:-1] & (row[1:] == row[:-1]))
        begins = np.flatnonzero(later & ~joined)
        sizes = np.bincount(np.cumsum(later & ~joined)[later] - 1, minlength=len(begins))
        at = row[begins]
        yield pd.DataFrame({"id": rows["id"].to_numpy()[at], "start": rows["start"].to_numpy()[at] + within[begins], "size": sizes})
        marks = rows["mark"].to_numpy()
        keep = marks == marks[-1]
        keep &= np.bincount(row[first], minlength=len(rows)) > 0
        held = rows[keep]


def _repeated_whole(pieces: DataFrame, content: str) -> DataFrame:
    """The pieces whose content also stands in a document with a smaller id."""
    firsts = pieces.groupBy(content).agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    return pieces.join(firsts, content).where("id > first").select("id", "start", "size")


def repeated_positions(docs: DataFrame) -> DataFrame:
    """Where texts (id, text) repeat 50 bytes of a document with a smaller id.

    Returns (id, start, size): a repeated string starts at each of these positions.
    """
    kind = docs.schema["id"].dataType.simpleString()
    pieces = stored(docs.mapInPandas(_pieces, f"id {kind}, start long, size int, digest binary"), "suffix-pieces")
    whole = stored(_repeated_whole(pieces, "digest"), "suffix-whole")
    known = whole.groupBy("id").agg(F.collect_list("start").alias("known"))
    marks = docs.mapInPandas(_marks, f"id {kind}, mark long").repartition("mark").sortWithinPartitions("mark")
    shared = stored(marks.mapInPandas(_shared, f"id {kind}, mark long"), "suffix-shared")
    crowded = shared.groupBy("mark").count().where(F.col("count") > CROWDED).select("mark", F.col("mark").alias("crowded"))
    flagged = shared.join(F.broadcast(crowded), "mark", "left")
    wanted = flagged.groupBy("id").agg(F.collect_list("mark").alias("marks"), F.collect_list("crowded").alias("crowded"))
    about = stored(wanted.join(known, "id", "left"), "suffix-wanted")
    runs = docs.join(about, "id", "left").select("id", "text", "known", "marks", "crowded")
    runs = runs.mapInPandas(_runs, f"id {kind}, start long, size int, mark long, bytes binary")
    again = runs.repartition("mark").sortWithinPartitions("mark", "id").mapInPandas(_repeats, f"id {kind}, start long, size int")
    return whole.unionByName(again)


def _keep(text: str | None, starts, sizes) -> tuple[int, int, int, bytes]:
    """Bytes of a text, removed bytes and runs, and what remains."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    change = np.zeros(len(data) + 1, np.int64)
    if starts is not None:
        begin = np.asarray(starts, np.int64)
        np.add.at(change, begin, 1)
        np.add.at(change, begin + np.asarray(sizes, np.int64) + LENGTH - 1, -1)
    gone = np.cumsum(change)[:-1] > 0
    runs = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + (len(gone) > 0 and gone[0]))
    return len(data), int(gone.sum()), runs, data[~gone].tobytes()


def drop_repeated_strings(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte covered by a 50-byte string that an earlier document also holds.

    Returns ``key``, n_bytes, n_removed, n_spans (runs of removed bytes) and kept, the
    remaining bytes joined; they may split a character, so kept is binary. Earlier means
    a smaller ``key``, which must be unique and numeric. Strings are judged on the input
    and never cross documents. Null texts count as empty; short texts stay whole.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    found = repeated_positions(rows).groupBy("id").agg(F.collect_list(F.struct("start", "size")).alias("found"))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, starts: pd.Series, sizes: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(map(_keep, texts, starts, sizes)), columns=["n_bytes", "n_removed", "n_spans", "kept"])

    return rows.join(found, "id", "left").select(F.col("id").alias(key), cut("text", "found.start", "found.size").alias("r")).select(key, "r.*")
