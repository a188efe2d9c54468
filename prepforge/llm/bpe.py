"""Byte-pair encoding by a tokenization automaton.

The merges of a tokenizer file are compiled, in their order, into a deterministic
automaton whose arcs carry tokens and which accepts exactly the token sequences that
the merges produce. Merging u and v into w adds one gadget: an arc w that leaves every
state u could leave, and a copy of the state after u that has lost its arc v. Copies
are kept as differences to the state they copy and are resolved, once, when a
transition is first taken; from then on it is read from the table.

A word is encoded by the single path of arcs whose labels spell it, and token ids are
decoded by emitting the labels of their arcs.
"""

from __future__ import annotations

import json
from array import array
from functools import lru_cache

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level tokenizers split a text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CACHED_WORDS = 400_000


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in the file: itself if printable, else one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Automaton:
    """Arcs, gadgets and the transition table of one tokenizer."""

    def __init__(self, content: str):
        file = json.loads(content)
        model, byte_of = file["model"], _byte_characters()
        spell = lambda token: bytes(byte_of[c] for c in token)
        self.special = {t["content"]: t["id"] for t in file.get("added_tokens", [])}
        self.labels = {i: spell(t) for t, i in model["vocab"].items() if t not in self.special}
        self.labels |= {i: t.encode() for t, i in self.special.items()}
        self.arcs = {label: i for i, label in self.labels.items() if i not in self.special.values()}
        self.spelled = [self.labels.get(i, b"") for i in range(max(self.labels) + 1)]
        self.labelled = ahocorasick.Automaton()
        for label, arc in self.arcs.items():
            self.labelled.add_word(label.decode("latin-1"), (len(label), arc))
        self.labelled.make_automaton()
        self.step, self.halves, self.lost = {}, {}, {}
        for step, merge in enumerate(model["merges"], 1):
            self._merge(step, *(merge.split(" ") if isinstance(merge, str) else merge), model["vocab"])
        self.open: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}
        names = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self.cut = regex.compile(f"({names})") if names else None

    def _merge(self, step: int, u: str, v: str, vocab: dict[str, int]) -> None:
        """Add the gadget of one merge: arc w = u + v, and arc v lost after u from this step on."""
        left, right, whole = vocab[u], vocab[v], vocab[u + v]
        self.lost[left, right] = step
        if whole not in self.step:
            self.step[whole], self.halves[whole] = step, (left, right)

    def follows(self, last: int, arc: int) -> bool:
        """Whether ``arc`` leaves the state that ``last`` leads to."""
        key = last << 32 | arc
        if key not in self.open:
            self.open[key] = self._resolve(last, arc)
        return self.open[key]

    def _resolve(self, last: int, arc: int) -> bool:
        """Walk back through the copies, newest gadget first, to an arc lost before the copy was made."""
        until = len(self.lost) + 1
        while True:
            if self.lost.get((last, arc), until) < until:
                return False
            born_last, born_arc = self.step.get(last, 0), self.step.get(arc, 0)
            if born_last == born_arc == 0:
                return True
            if born_last > born_arc:
                until, last = born_last, self.halves[last][1]
            else:
                until, arc = born_arc + 1, self.halves[arc][0]

    def path(self, word: bytes) -> list[int]:
        """The arcs that spell ``word``.

        Each prefix of a word has one path, so the last arc of that path is its state,
        and a longer prefix is reached from exactly one shorter one.
        """
        state, start, known = [-1] * (len(word) + 1), [0] * (len(word) + 1), self.open
        for last, (size, arc) in self.labelled.iter(word.decode("latin-1")):
            end = last + 1
            if state[end] < 0:
                at = end - size
                key = state[at] << 32 | arc
                if not at or (known[key] if key in known else self.follows(state[at], arc)):
                    state[end], start[end] = arc, at
        taken, end = [], len(word)
        while end:
            taken.append(state[end])
            end = start[end]
        return taken[::-1]

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        out, words = [], self.words
        for n, part in enumerate(self.cut.split(text) if self.cut else [text]):
            if n % 2:
                out.append(self.special[part].to_bytes(4, "little"))
                continue
            for word in SPLIT.findall(part):
                ids = words.get(word)
                if ids is None:
                    if len(words) >= CACHED_WORDS:
                        words.clear()
                    ids = words[word] = array("I", self.path(word.encode())).tobytes()
                out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text whose bytes the arcs' labels spell."""
        return b"".join(map(self.spelled.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


@lru_cache(2)
def automaton(content: str) -> Automaton:
    return Automaton(content)


def _content(tokenizer_file: str) -> str:
    with open(tokenizer_file, encoding="utf-8") as file:
        return file.read()


def with_token_ids(docs: DataFrame, tokenizer_file: str, text: str = "text", to: str = "token_ids") -> DataFrame:
    """Add the token ids of ``text`` as binary, four little-endian bytes each.

    ``tokenizer_file`` is a byte-level BPE file in JSON, read once by the driver. Special
    tokens that stand in a text become their ids; none are added. A null or empty text
    has no tokens (an empty binary). Whole texts are encoded, whatever their length.
    """
    content = _content(tokenizer_file)

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        one = automaton(content)
        return pd.Series([one.encode(x or "") for x in texts], dtype=object)

    return docs.withColumn(to, encode(F.col(text)))


def with_decoded_text(docs: DataFrame, tokenizer_file: str, ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """Add the text that the token ids in ``ids`` stand for; null ids give an empty text."""
    content = _content(tokenizer_file)

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        one = automaton(content)
        return pd.Series([one.decode(x or b"") for x in rows], dtype=object)

    return docs.withColumn(to, decode(F.col(ids)))
