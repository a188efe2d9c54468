"""Repair of conversations whose turns are missing, repeated, cut short or out of order.

A sound conversation is empty, or has an optional system turn and then pairs of a user and
an assistant turn. Each conversation gets the cheapest edits that make it sound:

- ``K`` keeps a turn (free), ``R`` gives it the role user or assistant (2), ``D`` deletes it
  (3; blank turns and repeats of an earlier role and text have to go), ``I`` inserts an
  empty turn (2). A turn that stays although its text breaks off costs 1 more.

Among equally cheap edits the one whose letters come first in ASCII order wins. The edits
are found by depth-first branch and bound: a stack of open prefixes, the least cost that
the remaining turns have on their own as bound, the best complete edits so far, and for
each place and state the best prefix that led there, which ends all worse ones.

Turns are dealt out by ranges of conversation and turn, so a conversation with very many of
them is spread over tasks. They are solved in pieces of ``PIECE`` turns, once for each state
in which a piece can begin; joining pieces then only compares a few routes.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepforge.llm.tables import stored

#: Turns that one search covers.
PIECE = 128
WHITE = " \t\n\x0b\x0c\r"
LEGAL = ("su", "ua", "au")
DELETE, REROLE, INSERT = 3, 2, 2

# What a conversation ends with so far: nothing, a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ROLE = {USER: "user", ASSISTANT: "assistant"}
ENDS = ((START, SYSTEM, USER, ASSISTANT), (SYSTEM, USER, ASSISTANT), (USER, ASSISTANT), (USER, ASSISTANT))

REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
MESSAGES = "array<struct<role:string,text:string>>"


def _kept(state: int, initial: str) -> int | None:
    if initial == "s" and state == START:
        return SYSTEM
    return NEXT[state] if initial and initial == ROLE[NEXT[state]][0] else None


def cheapest_edits(turns: list, entry: int = START) -> dict[int, tuple[int, str]]:
    """The cheapest (cost, letters) of the edits that lead from ``entry`` to each end state.

    A turn is (role, text, fault, copies); blank and duplicate ones may stand for several copies.
    """
    bound = [0]
    for role, _, fault, copies in reversed(turns):
        forced = fault in ("blank", "duplicate")
        alone = DELETE * copies if forced else (fault == "truncated") + (0 if role[:1] in ("s", "u", "a") else REROLE)
        bound.append(bound[-1] + alone)
    bound.reverse()
    best: dict[int, tuple[int, str]] = {}
    reached = [{} for _ in bound]
    stack = [(0, entry, 0, "")]
    while stack:
        at, state, cost, letters = stack.pop()
        if state in reached[at] and reached[at][state] <= (cost, letters):
            continue
        if all(end in best and best[end] < (cost + bound[at], letters) for end in ENDS[state]):
            continue
        reached[at][state] = (cost, letters)
        stack.append((at, NEXT[state], cost + INSERT, letters + "I"))
        if at == len(turns):
            best[state] = (cost, letters)
            continue
        role, _, fault, copies = turns[at]
        stack.append((at + 1, state, cost + DELETE * copies, letters + "D" * copies))
        if fault not in ("blank", "duplicate"):
            stays = cost + (fault == "truncated")
            stack.append((at + 1, NEXT[state], stays + REROLE, letters + "R"))
            kept = _kept(state, role[:1])
            if kept is not None:
                stack.append((at + 1, kept, stays, letters + "K"))
    return best


def _edited(turns: list, state: int, letters: str) -> list[tuple[str, str]]:
    """The turns that ``letters`` leave, as (role, text)."""
    out, at = [], 0
    rows = iter(turns)
    while at < len(letters):
        letter = letters[at]
        if letter == "I":
            state = NEXT[state]
            out.append((ROLE[state], ""))
            at += 1
            continue
        role, text, _, copies = next(rows)
        at += copies
        if letter == "K":
            state = _kept(state, role[:1])
            out.append((role, text))
        elif letter == "R":
            state = NEXT[state]
            out.append((ROLE[state], text))
    return out


class _Repair:
    """Joins the pieces of one conversation in order; gives out turns once their edits are settled."""

    def __init__(self):
        self.routes = {START: (0, [])}  # end state -> cost, [(entry, letters) of each open piece]
        self.open = []
        self.letters = []
        self.digest = hashlib.sha256()
        self.empty = True
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        self.last = self.first_turn = self.last_turn = None
        self.turns = 0

    def add(self, piece: dict) -> list[tuple[str, str]]:
        for name in self.faults:
            self.faults[name] += piece[name]
        if self.last is not None and self.last + piece["initials"][0] not in LEGAL:
            self.faults["illegal"] += 1
        self.last = piece["initials"][1]
        if piece["n_turns"]:
            self.turns += piece["n_turns"] - (self.last_turn == piece["turns"][0])
            self.first_turn = piece["turns"][0] if self.first_turn is None else self.first_turn
            self.last_turn = piece["turns"][1]
        joined = {}
        for entry, (cost, path) in self.routes.items():
            routes = piece["routes"].get(entry) or cheapest_edits(piece["rows"], entry)
            for end, (more, letters) in routes.items():
                new = (cost + more, path + [(entry, letters)])
                if end not in joined or self._order(new) < self._order(joined[end]):
                    joined[end] = new
        self.routes = joined
        self.open.append(piece["rows"])
        return self._settle()

    @staticmethod
    def _order(route: tuple) -> tuple[int, str]:
        return route[0], "".join(letters for _, letters in route[1])

    def _settle(self) -> list[tuple[str, str]]:
        out = []
        while self.open and len({path[0] for _, path in self.routes.values()}) == 1:
            entry, letters = [path.pop(0) for _, path in self.routes.values()][0]
            out += _edited(self.open.pop(0), entry, letters)
            self.letters.append(letters)
        for role, text in out:
            self.digest.update(("" if self.empty else "\n").encode() + f"{role}:{text}".encode())
            self.empty = False
        return out

    def close(self) -> tuple[list[tuple[str, str]], tuple]:
        """The remaining turns and the values of ``REPORT``."""
        best = min((r for end, r in self.routes.items() if end in (START, ASSISTANT)), key=self._order)
        self.routes = {ASSISTANT: best}
        rest = self._settle()
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return rest, (gaps, *self.faults.values(), best[0], "".join(self.letters), self.digest.hexdigest())


def _fault(text: str, first: bool) -> str:
    said = text.rstrip(WHITE)
    if not said:
        return "blank"
    if not first:
        return "duplicate"
    return "" if said[-1] in ".!?" else "truncated"


def _piece(rows: list) -> dict:
    """What is needed of successive rows (turn, role, text, copies, first) to join them to others."""
    out = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "rows": [], "routes": {}}
    turns, before = [], None
    for turn, role, text, copies, first in rows:
        fault = _fault(text, first)
        single = 1 if fault not in ("blank", "duplicate") else copies
        out["rows"].append((role, text, fault, single))
        if copies > single:
            out["rows"].append((role, text, "duplicate", copies - single))
            out["duplicate"] += copies - single
        if fault:
            out[fault] += single
        out["illegal"] += copies - 1 + (before is not None and before + role[:1] not in LEGAL)
        before = role[:1]
        if turn is not None and (not turns or turns[-1] != int(turn)):
            turns.append(int(turn))
    out["initials"] = (rows[0][1][:1], before)
    out["turns"], out["n_turns"] = (turns[0], turns[-1]) if turns else None, len(turns)
    return out


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repair conversations that lie in one partition; hand on pieces of those at its ends."""
    names = ["id", "block", "messages", *[c.split()[0] for c in REPORT.split(", ")], "piece"]
    place = TaskContext.get().partitionId() << 32
    none = (None,) * 8

    def in_pieces(name, rows, number):
        piece = _piece(rows)
        piece["routes"] = [(entry, list(cheapest_edits(piece["rows"], entry).items())) for entry in range(4)]
        return (name, place + number, None, *none, json.dumps(piece))

    current, rows, number, edge = None, [], 0, True
    for batch in batches:
        out = []
        for name, *row in batch.itertuples(index=False, name=None):
            if current is None or name != current[0]:
                if current is not None:
                    if edge:
                        out.append(in_pieces(current[0], rows, number))
                    else:
                        out.append(_finished(current[0], _piece(rows)))
                edge = current is None
                current, rows, number = (name,), [], 0
            elif len(rows) == PIECE:
                # a conversation that fills a piece may also go on behind this partition
                out.append(in_pieces(name, rows, number))
                rows, number, edge = [], number + 1, True
            rows.append(row)
        yield pd.DataFrame(out, columns=names)
    if current is not None:
        yield pd.DataFrame([in_pieces(current[0], rows, number)], columns=names)


def _finished(name: str, piece: dict) -> tuple:
    repair = _Repair()
    said = repair.add(piece)
    rest, report = repair.close()
    return (name, 0, said + rest, *report, None)


def _join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join the pieces of each conversation, which arrive in order."""
    names = ["id", "block", "messages", *[c.split()[0] for c in REPORT.split(", ")]]
    current, repair, block = None, None, 0
    for batch in batches:
        out = []
        for name, text in batch.itertuples(index=False, name=None):
            if current is None or name != current[0]:
                if current is not None:
                    rest, report = repair.close()
                    out.append((current[0], block, rest, *report))
                current, repair, block = (name,), _Repair(), 0
            piece = json.loads(text)
            piece["routes"] = {entry: {end: tuple(route) for end, route in ends} for entry, ends in piece["routes"]}
            said = repair.add(piece)
            if said:
                out.append((name, block, said, *(None,) * 8))
                block += 1
        yield pd.DataFrame(out, columns=names)
    if current is not None:
        rest, report = repair.close()
        yield pd.DataFrame([(current[0], block, rest, *report)], columns=names)


def repair(conversations: DataFrame) -> DataFrame:
    """Repair ``conversations`` (conv_id, turn, role, text).

    Returns (conv_id, block, messages, gaps, blank, duplicate, truncated, illegal, cost,
    audit, repaired_sha256). ``messages`` holds the repaired turns. Most conversations are one
    row; a long one may take several, in the order of ``block``. Its last row alone has the report:
    turn numbers missing between the first and the last, rows by their first fault (blank,
    duplicate, truncated), neighbours whose roles cannot follow each other, the cost and
    letters of the edits, and the SHA-256 of the repaired ``role:text`` lines.

    Rows are taken by turn, those without one first, then by role and text. A null role or
    text counts as one space; a role is known by its first letter, an empty one never stays.
    Other columns are ignored; no rows give no conversations.
    """
    blank_null = lambda c: F.coalesce(F.col(c), F.lit(" ")).alias(c)
    rows = conversations.select("conv_id", "turn", blank_null("role"), blank_null("text")).withColumn("digest", F.md5("text"))
    place = F.struct(F.col("turn").isNotNull(), F.col("turn").alias("turn"))
    firsts = rows.groupBy("conv_id", "role", "digest").agg(F.min(place)["turn"].alias("turn"))
    # equal rows become one, which learns from the same grouping whether it is the first with its text
    both = rows.select("*", F.lit(1).alias("copies"), F.lit(False).alias("first")).unionByName(
        firsts.select("*", F.lit(None).cast("string").alias("text"), F.lit(0).alias("copies"), F.lit(True).alias("first"))
    )
    merged = both.groupBy("conv_id", "turn", "role", "digest").agg(F.max("text").alias("text"), F.sum("copies").alias("copies"), F.max("first").alias("first"))
    order = ["conv_id", "turn", "role"]
    dealt = merged.repartitionByRange(*order, F.left("text", F.lit(64))).sortWithinPartitions(*order, "text")
    as_text = [F.col(c).cast("string") for c in ("conv_id", "turn")]
    schema = f"id string, block long, messages {MESSAGES}, {REPORT}"
    solved = stored(dealt.select(*as_text, "role", "text", "copies", "first").mapInPandas(_solve, f"{schema}, piece string"), "repaired-pieces")
    pieces = solved.where("piece is not null").select("id", "block", "piece").repartition("id").sortWithinPartitions("id", "block")
    joined = pieces.select("id", "piece").mapInPandas(_join, schema)
    both_ways = solved.where("piece is null").drop("piece").unionByName(joined)
    return both_ways.withColumn("id", F.col("id").cast(conversations.schema["conv_id"].dataType)).withColumnRenamed("id", "conv_id")
