"""Conversation repair against an exhaustive search. All turns are made up for the test."""

import hashlib
import heapq
import random
import re

import pytest

from prepforge.llm import conversation_repair
from prepforge.llm.conversation_repair import repair

SOUND = re.compile(r"(s?(ua)+)?")


def by_hand(rows):
    """The report on one conversation, by trying edits in order of cost and letters."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    counts, faults, seen = {"blank": 0, "duplicate": 0, "truncated": 0}, [], set()
    for _, role, text in rows:
        said = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "" if said[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults.append(fault)
        if fault:
            counts[fault] += 1
    turns = {t for t, _, _ in rows if t is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    heap, done = [(0, "", 0, ())], set()
    while True:
        cost, letters, at, out = heapq.heappop(heap)
        roles = "".join(role[:1] or "?" for role, _ in out)
        if (at, len(roles), roles[-1:]) in done or not SOUND.fullmatch(roles + {"s": "ua", "u": "a"}.get(roles[-1:], "")):
            continue
        if at == len(rows) and SOUND.fullmatch(roles):
            break
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 2, letters + "I", at, (*out, (role, ""))))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(heap, (cost + 3, letters + "D", at + 1, out))
            if faults[at] in ("", "truncated"):
                more = faults[at] == "truncated"
                heapq.heappush(heap, (cost + more, letters + "K", at + 1, (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 2 + more, letters + "R", at + 1, (*out, (new, text))))
    said = "\n".join(f"{role}:{text}" for role, text in out)
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (gaps, *counts.values(), illegal, cost, letters, hashlib.sha256(said.encode()).hexdigest())


def reports(df):
    return {r.conv_id: tuple(r)[3:] for r in repair(df).where("audit is not null").collect()}


def made_up(rng, n):
    texts = ["Yes.", "No", "Why?", "", " \t", None, "Go on!", "Well...", "Über", "a\nb. "]
    roles = ["user", "assistant"] * 4 + ["system", None, "tool", ""]
    return [(rng.choice([None, *range(6)]) if rng.random() < 0.3 else i, rng.choice(roles), rng.choice(texts)) for i in range(n)]


@pytest.mark.parametrize("piece", [2, 128])
def test_edits_are_the_cheapest(spark, monkeypatch, piece):
    """With short pieces nearly every conversation is joined from several."""
    monkeypatch.setattr(conversation_repair, "PIECE", piece)
    rng = random.Random(piece)
    talks = {i: made_up(rng, rng.randint(1, 7)) for i in range(150)}
    rows = [(i, *row, "other") for i, talk in talks.items() for row in talk]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, copies string")
    got = reports(df)
    assert got.keys() == talks.keys()
    for i, talk in talks.items():
        assert got[i] == by_hand(talk), talk


def test_a_long_conversation_is_joined_from_pieces(spark):
    talk = [(i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(3000) if i % 700 != 5]
    copies = [(0, "user", "Turn 0.")] * 500
    df = spark.createDataFrame([(7, *row) for row in talk + copies], "conv_id long, turn long, role string, text string")
    blocks = repair(df).orderBy("block").collect()
    report = blocks[-1]
    said = [tuple(m) for b in blocks for m in b.messages]
    assert report.duplicate == 500 and report.gaps == 5 and report.cost == 1500 + 5 * 2 and report.audit.count("I") == 5
    assert [role for role, _ in said] == ["user", "assistant"] * (len(said) // 2)
    assert report.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in said).encode()).hexdigest()


def test_no_rows_and_long_texts(spark):
    shape = "conv_id long, turn long, role string, text string"
    assert repair(spark.createDataFrame([], shape)).count() == 0
    text = "word " * 200_000 + "."
    got = reports(spark.createDataFrame([(1, 0, "user", text), (1, 1, "assistant", text)], shape))
    assert got[1][-3:] == (0, "KK", hashlib.sha256(f"user:{text}\nassistant:{text}".encode()).hexdigest())
