"""Benchmark passages in documents against a plain search. All texts are made up for the test."""

import random
import re

import duckdb

from prepforge.llm.decontamination import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(docs, items):
    windows = {}
    for item, text in items:
        said = words(text)
        for i in range(max(len(said) - 9, 1) if said else 0):
            windows.setdefault(tuple(said[i:i + 10]), set()).add(item)
    out = []
    for doc, text in docs:
        said, hit, found = words(text), set(), set()
        for width in {len(w) for w in windows}:
            for i in range(len(said) - width + 1):
                if (owners := windows.get(tuple(said[i:i + width]))) is not None:
                    hit |= set(range(i, i + width))
                    found |= {str(o) for o in owners if o is not None}
        out.append((doc, len(said), len(hit), tuple(sorted(found))))
    return sorted(out, key=repr)


def found(spark, docs, items):
    d = spark.createDataFrame([(*r, "x") for r in docs], "doc_id long, text string, gram string")
    i = spark.createDataFrame([(*r, 1) for r in items], "item_id long, text string, owners int")
    return sorted(((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in find_contamination(d, i).collect()), key=repr)


def test_every_shared_passage_is_found(spark):
    rng = random.Random(5)
    text = lambda n, few: " ".join(rng.choice(["the", "Éa", "b2", "Çb", "of", "x"][:few] + [f"w{rng.randint(0, 40)}"] * (few > 2)) + rng.choice(["", ",", "\n", ".–"]) for _ in range(n))
    items = [(i, text(rng.randint(10, 40), 6)) for i in range(30)] + [(100, text(60, 2)), (101, None), (7, text(15, 6)), (None, text(14, 6))]
    docs = []
    for n in range(120):
        inside = [rng.choice(items)[1] or "" for _ in range(rng.randint(0, 3))]
        parts = [" ".join((p.split() or [""])[rng.randint(0, 4):][:rng.randint(5, 40)]) for p in inside]
        docs.append((n, " ".join([text(rng.randint(0, 30), 5), *parts, text(rng.randint(0, 9), 2)])))
    docs += [(500, None), (501, ""), (502, "A"), (503, docs[3][1]), (3, docs[3][1]), (3, docs[9][1]), (504, "the of " * 30_000)]
    assert found(spark, docs, items) == by_hand(docs, items)
    short = [(200, "Of"), (201, "the Of, x"), (202, "éa b2 of the x éa b2 of the"), (203, "?!")]
    assert found(spark, docs, items + short) == by_hand(docs, items + short)


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a b c")]) == []
    assert found(spark, [(1, "a b c")], []) == [(1, 3, 0, ())]


def test_documents_of_the_table(spark, sf_small):
    from prepforge.llm.queries import contaminated_documents

    read = lambda name: duckdb.connect().execute(f"select * from '{sf_small}/{name}.parquet'").fetchall()
    docs = [(r[0], r[1]) for r in read("documents")]
    want = [r[:3] + (len(r[3]), r[2] > 0) for r in by_hand(docs, read("benchmark"))]
    got = contaminated_documents(spark, sf_small).drop("items_sha256").collect()
    assert sorted(map(tuple, got)) == sorted(want) and any(r[-1] for r in want)
