"""Deduplication operators against brute force on small rows made up for the tests."""

import random

import numpy as np

from prepforge.llm import embedding_dedup, line_dedup, simhash, suffix_dedup, weighted_sampling

WORDS = [a + b for a in "ba ce di fo gu ha ki lo mu ne".split() for b in "ra se ti vo zu".split()]


def _texts(n=60, seed=1):
    rnd = random.Random(seed)
    base = [" ".join(rnd.choice(WORDS) for _ in range(rnd.randint(30, 120))) for _ in range(n // 3)]
    rows = list(base)
    for text in base:
        words = text.split()
        rows += [text, " ".join(words[:20] + ["new"] + words[20:])]
    return rows + ["", None, " ", "one", "été " * 40]


def _table(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, id string")


def _smallest_reachable(n, linked):
    least = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            if (least[a], least[b]) != (low, low):
                least[a] = least[b] = low
                changed = True
    return least


def test_simhash_groups_equal_brute_force(spark):
    texts = _texts()
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(_table(spark, texts)).collect()}
    prints = [simhash.fingerprint(t) for t in texts]
    linked = [(a, b) for a in range(len(texts)) for b in range(a) if ((prints[a] ^ prints[b]) & (1 << 64) - 1).bit_count() <= 2]
    assert [got[i].component_id for i in range(len(texts))] == _smallest_reachable(len(texts), linked)
    assert got[60].fingerprint == "0" * 16 and got[61].component_id == 60


def test_fingerprint_links_connect_the_same_groups_when_anchors_are_crowded(spark):
    rnd = random.Random(2)
    centre = [rnd.getrandbits(63) for _ in range(4)]
    prints = sorted({c ^ (1 << rnd.randrange(63)) ^ (1 << rnd.randrange(63)) for c in centre for _ in range(30)} | set(centre))
    table = spark.createDataFrame([(p,) for p in prints], "simhash long")
    for distance in (0, 1, 2):
        want = _smallest_reachable(len(prints), [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= distance])
        for crowded in (0, 128):
            links = [(prints.index(r.a), prints.index(r.b)) for r in simhash.fingerprint_links(table, distance, crowded).collect()]
            assert _smallest_reachable(len(prints), links) == want, (distance, crowded)


def test_near_duplicates_keep_one_row_with_all_columns(spark):
    kept = simhash.drop_near_duplicates(_table(spark, ["a b c d", "a b c d", "x y z"]))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2] and kept.columns == ["doc_id", "text", "id"]
    assert simhash.drop_near_duplicates(_table(spark, ["a"]).limit(0)).count() == 0


def test_vector_links_equal_brute_force_also_in_split_buckets(spark):
    rng = np.random.default_rng(3)
    near = rng.normal(size=(6, 24)).repeat(12, 0)
    vectors = (near + 0.12 * rng.normal(size=near.shape)).astype("float32").tolist()
    vectors += [vectors[0], vectors[0], [0.0] * 24, None, [float("nan")] * 24, [1.0, None] * 12, [1.0, 2.0], []]
    labels = [i % 2 for i in range(72)] + [0] * 8
    labels[5] = None
    table = spark.createDataFrame([(i, v, l) for i, (v, l) in enumerate(zip(vectors, labels))], "vec_id long, embedding array<float>, label int")
    usable = [i for i in range(74) if labels[i] is not None]
    unit = {i: np.array(vectors[i], "float32").astype(float) for i in usable}
    cosine = lambda a, b: unit[a] @ unit[b] / np.linalg.norm(unit[a]) / np.linalg.norm(unit[b])
    linked = [(a, b) for a in usable for b in usable if b < a and labels[a] == labels[b] and cosine(a, b) >= 0.93]
    count = np.bincount(np.array(linked).ravel(), minlength=80)
    for block in (4, 2048):
        rows = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(table, block=block).collect()}
        assert [rows[i].n_links for i in range(80)] == count.tolist()
        assert [rows[i].component_id for i in range(80)] == _smallest_reachable(80, linked)
        assert all(r.kept == (r.vec_id == r.component_id) for r in rows.values())


def test_repeated_passages_of_lines_go_and_first_ones_stay(spark):
    passage = "\n".join(f"line {n} of a passage" for n in range(30))
    texts = [f"start\n{passage}\nend", f"other start\nand more\n{passage}\nother end", "single\nsingle", passage, None, ""]
    rows = {r.doc_id: r for r in line_dedup.drop_repeated_lines(_table(spark, texts)).collect()}
    assert rows[0].text == texts[0] and rows[2].text == texts[2] and rows[4].text is None and rows[5].text == ""
    assert rows[1].text == "other start\nand more\nother end" and rows[1].n_removed == 30
    assert rows[3].text == "" and rows[3].n_removed == 30


def test_short_repeats_in_code_and_figures_stay(spark):
    code = "def {0}(x):\n    if x == {1}:\n        return 1\n    else:\n        return 2"
    texts = [code.format("first", 10), code.format("second", 11), "0\n0\n0\n0\n0\n1", "0\n" * 500 + "1", "0\n" * 500 + "2"]
    assert [r.text for r in line_dedup.drop_repeated_lines(_table(spark, texts)).orderBy("doc_id").collect()] == texts


def _shared_lines(lines, number, texts):
    """Length of the longest passage around each line that stands earlier, from comparing every line with every other."""
    longest = [0] * len(lines)
    for earlier, other in enumerate(texts[: number + 1]):
        for shift in range(-len(other), len(lines)):
            if earlier == number and shift <= 0:
                continue
            same = []
            for n in range(len(lines) + 1):
                if n < len(lines) and 0 <= n - shift < len(other) and lines[n] == other[n - shift]:
                    same.append(n)
                    continue
                size = sum(len(lines[i]) + 1 for i in same) - 1
                for i in same:
                    longest[i] = max(longest[i], size)
                same = []
    return longest


def test_line_dedup_removes_what_brute_force_finds(spark):
    rnd = random.Random(8)
    line = lambda most: " ".join(rnd.choice(WORDS) for _ in range(rnd.randint(1, most)))
    # Passages of one to forty lines, each of over 50 words, put whole or in part between lines of their own.
    passages = []
    for most in (3, 8, 14, 19, 60) * 4:
        passages.append([])
        while sum(len(x.split()) for x in passages[-1]) <= 50 or len("\n".join(passages[-1])) < 3 * line_dedup.LEAST:
            passages[-1].append(line(most))
    texts = []
    for _ in range(150):
        own = [line(9) for _ in range(rnd.randint(0, 12))]
        for passage in rnd.sample(passages, rnd.randint(0, 3)):
            place = rnd.randint(0, len(own))
            own[place:place] = passage if rnd.random() < 0.8 else passage[: rnd.randint(1, len(passage))]
        texts.append(own)
    table = _table(spark, ["\n\n".join(x) if i % 2 else "\n".join(x) for i, x in enumerate(texts)])
    whole = 0
    for row in line_dedup.drop_repeated_lines(table.repartition(5)).collect():
        lines = texts[row.doc_id]
        longest = _shared_lines(lines, row.doc_id, texts)
        kept = [x for x in row.text.split("\n") if x]
        assert len(kept) == len(lines) - row.n_removed
        certain = [x for x, size in zip(lines, longest) if size < line_dedup.LEAST]
        likely = [x for x, size in zip(lines, longest) if size < 3 * line_dedup.LEAST]
        places = iter(kept)
        assert all(x in places for x in certain), row.doc_id
        places = iter(likely)
        assert all(x in places for x in kept), row.doc_id
        whole += row.n_removed
    assert whole > 500


def test_line_dedup_of_odd_tables(spark):
    passage = "\n".join(f"line {n} of a passage" for n in range(30))
    odd = spark.createDataFrame([(None, passage, 1, "a"), (1, passage, 2, "b"), (2, passage + "\r", 3, None)], "doc_id long, text string, gone int, earlier string")
    rows = line_dedup.drop_repeated_lines(odd).orderBy("doc_id").collect()
    assert [(r.gone, r.earlier, r.n_removed) for r in rows] == [(1, "a", 0), (2, "b", 0), (3, None, 29)] and rows[2].text == "line 29 of a passage\r"
    assert line_dedup.drop_repeated_lines(odd.limit(0)).count() == 0


def test_line_chunks_hold_all_lines():
    for text in ("", "a", "a\n", "\n\n\n", "\n".join("abcdefgh" * 4)):
        assert "\n".join(line for chunk in line_dedup.line_chunks(text) for line in chunk) == text


def _assert_earlier_strings_removed(texts, rows):
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        strings = [data[p : p + 50] for p in range(len(data) - 49)]
        gone = {q for p, s in enumerate(strings) if s in seen for q in range(p, p + 50)}
        seen |= set(strings)
        assert bytes(rows[i].kept) == bytes(b for q, b in enumerate(data) if q not in gone), i
        assert (rows[i].n_bytes, rows[i].n_removed) == (len(data), len(gone))
        assert rows[i].n_spans == sum(q - 1 not in gone for q in gone)


def test_repeated_strings_equal_brute_force(spark):
    rnd = random.Random(5)
    shared = " ".join(rnd.choice(WORDS) for _ in range(40))
    texts = _texts(30, 6) + [f"{rnd.random()} {shared} {rnd.random()}" for _ in range(5)] + ["=" * 300, "=" * 49, "=" * 50, "ü" * 60]
    rows = {r.doc_id: r for r in suffix_dedup.drop_repeated_strings(_table(spark, texts)).collect()}
    _assert_earlier_strings_removed(texts, rows)


def test_strings_of_crowded_marks_are_dealt_out_singly(spark, monkeypatch):
    rnd = random.Random(8)
    shared = " ".join(rnd.choice(WORDS) for _ in range(15))
    texts = [f"{rnd.random()} {shared[rnd.randrange(20):]} {rnd.random()}" for _ in range(60)]
    monkeypatch.setattr(suffix_dedup, "CROWDED", 10)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = {r.doc_id: r for r in suffix_dedup.drop_repeated_strings(_table(spark, texts)).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    _assert_earlier_strings_removed(texts, rows)


def test_weighted_fingerprints_estimate_generalised_jaccard(spark):
    from collections import Counter

    texts = _texts(90, 7)
    rows = {r.doc_id: r for r in weighted_sampling.compare_with_edits(_table(spark, texts)).collect()}
    off = []
    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        assert rows[i].n_chars == len(text)
        if text.split() and edited.split():
            a, b = Counter(text.split()), Counter(edited.split())
            off.append(rows[i].near_edited - sum((a & b).values()) / sum((a | b).values()))
    assert abs(np.mean(off)) < 0.04 and np.std(off) < 0.06
    assert rows[0].fingerprint == rows[30].fingerprint and rows[90].fingerprint == rows[91].fingerprint
    assert weighted_sampling.compare_with_edits(_table(spark, ["a"]).limit(0)).count() == 0
