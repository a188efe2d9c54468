"""Encoding, extraction, quality, secrets and mixing on small rows made up for the tests."""

import random
import re
from dataclasses import replace

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from prepforge.llm import bpe, html_text, mixing, quality_model, secrets


def test_token_ids_equal_the_tokenizers_library_and_decode_back(spark, tokenizer):
    rnd = random.Random(1)
    texts = ["", None, "<|endoftext|> a<|endoftext|>", "=" * 2000, "it's  we'll\n\n x ", "漢字 ééé 12345", "\x00\x1c\x85"]
    texts += ["".join(rnd.choice("aabbttheE= -'s\n1é漢") for _ in range(rnd.randint(1, 60))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    library = Tokenizer.from_file(tokenizer)
    for row in bpe.with_decoded_text(bpe.with_token_ids(docs, tokenizer), tokenizer).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert list(memoryview(bytes(row.token_ids)).cast("I")) == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_page_text_is_laid_out():
    page = """<title>no</title><h1>Head</h1><p>One <b>two</b>\n three<p>Four<br>five<ul><li>a<li>b<ul><li>c</ul></ul>
    <ol start=3><li>x</ol><table><tr><th>Name<th>Age<tr><td>Al<td>3<tr><td>Barbara<td>44</table>
    <span style="display: none">gone</span><div hidden>gone</div>1 &lt; 2<script>if(a<b)</script>"""
    assert html_text.visible_text(page).split("\n") == [
        "Head", "", "One two three", "", "Four", "five", "", "- a", "- b", "  - c", "", "3. x", "", "Name     Age", "Al       3", "Barbara  44", "", "1 < 2",
    ]


def test_text_outside_cells_and_in_drawings_formulas_and_menus_is_kept():
    page = """<table>loose <b>text</b><tr>more<td>a<td>b</table><p>Pick <select><option>one<option selected>two</select> of
    <math><mi>x</mi><mo>+</mo><mn>1</mn></math><svg><defs/><title>no</title><path d="M0"/><text>label</text></svg>"""
    assert html_text.visible_text(page).split("\n") == ["loose textmore", "", "a  b", "", "Pick two of x+1", "label"]


def test_odd_pages_do_not_fail(spark):
    odd = [None, "", "<", "<a b='", "</p></table>q", "<div>" * 5000 + "deep", "<!-- open", "<script>never closed", "a<br><br>b", "<table><td>x"]
    rows = html_text.extract_text(spark.createDataFrame([(x,) for x in odd], "html string")).collect()
    assert [r.text for r in rows][:2] == ["", ""] and rows[5].text == "deep" and rows[9].text == "x"


def test_secrets_equal_a_full_scan(spark):
    # All credentials here are made up.
    texts = ["password = hunter2000", 'API_KEY: "abcdef123"', "token=ab", "x AKIA" + "B7" * 9, "f" * 24 + " " + "0" * 23, "é secret:'zzzzzz' ſecret=aaaaaaa", None, "",
             "-----BEGIN RSA PRIVATE KEY-----", "secret=token:abcdefgh"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rules = secrets.BASE_RULES + secrets.MORE_RULES
    for row in secrets.find_secrets(docs).collect():
        want = sorted(
            (m.start(), n, m.end(), r.kind) for n, r in enumerate(rules) for m in re.finditer(r.pattern, texts[row.doc_id] or "", r.flags) if len(m[r.group]) >= r.least
        )
        assert [(s.start, s.end, s.kind) for s in row.spans] == [(a, b, kind) for a, _, b, kind in want]
    assert secrets.trigram_query("[0-9a-f]{24,}") == [] and secrets.trigram_query("abcd|xyz") == [[["abc", "bcd"], ["xyz"]]]


def test_posting_lists_leave_only_texts_that_hold_the_trigrams(spark):
    rnd = random.Random(6)
    texts = ["".join(rnd.choice("aBcx") for _ in range(rnd.randint(0, 40))) for _ in range(300)] + [None, ""]
    rows = spark.createDataFrame([(f"k{i}", t) for i, t in enumerate(texts)], "id string, text string")
    queries = {"one": secrets.trigram_query("abca"), "either": secrets.trigram_query("(abc|cab)[0-9]+xxx"), "never": secrets.trigram_query("zzz")}
    wanted = sorted({g for needs in queries.values() for need in needs for grams in need for g in grams})
    for part in (10, 1000):
        found = {(r.id, k) for r in secrets.find_candidates(secrets.build_index(rows, wanted, part), queries).collect() for k in r.kinds}
        low = [(t or "").lower() for t in texts]
        want = {(f"k{i}", "one") for i, t in enumerate(low) if "abc" in t and "bca" in t}
        want |= {(f"k{i}", "either") for i, t in enumerate(low) if ("abc" in t or "cab" in t) and "xxx" in t}
        assert found == want and 0 < len(found) < 300


def test_secrets_of_tables_without_rows_or_texts(spark):
    docs = spark.createDataFrame([(1, None, "a")], "doc_id long, text string, spans string")
    assert [r.spans for r in secrets.find_secrets(docs).collect()] == [[]] and secrets.find_secrets(docs.limit(0)).count() == 0


def test_quality_keeps_text_like_the_trusted_and_drops_junk(spark):
    rnd = random.Random(4)
    words = "the sun was over a small town and people went to work in their own way every day".split()
    good = [" ".join(rnd.choice(words) for _ in range(80)) for _ in range(120)]
    junk = ["".join(rnd.choice("#$%&*!XQZ|") for _ in range(300)) for _ in range(20)]
    texts = good + junk + ["", None]
    docs = spark.createDataFrame([(i, t, None if i % 7 == 0 else "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    trusted = spark.createDataFrame([(i,) for i in range(60)], "doc_id long")
    keep = {r.doc_id: r.keep for r in quality_model.judge(docs, trusted).collect()}
    assert len(keep) == len(texts) and sum(keep[i] for i in range(120)) >= 108
    assert not any(keep[i] for i in range(120, 140)) and keep[140] and keep[141]
    assert all(r.keep for r in quality_model.judge(docs, trusted.limit(0)).collect())


def _word_chance(texts, word, before):
    """Interpolated modified Kneser-Ney chance of a word after another, straight from its definition."""
    from collections import Counter

    def discounts(counts):
        kinds = Counter(counts.values())
        n1, n2, n3, n4 = (kinds[k] for k in range(1, 5))
        y = n1 / (n1 + 2 * n2) if n1 and n2 else 0.5
        raw = [k - (k + 1) * y * b / a if a and b else 0.5 * k for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
        return [min(max(d, 0.05), k - 0.05) for k, d in enumerate(raw, 1)]

    pairs = Counter(p for t in texts for w in [["<s>", *(t or "").split(), "</s>"]] for p in zip(w, w[1:]))
    single = Counter(b for _, b in pairs)
    cut, less = discounts(pairs), discounts(single)
    total = sum(single.values())
    low = sum(less[min(n, 3) - 1] for n in single.values()) / total / (len(single) + 1)
    chance = low + (single[word] - less[min(single[word], 3) - 1]) / total if single[word] else low
    after = {b: n for (a, b), n in pairs.items() if a == before}
    if not after:
        return chance
    rest = sum(cut[min(n, 3) - 1] for n in after.values()) / sum(after.values())
    own = (after[word] - cut[min(after[word], 3) - 1]) / sum(after.values()) if word in after else 0
    return own + rest * chance


def test_perplexity_equals_its_definition_with_and_without_frequent_ngrams(spark):
    import math

    fitted = ["a b a c a b d", "b a b a", "e f a b\n a", "d d d d", "c", None, "a b c d e f g"]
    texts = [*fitted, "x y z", "a x b", "", "b b b b a b", "g"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    vocabulary = {w for t in fitted for w in (t or "").split()} | {"</s>", "unseen"}
    for before in ("<s>", "a", "unseen"):
        assert abs(sum(_word_chance(fitted, w, before) for w in vocabulary) - 1) < 1e-9
    model = quality_model.train(docs.where(f"id < {len(fitted)}"))
    for frequent in (True, False):
        model = replace(model, values=model.values.withColumn("frequent", F.lit(frequent)))
        for row in quality_model.perplexities(docs, model).collect():
            words = ["<s>", *(texts[row.id] or "").split(), "</s>"]
            want = math.exp(-sum(math.log(_word_chance(fitted, b, a)) for a, b in zip(words, words[1:])) / (len(words) - 1))
            assert math.isclose(row.perplexity, want, rel_tol=1e-9), (frequent, texts[row.id])


def test_fitting_leaves_only_the_model_on_disk(spark):
    from pathlib import Path

    from prepforge.session import shared_dir

    tables = lambda: set(Path(shared_dir(spark).removeprefix("file:")).glob("prepforge/quality-*/*"))
    old = tables()
    model = quality_model.train(spark.range(200).selectExpr("concat_ws(' ', id, id % 7, id * 3) as text"))
    full = {path.parent.name for path in tables() - old if spark.read.parquet(str(path)).count()}
    assert full == {"quality-model"} and model.values.count() > 400


def test_rare_words_count_on_their_own(spark):
    fitted = "the " * 70_000 + "quokka"
    docs = spark.createDataFrame([(0, fitted), (1, "quokka"), (2, "zzxqj")], "id long, text string")
    found = {r.id: r.perplexity for r in quality_model.perplexities(docs, quality_model.train(docs.where("id = 0"))).collect()}
    assert found[1] < found[2]


def test_limits_are_placed_by_good_and_poor_documents(spark):
    rnd = random.Random(9)
    words = "the sun was over a small town and people went to work in their own way every day".split()
    # Texts made up for the test; every hundredth trusted one is as garbled as the poor ones.
    garbled = lambda: " ".join(rnd.choice(words) if rnd.random() < 0.5 else f"q{rnd.random()}" for _ in range(80))
    texts = [garbled() if i % 100 == 1 else " ".join(rnd.choice(words) for _ in range(80)) for i in range(600)] + [garbled() for _ in range(100)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    keep = {r.doc_id: r.keep for r in quality_model.judge(docs, docs.where("doc_id < 600"), docs.where("doc_id between 600 and 649")).collect()}
    assert sum(keep[i] for i in range(600)) >= 570 and sum(keep[i] for i in range(650, 700)) <= 2


def test_toxic_documents_are_not_trusted(spark, tmp_path):
    import corpus_pipeline
    from prepforge.llm import queries

    rnd = random.Random(10)
    # Texts made up for the test; words of their own mark the toxic ones.
    texts = [" ".join(rnd.choice("the sun was over a small town".split()) if i < 200 else rnd.choice(["vex", "grob", f"q{rnd.random()}"]) for _ in range(60)) for i in range(260)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "1 as quality", "int(doc_id >= 200) as toxic").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {r.doc_id for r in queries.document_quality(spark, str(tmp_path)).where("keep").collect()}
    assert len(kept) >= 190 and max(kept) < 200
    assert {r.doc_id for r in corpus_pipeline.keep_good_text(spark, docs, str(tmp_path)).collect()} == kept


def test_quality_scores_rows_without_key_and_repeated_ones(spark):
    rows = [(None, "a b", "en"), (1, "a b", None), (1, "a b", None), (2, None, "en"), (3, "a b a", "en"), (4, "b a", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trusted = docs.select("doc_id")
    assert quality_model.judge(docs, trusted).count() == 6
    assert quality_model.judge(docs.limit(0), trusted).count() == 0


def test_mixing_reaches_given_shares(spark):
    rnd = random.Random(5)
    rows = [(i, "w " * 20, "big" if rnd.random() < 0.8 else None, rnd.choice(["en", "de"])) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    mixed = mixing.mix(docs, targets={"lang": {"en": 0.7, "de": 0.3}}, power=0.0).toPandas()
    assert abs((mixed.lang == "en").mean() - 0.7) < 0.04 and abs((mixed.source == "big").mean() - 0.5) < 0.05
    assert mixing.mix(docs.limit(0)).count() == 0
    again = mixing.mix(docs.repartition(5), targets={"lang": {"en": 0.7, "de": 0.3}}, power=0.0)
    assert set(mixed.doc_id) == {r.doc_id for r in again.select("doc_id").collect()}


def test_a_stray_source_is_repeated_and_does_not_shrink_the_others(spark):
    rows = [(i, "w " * 20, "big" if i % 4 else "mid", "en") for i in range(4000)] + [(4000, "w " * 20, "stray", "en"), (4001, " ", "stray", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    for budget, tokens in ((None, 80_020), (20_000, 20_000), (200_000, 200_000)):
        mixed = mixing.mix(docs, budget=budget).toPandas()
        assert abs(mixed.n_tokens.sum() / tokens - 1) < 0.05
        times = mixed.groupby("doc_id").agg(n=("draw", "size"), last=("draw", "max"), rate=("rate", "first"))
        assert (times.n == times["last"]).all() and ((times.n - times.rate).abs() < 1).all()
        assert times.n[4000] >= 2 and times.n.get(4001, 0) <= 1
