"""Byte-pair codec against the tokenizers library, language models, page text and mixing."""

import math
import random
import time
from functools import lru_cache

import numpy as np
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from renewcast.llm import bpe, html_text, langid, mixing
from renewcast.llm.corpus import documents, tokenizer_file

ODD_TEXTS = [
    "", " ", "   a", "a   ", "a \n\n b", "don't we'll I'M", "x\u00a0y\u3000 z", "\x1c\x1d a\x85b", "naïve café 日本語 🇹🇷👩‍👩‍👧", "1234567 ½ ²",
    "<|endoftext|>", "a<|endoftext|> b<|endoftext|><|endoftext|>", "<|endoftext", "\x00\x01\x7f", "é\u0301 \u200b \ufeff", "a" * 3000, "\t\t\tif x:\n\t\t\t\treturn",
]


@lru_cache
def library_tokenizer() -> tokenizers.Tokenizer:
    made = tokenizers.Tokenizer.from_file(tokenizer_file(bpe.VOCABULARY))
    made.no_truncation()
    made.no_padding()
    return made


@settings(max_examples=400, deadline=None)
@given(text=st.text(alphabet=st.one_of(st.sampled_from("ab 'st\n\t1.,é"), st.characters(exclude_categories=["Cs"])), max_size=60))
def test_ids_equal_the_library(text):
    ids = bpe.load_codec(tokenizer_file(bpe.VOCABULARY)).encode(text)
    assert ids.tolist() == library_tokenizer().encode(text, add_special_tokens=False).ids


def test_odd_texts_keep_ids_and_come_back(spark):
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*ODD_TEXTS, None])], "i int, text string, decoded string")
    for r in bpe.decode(bpe.encode(rows)).collect():
        text = ([*ODD_TEXTS, None])[r.i] or ""
        ids = library_tokenizer().encode(text, add_special_tokens=False).ids
        assert r.ids == ids and r.decoded == library_tokenizer().decode(ids, skip_special_tokens=False)


def test_documents_come_back_unchanged(spark, sf0001):
    docs = documents(spark, sf0001)
    coded = bpe.decode(bpe.encode(docs)).select("text", "ids", "decoded").collect()
    assert coded and all(r.decoded == (r.text or "") for r in coded)
    assert all(r.ids == library_tokenizer().encode(r.text or "", add_special_tokens=False).ids for r in coded)


def segmentations(word: str, pieces: dict[str, float], unknown: float) -> float:
    if not word:
        return 1.0
    total = 0.0
    for n in range(1, len(word) + 1):
        p = pieces.get(word[:n], unknown if n == 1 else 0.0)
        if p:
            total += p * segmentations(word[n:], pieces, unknown)
    return total


def test_forward_sums_all_segmentations():
    lattice = langid.load_lattice(tokenizer_file(langid.VOCABULARY))
    rng = np.random.default_rng(0)
    p = rng.random((lattice.size, 2)) + 0.1
    words = ["a", "other", "straße", "niñas", "日本語", "unbelievable"]
    names = {}
    for word in words:
        marked = "▁" + word
        for a in range(len(marked)):
            for b in range(a + 1, len(marked) + 1):
                part = marked[a:b]
                arcs = lattice.arcs([part])
                whole = [int(q) for _, ends, found in arcs[:1] for e, q in zip(ends, found) if e == len(part) and q != lattice.unknown]
                if whole:
                    names[part] = whole[0]
    found = lattice.log_likelihoods(words, p)
    for i, word in enumerate(words):
        for k in range(2):
            expected = segmentations("▁" + word, {n: p[q, k] for n, q in names.items()}, p[lattice.unknown, k])
            assert math.isclose(found[i, k], math.log(expected), rel_tol=1e-9)


def test_held_out_documents_are_told_apart(spark, sf001):
    found = langid.identify_languages(spark, sf001)
    judged = found.join(documents(spark, sf001).select("doc_id", "lang"), "doc_id").where("held_out and lang is not null and lang_pred <> 'und'")
    right, rows = judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert rows > 50 and right > 0.97


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, "der Hund und die Katze", "de"), (3, "the dog and the cat", "en"), (4, "the cat", None), (5, None, "en")],
                                 "doc_id long, text string, lang string")
    model = langid.fit(docs)
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "12 — 34!", "x"), (4, "the dog", "x"), (5, "Die Katze " * 5000, "x")],
                                "doc_id long, text string, lang string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in langid.predict(odd, model).collect()}
    assert found[1] == found[2] == found[3] == ("und", 0.0)
    assert found[4][0] == "en" and found[5][0] == "de" and 0 < found[4][1] <= 1
    nothing = langid.predict(odd, langid.fit(docs.limit(0)))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


ARTICLE = "The committee met in the old town hall and it was clear that the plan for the river was not ready."
RUSSIAN = "Весной река поднимается выше старого моста, и жители деревни переносят лодки на высокий берег."
CHINESE = "春天河水上涨，村民们把小船搬到高处，等到夏天再放回水里。"
PAGES = {
    f"<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><article><h1>River  plan</h1><p>{ARTICLE}</p></article>"
    "<footer>All rights reserved by the owner of the site and of the text that is on it.</footer></body></html>": f"River plan\n\n{ARTICLE}",
    f"<div class='cookie-notice'><p>{ARTICLE}</p></div><h2>A &amp; B&nbsp;&#233;</h2><p>{ARTICLE}<br>More</p><script>var a = '<p>x</p>';</script>":
        f"A & B é\n\n{ARTICLE} More",
    f"<main><p>{ARTICLE}<p>Yes.<p>{ARTICLE}<div id=comments><p>{ARTICLE}</p></div></main>": f"{ARTICLE}\n\nYes.\n\n{ARTICLE}",
    f"<div class='content has-sidebar'><h1>Title</h1><p>{ARTICLE}</p><div class=sidebar><p>Other pages</p></div></div>": f"Title\n\n{ARTICLE}",
    f"<article class='post comments-open'><div class='entry-header'><h1>Title</h1></div><p>{ARTICLE}</p></article>": f"Title\n\n{ARTICLE}",
    f"<body><form id=page><p>{ARTICLE}</p></form></body>": ARTICLE,
    f"<p>{ARTICLE} <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p>": f"{ARTICLE} x=2 holds.",
    f"<nav><a href=/>Меню</a></nav><h1>Река</h1><p>{RUSSIAN}</p><footer>Все права защищены</footer>": f"Река\n\n{RUSSIAN}",
    f"<nav><a href=/>首页</a></nav><p>{CHINESE}</p><footer>版权所有</footer>": CHINESE,
    f"<article><p>{RUSSIAN}</p><p><a href=/>Ещё новости</a></p></article>": RUSSIAN,
    f"<a name=top><p>{ARTICLE}</p><p>{ARTICLE}</p>": f"{ARTICLE}\n\n{ARTICLE}",
    f"<a href=#end>Skip<p>{ARTICLE}</p>": ARTICLE,
    f"<a id=x><p>{ARTICLE}</p></a><p>{ARTICLE}</p>": f"{ARTICLE}\n\n{ARTICLE}",
    f"<a href=/more><div><p>{ARTICLE}</p></div></a><p>{ARTICLE}</p>": ARTICLE,
    f"<article><div class=form-factor><p>{ARTICLE}</p></div><div class='social-history'><p>{ARTICLE}</p></div></article>": f"{ARTICLE}\n\n{ARTICLE}",
    f"<article><p>{ARTICLE}</p><section id=discussion><p>{ARTICLE}</p></section></article>": ARTICLE,
    f"<article><section id=results><p>{ARTICLE}</p></section><section id=discussion><p>{ARTICLE}</p></section></article>": f"{ARTICLE}\n\n{ARTICLE}",
    f"<article><p>{ARTICLE}</p><ol class=commentList><li>{ARTICLE}</ol><div class=site-footer_2>{ARTICLE}</div></article>": ARTICLE,
    "<p>Short": "Short",
    "": "",
    "<!-- open": "",
    "<nav><a>only</a></nav>": "",
}


def test_pages_give_their_main_text(spark):
    rows = spark.createDataFrame([*PAGES.items(), (None, "")], "html string, expected string")
    for r in html_text.extract(rows).collect():
        assert r.text == r.expected


def test_unclosed_elements_take_time_in_proportion():
    page = "<div class=comment><span>a</span></b>" * 8000
    start = time.process_time()
    html_text.main_text(page)
    assert time.process_time() - start < 2


def filled(capacity: dict, weight: dict, given: float) -> dict:
    """Water filling, step by step: the full ones leave, the others share what they left."""
    out, open_nodes = {}, set(capacity)
    while open_nodes:
        share = given / sum(weight[n] for n in open_nodes)
        full = {n for n in open_nodes if capacity[n] <= share * weight[n] + 1e-9}
        if not full:
            return out | {n: share * weight[n] for n in open_nodes}
        out |= {n: capacity[n] for n in full}
        given -= sum(capacity[n] for n in full)
        open_nodes -= full
    return out


def test_budgets_stay_among_siblings_first(spark):
    tokens = {("prose", "en", "a"): 100, ("prose", "en", "b"): 900, ("prose", "de", "a"): 50, ("table", None, "c"): 2000, ("table", "en", "a"): 10}
    leaves = spark.createDataFrame([(list(k), v) for k, v in tokens.items()], "path array<string>, tokens long")
    weights = {("prose",): 4.0, ("prose", "en"): 2.0}
    found = {tuple(r.path): r.budget for r in mixing.leaf_budgets(leaves, 3, F.lit(3060.0), 2, weights).collect()}

    given = {(): 3060.0}
    for level in (1, 2, 3):
        capacity: dict = {}
        for path, n in tokens.items():
            capacity[path[:level]] = capacity.get(path[:level], 0) + 2.0 * n
        given = {n: v for parent, budget in given.items()
                 for n, v in filled({k: c for k, c in capacity.items() if k[:-1] == parent},
                                    {k: weights.get(k, 1.0) for k in capacity}, budget).items()}
    assert found.keys() == given.keys() and all(math.isclose(found[k], given[k]) for k in found)


def test_leaves_take_whole_documents_up_to_their_budget(spark):
    rng = random.Random(9)
    rows = [(i, rng.choice(["prose", "table"]), rng.choice(["en", "de", None]), rng.choice("aaaab"), rng.choice([0, 3, 50, 400])) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, domain string, lang string, source string, n_tokens long")
    mix = mixing.select_epochs(docs).collect()
    assert len({(r.doc_id, r.epoch) for r in mix}) == len(mix) and {r.epoch for r in mix} <= {0, 1}
    leaves: dict = {}
    for i, domain, lang, source, n in rows:
        leaves[domain, lang, source] = leaves.get((domain, lang, source), 0) + n
    budgets = {tuple(r.path): r.budget for r in mixing.leaf_budgets(
        spark.createDataFrame([(list(k), v) for k, v in leaves.items()], "path array<string>, tokens long"),
        3, F.lit(float(sum(leaves.values()))), 2, mixing.WEIGHTS).collect()}
    taken: dict = {}
    for r in mix:
        taken[r.domain, r.lang, r.source] = taken.get((r.domain, r.lang, r.source), 0) + r.n_tokens
    assert all(budgets[k] - 1e-6 <= taken.get(k, 0) < budgets[k] + 400 for k in leaves)
    again = mixing.select_epochs(docs.repartition(5)).collect()
    assert sorted(map(str, again)) == sorted(map(str, mix))
    assert mixing.select_epochs(docs.limit(0)).collect() == []


def test_training_sample_is_bounded_by_language(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"),
                                      F.when(F.col("id") < 50, "rare").otherwise("common").alias("lang"))
    taken = {r.lang: r["count"] for r in langid.training_sample(rows, 500).groupBy("lang").count().collect()}
    assert taken["rare"] == 50 and 350 < taken["common"] < 650
    assert langid.training_sample(rows.limit(0), 500).count() == 0
