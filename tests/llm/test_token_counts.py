"""Token counts against the vocabulary's own library."""

import os

import pytest
from pyspark.sql import functions as F

from renewcast.llm import token_counts
from renewcast.llm.corpus import tokenizer_file

# Made-up texts: empty, spaces only, special strings, rare characters and one long text.
TEXTS = [None, "", "   ", "the cat isn't here", "a  b\n\n c\t d ", "<|endoftext|>x<|endoftext|>", "naïve çok güzel 東京 🙂🙂",
         "　wide\xa0spaces ", "12345 67", "the " * 50_000, "x" * 3_000]


@pytest.fixture(scope="module")
def counts():
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_counts_equal_the_library(spark, counts):
    rows = spark.createDataFrame([(i, t, "old") for i, t in enumerate(TEXTS * 2)], "id int, text string, n_tokens string")
    found = {r.id: (r.text, r.n_tokens) for r in token_counts.count_tokens(rows).collect()}
    assert len(found) == 2 * len(TEXTS)
    assert all(n == counts(text) for text, n in found.values())


def test_corpus_counts_equal_the_library(spark, sf0001, counts):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()}
    rows = token_counts.count_document_tokens(spark, sf0001).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in rows} == {
        i: (len((t or "").encode()), counts(t), counts(t) > 512) for i, t in texts.items()}


def test_an_empty_table_has_no_counts(spark):
    assert token_counts.count_tokens(spark.createDataFrame([], "text string")).count() == 0


def test_frequent_items_are_never_lost():
    groups = [[f"rare {i}-{j}" for j in range(40)] + ["often"] * 5 for i in range(200)]
    held = token_counts.frequent_items(groups, 20)
    assert held["often"] > 0 and len(held) <= 40


def test_a_full_worker_cache_changes_no_count(counts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known = token_counts.WordLengths({" the": 1}, path, max_cached=3)
    texts = ["one the two", "three four the five six seven", "one the two"]
    assert known.count(texts) == [counts(t) for t in texts]


def test_frequent_words_are_those_above_the_share(spark):
    rows = spark.createDataFrame([("a b " * 30 + f"w{i}",) for i in range(100)], "text string")
    assert set(token_counts.frequent_words(rows, share=20)) == {" a", " b"}
    assert rows.agg(F.count("*")).first()[0] == 100
