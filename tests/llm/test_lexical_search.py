"""Ranked search against scoring every document, and its stopping rule."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from renewcast.llm import lexical_search as LS

TERM = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")


def plain_terms(text) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs: list[tuple], queries: dict, k: int = 10) -> set[tuple]:
    counts = [(i, Counter(plain_terms(t))) for i, t in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    found = set()
    for item, text in queries.items():
        scores = []
        for i, c in counts:
            m = 10 + 90 * sum(c.values()) * n_docs // max(1, n_terms)
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                                * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in set(plain_terms(text)) if t in c), i))
        found |= {(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k]) if s < 0}
    return found


@pytest.mark.parametrize("held", [500, 2_000_000])
def test_ranking_equals_scoring_all_documents(spark, sf0001, monkeypatch, held):
    monkeypatch.setattr(LS, "ENTRIES_AT_ONCE", held)
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    queries = spark.read.parquet(f"{sf0001}/benchmark.parquet")
    want = plain_search([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()],
                        {r.item_id: r.text for r in queries.collect()})
    assert set(map(tuple, LS.search(docs, queries).collect())) == want


def test_odd_rows(spark):
    docs = [(3, "Red apple"), (1, "red APPLE"), (2, None), (4, ""), (5, "--- ..."), (6, "élan red " * 2_000), (7, "green pear")]
    queries = [(1, "apple!"), (2, None), (3, "unknown"), (4, "ÉLAN élan"), (None, "pear"), (1, "apple!")]
    found = LS.search(spark.createDataFrame([(*d, 9) for d in docs], "doc_id int, text string, item_id int"),
                      spark.createDataFrame(queries, "item_id int, text string")).collect()
    assert set(map(tuple, found)) == plain_search(docs, dict(queries))
    assert [(r.rank, r.doc_id) for r in found if r.item_id == 1] == [(1, 1), (2, 3)]


def test_empty_tables(spark):
    docs, queries = (spark.createDataFrame([(1, "a b")], f"{k} int, text string") for k in ("doc_id", "item_id"))
    assert LS.search(docs.limit(0), queries).count() == LS.search(docs, queries.limit(0)).count() == 0


def test_queries_in_several_blocks(spark, sf0001, monkeypatch):
    docs, queries = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("documents", "benchmark"))
    whole = set(map(tuple, LS.search(docs, queries).collect()))
    monkeypatch.setattr(LS, "QUERIES_AT_ONCE", 70)
    assert set(map(tuple, LS.search(docs, queries).collect())) == whole


def test_the_search_stops_before_the_end_of_long_lists():
    rng = np.random.default_rng(3)
    n = 20_000
    document = np.repeat(np.arange(n), 2)
    term = np.tile([0, 1], n)
    impact = np.repeat((rng.pareto(1.0, n) * 100).astype(np.int64) + 1, 2)
    lists = LS.ImpactLists(document, term, impact, n, 2)
    found, score = lists.best(np.array([0, 1]), 10, 0)
    assert sorted(score)[-10:] == sorted(2 * impact[::2])[-10:] and set(score) <= set(2 * impact[::2])
    assert len(found) >= 10 and lists.scored < n / 100
