"""Ranked lexical search: the documents whose words answer a query best.

A term adds a fixed impact to a document's score, by its weight, its share of the document and
the document's length.  Every task turns its documents into impact lists, one for each query term,
highest impact first, and searches them with the Best Position Algorithm: all lists are read from
the top; a document that comes up is scored at once by direct accesses to its entries in the other
lists.  Each list's best position ends the unbroken stretch of entries seen either way.  The impacts
just past the best positions bound the score of every document not yet seen, and the search stops
when that bound is below the k-th best score.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from renewcast.llm.corpus import documents, in_chunks

TOP = 10
QUERIES_AT_ONCE = 5_000  # more queries are answered in several blocks, each over all documents
ENTRIES_AT_ONCE = 2_000_000  # entries of impact lists that a task holds at a time
FIRST_STEP = 16

# Terms consist of ASCII letters and digits and of all characters beyond ASCII; A-Z are lower-cased.
TERM_BYTES = bytes(b + 32 if chr(b) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else
                   b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    return text.translate(TERM_BYTES).split() if text else []


def term_counts(texts: list[bytes | None], numbers: dict[bytes, int]) -> tuple[np.ndarray, ...]:
    """Terms of each text, and (text, term number, occurrences) of the numbered terms in it."""
    split = [terms_of(t) for t in texts]
    sizes = np.array([len(terms) for terms in split], np.int64)
    found = np.concatenate([np.fromiter(map(numbers.get, terms, repeat(-1)), np.int64, len(terms)) for terms in split])
    known = found >= 0
    cells, times = np.unique(np.repeat(np.arange(len(texts)), sizes)[known] * len(numbers) + found[known],
                             return_counts=True)
    return sizes, *np.divmod(cells, max(1, len(numbers))), times


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of all ranges, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class ImpactLists:
    """Impact lists over a block of documents, with the place of each document's entries in them."""

    def __init__(self, document: np.ndarray, term: np.ndarray, impact: np.ndarray, n_documents: int, n_terms: int):
        order = np.lexsort((-impact, term))
        self.document, self.impact = document[order], np.append(impact[order], 0)
        self.bounds = np.searchsorted(term[order], np.arange(n_terms + 1))
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))
        self.term = term  # entries by document, as given
        self.of_document = np.searchsorted(document, np.arange(n_documents + 1))
        self.seen_entry = np.zeros(len(order) + 1, bool)
        self.seen_document = np.zeros(n_documents, bool)
        self.wanted = np.zeros(n_terms, bool)
        self.scored = 0  # documents scored in all searches

    def best(self, terms: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores that hold the k best ones; scores below ``least`` may be left out."""
        ends = self.bounds[terms + 1]
        read = self.bounds[terms]
        best = read.copy()
        self.wanted[terms] = True
        documents_, scores, entries = [], [], []
        step = FIRST_STEP
        while True:
            count = np.minimum(ends - read, step)
            new = np.unique(self.document[ranges(read, count)])
            new = new[~self.seen_document[new]]
            read = read + count
            step *= 2
            if len(new):
                self.seen_document[new] = True
                self.scored += len(new)
                size = self.of_document[new + 1] - self.of_document[new]
                entry = ranges(self.of_document[new], size)  # direct accesses
                asked = self.wanted[self.term[entry]]
                place = self.place[entry[asked]]
                score = np.zeros(len(new), np.int64)
                np.add.at(score, np.repeat(np.arange(len(new)), size)[asked], self.impact[place])
                self.seen_entry[place] = True
                documents_.append(new)
                scores.append(score)
                entries.append(place)
                ranked = np.concatenate(scores)
                if len(ranked) >= k:
                    least = max(least, int(np.partition(ranked, len(ranked) - k)[len(ranked) - k]))
            for i, end in enumerate(ends):
                while best[i] < end and self.seen_entry[best[i]]:
                    unseen = np.flatnonzero(~self.seen_entry[best[i]:min(end, best[i] + step)])
                    best[i] = best[i] + unseen[0] if len(unseen) else min(end, best[i] + step)
            bound = int(self.impact[best[best < ends]].sum())
            if bound < least or not bound:
                break
        found, score = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (documents_, scores))
        self.wanted[terms] = False
        self.seen_document[found] = False
        for place in entries:
            self.seen_entry[place] = False
        kept = (score >= least) & (score > 0)
        return found[kept], score[kept]


def corpus_statistics(docs: DataFrame, text: str, numbers: dict[bytes, int]) -> tuple[int, int, dict[int, int]]:
    """Documents with any term, terms in all documents, and the documents that hold each numbered term."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        held = np.zeros(len(known) + 2, np.int64)
        for batch in batches:
            for group in in_chunks(t.as_py() or b"" for t in batch.column(0).cast(pa.binary())):
                sizes, _, term, _ = term_counts(group, known)
                held += np.append(np.bincount(term, minlength=len(known)), [np.count_nonzero(sizes), sizes.sum()])
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], ["number", "n"])

    sums = docs.select(text).mapInArrow(count, "number bigint, n bigint").groupBy("number").agg(F.sum("n").alias("n"))
    found = {row["number"]: row["n"] for row in sums.collect()}
    return found.pop(len(numbers), 0), found.pop(len(numbers) + 1, 0), found


def search_block(docs: DataFrame, queries: list[tuple[int | None, set[bytes]]], k: int, key: str, text: str) -> DataFrame:
    """Every task's best documents for each query of a block, at most k a query but for equal scores."""
    numbers = {term: i for i, term in enumerate(sorted(set().union(*(terms for _, terms in queries))))}
    n_documents, n_terms, holding = corpus_statistics(docs, text, numbers)
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holding.get(i, 0) + 1)))
                        for i in range(len(numbers))], np.int64)
    asked = [(item, np.array(sorted(numbers[t] for t in terms), np.int64)) for item, terms in queries if terms]
    shared = docs.sparkSession.sparkContext.broadcast((numbers, weights, asked))

    def blocks(batches: Iterable[pa.RecordBatch], numbers: dict, weights: np.ndarray) -> Iterator[tuple[np.ndarray, ImpactLists]]:
        ids, parts, held, entries = [], [], 0, 0
        for batch in batches:
            at = 0
            for group in in_chunks(t.as_py() or b"" for t in batch.column(1).cast(pa.binary())):
                sizes, document, term, times = term_counts(group, numbers)
                length = np.array([10 + 90 * int(n) * n_documents // max(1, n_terms) for n in sizes], np.int64)
                impact = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * length[document]))
                parts.append((document + held, term, impact))
                ids.append(batch.column(0)[at:at + len(group)].to_numpy(zero_copy_only=False))
                at, held, entries = at + len(group), held + len(group), entries + len(term)
                if entries >= ENTRIES_AT_ONCE:
                    yield np.concatenate(ids), ImpactLists(*map(np.concatenate, zip(*parts)), held, len(numbers))
                    ids, parts, held, entries = [], [], 0, 0
        if parts:
            yield np.concatenate(ids), ImpactLists(*map(np.concatenate, zip(*parts)), held, len(numbers))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, weights, asked = shared.value
        tops = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(asked)
        for ids, lists in blocks(batches, numbers, weights):
            for i, (_, terms) in enumerate(asked):
                found, score = lists.best(terms, k, int(tops[i][1][-1]) if len(tops[i][1]) == k else 0)
                found, score = np.append(tops[i][0], ids[found]), np.append(tops[i][1], score)
                best = np.lexsort((found, -score))[:k]
                tops[i] = found[best], score[best]
        for (item, _), (found, score) in zip(asked, tops):
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(found), pa.int64()), pa.array(found, pa.int64()),
                                              pa.array(score, pa.int64())], ["item", "document", "score"])

    return docs.select(F.col(key).cast("bigint"), text).mapInArrow(search, "item bigint, document bigint, score bigint")


def search(docs: DataFrame, queries: DataFrame, k: int = TOP, key: str = "doc_id", query_key: str = "item_id",
           text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query: query key, rank, key, score.

    Both tables have whole numbers as keys and a column ``text``; other columns are left out.  A query's
    terms count once each.  Rows of ``queries`` with one key, or without any, are one query with all
    their terms; a query without terms, or whose terms no document holds, has no rows.  NULL texts have
    no terms.  Equal scores are ranked by the document's key, and repeated documents each by themselves.
    """
    items = queries.select(F.col(query_key).cast("bigint").alias("item"), F.col(text).alias("text"))
    n_blocks = -(-items.count() // QUERIES_AT_ONCE)
    found = None
    for b in range(n_blocks):
        merged: dict[int | None, set[bytes]] = {}
        for row in items.where(F.pmod(F.xxhash64("item"), F.lit(n_blocks)) == b).collect():
            merged.setdefault(row["item"], set()).update(terms_of((row["text"] or "").encode()))
        if any(merged.values()):
            block = search_block(docs, list(merged.items()), k, key, text)
            found = block if found is None else found.unionByName(block)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "item bigint, document bigint, score bigint")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "document")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("item").alias(query_key), "rank", F.col("document").alias(key), "score"))


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for every passage of the ``benchmark`` table."""
    return search(documents(spark, data_dir), spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))
