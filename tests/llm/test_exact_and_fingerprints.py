"""Exact duplicates against SQL and plain grouping; sketches against true shingle sets."""

import hashlib
import random
import re

import duckdb
from pyspark.sql import functions as F

from renewcast.llm import exact_dedup, fingerprints

TEXTS = [None, "", " ", "\t\n ", "a b", "a  b", "a\tb", "a b ", " a b", "A b", "a b", "é. è. " * 900, "é.\nè.  " * 900,
         "x" * 20_000, "x" * 20_000, "x" * 20_001, "Some words, and more. " * 500, "more. Some words, and " * 500]


def normal(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_groups_equal_the_plain_version(spark):
    rows = list(enumerate(TEXTS * 2, -3))
    docs = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, recipe string")
    found = {r.doc_id: r for r in exact_dedup.duplicate_groups(docs).collect()}
    assert len(found) == len(rows)
    for key, text in rows:
        same = [k for k, t in rows if normal(t) == normal(text)]
        digest = hashlib.sha256(normal(text).encode()).hexdigest()
        assert tuple(found[key]) == (key, min(same), len(same), key == min(same), digest)


def test_groups_equal_the_reference_sql(spark, sf001):
    con = duckdb.connect()
    con.execute(f"create view documents as select * from read_parquet('{sf001}/documents.parquet')")
    expected = con.execute(f"select doc_id, keep_id, group_size, kept, text_sha256 from ({exact_dedup.DUPLICATE_GROUPS_SQL})").fetchall()
    assert sorted(map(tuple, exact_dedup.deduplicate_documents(spark, sf001).collect())) == sorted(expected)


def test_repeated_rows_count_once_and_empty_tables_give_none(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a")], "doc_id long, text string")
    assert sorted(map(tuple, exact_dedup.duplicate_groups(docs).drop("text_sha256").collect())) == [(1, 1, 2, True), (2, 1, 2, False)]
    assert exact_dedup.duplicate_groups(docs.limit(0)).collect() == []


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_small_sketches_give_exact_figures(spark):
    rng = random.Random(2)
    texts = [None, "", "one", "one two", "a b c d e", "a b c d e f"] + [" ".join(rng.choices("abc", k=n)) for n in (5, 20, 60, 100)]
    pairs = [(a, b) for a in texts for b in texts]
    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    a, b = fingerprints.sketch(F.col("a")), fingerprints.sketch(F.col("b"))
    sketched = rows.select("i", a.alias("a"), b.alias("b"))
    a, b = F.col("a"), F.col("b")
    found = sketched.select("i", fingerprints.resemblance(a, b).alias("r"), fingerprints.containment(a, b).alias("c"),
                            fingerprints.distinct_shingles(a).alias("n")).collect()
    for row in found:
        one, other = map(shingle_set, pairs[row.i])
        if len(one | other) >= fingerprints.SKETCH_SIZE:
            continue
        assert row.n == len(one)
        assert abs(row.r - (len(one & other) / len(one | other) if one | other else 1)) < 1e-9
        assert abs(row.c - (len(one & other) / len(one) if one else 1)) < 1e-9


def test_long_texts_are_estimated_and_parts_merge(spark):
    rng = random.Random(3)
    words = [str(rng.random()) for _ in range(6000)]
    whole, half = " ".join(words), " ".join(words[:3000])
    rest = " ".join(words[2996:])
    row = spark.createDataFrame([(whole, half, rest)], "a string, b string, c string").select(
        *(fingerprints.sketch(F.col(c)).alias(c) for c in "abc"))
    a, b, c = map(F.col, "abc")
    r = row.select(fingerprints.resemblance(a, b).alias("r"), fingerprints.containment(b, a).alias("c"),
                   fingerprints.distinct_shingles(a).alias("n"), (fingerprints.merge(b, c) == a).alias("merged")).first()
    assert abs(r.r - 0.5) < 0.2 and r.c > 0.7 and abs(r.n / 5996 - 1) < 0.35 and r.merged


def test_edited_texts_follow_their_definition(spark):
    texts = {9: "abcdefg", 7: None, 5: "xy", 2: "日本語のテキスト 𝒳𝒴", -4: "one two three four five six", 30: ""}
    docs = spark.createDataFrame([(k, t, "z") for k, t in texts.items()], "doc_id long, text string, sketch string")
    found = {r.doc_id: r for r in fingerprints.edited_fingerprints(docs).collect()}
    order = sorted(texts, reverse=True)
    for key, following in zip(order, [*order[1:], order[0]]):
        own, other = texts[key] or "", texts[following] or ""
        half = len(own) // 2
        edited = own[:len(own) - half] + other[:half]
        assert found[key].n_chars == len(own)
        assert found[key].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        one, two, three = map(shingle_set, (own, edited, other))
        assert abs(found[key].near_edited - (len(one & two) / len(one | two) if one | two else 1)) < 1e-9
        assert abs(found[key].near_next - (len(one & three) / len(one | three) if one | three else 1)) < 1e-9
    assert fingerprints.edited_fingerprints(docs.limit(0)).collect() == []


def test_next_row_crosses_ranges(spark):
    keys = random.Random(1).sample(range(-10_000, 10_000), 300)
    rows = spark.createDataFrame([(k, str(k)) for k in keys], "k long, v string")
    found = {r.k: r.next_v for r in fingerprints.with_next_row(rows, "k", ["v"], rows_per_bucket=7).collect()}
    order = sorted(keys, reverse=True)
    assert found == {k: str(n) for k, n in zip(order, [*order[1:], order[0]])}
