"""Passage, byte-string and line deduplication against plain versions on small texts."""

import random

import pytest

from renewcast.llm import byte_dedup, passage_dedup, spans


def covered(tokens: list, key: int, first: dict, window: int) -> list[bool]:
    gone = [False] * len(tokens)
    for i in range(len(tokens) - window + 1):
        if first[tuple(tokens[i:i + window])] < key:
            gone[i:i + window] = [True] * window
    return gone


def first_places(rows: list[tuple[int, list]], window: int) -> dict:
    first: dict = {}
    for key, tokens in rows:
        for i in range(len(tokens) - window + 1):
            part = tuple(tokens[i:i + window])
            first[part] = min(first.get(part, key), key)
    return first


def passages(seed: int) -> list[tuple[int, str | None]]:
    """Texts that share, overlap and repeat passages; made up for the test."""
    rng = random.Random(seed)
    vocabulary = ["a", "bb", "é", "Wort", "x y", "日本"] + [f"w{i}" for i in range(40)]
    shared = [rng.choices(vocabulary, k=n) for n in (49, 50, 51, 80, 200)] + [["a"] * 120, ["a", "bb"] * 60]
    rows: list[tuple[int, str | None]] = [(-5, None), (0, ""), (1, "  \n"), (2, "a")]
    for key in range(3, 50):
        words = []
        for _ in range(rng.randrange(1, 5)):
            part = rng.choice(shared)
            cut = rng.randrange(0, 30) if rng.random() < 0.4 else 0
            words += part[cut:] + rng.choices(vocabulary, k=rng.randrange(0, 40))
        rows.append((key, rng.choice([" ", "\n", " \t "]).join(words)))
    rows.append((60, rows[10][1]))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("limit", [2000, 4, 1])
def test_passages_equal_the_plain_version(spark, monkeypatch, limit):
    monkeypatch.setattr(spans, "MAX_SPANS", limit)
    rows = passages(1)
    docs = spark.createDataFrame([(k, t, 1) for k, t in rows], "doc_id long, text string, doc int")
    found = {r.doc_id: r for r in passage_dedup.remove_repeated_passages(docs).collect()}
    words = [(k, (t or "").encode().split()) for k, t in rows]
    first = first_places(words, 50)
    assert len(found) == len(rows)
    for key, own in words:
        gone = covered(own, key, first, 50)
        kept = b" ".join(w for w, g in zip(own, gone) if not g).decode()
        assert (found[key].n_words, found[key].n_removed, found[key].kept) == (len(own), sum(gone), kept)


@pytest.mark.parametrize("limit", [2000, 4, 1])
def test_byte_strings_equal_the_plain_version(spark, monkeypatch, limit):
    monkeypatch.setattr(spans, "MAX_SPANS", limit)
    rows = passages(2)
    docs = spark.createDataFrame([(k, t, 1) for k, t in rows], "doc_id long, text string, start int")
    found = {r.doc_id: r for r in byte_dedup.remove_repeated_strings(docs).collect()}
    data = [(k, list((t or "").encode())) for k, t in rows]
    first = first_places(data, 50)
    assert len(found) == len(rows)
    for key, own in data:
        gone = covered(own, key, first, 50)
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        kept = bytes(c for c, g in zip(own, gone) if not g)
        assert (found[key].n_bytes, found[key].n_removed, found[key].n_spans, bytes(found[key].kept)) == (len(own), sum(gone), runs, kept)


def test_windows_of_frequent_strings_meet_without_a_join(spark, monkeypatch):
    monkeypatch.setattr(spans, "MAX_SPANS", 1)
    docs = spark.createDataFrame([(k, t) for k, t in passages(3) if t], "doc long, text string")
    repeats = spans.repeated_windows(docs, byte_dedup.byte_codes, byte_dedup.repeated_strings, 50, 20, byte_dedup.byte_values)
    assert repeats.count() and "Join" not in repeats._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("remove", [passage_dedup.remove_repeated_passages, byte_dedup.remove_repeated_strings])
def test_repeated_rows_and_missing_keys_are_no_repeats(spark, remove):
    text = " ".join(f"w{i}" for i in range(80))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    assert [r.n_removed for r in remove(docs).collect()] == [0, 0, 0]
    assert remove(docs.limit(0)).collect() == []


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def edited(rng: random.Random, line: str, edits: int) -> str:
    for _ in range(edits):
        i = rng.randrange(len(line) + 1)
        line = rng.choice([line[:i] + rng.choice("abcé") + line[i:], line[:i] + line[i + 1:], line[:i] + "z" + line[i + 1:]])
    return line
