"""Periodic runs against a search at every distance."""

import random

import numpy as np
import pytest

from renewcast.llm import periodic_runs as P


def plain_runs(words: list, min_length: int = 12) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(min_length, 2 * q):
                found.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def made_up_words(rng: random.Random) -> list[int]:
    """Random words of few kinds, stretches that repeat, and copies of what stands before."""
    size, kinds, words = rng.choice([0, 1, 11, 12, 100, 400, 700]), rng.choice([1, 2, 3, 50]), []
    while len(words) < size:
        part = [rng.randrange(kinds) for _ in range(rng.randrange(1, 150))]
        repeats = rng.choice([0, 0, 1, 2, 4])
        words += [part[i % len(part)] for i in range(len(part) * repeats + rng.randrange(1, len(part) + 1))]
        if rng.random() < 0.3:
            words += words[-rng.randrange(1, len(words) + 1):]
    return words[:size]


@pytest.mark.parametrize("seed", range(5))
def test_runs_equal_a_search_at_every_distance(seed):
    rng = random.Random(seed)
    for _ in range(60):
        texts = [made_up_words(rng) for _ in range(rng.randrange(1, 5))]
        owner, found = P.find_runs([np.array(t, np.int64) for t in texts])
        for i, text in enumerate(texts):
            assert [tuple(map(int, r)) for r in found[owner == i]] == plain_runs(text)


@pytest.mark.parametrize("text", [
    ([0, 1] * 50 + [0]) * 2,  # the period itself repeats a shorter one but for its end
    ([0, 1] * 60 + [0]) + [0] + [1, 0] * 60,  # a mirrored middle has a run at every odd period
    ([0] * 40 + [1]) * 4, [0] * 500, [bin(i).count("1") % 2 for i in range(512)]])
def test_periods_that_repeat_shorter_ones(text):
    _, found = P.find_runs([np.array(text, np.int64)])
    assert [tuple(map(int, r)) for r in found] == plain_runs(text)


def test_texts_with_runs(spark):
    song = "la la la la la la la la la la la la done"
    long = " ".join(f"w{i % 1000}" for i in range(30_000))
    rows = spark.createDataFrame([(1, song, "x"), (2, None, "x"), (3, "", "x"), (4, " one\ttwo ", "x"), (5, song, "x"), (6, long, "x")],
                                 "doc_id int, text string, runs string")
    found = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in P.with_runs(rows).collect()}
    assert found == {1: ([(0, 12, 1)], "la done"), 2: ([], ""), 3: ([], ""), 4: ([], "one two"), 5: ([(0, 12, 1)], "la done"),
                     6: ([(0, 30_000, 1000)], " ".join(f"w{i}" for i in range(1000)))}
    report = {r.doc_id: r for r in P.run_report(rows).collect()}
    assert report[1][1:6] == (1, 0, 12, 1, 12_000) and report[2][1:6] == (0, None, None, None, None)
    assert P.run_report(rows.limit(0)).count() == 0
