"""SimHash groups against a plain all-pairs version on small texts."""

import random
import re

import numpy as np
import pytest
import xxhash

from renewcast.llm import simhash
from renewcast.llm.groups import connected_components


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_components(codes: dict[int, int], max_bits: int) -> dict[int, int]:
    component = {k: k for k in codes}
    changed = True
    while changed:
        changed = False
        for a in codes:
            for b in codes:
                if (codes[a] ^ codes[b]).bit_count() <= max_bits and component[b] < component[a]:
                    component[a] = component[b]
                    changed = True
    return component


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(5)
    vocabulary = [f"word{i}" for i in range(500)]
    rows: list[str | None] = [None, "", " \t\n", "One", "one two", "ONE TWO", "İstanbul É ẞ", "a b c d"]
    for _ in range(12):
        words = rng.choices(vocabulary, k=400)
        rows.append(" ".join(words))
        rows.append("  ".join(words).upper())
        for _ in range(3):
            copy = list(words)
            copy[rng.randrange(len(copy))] = "changed"
            rows.append("\n".join(copy))
    rng.shuffle(rows)
    return {i * 3 - 20: t for i, t in enumerate(rows)}


def test_fingerprint_is_the_majority_of_shingle_hashes(texts):
    for text in texts.values():
        assert simhash.simhash(text) == plain_fingerprint(text)


def test_groups_equal_the_all_pairs_version(spark, texts):
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in texts.items()],
                                 "doc_id long, text string, fingerprint string, component_id string")
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    codes = {k: plain_fingerprint(t) for k, t in texts.items()}
    assert {k: r.fingerprint for k, r in found.items()} == {k: f"{c:016x}" for k, c in codes.items()}
    assert {k: r.component_id for k, r in found.items()} == plain_components(codes, 3)


def test_index_links_all_codes_within_reach(spark):
    """Many codes around a few centres, so that nodes of the index hold more than one leaf."""
    rng = random.Random(7)
    codes = set()
    for _ in range(6):
        centre = rng.getrandbits(64)
        for _ in range(60):
            code = centre
            for _ in range(rng.randrange(5)):
                code ^= 1 << rng.randrange(64)
            codes.add(code)
    by_id = dict(enumerate(sorted(codes, key=str)))
    signed = np.array(list(by_id.values()), np.uint64).view(np.int64).tolist()
    links = simhash.near_links(spark.createDataFrame(list(zip(by_id, signed)), "id long, fingerprint long"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {k: found.get(k, k) for k in by_id} == plain_components(by_id, 3)


def test_one_large_node_is_searched_through_its_hierarchy():
    rng = np.random.default_rng(3)
    low = np.unique(rng.integers(0, 1 << 20, 3000, dtype=np.uint64))
    a, b = simhash.GrayIndex(low, 3).links()
    component = {i: i for i in range(len(low))}
    for x, y in zip(a.tolist(), b.tolist()):
        component[x] = y
    near = np.bitwise_count(low[:, None] ^ low) <= 3
    for i in range(len(low)):
        assert len({component[j] for j in np.flatnonzero(near[i]).tolist()}) == 1


def test_empty_table_has_no_groups(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).collect() == []


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (501, 500), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(1, 201)} | {501: 500}
