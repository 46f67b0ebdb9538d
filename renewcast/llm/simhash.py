"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

Documents whose 64-bit fingerprints differ in at most three bits are linked.  The index's
upper nodes are masked bit patterns that fingerprints share: two of five bit blocks, since
three differing bits leave at least two blocks equal.  Below them, fingerprints are sorted
by their rank in the Gray code, so that neighbours share many bits; each node keeps the
bits that all below it have in common, and a pair of nodes whose common bits already differ
too much is pruned with everything below.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewcast.llm.corpus import documents
from renewcast.llm.groups import connected_components, whole_groups
from renewcast.session import cut_lineage

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
NODE_SIZE = 64  # children of an index node


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a whole text: for each bit the majority of its shingles' hashes.

    A-Z count as a-z.  Repeated shingles count as often as they occur.  A text of fewer words
    is one shingle; one without words has fingerprint zero.
    """
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    joined, width = b" ".join(parts), min(words, len(parts))
    ends = [*accumulate(len(p) + 1 for p in parts)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b - 1], HASH_SEED) for a, b in zip([0, *ends], ends[width - 1:])], np.uint64)
    counts = np.zeros(64, np.int64)
    for a in range(0, len(hashes), 65_536):
        counts += np.unpackbits(hashes[a:a + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """Columns id and fingerprint (the 64 bits as a signed long) of each document."""

    @F.arrow_udf("long")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(np.array([simhash(t.as_py(), words) for t in batch], np.uint64).view(np.int64))

    return docs.select(F.col(key).alias("id"), hashed(F.col(text)).alias("fingerprint"))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of each 64-bit code in the Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Distinct fingerprints in Gray order under nodes that keep their common bits."""

    def __init__(self, codes: np.ndarray, max_bits: int):
        self.order = np.argsort(gray_rank(codes))
        self.codes, self.max_bits = codes[self.order], max_bits
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []  # from the leaves up: common pattern, its mask
        all_set = any_set = self.codes
        while len(all_set) > 1:
            starts = np.arange(0, len(all_set), NODE_SIZE)
            all_set, any_set = np.bitwise_and.reduceat(all_set, starts), np.bitwise_or.reduceat(any_set, starts)
            self.levels.append((all_set, ~(all_set ^ any_set)))

    def near_leaves(self, leaf: int) -> np.ndarray:
        """Leaf nodes from ``leaf`` on whose common bits don't differ from its own too much."""
        pattern, mask = self.levels[0][0][leaf], self.levels[0][1][leaf]
        nodes = np.zeros(1, np.int64)
        for depth in range(len(self.levels) - 1, -1, -1):
            patterns, masks = self.levels[depth]
            if depth < len(self.levels) - 1:
                nodes = (nodes[:, None] * NODE_SIZE + np.arange(NODE_SIZE)).ravel()
                nodes = nodes[(nodes < len(patterns)) & (nodes >= leaf // NODE_SIZE ** depth)]
            nodes = nodes[np.bitwise_count((patterns[nodes] ^ pattern) & masks[nodes] & mask) <= self.max_bits]
        return nodes

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs that connect all fingerprints within reach, as a tree for each component."""
        root = np.arange(len(self.codes))

        def find(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        for leaf in range(len(self.levels[0][0])):
            a = leaf * NODE_SIZE
            own = np.arange(a, min(a + NODE_SIZE, len(self.codes)))
            for other in self.near_leaves(leaf).tolist():
                b = other * NODE_SIZE
                theirs = np.arange(b, min(b + NODE_SIZE, len(self.codes)))
                if other != leaf and len({find(i) for i in own} | {find(i) for i in theirs}) == 1:
                    continue  # all connected already
                near = np.bitwise_count(self.codes[own][:, None] ^ self.codes[theirs]) <= self.max_bits
                for i, j in zip(*np.nonzero(near)):
                    x, y = find(a + i), find(b + j)
                    if x != y:
                        root[max(x, y)] = min(x, y)
        tops = np.array([find(i) for i in range(len(root))])
        linked = np.flatnonzero(tops != np.arange(len(root)))
        return self.order[linked], self.order[tops[linked]]


def near_links(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between ids that connect all fingerprints differing in ``max_bits`` or fewer bits.

    ``codes`` has one id for each distinct fingerprint.
    """
    blocks = max_bits + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [F.shiftrightunsigned("fingerprint", a).bitwiseAND((1 << (b - a)) - 1) for a, b in zip(edges, edges[1:])]
    nodes = [F.struct(F.lit(k).alias("mask"), F.shiftleft(parts[i], 32).bitwiseOR(parts[j]).alias("pattern"))
             for k, (i, j) in enumerate(combinations(range(blocks), 2))]
    rows = codes.select("id", "fingerprint", F.explode(F.array(*nodes)).alias("node")).select("node.*", "id", "fingerprint")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["mask", "pattern"]):
            ids, prints = table["id"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64)
            sizes = np.diff(bounds)
            found = []
            small = np.repeat(sizes <= 8, sizes)
            group = np.repeat(np.arange(len(sizes)), sizes)
            for step in range(1, 8):  # a small group is one leaf: compare its members directly
                i = np.flatnonzero(small[:-step] & (group[:-step] == group[step:]) & (np.bitwise_count(prints[:-step] ^ prints[step:]) <= max_bits))
                found.append((ids[i], ids[i + step]))
            for g in np.flatnonzero(sizes > 8):
                own = slice(bounds[g], bounds[g + 1])
                a, b = GrayIndex(prints[own], max_bits).links()
                found.append((ids[own][a], ids[own][b]))
            a, b = map(np.concatenate, zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    dealt = rows.repartition("mask", "pattern").sortWithinPartitions("mask", "pattern")
    return dealt.mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: key, fingerprint (16 hex digits) and component_id.

    component_id is the smallest key that can be reached over links, the document's own
    included.  NULL and empty texts have fingerprint zero and are linked like any other.
    Keys are whole numbers; columns besides key and text are not read.
    """
    coded = cut_lineage(fingerprints(docs, key, text, words))
    distinct = coded.groupBy("fingerprint").agg(F.min("id").alias("id"))
    components = connected_components(near_links(distinct, max_bits))
    classes = (distinct.join(components, distinct.id == components.node, "left")
               .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return coded.join(classes, "fingerprint").select(
        F.col("id").alias(key), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def link_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by SimHash."""
    return near_duplicates(documents(spark, data_dir))
