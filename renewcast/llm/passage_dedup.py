"""Removal of long word passages that an earlier document has, by suffix automata.

A reference shard is a suffix automaton over passages of earlier documents.  Documents
stream through it for their matching statistics: at each word, the length of the longest
passage ending there that the reference holds.  Where that reaches the threshold, the words
are repeated.  Passages are dealt to shards by the anchors they contain, so a document meets
only the shards that can hold a match of it, not the whole reference.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewcast.llm.corpus import documents
from renewcast.llm.spans import repeated_tokens, repeated_windows, with_repeats

WINDOW = 50
GRAM = 16  # words of an anchor


class SuffixAutomaton:
    """All passages of the sequences added so far."""

    def __init__(self) -> None:
        self.following: list[dict[int, int]] = [{}]
        self.suffix = [-1]
        self.length = [0]

    def state(self, length: int, following: dict[int, int], suffix: int) -> int:
        self.length.append(length)
        self.following.append(following)
        self.suffix.append(suffix)
        return len(self.length) - 1

    def split(self, state: int, token: int) -> int:
        """The state for the longest passage of ``state`` followed by ``token``."""
        target = self.following[state][token]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self.state(self.length[state] + 1, dict(self.following[target]), self.suffix[target])
        self.suffix[target] = copy
        while state >= 0 and self.following[state].get(token) == target:
            self.following[state][token] = copy
            state = self.suffix[state]
        return copy

    def add(self, tokens: list[int]) -> None:
        last = 0
        for token in tokens:
            if token in self.following[last]:
                last = self.split(last, token)
                continue
            new, state = self.state(self.length[last] + 1, {}, 0), last
            while state >= 0 and token not in self.following[state]:
                self.following[state][token] = new
                state = self.suffix[state]
            if state >= 0:
                self.suffix[new] = self.split(state, token)
            last = new

    def matching_statistics(self, tokens: list[int]) -> Iterator[int]:
        """For each token the length of the longest known passage that ends with it."""
        state = matched = 0
        for token in tokens:
            while state and token not in self.following[state]:
                state = self.suffix[state]
                matched = self.length[state]
            if token in self.following[state]:
                state, matched = self.following[state][token], matched + 1
            yield matched


def repeated_in_shard(passages: list[np.ndarray], docs: np.ndarray, window: int = WINDOW) -> list[np.ndarray]:
    """For each passage which of its windows a passage of a smaller document holds."""
    reference, found, waiting = SuffixAutomaton(), [np.zeros(0, bool)] * len(passages), []
    order = np.argsort(docs, kind="stable")
    for at, i in enumerate(order):
        if at and docs[i] != docs[order[at - 1]]:
            for tokens in waiting:
                reference.add(tokens)
            waiting = []
        tokens = passages[i].tolist()
        found[i] = np.fromiter(reference.matching_statistics(tokens), np.int64, len(tokens))[window - 1:] >= window
        if not found[i].all():
            waiting.append(tokens)
    return found


def word_codes(text: bytes, known: dict[bytes, int] = {}) -> np.ndarray:
    """A 64-bit hash of each word; words are runs of anything but ASCII white space."""
    if len(known) > 1_000_000:
        known.clear()
    words = text.split()
    for word in set(words).difference(known):
        known[word] = xxhash.xxh64_intdigest(word)
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per document: key, n_words, n_removed and ``kept``, the text of the words that stay.

    A word goes if it lies in ``window`` consecutive words that also start in a document with
    a smaller key.  Passages are judged on the input, not on what is left.  Kept words are
    joined by one space.  A NULL text has no words; a document with a NULL key is compared
    with none.  Rows that share a key are never repeats of each other, and must share their
    text as well.  Columns besides key and text are not read.
    """
    rows = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    repeats = repeated_windows(rows, word_codes, lambda passages, ids: repeated_in_shard(passages, ids, window), window, min(GRAM, window))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for t, found in zip(batch["text"], batch["repeats"].to_pylist()):
                words = (t.as_py() or "").encode().split()
                gone = repeated_tokens(len(words), found, window)
                kept = b" ".join(w for w, g in zip(words, gone.tolist()) if not g) if found else b" ".join(words)
                out.append((len(words), int(gone.sum()), kept.decode()))
            columns = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch["doc"], *(pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.string())))],
                                             [key, "n_words", "n_removed", "kept"])

    kind = docs.schema[key].dataType.simpleString()
    return with_repeats(rows, repeats).mapInArrow(remove, f"`{key}` {kind}, n_words long, n_removed long, kept string")


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 50 words that an earlier one has, as digests."""
    return remove_repeated_passages(documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
