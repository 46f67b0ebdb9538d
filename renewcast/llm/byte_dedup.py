"""Removal of byte strings that an earlier document has, by prefix doubling.

Positions are ranked by the string that starts there.  Sorting pairs of ranks, of a position
and of one further on, gives the ranks of strings twice as long.  Positions whose rank is
unique have no equal and drop out; the rest goes on until the strings reach the threshold.
Spark deals text out so that strings which can be equal lie in one partition, and each
partition sorts its own pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewcast.llm.corpus import documents
from renewcast.llm.spans import mixed, repeated_tokens, repeated_windows, with_repeats

WINDOW = 50
GRAM = 20  # bytes of an anchor
BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64))


def ranked(values: np.ndarray, *further: np.ndarray) -> np.ndarray:
    """Dense ranks of values, or of pairs with ranks below 2**32."""
    pairs = values if not further else values << np.uint64(32) | further[0]
    return np.unique(pairs, return_inverse=True)[1].astype(np.uint64)


def repeated_strings(spans: list[np.ndarray], docs: np.ndarray, window: int = WINDOW) -> list[np.ndarray]:
    """For each span of bytes which of its windows a span of a smaller document holds."""
    sizes = np.array([len(s) for s in spans])
    owner = np.repeat(np.arange(len(spans)), sizes)
    ends = np.cumsum(sizes)[owner]
    strings, length = np.concatenate(spans).astype(np.uint64), 1
    while 2 * length <= min(window, 8):  # up to 8 bytes fit into one number, which needs no ranks of shorter strings
        strings[:-length] |= strings[length:] << np.uint64(8 * length)
        length *= 2
    rank = ranked(strings)
    at = np.arange(len(rank))
    at = at[(at + length <= ends) & (np.bincount(rank.astype(np.int64))[rank.astype(np.int64)] > 1)]
    while length < window and len(at):
        step = min(length, window - length)
        at = at[at + length + step <= ends[at]]
        pairs = ranked(rank[at], rank[at + step])
        shared = np.bincount(pairs.astype(np.int64), minlength=1)[pairs.astype(np.int64)] > 1
        # A position without an equal gets a rank that no other pair can hold.
        rank = np.arange(len(rank), dtype=np.uint64) + np.uint64(len(rank))
        rank[at] = np.where(shared, pairs, rank[at])
        at, length = at[shared], length + step
    found = np.zeros(len(owner), bool)
    if len(at):
        first = np.full(int(rank[at].max()) + 1, np.iinfo(np.int64).max)
        np.minimum.at(first, rank[at].astype(np.int64), docs[owner[at]])
        found[at] = first[rank[at].astype(np.int64)] < docs[owner[at]]
    return [f[:len(f) - window + 1] for f in np.split(found, np.cumsum(sizes)[:-1])]


def byte_codes(text: bytes) -> np.ndarray:
    return BYTE_CODES[byte_values(text)]


def byte_values(text: bytes) -> np.ndarray:
    return np.frombuffer(text, np.uint8)


def remove_repeated_strings(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per document: key, n_bytes, n_removed, n_spans and ``kept``, the bytes that stay.

    A byte of the UTF-8 text goes if it lies in ``window`` bytes that also start in a document
    with a smaller key.  Strings are judged on the input, not on what is left; n_spans counts
    the runs of removed bytes.  A NULL text is empty; a document with a NULL key is compared
    with none.  Rows that share a key are never repeats of each other, and must share their
    text as well.  Columns besides key and text are not read.
    """
    rows = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    repeats = repeated_windows(rows, byte_codes, lambda spans, ids: repeated_strings(spans, ids, window), window, min(GRAM, window), byte_values)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for t, found in zip(batch["text"], batch["repeats"].to_pylist()):
                data = np.frombuffer((t.as_py() or "").encode(), np.uint8)
                gone = repeated_tokens(len(data), found, window)
                spans = int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum())
                out.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            columns = zip(*out) if out else ((), (), (), ())
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc"], *(pa.array(c, kind) for c, kind in zip(columns, kinds))],
                                             [key, "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema[key].dataType.simpleString()
    return with_repeats(rows, repeats).mapInArrow(remove, f"`{key}` {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def deduplicate_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 50-byte strings that an earlier one has, as digests."""
    return remove_repeated_strings(documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
