"""Byte-pair encoding and decoding with a public byte-level vocabulary.

A pre-token's bytes form a doubly linked list of symbols.  A priority queue holds the
mergeable neighbour pairs by merge rank; an entry whose symbols have changed since it
was queued is stale and skipped.  Decoding concatenates the vocabulary's byte strings.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewcast.llm.corpus import documents, tokenizer_file

VOCABULARY = "byte_bpe_50k.json"

# No pre-token crosses the start of one of these runs, so each run is encoded once and remembered.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
RUNS = re.compile(f"[{SPACE}]?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])")

# The published split pattern of the byte-level vocabulary.
PRE_TOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, take
    the code points from 256 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairCodec(dict):
    """Encoder and decoder of one vocabulary file.

    As a mapping it holds the ids of the runs seen so far, packed as 32-bit integers;
    it starts afresh beyond ``max_cached`` entries.
    """

    def __init__(self, path: str, max_cached: int = 500_000):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_alphabet()
        vocabulary = spec["model"]["vocab"]
        self.strings = [b""] * (1 + max([*vocabulary.values(), *(t["id"] for t in spec["added_tokens"])]))
        for token, i in vocabulary.items():
            self.strings[i] = bytes(letters[c] for c in token)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for token, i in self.special.items():
            self.strings[i] = token.encode()
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.byte_ids = [vocabulary[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        self.merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[vocabulary[left], vocabulary[right]] = (rank, vocabulary[left + right])
        self.max_cached = max_cached

    def __missing__(self, run: str) -> bytes:
        ids = array("i")
        for pre_token in PRE_TOKENS.findall(run):
            ids.extend(self.merge(pre_token.encode("utf-8", "replace")))
        self[run] = packed = ids.tobytes()
        return packed

    def merge(self, data: bytes) -> list[int]:
        """Ids of one pre-token's bytes: lowest merge rank first, leftmost among equals."""
        symbols = [self.byte_ids[b] for b in data]
        size = len(symbols)
        following, previous = list(range(1, size + 1)), list(range(-1, size - 1))
        merges = self.merges
        queue = []
        for i in range(size - 1):
            found = merges.get((symbols[i], symbols[i + 1]))
            if found:
                queue.append((found[0], i, symbols[i], symbols[i + 1], found[1]))
        heapq.heapify(queue)
        while queue:
            _, i, left, right, merged = heapq.heappop(queue)
            j = following[i]
            if symbols[i] != left or j >= size or symbols[j] != right:
                continue
            symbols[i], symbols[j] = merged, -1
            after = following[i] = following[j]
            if after < size:
                previous[after] = i
                found = merges.get((merged, symbols[after]))
                if found:
                    heapq.heappush(queue, (found[0], i, merged, symbols[after], found[1]))
            before = previous[i]
            if before >= 0:
                found = merges.get((symbols[before], merged))
                if found:
                    heapq.heappush(queue, (found[0], before, symbols[before], merged, found[1]))
        return [s for s in symbols if s >= 0]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text; strings of special tokens become their own ids."""
        if len(self) > self.max_cached:
            self.clear()
        parts = self.special_pattern.split(text) if self.special_pattern else [text]
        found = [b"".join(map(self.__getitem__, RUNS.findall(part))) if k % 2 == 0
                 else array("i", [self.special[part]]).tobytes() for k, part in enumerate(parts)]
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; bytes that are no valid UTF-8 become U+FFFD."""
        return b"".join(map(self.strings.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_codec(path: str) -> BytePairCodec:
    return BytePairCodec(path)


def encode(df: DataFrame, text: str = "text", ids: str = "ids", vocabulary: str | None = None) -> DataFrame:
    """Add the token ids of column ``text`` as array<int> column ``ids``.

    Whole texts are encoded, NULL like an empty text (no ids).  Other columns pass
    through; an existing column named ``ids`` is replaced.
    """
    path = vocabulary or tokenizer_file(VOCABULARY)

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = load_codec(path)
        for batch in batches:
            rows = [codec.encode(t.as_py() or "") for t in batch]
            offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
            yield pa.ListArray.from_arrays(offsets, np.concatenate(rows) if rows else np.array([], np.int32))

    return df.withColumn(ids, encoded(F.col(text)))


def decode(df: DataFrame, ids: str = "ids", text: str = "decoded", vocabulary: str | None = None) -> DataFrame:
    """Add the text that the token ids of column ``ids`` stand for; NULL gives an empty text."""
    path = vocabulary or tokenizer_file(VOCABULARY)

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = load_codec(path)
        for batch in batches:
            values, offsets = batch.values.to_numpy(zero_copy_only=False), batch.offsets.to_numpy()
            yield pa.array([codec.decode(values[a:b]) for a, b in zip(offsets, offsets[1:])], pa.string())

    return df.withColumn(text, decoded(F.coalesce(F.col(ids), F.array().cast("array<int>"))))


def encode_checked(df: DataFrame, text: str = "text", ids: str = "ids", returns: str = "decodes_to_text",
                   vocabulary: str | None = None) -> DataFrame:
    """Add the token ids of column ``text``, and whether they decode to the same text again.

    Both come from one pass, so a task holds the vocabulary once.  NULL counts as an empty text;
    existing columns of the two names are replaced.
    """
    path = vocabulary or tokenizer_file(VOCABULARY)
    result = pa.struct([("ids", pa.list_(pa.int32())), ("same", pa.bool_())])

    @F.arrow_udf("ids array<int>, same boolean")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = load_codec(path)
        for batch in batches:
            rows, same = [], []
            for value in batch:
                whole = value.as_py() or ""
                rows.append(codec.encode(whole))
                same.append(codec.decode(rows[-1]) == whole)
            offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(offsets, np.concatenate(rows) if rows else np.array([], np.int32))
            yield pa.StructArray.from_arrays([lists, pa.array(same, pa.bool_())], fields=list(result))

    out = df.drop(*{ids, returns} - {text}).withColumn("_coded", coded(F.col(text)))
    return out.withColumns({ids: F.col("_coded.ids"), returns: F.col("_coded.same")}).drop("_coded")


def encoding_digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Per document its number of tokens and the digests of its ids and of the decoded text."""
    coded = decode(encode(docs.select("doc_id", "text"), vocabulary=vocabulary), vocabulary=vocabulary)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again with the 50k byte-level vocabulary."""
    return encoding_digests(documents(spark, data_dir))
