"""Text that documents share with earlier ones: which windows of tokens start in a smaller key.

A window's anchor is the run of ``gram`` tokens with the smallest hash in it.  Equal windows
have equal anchors, so they meet when text is dealt out by anchor.  What is dealt out are
spans, all neighbouring windows with one anchor: far fewer rows than windows, and no text.
A span equal to one of an earlier document is repeated as a whole.  Only spans that share an
anchor and differ need their tokens compared, which is left to the caller's ``judge``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewcast.llm.groups import whole_groups
from renewcast.session import cut_lineage

FACTOR = 0x9E3779B97F4A7C15
POSITION = np.uint64((1 << 31) - 1)
BLOCK = 1 << 20  # windows of a long text that are handled at a time
CHUNK = 1 << 22  # tokens of the documents whose spans are combined before they are dealt out
MAX_SPANS = 2000  # of one anchor that one task compares, more if tokens take less than 8 bytes; others go window by window

Codes = Callable[[bytes], np.ndarray]  # a text's tokens as well-mixed 64-bit numbers
Judge = Callable[[list[np.ndarray], np.ndarray], list[np.ndarray]]  # spans' codes and keys -> repeated windows


def mixed(x: np.ndarray) -> np.ndarray:
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def run_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` codes, built from runs of half the length."""
    if length == 1:
        return codes
    half = length // 2
    h = run_hashes(codes, half)
    h = h[:-half] * np.uint64(pow(FACTOR, half, 1 << 64)) + h[half:]
    return h if length % 2 == 0 else h[:-1] * np.uint64(FACTOR) + codes[length - 1:]


@lru_cache(maxsize=2)
def powers(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(size - 1, base, np.uint64)))


def anchored_spans(codes: np.ndarray, window: int, gram: int) -> np.ndarray:
    """For each span its anchor's hash, its own hash, its first window and number of windows."""
    hashes = mixed(run_hashes(codes, gram))
    # The position in the low bits settles ties: the leftmost of equal runs is the anchor.
    least, width, grams = (hashes & ~POSITION) | np.arange(len(hashes), dtype=np.uint64), 1, window - gram + 1
    while 2 * width <= grams:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < grams:
        least = np.minimum(least[:width - grams], least[grams - width:])
    anchors = (least & POSITION).astype(np.int64)
    starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    counts = np.diff(np.append(starts, len(anchors)))
    size = BLOCK + window
    sums = np.append(np.uint64(0), np.cumsum(codes * powers(FACTOR, size)[:len(codes)]))
    whole = (sums[starts + counts + window - 1] - sums[starts]) * powers(pow(FACTOR, -1, 1 << 64), size)[starts]
    return np.stack([hashes[anchors[starts]].view(np.int64), mixed(whole).view(np.int64), starts, counts])


def spans_of(codes: np.ndarray, window: int, gram: int) -> np.ndarray:
    found = [anchored_spans(codes[a:a + BLOCK + window - 1], window, gram) + np.array([[0], [0], [a], [0]])
             for a in range(0, len(codes) - window + 1, BLOCK)]
    return np.concatenate(found, 1) if found else np.zeros((4, 0), np.int64)


def combined(docs: list[int], spans: list[np.ndarray]) -> pa.RecordBatch:
    """The spans of some documents: the first of equal ones, and joined runs of the repeated rest."""
    doc = np.repeat(np.array(docs, np.int64), [s.shape[1] for s in spans])
    anchor, whole, start, count = np.concatenate(spans, 1)
    order = np.lexsort((doc, whole))
    new = np.append(True, whole[order][1:] != whole[order][:-1])
    repeated = np.zeros(len(doc), bool)
    repeated[order] = doc[order] != doc[order][new][np.cumsum(new) - 1]
    goes_on = repeated[1:] & repeated[:-1] & (doc[1:] == doc[:-1]) & (start[1:] == (start + count)[:-1])
    first = np.flatnonzero(np.append(True, ~goes_on))
    # The joined runs are only passed on, so any anchor does; their documents' spread them evenly.
    anchor = np.where(repeated, mixed(doc.view(np.uint64)).view(np.int64), anchor)[first]
    return pa.RecordBatch.from_arrays(
        [pa.array(anchor), pa.array(whole[first], mask=repeated[first]), pa.array(doc[first]), pa.array(start[first]),
         pa.array(np.add.reduceat(count, first))], ["anchor", "whole", "doc", "start", "count"])


def repeated_windows(docs: DataFrame, codes: Codes, judge: Judge, window: int, gram: int, kept: Codes | None = None) -> DataFrame:
    """Rows (doc, start, count): ``count`` windows from token ``start`` on also start in a smaller key.

    ``docs`` has columns doc (whole numbers) and text.  Every such window is in some row.
    ``judge`` gets the spans' codes or, if given, their tokens as ``kept`` has them, which may take less room.
    """
    texts = docs.where("doc is not null and text is not null")
    kept = kept or codes
    kind = kept(b"").dtype
    most = MAX_SPANS * 8 // kind.itemsize

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, spans, held = [], [], 0
        for batch in batches:
            for doc, text in zip(batch["doc"].to_pylist(), batch["text"]):
                found = codes(text.as_py())
                if len(found) >= window:
                    keys.append(doc)
                    spans.append(spans_of(found, window, gram))
                    held += len(found)
                if held >= CHUNK:
                    yield combined(keys, spans)
                    keys, spans, held = [], [], 0
        if keys:
            yield combined(keys, spans)

    def sort_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Repeated spans (anchor NULL), and those to compare, window by window if they are many."""
        last = None  # the span that the rows before ended with, and its smallest document
        for table, bounds in whole_groups(batches, ["anchor"], most):
            anchor, doc = table["anchor"].to_numpy(), table["doc"].to_numpy()
            known = table["whole"].is_null().to_numpy()
            whole = table["whole"].fill_null(0).to_numpy()
            size = np.diff(bounds)
            many = np.repeat(size > most, size)
            new = np.append(True, (whole[1:] != whole[:-1]) | (anchor[1:] != anchor[:-1]) | (known[1:] != known[:-1]))
            firsts = doc[new]
            if last and last[:3] == (anchor[0], whole[0], known[0]):  # a large group goes on
                firsts[0] = last[3]
            last = anchor[-1], whole[-1], known[-1], firsts[-1]
            repeated = known | (doc != firsts[np.cumsum(new) - 1])
            kinds = np.repeat(np.add.reduceat(new & ~known, bounds[:-1]), size)
            left = np.flatnonzero(repeated | many | (kinds > 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[left], mask=repeated[left]), pa.array(many[left]),
                 *(table[c].combine_chunks().take(pa.array(left)) for c in ("doc", "start", "count"))],
                ["anchor", "many", "doc", "start", "count"])

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The tokens of spans to compare; of many, the hash of each window, or no anchor if it is known to be repeated."""
        keys, single, held = [], [], 0
        for batch in batches:
            spans = batch["spans"].flatten()
            anchor, many, start, count = (spans.field(c).to_numpy(zero_copy_only=False) for c in ("anchor", "many", "start", "count"))
            ends = np.cumsum(batch["spans"].value_lengths().to_numpy())
            parts, size = [], 0
            for doc, text, a, b in zip(batch["doc"].to_pylist(), batch["text"], [0, *ends.tolist()], ends.tolist()):
                text = text.as_py()
                if many[a:b].any():
                    n = count[a:b][many[a:b]]
                    at = np.sort(np.arange(n.sum()) + np.repeat(start[a:b][many[a:b]] - (np.cumsum(n) - n), n))
                    hashes = mixed(run_hashes(codes(text), window)).view(np.int64)[at]
                    keys.append(doc)
                    single.append(np.stack([hashes, hashes, at, np.ones_like(at)]))
                    held += len(at)
                    if held >= BLOCK:
                        yield windows(keys, single)
                        keys, single, held = [], [], 0
                one = np.flatnonzero(~many[a:b]) + a
                if len(one):
                    data = kept(text).tobytes()
                    cuts = [data[i:j] for i, j in zip((start[one] * kind.itemsize).tolist(),
                                                      ((start[one] + count[one] + window - 1) * kind.itemsize).tolist())]
                    parts.append((anchor[one], np.full(len(one), doc), start[one], count[one], cuts))
                    size += len(one)
                if size >= 20_000:
                    yield compared_later(parts)
                    parts, size = [], 0
            if parts:
                yield compared_later(parts)
        if keys:
            yield windows(keys, single)

    names = ["anchor", "doc", "start", "count", "codes"]

    def compared_later(parts: list[tuple]) -> pa.RecordBatch:
        *columns, cuts = zip(*parts)
        return pa.RecordBatch.from_arrays([*(pa.array(np.concatenate(c)) for c in columns), pa.array(chain.from_iterable(cuts), pa.binary())], names)

    def windows(keys: list[int], single: list[np.ndarray]) -> pa.RecordBatch:
        rows = combined(keys, single)
        return pa.RecordBatch.from_arrays([rows["whole"], rows["doc"], rows["start"], rows["count"], pa.nulls(len(rows), pa.binary())], names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["anchor"]):
            hashed = table["codes"].is_null().to_numpy()
            if hashed.any():
                rows = table.filter(pa.array(hashed))
                anchor, doc = rows["anchor"].to_numpy(), rows["doc"].to_numpy()
                new = np.append(True, anchor[1:] != anchor[:-1])
                later = pa.array(doc != doc[new][np.cumsum(new) - 1])
                yield from rows.select(["doc", "start", "count"]).filter(later).combine_chunks().to_batches()
                table = table.filter(pa.array(~hashed))
                bounds = np.unique(np.append(0, np.cumsum(~hashed))[bounds])
            doc, start = table["doc"].to_numpy(), table["start"].to_numpy()
            parts = [np.frombuffer(x, kind) for x in table["codes"].to_pylist()]
            a = 0
            for b in bounds[1:]:  # anchors are compared together until they fill a shard
                if b - a >= most // 4 or b == bounds[-1]:
                    found = judge(parts[a:b], doc[a:b])
                    flags = np.concatenate([x for f in found for x in (f, [False])])
                    edges = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0))
                    firsts = np.cumsum([0, *(len(f) + 1 for f in found)])
                    span = np.searchsorted(firsts, edges[::2], "right") - 1
                    if len(edges):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(doc[a:b][span]), pa.array(start[a:b][span] + edges[::2] - firsts[span]), pa.array(edges[1::2] - edges[::2])],
                            ["doc", "start", "count"])
                    a = b

    spans = texts.select("doc", F.col("text").cast("binary").alias("text")).mapInArrow(find, "anchor long, whole long, doc long, start long, count long")
    dealt = spans.repartition("anchor").sortWithinPartitions("anchor", "whole", "doc")
    sorted_out = cut_lineage(dealt.mapInArrow(sort_out, "anchor long, many boolean, doc long, start long, count long"))
    wanted = sorted_out.where("anchor is not null").groupBy("doc").agg(F.collect_list(F.struct("anchor", "many", "start", "count")).alias("spans"))
    parts = cut_lineage(texts.join(wanted, "doc").select("doc", F.col("text").cast("binary").alias("text"), "spans")
                        .mapInArrow(cut_out, "anchor long, doc long, start long, count long, codes binary"))
    compared = (parts.where("anchor is not null").repartition("anchor").sortWithinPartitions("anchor", "doc")
                .mapInArrow(compare, "doc long, start long, count long"))
    known = [rows.where("anchor is null").select("doc", "start", "count") for rows in (sorted_out, parts)]
    return known[0].unionByName(known[1]).unionByName(compared)


def with_repeats(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """Add ``repeats`` to rows (doc, text): the document's runs of repeated windows, or NULL."""
    found = repeats.groupBy("doc").agg(F.collect_list(F.struct("start", "count")).alias("repeats"))
    return docs.join(found, "doc", "left")


def repeated_tokens(size: int, repeats: list[dict] | None, window: int) -> np.ndarray:
    """Which of a text's tokens are covered by a repeated window."""
    change = np.zeros(size + 1, np.int64)
    for x in repeats or ():
        change[x["start"]] += 1
        change[min(size, x["start"] + x["count"] + window - 1)] -= 1
    return np.cumsum(change)[:-1] > 0
