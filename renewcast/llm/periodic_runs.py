"""Periodic runs: stretches in which a text repeats the same words over and over.

A run with period q consists of words that equal the word q places on.  Periods below 32 are
found by comparing the words directly at each distance.  Longer ones are looked up by scale:
for periods from L to 2 L, every window of L words marks its smallest hash of L / 2 words, its
minimizer.  Inside a run the windows q places apart hold the same words, so their minimizers lie
q places apart too and have equal hashes.  Such pairs are seeds, extended both ways as far as the
words agree.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewcast.llm.corpus import in_chunks

MIN_LENGTH = 12
SHORT_PERIODS = 32  # a power of two
POSITION_BITS = 28
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """64-bit hashes of pairs of hashes."""
    z = left * np.uint64(0x9E3779B97F4A7C15) + (right ^ (right >> np.uint64(31))) * np.uint64(0xC2B2AE3D27D4EB4F)
    z ^= z >> np.uint64(29)
    z *= np.uint64(0xBF58476D1CE4E5B9)
    return z ^ (z >> np.uint64(32))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - width + span], values[width - span:]) if span < width else values


class Hashes(list):
    """Item j holds the hash of the 2 ** j words from each position on."""

    def __init__(self, words: np.ndarray, longest: int):
        super().__init__([mixed(words.astype(np.uint64), np.uint64(1))])
        while 2 ** len(self) <= longest and 2 ** len(self) < len(words):
            half = 2 ** (len(self) - 1)
            self.append(mixed(self[-1][:-half], self[-1][half:]))

    def agreement(self, x: np.ndarray, y: np.ndarray, backwards: bool = False) -> np.ndarray:
        """How many words from x and from y on (or before them) are the same, for x < y."""
        same = np.zeros(len(x), np.int64)
        for j in reversed(range(len(self))):
            a, b = (x - same - 2 ** j, y - same - 2 ** j) if backwards else (x + same, y + same)
            inside = np.flatnonzero((a >= 0) & (b < len(self[j])))
            same[inside[self[j][a[inside]] == self[j][b[inside]]]] += 2 ** j
        return same


def short_runs(words: np.ndarray, period: int, min_length: int) -> np.ndarray:
    """(start, length, period) of the stretches that repeat at one short distance."""
    equal = np.flatnonzero(words[:-period] == words[period:])
    if not len(equal):
        return np.empty((0, 3), np.int64)
    cuts = np.flatnonzero(np.diff(equal) > 1)
    first, last = equal[np.append(0, cuts + 1)], equal[np.append(cuts, len(equal) - 1)]
    length = last - first + 1 + period
    long = length >= max(min_length, 2 * period)
    return np.column_stack([first[long], length[long], np.full(long.sum(), period)])


def minimizer_pairs(hashes: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions x < y with equal minimizers, from ``scale`` to below twice ``scale`` words apart.

    Where hashes repeat within half their own length, the words have a shorter period and a whole
    stretch of minimizers is equal.  Two such stretches are paired by their ends only, which meet at
    every distance that a run can have; pairs inside one stretch belong to the shorter period.
    """
    half = scale // 2
    low = np.uint64(2 ** POSITION_BITS - 1)
    packed = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    marked = (sliding_minimum(packed, scale - half + 1) & low).astype(np.int64)
    marked = marked[np.append(True, marked[1:] != marked[:-1])]
    order = np.argsort(hashes[marked], kind="stable")
    places, keys = marked[order], hashes[marked[order]]
    near = (keys[1:] == keys[:-1]) & (np.diff(places) < 2 * scale)
    kept = np.append(near, False) | np.append(False, near)
    places, keys = places[kept], keys[kept]
    if not len(places):
        return places, places
    new_key = np.append(True, keys[1:] != keys[:-1])
    new_stretch = new_key | np.append(True, np.diff(places) > half // 2)
    stretch = np.cumsum(new_stretch)
    starts = np.flatnonzero(new_stretch)
    sizes = np.diff(np.append(starts, len(places)))
    rank = np.arange(len(places)) - np.repeat(starts, sizes)
    is_end = (rank < 2) | (rank >= np.repeat(sizes, sizes) - 2)
    line = np.cumsum(new_key) * (len(hashes) + 2 * scale) + places  # each key's places on a line of their own
    ends, inner = np.flatnonzero(is_end), np.flatnonzero(~is_end)
    found = []
    for xs, ys in ((ends, np.arange(len(places))), (inner, ends)):
        first = np.searchsorted(line[ys], line[xs] + scale)
        count = np.searchsorted(line[ys], line[xs] + 2 * scale) - first
        x = np.repeat(xs, count)
        y = ys[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())]
        apart = stretch[x] != stretch[y]
        found.append((places[x[apart]], places[y[apart]]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def find_runs(texts: list[np.ndarray], min_length: int = MIN_LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """All runs of texts given as word numbers: the text of each run, and its (start, length, period).

    A run is as long as its period allows, has at least ``min_length`` words and holds its period
    twice; its period is the smallest one it has.  Sorted by text, start and period.
    """
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))  # each scale needs the longest texts only
    sizes = np.array([len(texts[i]) for i in order], np.int64)
    offsets = np.cumsum(np.append(0, sizes + 1))
    words = np.empty(offsets[-1], np.int64)
    for i, at in zip(order, offsets):
        words[at:at + len(texts[i])] = texts[i]
    words[offsets[1:] - 1] = -1 - np.arange(len(order))  # no two texts end with the same word
    runs = [short_runs(words, q, min_length) for q in range(1, min(SHORT_PERIODS, len(words)))]
    scale = SHORT_PERIODS
    hashes = None
    while len(sizes) and sizes[0] >= 2 * scale:
        if hashes is None:
            hashes = Hashes(words[:offsets[np.searchsorted(-sizes, -2 * scale, side="right")]], int(sizes[0]))
        end = offsets[np.searchsorted(-sizes, -2 * scale, side="right")]
        x, y = minimizer_pairs(hashes[scale.bit_length() - 2][:end - scale // 2 + 1], scale)
        period = y - x
        before, after = hashes.agreement(x, y, backwards=True), hashes.agreement(x, y)
        long = before + after >= np.maximum(period, min_length - period)
        runs.append(np.column_stack([x - before, before + after + period, period])[long])
        scale *= 2
    found = np.concatenate(runs) if runs else np.empty((0, 3), np.int64)
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    if len(found):  # of several periods of one stretch the smallest counts
        found = found[np.append(True, np.any(found[1:, :2] != found[:-1, :2], axis=1))]
    place = np.searchsorted(offsets, found[:, 0], side="right") - 1
    found[:, 0] -= offsets[place]
    owner = np.array(order, np.int64)[place]
    by_text = np.lexsort((found[:, 2], found[:, 0], owner))
    return owner[by_text], found[by_text]


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by single spaces, without each run's words after its first period."""
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join(compress(words, np.cumsum(change)[:-1] == 0))


def with_runs(df: DataFrame, text: str = "text", runs: str = "runs", collapsed: str = "collapsed",
              min_length: int = MIN_LENGTH) -> DataFrame:
    """Add the periodic runs of column ``text``, and the text with one period left of each run.

    Words are separated by ASCII white space and numbered from 0.  ``runs`` is an array of start,
    length and period, sorted by start and period.  NULL gives no runs and an empty text.  Each row is
    judged alone, so repeated rows get equal results.  Existing columns of the two names are replaced.
    """
    result = pa.struct([("runs", pa.list_(RUN_TYPE)), ("collapsed", pa.string())])

    @F.arrow_udf("runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
    def searched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = []
            for group in in_chunks(t.as_py() or b"" for t in batch.cast(pa.binary())):
                split = [t.split() for t in group]
                numbers: defaultdict[bytes, int] = defaultdict()
                numbers.default_factory = numbers.__len__
                owner, found = find_runs([np.fromiter(map(numbers.__getitem__, w), np.int64, len(w)) for w in split],
                                         min_length)
                bounds = np.searchsorted(owner, np.arange(len(split) + 1))
                rows = pa.StructArray.from_arrays([pa.array(found[:, i]) for i in range(3)], fields=list(RUN_TYPE))
                texts = [collapse(w, found[a:b]) for w, a, b in zip(split, bounds, bounds[1:])]
                parts.append(pa.StructArray.from_arrays(
                    [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rows),
                     pa.array(texts, pa.binary()).cast(pa.string())], fields=list(result)))
            yield pa.concat_arrays(parts) if parts else pa.array([], result)

    out = df.drop(*{runs, collapsed} - {text}).withColumn("_searched", searched(F.col(text)))
    return out.withColumns({runs: F.col("_searched.runs"), collapsed: F.col("_searched.collapsed")}).drop("_searched")


def run_report(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row its number of runs, its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the one that starts first is given, then the one with the smaller period;
    a text without runs has NULL there.
    """
    found = with_runs(df.select(key, text), text)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"),
                                                                 (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("longest", longest)
            .select(key, F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
                    F.col("longest.length"), (-F.col("longest.period")).alias("period"),
                    F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
