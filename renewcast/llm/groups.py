"""Grouping helpers: whole groups from sorted batches, and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewcast.session import cut_lineage


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], limit: int | None = None) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """From batches sorted by ``keys``, tables that end where a group ends, and the groups' bounds.

    Bounds are row numbers: group i is rows bounds[i] to bounds[i + 1].  With a ``limit``, a
    group of more rows may come in several tables; each part then has more rows than it.
    """
    def bounds(table: pa.Table) -> np.ndarray:
        new = np.ones(len(table), bool)
        columns = [table[k].to_numpy() for k in keys]
        new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
        return np.append(np.flatnonzero(new), len(table))

    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not len(batch):
            continue
        if held and all(batch[k][-1].as_py() == held[-1][k][-1].as_py() for k in keys):
            held.append(batch)  # one group goes on through the whole batch
            rows += len(batch)
            if limit and rows > 3 * limit:  # the last part keeps enough rows to be known as one
                table = pa.Table.from_batches(held)
                yield table[:-limit - 1], np.array([0, rows - limit - 1])
                held, rows = table[-limit - 1:].combine_chunks().to_batches(), limit + 1
            continue
        table = pa.Table.from_batches([*held, batch])
        cuts = bounds(table)
        if len(cuts) > 2:
            yield table[:cuts[-2]], cuts[:-1]
        held = table[cuts[-2]:].combine_chunks().to_batches()
        rows = sum(map(len, held))
    if held:
        table = pa.Table.from_batches(held)
        yield table, bounds(table)


def connected_components(links: DataFrame) -> DataFrame:
    """For links (a, b) of whole numbers, each linked node and the smallest node it can reach.

    Alternates two steps until nothing changes: every node hands its larger neighbours, and
    then its smaller ones, over to the smallest node it knows.  Minima are aggregated before
    they are joined back, so a node with very many links is no single group.  The number of
    rounds grows with the logarithm of the longest chain.
    """
    edges = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .where("a <> b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                                                F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x"))
        edges = cut_lineage(small.select("x.a", "x.b").where("a <> b").distinct())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
