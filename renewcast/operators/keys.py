"""Partitioning helpers for skewed and missing keys.

Two kinds of key concentrate rows on one task: NULL keys (every row with a
missing customer hashes to the same partition) and hot keys (one corporate
pass can hold a large share of all gate visits).  These helpers keep such
rows from landing on a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_partition_key(key: str, spread_by: Sequence[str]) -> Column:
    """A second partitioning column that scatters rows whose ``key`` is NULL.

    Rows with a key get 0; rows without one get a hash of ``spread_by``, so a
    window ``partitionBy(key, this)`` never gathers all NULL-key rows in one
    partition.  Callers must treat NULL-key rows as singletons.
    """
    return F.when(F.col(key).isNull(), F.xxhash64(*[F.col(c) for c in spread_by])).otherwise(F.lit(0))


def any_null(keys: Sequence[str]) -> Column:
    """True for rows that no equi-join on ``keys`` can match."""
    return reduce(or_, (F.col(k).isNull() for k in keys))


def salts(rows: Column, threshold: int) -> Column:
    """Parts (``_salts``) into which a key of ``rows`` rows is split, of about ``threshold`` rows each."""
    return F.ceil(rows / F.lit(threshold)).alias("_salts")


def hot_keys(df: DataFrame, keys: Sequence[str], threshold: int) -> DataFrame:
    """Keys holding more than ``threshold`` rows, with their number of ``_salts``.

    Counted with a partial (map-side) aggregation, so no task sees the raw
    rows of a key.  The result has at most ``rows / threshold`` entries, which
    bounds what a broadcast of it can cost.
    """
    return (df.groupBy(*keys).count().filter(F.col("count") > threshold)
            .select(*keys, salts(F.col("count"), threshold)))


def salted_join(big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner",
                hot_threshold: int = 1_000_000, spread_by: Sequence[str] | None = None,
                hot: DataFrame | None = None) -> DataFrame:
    """Equi-join whose hot keys are split into parts of about ``hot_threshold`` rows.

    Rows of ``big`` under a hot key get a salt from a hash of ``spread_by``
    (deterministic, so a retried task sees the same split); the matching
    ``small`` rows are copied once per salt.  Rows of ``big`` with a NULL key
    can never match and are scattered over all partitions instead of piling up
    in one.  Cold keys keep salt 0 and join as usual.  ``how`` is ``inner`` or
    ``left`` (``big`` is the left side).  ``hot`` may be passed when the caller
    already knows the hot keys (columns ``keys`` and ``_salts``).
    """
    keys = list(keys)
    spread = F.xxhash64(*(spread_by or big.columns))
    hot = F.broadcast(hot_keys(big, keys, hot_threshold) if hot is None else hot)
    salt = F.when(any_null(keys), spread).otherwise(F.coalesce(F.pmod(spread, "_salts"), F.lit(0)))
    big_s = big.join(hot, keys, "left").withColumn("_salt", salt).drop("_salts")
    copies = F.sequence(F.lit(0).cast("long"), F.coalesce("_salts", F.lit(1)) - 1)
    small_s = small.join(hot, keys, "left").withColumn("_salt", F.explode(copies)).drop("_salts")
    return big_s.join(small_s, keys + ["_salt"], how).drop("_salt")


def left_join_scatter_nulls(left: DataFrame, right: DataFrame, keys: Sequence[str],
                            spread_by: Sequence[str]) -> DataFrame:
    """Left equi-join in which left rows with a NULL key are spread over all partitions.

    Such rows can never match; without the spread they would all hash to one
    partition of the join.
    """
    keys = list(keys)
    left_s = left.withColumn("_salt", F.when(any_null(keys), F.xxhash64(*spread_by)).otherwise(F.lit(0)))
    right_s = right.withColumn("_salt", F.lit(0).cast("long"))
    return left_s.join(right_s, keys + ["_salt"], "left").drop("_salt")
