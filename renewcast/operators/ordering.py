"""Exact global order without a single-partition window.

A window ordered over a whole table runs in one task.  Instead, rows are
split into ordered buckets (dates, hash ranges, score ranges); a tiny table
of per-bucket totals gives each bucket its offset, and a window partitioned
by bucket numbers rows inside it.  The bucket table has one row per bucket,
so its size is bounded by the bucketing rule, never by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from renewcast.session import cut_lineage


def _offsets(df: DataFrame, bucket: str, weight: Column, descending: bool) -> DataFrame:
    totals = df.groupBy(bucket).agg(F.sum(weight).alias("_bucket_total"))
    order = F.col(bucket).desc() if descending else F.col(bucket).asc()
    before = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(bucket, F.coalesce(F.sum("_bucket_total").over(before), F.lit(0)).alias("_offset"),
                         F.sum("_bucket_total").over(Window.partitionBy()).alias("_grand_total"))


def global_row_number(df: DataFrame, bucket: str, order: Sequence[Column], out: str = "position",
                      descending_buckets: bool = False, total: str | None = None) -> DataFrame:
    """1-based position of each row in the global order ``(bucket, *order)``.

    ``order`` must sort rows within a bucket consistently with the bucket
    order and break all ties.  Adds ``total`` (row count) when named.
    """
    offsets = F.broadcast(_offsets(df, bucket, F.lit(1), descending_buckets))
    within = F.row_number().over(Window.partitionBy(bucket).orderBy(*order))
    out_df = df.join(offsets, bucket, "left").withColumn(out, F.col("_offset") + within)
    if total:
        out_df = out_df.withColumn(total, F.col("_grand_total"))
    return out_df.drop("_offset", "_grand_total")


def global_cumulative_sum(df: DataFrame, bucket: str, order: Sequence[Column], cols: Sequence[str],
                          descending_buckets: bool = False) -> DataFrame:
    """Running sums of ``cols`` in the global order ``(bucket, *order)``, current row included.

    Adds ``cum_<col>`` and ``total_<col>`` for every column.
    """
    out = df
    w = Window.partitionBy(bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    for c in cols:
        offsets = F.broadcast(_offsets(df, bucket, F.col(c), descending_buckets)
                              .withColumnRenamed("_offset", f"_off_{c}")
                              .withColumnRenamed("_grand_total", f"total_{c}"))
        out = (out.join(offsets, bucket, "left")
               .withColumn(f"cum_{c}", F.col(f"_off_{c}") + F.sum(c).over(w))
               .drop(f"_off_{c}"))
    return out


def range_buckets(df: DataFrame, order: Sequence[Column], partitions: int | None = None,
                  out: str = "_range") -> DataFrame:
    """``df`` with ``out`` = the index of its range partition under ``order``.

    Spark's range partitioning samples the sort key, so the partitions are
    balanced however many rows share a value of the first key: ties are
    split by the later keys.  The result is checkpointed, so every later read
    (bucket totals, row numbers) sees the same partitioning.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn(out, F.spark_partition_id())
    return cut_lineage(ranged)


def ordered_row_number(df: DataFrame, order: Sequence[Column], out: str = "position",
                       total: str | None = None, partitions: int | None = None) -> DataFrame:
    """1-based position of every row in the global ``order`` (which must break all ties)."""
    ranged = range_buckets(df, order, partitions)
    return global_row_number(ranged, "_range", order, out, total=total).drop("_range")


def ordered_cumulative_sum(df: DataFrame, order: Sequence[Column], cols: Sequence[str],
                           partitions: int | None = None) -> DataFrame:
    """Running sums (``cum_<col>``) and totals (``total_<col>``) in the global ``order``."""
    ranged = range_buckets(df, order, partitions)
    return global_cumulative_sum(ranged, "_range", order, cols).drop("_range")
