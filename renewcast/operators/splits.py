"""Train/test splits: chronological and seeded stratified, both exact and order-independent."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renewcast.operators.ordering import global_row_number, ordered_row_number


def chronological_split(df: DataFrame, ratio: float = 0.8, order: str = "start_ts",
                        tie_break: str = "contract_no") -> DataFrame:
    """The first ``floor(n x ratio)`` rows by ``(order, tie_break)`` are ``train``, the rest ``test``.

    Positions come from range partitions of the sort key (balanced even when
    one day holds many contracts); rows with a NULL ``order`` are left out.
    """
    frac = Fraction(ratio).limit_denominator(1_000_000)
    rows = df.filter(F.col(order).isNotNull())
    ranked = ordered_row_number(rows, [F.col(order), F.col(tie_break)], "_pos", total="_n")
    train_rows = F.floor(F.col("_n") * frac.numerator / frac.denominator)
    return (ranked.withColumn("split", F.when(F.col("_pos") <= train_rows, "train").otherwise("test"))
            .drop("_pos", "_n"))


# Leading hash bits that form the ordering buckets: 4096 buckets per class.
_BUCKET_BITS = 12


def stratified_split(df: DataFrame, label: str = "label", test_share: float = 0.3, seed: int = 42,
                     key: str = "contract_no") -> DataFrame:
    """Seeded random split keeping each class's share; exactly ``ceil(test_share x n)`` test rows.

    Each class gets ``floor(share x class size)`` test rows plus, for the
    classes with the largest remainders, one more until the total is met.
    Rows are ranked within their class by a seeded hash of ``key`` (hash
    buckets give the global order), so the split depends only on the data
    and the seed, never on row order or partitioning.
    """
    share = Fraction(test_share).limit_denominator(1_000_000)
    num, den = share.numerator, share.denominator
    h = F.xxhash64(F.col(key), F.lit(seed))
    bits = _BUCKET_BITS
    rows = (df.withColumn("_h", h)
            .withColumn("_bucket", F.struct(F.col(label).alias("l"),
                                            F.shiftrightunsigned(F.col("_h"), 64 - bits).alias("b"))))
    # Per-class quotas from a table with one row per class.
    counts = rows.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    everyone = Window.partitionBy()
    n = F.sum("_nc").over(everyone)
    base = F.floor(F.col("_nc") * num / den)
    remainder = F.pmod(F.col("_nc") * num, F.lit(den))
    quotas = (counts.withColumn("_base", base)
              .withColumn("_need", F.floor((n * num + den - 1) / den) - F.sum(base).over(everyone))
              .withColumn("_rank", F.row_number().over(Window.orderBy(remainder.desc(), F.col(label))))
              .select(label, (F.col("_base") + (F.col("_rank") <= F.col("_need")).cast("long")).alias("_quota")))
    ranked = global_row_number(rows, "_bucket", [F.col("_h"), F.col(key)], "_pos")
    # Positions run over all classes in bucket order (classes are contiguous);
    # each class's first position comes from a partial aggregate.
    per_class = ranked.withColumn("_bucket_label", F.col("_bucket.l"))
    first = per_class.groupBy("_bucket_label").agg(F.min("_pos").alias("_first"))
    return (per_class.join(F.broadcast(first), "_bucket_label")
            .join(F.broadcast(quotas), label)
            .withColumn("split", F.when(F.col("_pos") - F.col("_first") < F.col("_quota"), "test").otherwise("train"))
            .drop("_h", "_bucket", "_pos", "_bucket_label", "_first", "_quota"))


def stratified_folds(df: DataFrame, label: str = "label", folds: int = 5, seed: int = 42,
                     key: str = "contract_no") -> DataFrame:
    """Add ``fold`` in ``0..folds-1``: each class dealt round-robin in seeded hash order.

    Every fold gets within one row of its share of each class.
    """
    h = F.xxhash64(F.col(key), F.lit(seed))
    rows = (df.withColumn("_h", h)
            .withColumn("_bucket", F.struct(F.col(label).alias("l"),
                                            F.shiftrightunsigned(F.col("_h"), 64 - _BUCKET_BITS).alias("b"))))
    ranked = global_row_number(rows, "_bucket", [F.col("_h"), F.col(key)], "_pos")
    first = ranked.groupBy(F.col("_bucket.l").alias("_bl")).agg(F.min("_pos").alias("_first"))
    return (ranked.join(F.broadcast(first), F.col("_bucket.l").eqNullSafe(F.col("_bl")))
            .withColumn("fold", F.pmod(F.col("_pos") - F.col("_first"), F.lit(folds)).cast("int"))
            .drop("_h", "_bucket", "_pos", "_bl", "_first"))
