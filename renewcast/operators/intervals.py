"""Point-in-interval matching of events (visits, calls) to contract periods.

A contract covers an event when the customer matches and
``start <= ts <= end`` (both inclusive).  Instead of a key-only join with a
range filter (which pairs every event with every contract of its customer)
each contract is listed under every calendar month it spans, grouped per
``(customer, month)`` into a small array sorted by ``(start, contract_no)``.
Every event then joins exactly one array row on ``(customer, month of ts)``
and a higher-order ``filter`` keeps the covering contracts, in order:

* first match (earliest start, then smallest number) is element 0;
* all matches are the whole filtered array.

So both semantics come out of a single shuffle of the events, the month
bucket splits a busy customer's events over many keys, and the remaining
hot ``(customer, month)`` keys are salted.  The months a contract is listed
under are clipped to the months the events span, so a mistyped start year
cannot explode a contract into centuries of buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewcast.operators.keys import salted_join, salts
from renewcast.session import persist

INTERVAL_FIELDS = ("start_ts", "contract_no", "end_ts")


def month_index(ts) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.year(ts) * 12 + F.month(ts) - 1


def contract_month_buckets(contracts: DataFrame, event_months: DataFrame,
                           key: str = "customer_id") -> DataFrame:
    """``(key, _bucket, _intervals)``: contracts spanning each month, sorted by start then number.

    ``event_months`` is a one-row frame with ``_lo`` and ``_hi`` month indexes.
    """
    valid = contracts.filter(F.col(key).isNotNull() & F.col("start_ts").isNotNull()
                             & F.col("end_ts").isNotNull() & (F.col("start_ts") <= F.col("end_ts")))
    lo = F.greatest(month_index("start_ts"), F.col("_lo"))
    hi = F.least(month_index("end_ts"), F.col("_hi"))
    spanned = (valid.crossJoin(F.broadcast(event_months))
               .filter(lo <= hi)
               .select(key, F.explode(F.sequence(lo, hi)).alias("_bucket"),
                       F.struct(*[F.col(c) for c in INTERVAL_FIELDS]).alias("_interval")))
    return (spanned.groupBy(key, "_bucket")
            .agg(F.array_sort(F.collect_list("_interval")).alias("_intervals")))


def event_statistics(events: DataFrame, ts: str, key: str = "customer_id",
                     hot_threshold: int = 1_000_000) -> tuple[DataFrame, DataFrame]:
    """Month range and hot ``(key, month)`` buckets of an event table.

    One partial aggregation over two columns of the events.  Pass the raw
    export here rather than a cleaned derivation of it: the scan is cheap,
    cleaning only removes rows, and a superset of hot keys is harmless.
    Returns ``(months, hot)`` for :func:`covering_contracts`.
    """
    # One row per (key, month): read twice below, so kept rather than recounted.
    counts = persist(events.filter(F.col(ts).isNotNull())
                     .groupBy(key, month_index(ts).alias("_bucket")).agg(F.count(F.lit(1)).alias("_n")))
    months = counts.agg(F.min("_bucket").alias("_lo"), F.max("_bucket").alias("_hi"))
    hot = counts.filter(F.col("_n") > hot_threshold).select(key, "_bucket", salts(F.col("_n"), hot_threshold))
    return months, hot


def statistics_from_counts(counts: DataFrame, key: str = "customer_id", count_col: str = "_n",
                           hot_threshold: int = 1_000_000) -> tuple[DataFrame, DataFrame]:
    """``(months, hot)`` from an existing per ``(key, _bucket)`` count table of the events."""
    months = counts.agg(F.min("_bucket").alias("_lo"), F.max("_bucket").alias("_hi"))
    hot = (counts.filter(F.col(key).isNotNull() & (F.col(count_col) > hot_threshold))
           .select(key, "_bucket", salts(F.col(count_col), hot_threshold)))
    return months, hot


def covering_contracts(events: DataFrame, contracts: DataFrame, ts: str, key: str = "customer_id",
                       keep_unmatched: bool = True, hot_threshold: int = 1_000_000,
                       statistics: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Events with ``_covering``: the covering contracts sorted by (start, contract_no).

    Events without a customer or time, or without a covering contract, get an
    empty array (kept only with ``keep_unmatched``).  ``statistics`` comes
    from :func:`event_statistics`; it is computed from ``events`` if absent.
    """
    months, hot = statistics or event_statistics(events, ts, key, hot_threshold)
    buckets = contract_month_buckets(contracts, months, key)
    tagged = events.withColumn("_bucket", month_index(ts))
    joined = salted_join(tagged, buckets, [key, "_bucket"], "left" if keep_unmatched else "inner",
                         hot_threshold, spread_by=[c for c in events.columns], hot=hot)
    t = F.col(ts)
    covering = F.filter(F.coalesce(F.col("_intervals"), F.array().cast("array<struct<start_ts:timestamp_ntz,contract_no:string,end_ts:timestamp_ntz>>")),
                        lambda x: (x["start_ts"] <= t) & (t <= x["end_ts"]))
    out = joined.withColumn("_covering", covering).drop("_intervals", "_bucket")
    if not keep_unmatched:
        out = out.filter(F.size("_covering") > 0)
    return out
