"""Gate-log cleaning: short stays, missing memberships, non-members, missed exits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewcast import schemas, vocab
from renewcast.functions import clock_duration, elapsed_micros, is_sentinel_exit
from renewcast.operators.intervals import month_index
from renewcast.operators.keys import salted_join, salts
from renewcast.session import persist

CLEAN_VISIT_COLUMNS = ["customer_id", "membership", "entry_ts", "exit_ts", "source_file"]
_VISIT_SPREAD = ["entry_ts", "exit_ts", "source_file"]


def filter_short_visits(visits: DataFrame, min_minutes: int = 15) -> DataFrame:
    """Keep stays of at least ``min_minutes`` read from the clock strings.

    Adds ``stay_minutes``; unparsable clocks drop out.  Runs before any
    timestamp repair, on the raw clock text.
    """
    stay = clock_duration("entry_clock", "exit_clock")
    return visits.withColumn("stay_minutes", stay).filter(F.col("stay_minutes") >= min_minutes)


def _last_value(col: str, order: str) -> Column:
    # Last non-NULL value of ``col`` by (order, col): max_by over a struct key.
    return F.max_by(F.col(col), F.when(F.col(col).isNotNull(), F.struct(F.col(order), F.col(col))))


def fill_membership(visits: DataFrame, hot_threshold: int = 1_000_000) -> DataFrame:
    """Fill a missing membership with the customer's last known one in the whole log.

    The last value is a per-customer partial aggregate joined back; it is not
    a forward fill.  Empty text counts as a value.
    """
    last = (visits.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(_last_value("membership", "entry_ts").alias("_last_membership")))
    joined = salted_join(visits, last, ["customer_id"], "left", hot_threshold,
                         spread_by=_VISIT_SPREAD)
    return (joined.withColumn("membership", F.coalesce("membership", "_last_membership"))
            .drop("_last_membership"))


def is_member(col: str = "membership", excluded: Sequence[str] = (vocab.STAFF_PLAN,)) -> Column:
    """True for a paying membership: not NULL, not empty and not excluded (exact text)."""
    c = F.col(col)
    return c.isNotNull() & (c != F.lit("")) & ~c.isin(*excluded)


def filter_member_visits(visits: DataFrame, excluded: Sequence[str] = (vocab.STAFF_PLAN,)) -> DataFrame:
    return visits.filter(is_member("membership", excluded))


def _stay_minutes() -> Column:
    return elapsed_micros("entry_ts", "exit_ts") / F.lit(60_000_000.0)


def _shift_by_minutes(ts: str, minutes: Column) -> Column:
    return F.timestamp_add("MICROSECOND", F.round(minutes * F.lit(60_000_000.0)).cast("long"), F.col(ts))


def repair_sentinel_exits(visits: DataFrame, hot_threshold: int = 1_000_000) -> DataFrame:
    """Replace exits stamped exactly 23:59:59 with entry + the member's mean stay.

    A member's mean uses their non-sentinel rows with an exit.  Members
    without one, and rows without a customer, fall back to the mean of the
    member means weighted by each member's rows (sentinel rows included).
    """
    sentinel = is_sentinel_exit("exit_ts")
    per_customer = persist(visits.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
                           .agg(F.avg(F.when(~sentinel & F.col("exit_ts").isNotNull(), _stay_minutes()))
                                .alias("_mean_stay"), F.count(F.lit(1)).alias("_rows")))
    fallback = F.broadcast(per_customer.filter(F.col("_mean_stay").isNotNull())
                           .agg((F.sum(F.col("_mean_stay") * F.col("_rows")) / F.sum("_rows")).alias("_fallback")))
    joined = salted_join(visits, per_customer.drop("_rows"), ["customer_id"], "left", hot_threshold, spread_by=_VISIT_SPREAD)
    repaired = _shift_by_minutes("entry_ts", F.coalesce("_mean_stay", "_fallback"))
    return (joined.crossJoin(fallback)
            .withColumn("exit_ts", F.when(is_sentinel_exit("exit_ts"), repaired).otherwise(F.col("exit_ts")))
            .drop("_mean_stay", "_fallback"))


def clean_visits_stepwise(visits: DataFrame, min_minutes: int = 15) -> DataFrame:
    """The four cleaning steps applied one after another (two joins on customer)."""
    kept = filter_short_visits(visits, min_minutes)
    filled = fill_membership(kept)
    members = filter_member_visits(filled)
    return repair_sentinel_exits(members).select(*CLEAN_VISIT_COLUMNS)


def kept_visit_statistics(visits: DataFrame, min_minutes: int = 15,
                          excluded: Sequence[str] = (vocab.STAFF_PLAN,)) -> DataFrame:
    """Per (customer, entry month) of the visits kept by the short-stay filter.

    Holds what the cleaning needs per customer -- the latest known
    membership (as an ``(entry_ts, membership)`` key), stay sums and counts
    of rows whose membership is known to pass the member filter and of rows
    whose membership is missing -- plus the row count.  Rows without a
    customer form their own group.  One partial aggregation over the visits;
    the result also gives the month range and hot keys that interval
    matching needs (:func:`renewcast.operators.intervals.statistics_from_counts`),
    so the visit log is read once for all of them.
    """
    kept = filter_short_visits(visits, min_minutes)
    sentinel = is_sentinel_exit("exit_ts")
    usable_stay = F.when(~sentinel & F.col("exit_ts").isNotNull(), _stay_minutes())
    known = is_member("membership", excluded)
    unknown = F.col("membership").isNull()
    return kept.groupBy("customer_id", month_index("entry_ts").alias("_bucket")).agg(
        F.max(F.when(F.col("membership").isNotNull(), F.struct("entry_ts", "membership"))).alias("_last_key"),
        F.sum(F.when(known, usable_stay)).alias("_k_sum"),
        F.count(F.when(known, usable_stay)).alias("_k_cnt"),
        F.sum(F.when(unknown, usable_stay)).alias("_u_sum"),
        F.count(F.when(unknown, usable_stay)).alias("_u_cnt"),
        F.count(F.when(known, F.lit(1))).alias("_k_rows"),
        F.count(F.when(unknown, F.lit(1))).alias("_u_rows"),
        F.count(F.lit(1)).alias("_n"))


def clean_visits(visits: DataFrame, min_minutes: int = 15,
                 excluded: Sequence[str] = (vocab.STAFF_PLAN,),
                 hot_threshold: int = 1_000_000,
                 statistics: DataFrame | None = None) -> DataFrame:
    """The cleaned gate log: short stays dropped, memberships filled, non-members
    dropped, missed exits repaired -- shuffling only the visits to repair.

    Everything the later steps need per customer (last membership, and the
    stay sums of rows that survive the member filter, split by whether the
    row's membership was known or is filled from that last value) comes
    from the small :func:`kept_visit_statistics` table (pass it in when it
    is already computed).  Only visits with a missing membership or a missed
    exit join it, hot customers salted; the others pass through.  Results equal :func:`clean_visits_stepwise`.
    """
    kept = filter_short_visits(visits, min_minutes).drop("stay_minutes")
    stats = statistics if statistics is not None else kept_visit_statistics(visits, min_minutes, excluded)
    per_customer = (stats.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("_last_key").alias("_last_key"),
        *[F.sum(c).alias(c) for c in ("_k_sum", "_k_cnt", "_u_sum", "_u_cnt", "_k_rows", "_u_rows", "_n")]))
    last_ok = is_member("_last", excluded)
    stay_sum = (F.coalesce(F.col("_k_sum"), F.lit(0.0))
                + F.when(last_ok, F.coalesce(F.col("_u_sum"), F.lit(0.0))).otherwise(0.0))
    stay_cnt = F.col("_k_cnt") + F.when(last_ok, F.col("_u_cnt")).otherwise(F.lit(0))
    rows = F.col("_k_rows") + F.when(last_ok, F.col("_u_rows")).otherwise(F.lit(0))
    # One row per customer, read three times below (join, hot keys, fallback).
    per_customer = persist(per_customer.withColumn("_last", F.col("_last_key.membership")).select(
        "customer_id", "_last", "_n", F.when(stay_cnt > 0, stay_sum / stay_cnt).alias("_mean_stay"),
        rows.alias("_rows")))
    fallback = F.broadcast(per_customer.filter(F.col("_mean_stay").isNotNull())
                           .agg((F.sum(F.col("_mean_stay") * F.col("_rows")) / F.sum("_rows")).alias("_fallback")))
    hot = per_customer.filter(F.col("_n") > hot_threshold).select("customer_id", salts(F.col("_n"), hot_threshold))

    broken = F.col("membership").isNull() | F.coalesce(is_sentinel_exit("exit_ts"), F.lit(False))
    whole = kept.filter(~broken & is_member("membership", excluded)).select(*CLEAN_VISIT_COLUMNS)
    joined = salted_join(kept.filter(broken), per_customer.select("customer_id", "_last", "_mean_stay"), ["customer_id"],
                         "left", hot_threshold, spread_by=_VISIT_SPREAD, hot=hot)
    filled = (joined.withColumn("membership", F.coalesce("membership", "_last"))
              .filter(is_member("membership", excluded)))
    repaired = _shift_by_minutes("entry_ts", F.coalesce("_mean_stay", "_fallback"))
    return (filled.crossJoin(fallback)
            .withColumn("exit_ts", F.when(is_sentinel_exit("exit_ts"), repaired).otherwise(F.col("exit_ts")))
            .select(*CLEAN_VISIT_COLUMNS).unionByName(whole))


def dedupe_gate_visits(visits: DataFrame, identity: Sequence[str] = tuple(schemas.VISIT_IDENTITY)) -> DataFrame:
    """One row per distinct visit (NULLs equal) with its earliest file and copy count.

    Grouping on every identity column spreads rows evenly (timestamps differ),
    and the counts are combined map-side.
    """
    return (visits.groupBy(*identity)
            .agg(F.min("source_file").alias("first_file"), F.count(F.lit(1)).alias("copies")))
