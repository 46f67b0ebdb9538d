"""Contract cleaning, renewal labels, ages, marital status and history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renewcast import vocab
from renewcast.functions import age_at, micros_to_ts, strip_unicode, ts_to_micros
from renewcast.operators.keys import left_join_scatter_nulls, null_safe_partition_key, salted_join, salts
from renewcast.session import persist

CONTRACT_CORE = ["contract_no", "customer_id", "plan", "member_kind", "contract_type", "status",
                 "sale_ts", "start_ts", "end_ts", "amount"]


def exclude_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Drop rows whose ``col`` is one of ``values``; NULL is kept."""
    return df.filter(~F.coalesce(F.col(col).isin(*values), F.lit(False)))


def exclude_staff(contracts: DataFrame, staff_plan: str = vocab.STAFF_PLAN) -> DataFrame:
    """Remove staff contracts; a missing plan is not staff."""
    return exclude_values(contracts, "plan", [staff_plan])


def erroneous_contract_numbers(cancellations: DataFrame,
                               reason: str = vocab.ERRONEOUS_REASON) -> DataFrame:
    """Contract numbers that a cancellation marks as entered by mistake.

    The reason matches after stripping white space of any kind, case-sensitively.
    """
    # Deduplicated map-side, so a number cancelled many times is one row per task.
    return (cancellations.filter(strip_unicode("cancel_reason") == F.lit(reason))
            .select("contract_no").distinct())


def drop_erroneous_contracts(contracts: DataFrame, cancellations: DataFrame,
                             reason: str = vocab.ERRONEOUS_REASON) -> DataFrame:
    """Anti-join away erroneous contracts.

    An anti-join never repeats a contract however often it is cancelled, and
    NULL numbers never match.
    """
    return contracts.join(erroneous_contract_numbers(cancellations, reason), "contract_no", "left_anti")


def clean_contracts(contracts: DataFrame, cancellations: DataFrame,
                    staff_plan: str = vocab.STAFF_PLAN,
                    reason: str = vocab.ERRONEOUS_REASON) -> DataFrame:
    """The contract population every later stage uses."""
    return drop_erroneous_contracts(exclude_staff(contracts, staff_plan), cancellations, reason)


def _customer_order():
    return [F.col("start_ts").asc_nulls_last(), F.col("contract_no").asc()]


# The customer's contracts in order, split by start day so that no window
# partition holds more than one customer's contracts of one day.  A missing
# start sorts last, as the largest day.
_LAST_DAY = 2 ** 31 - 1


def _start_day():
    return F.coalesce(F.datediff(F.to_date("start_ts"), F.lit("1970-01-01")), F.lit(_LAST_DAY))


def _with_day(df: DataFrame) -> DataFrame:
    return (df.withColumn("_day", _start_day())
            .withColumn("_null_part", null_safe_partition_key("customer_id", ["contract_no"])))


def _day_window():
    return Window.partitionBy("customer_id", "_null_part", "_day").orderBy(*_customer_order())


def _per_day_window():
    # Over the per-(customer, day) table: at most one row per calendar day per customer.
    return Window.partitionBy("customer_id").orderBy("_day")


def label_renewals(contracts: DataFrame,
                   closed: str = vocab.STATUS_CLOSED, active: str = vocab.STATUS_ACTIVE,
                   not_started: str = vocab.STATUS_NOT_STARTED,
                   renewing_types: Sequence[str] = vocab.RENEWING_TYPES) -> DataFrame:
    """Add ``label``: 1 renewed, 0 not renewed, NULL undecided.

    A contract's successor is the customer's next contract by start (NULL
    starts last), then number.  With a successor the contract renewed when it
    is closed and the successor is a renewal or update, or when the successor
    has not started.  Without one it is undecided while active, else 0.
    Contracts without a customer have no successor.

    The successor is found inside the contract's (customer, start day) group,
    or else it is the first contract of the customer's next day with one:
    a window over a table with one row per (customer, day).  So a customer
    with very many contracts never forms one giant window partition.
    """
    df = _with_day(contracts)
    w = _day_window()
    df = (df.withColumn("_in_type", F.lead("contract_type", 1).over(w))
          .withColumn("_in_status", F.lead("status", 1).over(w))
          .withColumn("_in_next", F.lead(F.lit(1), 1).over(w).isNotNull()))
    order_key = F.struct(F.col("start_ts").isNull(), F.col("start_ts"), F.col("contract_no"))
    firsts = (contracts.filter(F.col("customer_id").isNotNull()).withColumn("_day", _start_day())
              .groupBy("customer_id", "_day")
              .agg(F.min_by(F.struct("contract_type", "status"), order_key).alias("_first")))
    nexts = firsts.select("customer_id", "_day", F.lead("_first", 1).over(_per_day_window()).alias("_next_day"))
    df = left_join_scatter_nulls(df, nexts, ["customer_id", "_day"], ["contract_no"])
    has_customer = F.col("customer_id").isNotNull()
    has_next = has_customer & (F.col("_in_next") | F.col("_next_day").isNotNull())
    next_type = F.when(F.col("_in_next"), F.col("_in_type")).otherwise(F.col("_next_day.contract_type"))
    next_status = F.when(F.col("_in_next"), F.col("_in_status")).otherwise(F.col("_next_day.status"))
    renewed = ((F.col("status") == closed) & next_type.isin(*renewing_types)) | (next_status == not_started)
    label = (F.when(has_next, F.coalesce(renewed, F.lit(False)).cast("int"))
             .when(F.col("status") == active, F.lit(None).cast("int"))
             .otherwise(F.lit(0)))
    return (df.withColumn("label", label)
            .drop("_day", "_null_part", "_in_type", "_in_status", "_in_next", "_next_day"))


def mean_timestamp(df: DataFrame, col: str) -> DataFrame:
    """One row holding the mean instant of ``col`` (exact decimal mean of microseconds)."""
    mean_us = F.avg(ts_to_micros(col).cast("decimal(38,0)"))
    return df.agg(micros_to_ts(mean_us.cast("decimal(38,0)")).alias("_mean_ts"))


def contract_ages(contracts: DataFrame, cancellations: DataFrame,
                  staff_plan: str = vocab.STAFF_PLAN,
                  individual: str = vocab.KIND_INDIVIDUAL, adult_age: int = 18) -> DataFrame:
    """Age at sale per clean contract.

    Missing birth dates take the mean birth instant of non-staff contract rows
    (taken before erroneous rows go).  Individual members younger than
    ``adult_age`` get the truncated mean age of all clean contracts, which
    includes them.  Both means are one-row aggregates broadcast to the rows.
    """
    non_staff = exclude_staff(contracts, staff_plan)
    clean = drop_erroneous_contracts(non_staff, cancellations)
    return with_ages(clean, clean, non_staff, individual, adult_age)


def with_ages(rows: DataFrame, clean: DataFrame, non_staff: DataFrame, individual: str = vocab.KIND_INDIVIDUAL,
              adult_age: int = 18) -> DataFrame:
    """Add ``age`` as :func:`contract_ages` defines it; both means come from narrow scans of the other two tables."""
    mean_birth = F.broadcast(mean_timestamp(non_staff, "birth_ts"))

    def aged(df: DataFrame) -> DataFrame:
        return (df.crossJoin(mean_birth).withColumn("age", age_at("sale_ts", F.coalesce("birth_ts", "_mean_ts")))
                .drop("_mean_ts"))

    mean_age = F.broadcast(aged(clean).agg(F.avg("age").alias("_mean_age")))
    young = (F.col("member_kind") == individual) & (F.col("age") < adult_age)
    return (aged(rows).crossJoin(mean_age)
            .withColumn("age", F.when(young, F.col("_mean_age").cast("long")).otherwise(F.col("age")))
            .drop("_mean_age"))


def latest_customer_value(customers: DataFrame, col: str, key: str = "customer_id",
                          order: str = "registered_ts") -> DataFrame:
    """One row per customer: ``col`` of the most recently registered record."""
    return (customers.filter(F.col(key).isNotNull()).groupBy(key)
            .agg(F.max_by(F.col(col), F.struct(F.col(order), F.col(col))).alias(col)))


def marital_status_rules(contracts: DataFrame, customers: DataFrame,
                         married: str = vocab.MARITAL_MARRIED, single: str = vocab.MARITAL_SINGLE,
                         unspecified: str = vocab.MARITAL_UNSPECIFIED,
                         primary: str = vocab.KIND_PRIMARY) -> DataFrame:
    """Marital status from the customer record, overridden by the contract number.

    Rules apply in order and the last matching one wins: a spouse number
    (``-S``) means married, a primary member is married, and a number ending
    in a hyphen and one digit is a child, so single.
    """
    status = latest_customer_value(customers, "marital_status")
    base = contracts.join(status, "customer_id", "left")
    start = F.coalesce(F.col("marital_status"), F.lit(unspecified))
    rule = (F.when(F.col("contract_no").rlike("-[0-9]$"), F.lit(single))
            .when(F.col("member_kind") == primary, F.lit(married))
            .when(F.col("contract_no").contains("-S"), F.lit(married))
            .otherwise(start))
    return base.withColumn("marital_status", rule)


def renewal_history(labelled: DataFrame, hot_threshold: int = 1_000_000) -> DataFrame:
    """Per contract, the customer's renewal percentage and count over all labelled contracts.

    The per-customer figures are pre-aggregated and joined back, so a
    customer with very many contracts costs one partial aggregate, not one
    huge window partition.  Note that the row's own label and later ones are
    included (see :func:`renewal_history_point_in_time` for the leak-free form).
    """
    per_customer = persist(labelled.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
                           .agg((F.avg("label") * 100).alias("renewal_pct"),
                                F.coalesce(F.sum("label"), F.lit(0)).cast("long").alias("renewal_count"),
                                F.count(F.lit(1)).alias("_n")))
    hot = per_customer.filter(F.col("_n") > hot_threshold).select("customer_id", salts(F.col("_n"), hot_threshold))
    return salted_join(labelled, per_customer.drop("_n"), ["customer_id"], "left", hot_threshold,
                       spread_by=["contract_no"], hot=hot)


def renewal_history_point_in_time(labelled: DataFrame) -> DataFrame:
    """Renewal percentage and count over the customer's strictly earlier contracts.

    Earlier contracts of the same start day come from a window inside the
    (customer, day) group; earlier days from running totals over a table
    with one row per (customer, day).
    """
    df = _with_day(labelled)
    before = _day_window().rowsBetween(Window.unboundedPreceding, -1)
    df = (df.withColumn("_in_sum", F.coalesce(F.sum("label").over(before), F.lit(0)))
          .withColumn("_in_cnt", F.count("label").over(before)))
    days = (labelled.filter(F.col("customer_id").isNotNull()).withColumn("_day", _start_day())
            .groupBy("customer_id", "_day")
            .agg(F.coalesce(F.sum("label"), F.lit(0)).alias("_s"), F.count("label").alias("_c")))
    earlier = _per_day_window().rowsBetween(Window.unboundedPreceding, -1)
    prior = days.select("customer_id", "_day", F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_ps"),
                        F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_pc"))
    df = left_join_scatter_nulls(df, prior, ["customer_id", "_day"], ["contract_no"])
    has_customer = F.col("customer_id").isNotNull()
    total = F.col("_ps") + F.col("_in_sum")
    count = F.col("_pc") + F.col("_in_cnt")
    return (df.withColumn("renewal_pct", F.when(has_customer & (count > 0), total * 100.0 / count))
            .withColumn("renewal_count", F.when(has_customer, total.cast("long")))
            .drop("_day", "_null_part", "_in_sum", "_in_cnt", "_ps", "_pc"))


def cutoff_timestamp(cutoff: str):
    """Midnight at the start of a ``yyyy-mm-dd`` day, as a zone-less timestamp literal."""
    return F.to_timestamp_ntz(F.lit(cutoff), F.lit("yyyy-MM-dd"))


def pending_contracts(labelled: DataFrame, cutoff: str = "2025-01-01") -> DataFrame:
    """Undecided contracts ending by the cutoff: the ones to score and call."""
    return labelled.filter(F.col("label").isNull() & (F.col("end_ts") <= cutoff_timestamp(cutoff)))


def latest_per_key(df: DataFrame, key: str = "customer_id", order: str = "end_ts",
                   tie_break: str = "contract_no") -> DataFrame:
    """Each key's row with the greatest ``order``; NULL orders count last.

    A grouped ``max_by`` is combined map-side, so a key with many rows does
    not pull them all into one task.
    """
    cols = [c for c in df.columns if c != key]
    rank = F.struct(F.col(order).isNotNull(), F.col(order), F.col(tie_break))
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), rank).alias("_best")
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(best).select(key, "_best.*")


def dedupe_by_key(df: DataFrame, key: str = "contract_no", order: tuple[str, ...] = ("start_ts",)) -> DataFrame:
    """Whole-row distinct, then one row per ``key``: the first by ``order`` (NULLs last), then all columns.

    Both steps are aggregations combined map-side, so copies of a row never
    travel together to one task.
    """
    rows = df.distinct()
    others = [c for c in rows.columns if c != key]
    rank = F.struct(*[F.col(c).isNull() for c in order], *[F.col(c) for c in order],
                    *[F.col(c) for c in others])
    best = F.min_by(F.struct(*[F.col(c) for c in others]), rank).alias("_first")
    return rows.groupBy(key).agg(best).select(key, "_first.*")


def enrich_contracts(contracts: DataFrame, customers: DataFrame, key: str = "customer_id",
                     order: str = "registered_ts") -> DataFrame:
    """Contracts with their customer's columns (left join on ``key``).

    Customers are first reduced to one row per key (the most recent record
    by ``order``, ties by the smaller values), so a customer listed twice cannot duplicate contracts,
    and a NULL key matches nothing.  Where both tables have a column, the
    contract's value is kept.
    """
    extra = [c for c in customers.columns if c != key and c not in contracts.columns]
    if not extra:
        return contracts
    age = -F.timestamp_diff("MICROSECOND", F.to_timestamp_ntz(F.lit("2000-01-01")), F.col(order))
    rank = F.struct(F.col(order).isNull(), age, *[x for c in extra for x in (F.col(c).isNull(), F.col(c))])
    latest = (customers.filter(F.col(key).isNotNull()).groupBy(key)
              .agg(F.min_by(F.struct(*[F.col(c) for c in extra]), rank).alias("_c")).select(key, "_c.*"))
    return left_join_scatter_nulls(contracts, latest, [key], spread_by=["contract_no"])
