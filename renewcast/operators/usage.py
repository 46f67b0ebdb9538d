"""Per-contract usage, visit profile and call counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewcast import vocab
from renewcast.functions import elapsed_micros, entitled_days, time_band
from renewcast.operators.intervals import covering_contracts
from renewcast.operators.running import with_events_before


def matched_visits(visits: DataFrame, contracts: DataFrame, **kw) -> DataFrame:
    """Clean visits with their covering clean contracts (``_covering``), unmatched dropped.

    Both the all-match usage counts and the first-match profile read this
    one join, so the visit log is shuffled once for both.
    """
    return covering_contracts(visits, contracts.select("customer_id", "contract_no", "start_ts", "end_ts"),
                              "entry_ts", keep_unmatched=False, **kw)


def first_match(matched: DataFrame) -> DataFrame:
    """Each matched visit with its first covering contract's number."""
    return (matched.withColumn("contract_no", F.get(F.col("_covering"), 0)["contract_no"])
            .drop("_covering"))


def usage_counts(contracts: DataFrame, visits: DataFrame, recent_days: int = 30) -> DataFrame:
    """``total_visits`` and ``recent_visits`` (last ``recent_days`` of the period) per contract.

    A visit counts for every contract covering it; contracts without visits get 0.  The counts are
    differences of each customer's running count: a contract's visits are those up to its end less
    those before its start.  So no visit is paired with a contract, however many of them overlap.
    """
    ids = ["contract_no", "customer_id", "start_ts", "end_ts"]
    start, end = F.col("start_ts"), F.col("end_ts")
    moments = {"_start": start, "_end": F.timestamp_add("MICROSECOND", F.lit(1), end),
               "_recent": F.greatest(start, F.timestamp_add("DAY", F.lit(-recent_days), end))}
    counted = with_events_before(contracts.where("customer_id is not null and start_ts <= end_ts"),
                                 visits.select("customer_id", F.col("entry_ts").alias("ts")), moments, ids)
    counts = counted.select(*ids, (F.col("_end.n_before") - F.col("_start.n_before")).alias("total_visits"),
                            (F.col("_end.n_before") - F.col("_recent.n_before")).alias("recent_visits"))
    return contracts.join(counts, ids, "left").fillna(0, ["total_visits", "recent_visits"])


def utilization(usage: DataFrame, weekday_plans: Sequence[str] = vocab.WEEKDAY_PLANS,
                recent_days: int = 30) -> DataFrame:
    """Overall and recent usage percentages; not capped at 100."""
    days = entitled_days("plan", "start_ts", "end_ts", weekday_plans)
    return (usage.withColumn("entitled_days", days)
            .withColumn("usage_pct", F.when(F.col("entitled_days") > 0,
                                            F.col("total_visits") / F.col("entitled_days") * 100.0)
                        .otherwise(F.lit(0.0)))
            .withColumn("recent_usage_pct", F.col("recent_visits") / F.lit(float(recent_days)) * 100.0))


def _minute_of_day(c: str):
    return F.hour(c) * 60 + F.minute(c)


def _mean_clock(total, count, scale: int = 1):
    """``HH:MM`` of the mean of minute-of-day values, truncated, from their integer sum.

    Integer arithmetic keeps the truncation exact: a float mean such as
    8.1666... hours can fall either side of 08:10 depending on summation order.
    """
    denom = count * F.lit(scale)
    hours = F.floor(total / (denom * 60))
    minutes = F.floor(F.pmod(total, denom * 60) / denom)
    return F.when(count > 0, F.format_string("%02d:%02d", hours.cast("int"), minutes.cast("int")))


def _profile_sums(first) -> list:
    """Aggregates behind a contract's visit profile, over the visits for which ``first`` holds."""
    entry_m = F.when(first, _minute_of_day("entry_ts"))
    exit_m = F.when(first, _minute_of_day("exit_ts"))
    minutes = F.when(first, elapsed_micros("entry_ts", "exit_ts") / F.lit(60_000_000.0))
    return [F.min_by(F.col("membership"), F.when(first, F.struct("entry_ts", "membership"))).alias("membership"),
            F.sum(entry_m).alias("_se"), F.count(entry_m).alias("_ne"),
            F.sum(exit_m).alias("_sx"), F.count(exit_m).alias("_nx"),
            F.sum(entry_m + exit_m).alias("_sm"), F.count(entry_m + exit_m).alias("_nm"),
            F.avg(minutes).alias("avg_visit_minutes")]


def _band_of_midpoint():
    return time_band(F.when(F.col("_nm") > 0, F.floor(F.col("_sm") / (F.col("_nm") * 120))))


def visit_profile(first_matched: DataFrame) -> DataFrame:
    """Per contract: first membership, mean clock times, mean stay and the band of the mean midpoint.

    Clock times are hours and minutes of the timestamps (seconds ignored);
    the midpoint is the mean of entry and exit.  The band comes from the
    integer hour of the mean midpoint.
    """
    return first_matched.groupBy("contract_no").agg(*_profile_sums(F.lit(True))).select(
        "contract_no", "membership",
        _mean_clock(F.col("_se"), F.col("_ne")).alias("avg_entry_time"),
        _mean_clock(F.col("_sx"), F.col("_nx")).alias("avg_exit_time"),
        _mean_clock(F.col("_sm"), F.col("_nm"), 2).alias("avg_midpoint_time"), "avg_visit_minutes",
        _band_of_midpoint().alias("time_band"))


def visit_facts(contracts: DataFrame, matched: DataFrame, recent_days: int = 30) -> DataFrame:
    """Usage counts, stay and time band per contract, from one aggregation of the matched visits.

    A visit counts for every contract covering it, but only the first of them has it in its
    profile; ``profiled_visits`` counts those.  Contracts without visits get counts of 0.
    """
    pairs = matched.select("entry_ts", "exit_ts", "membership", F.posexplode("_covering").alias("_place", "_c"))
    recent = F.col("entry_ts") >= F.timestamp_add("DAY", F.lit(-recent_days), F.col("_c.end_ts"))
    first = F.col("_place") == 0
    counts = ("total_visits", "recent_visits", "profiled_visits")
    facts = (pairs.groupBy(F.col("_c.contract_no").alias("contract_no"))
             .agg(F.count(F.lit(1)).alias("total_visits"), F.count_if(recent).alias("recent_visits"),
                  F.count_if(first).alias("profiled_visits"), *_profile_sums(first))
             .select("contract_no", *counts, "avg_visit_minutes",
                     F.when(F.col("profiled_visits") > 0, _band_of_midpoint()).alias("time_band")))
    return contracts.join(facts, "contract_no", "left").fillna(0, list(counts))


def assign_calls(calls: DataFrame, contracts: DataFrame, **kw) -> DataFrame:
    """Every call row with its first covering contract; unmatched calls keep NULL."""
    matched = covering_contracts(calls, contracts.select("customer_id", "contract_no", "start_ts", "end_ts"),
                                 "call_ts", keep_unmatched=True, **kw)
    return (matched.withColumn("contract_no", F.get(F.col("_covering"), 0)["contract_no"])
            .drop("_covering"))


def call_counts(contracts: DataFrame, assigned_calls: DataFrame) -> DataFrame:
    """Calls per contract (repeated rows each count); 0 without calls."""
    counts = (assigned_calls.filter(F.col("contract_no").isNotNull())
              .groupBy("contract_no").agg(F.count(F.lit(1)).alias("call_count")))
    return (contracts.join(counts, "contract_no", "left")
            .withColumn("call_count", F.coalesce("call_count", F.lit(0)).cast("long")))


def contract_activity(facts: DataFrame, calls: DataFrame, keep_shadowed: bool = False) -> DataFrame:
    """Usage, calls and profile per contract as the feature build keeps them.

    ``facts`` are :func:`visit_facts` with :func:`utilization`.  Contracts without visits get a stay of 0 and band ``"0"``.  A contract
    with visits but no profile (all its visits went to an earlier
    overlapping contract) is dropped unless ``keep_shadowed``.
    """
    df = facts.join(calls.select("contract_no", "call_count"), "contract_no", "left")
    inactive = (F.col("total_visits") == 0) & F.col("time_band").isNull()
    df = (df.withColumn("avg_visit_minutes", F.when(inactive, F.lit(0.0)).otherwise(F.col("avg_visit_minutes")))
          .withColumn("time_band", F.when(inactive, F.lit("0")).otherwise(F.col("time_band")))
          .withColumn("call_count", F.coalesce("call_count", F.lit(0)).cast("long")))
    if not keep_shadowed:
        df = df.filter(F.col("time_band").isNotNull())
    return df


def shadowed_contracts(facts: DataFrame) -> DataFrame:
    """Contracts with usage but no visit profile: earlier overlapping contracts have all their visits."""
    return (facts.filter((F.col("total_visits") > 0) & (F.col("profiled_visits") == 0))
            .select("contract_no", "total_visits"))
