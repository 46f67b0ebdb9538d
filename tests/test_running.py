"""Running counts and peaks on small hand-worked cases."""

from datetime import date, datetime

from pyspark.sql import functions as F

from renewcast.operators.running import daily_peaks, events_before, with_events_before
from renewcast.operators.usage import usage_counts


def at(day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2024, 1, day, hour, minute)


def test_events_at_the_moment_itself_do_not_count(spark):
    events = spark.createDataFrame([(1, at(1, 9)), (1, at(1, 9)), (1, at(3, 8)), (2, at(1)), (None, at(1)), (1, None)],
                                   "customer_id long, ts timestamp_ntz")
    moments = spark.createDataFrame([(1, at(1, 9)), (1, at(1, 10)), (1, at(1, 10)), (1, at(3, 8)), (1, at(9)), (3, at(1))],
                                    "customer_id long, ts timestamp_ntz")
    found = {(r.customer_id, r.ts): (r.n_before, r.last_before) for r in events_before(events, moments).collect()}
    assert found == {(1, at(1, 9)): (0, None), (1, at(1, 10)): (2, at(1, 9)), (1, at(3, 8)): (2, at(1, 9)),
                     (1, at(9)): (3, at(3, 8)), (3, at(1)): (0, None)}


def test_a_customer_with_very_many_events(spark):
    first = F.lit(at(1)).cast("timestamp_ntz")
    events = spark.range(30_000).select(F.lit(7).alias("customer_id"), F.timestamp_add("MINUTE", "id", first).alias("ts"))
    counted = events_before(events, events.where(F.minute("ts") == 0))
    assert counted.count() == 500
    assert counted.where(F.col("n_before") != F.timestamp_diff("MINUTE", first, "ts")).count() == 0


def test_moments_are_never_broadcast(spark):
    first = F.lit(at(1)).cast("timestamp_ntz")
    rows = spark.range(5).select("id", F.lit(7).alias("customer_id"), F.timestamp_add("DAY", "id", first).alias("ts"))
    found = with_events_before(rows, rows, {"now": F.col("ts")}, ["id", "customer_id"])
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert {r.id: r.now.n_before for r in found.collect()} == {i: i for i in range(5)}


def test_peaks_reach_over_midnight_and_leave_out_the_exit(spark):
    stays = spark.createDataFrame(
        [("a", at(1, 9), at(1, 10)), ("a", at(1, 10), at(1, 11)),  # one leaves as the other comes
         ("a", at(1, 23), at(3, 1)), ("a", at(3, 0, 30), at(3, 2)), ("a", at(5, 9), at(5, 9)),
         (None, at(1, 9), at(2))], "venue string, entry_ts timestamp_ntz, exit_ts timestamp_ntz")
    found = {(r.venue, r.day): (r.peak, r.peak_ts) for r in daily_peaks(stays).collect()}
    assert found == {("a", date(2024, 1, 1)): (1, at(1, 9)), ("a", date(2024, 1, 2)): (1, at(2)),
                     ("a", date(2024, 1, 3)): (2, at(3, 0, 30)), (None, date(2024, 1, 1)): (1, at(1, 9))}


def test_ten_thousand_overlapping_contracts_of_one_customer(spark):
    """Contract i runs from minute i for 32 days; a visit falls on every tenth minute of the first 10,000."""
    first = F.lit(at(1)).cast("timestamp_ntz")
    start = F.timestamp_add("MINUTE", "id", first)
    contracts = spark.range(10_000).select("id", F.col("id").cast("string").alias("contract_no"), F.lit(7).alias("customer_id"),
                                           start.alias("start_ts"), F.timestamp_add("DAY", F.lit(32), start).alias("end_ts"))
    visits = spark.range(0, 10_000, 10).select(F.lit(7).alias("customer_id"), F.timestamp_add("MINUTE", "id", first).alias("entry_ts"))
    counted = usage_counts(contracts, visits)
    assert counted.count() == 10_000
    later = F.floor((10_000 - F.col("id")) / 10)  # visits from minute i on
    in_last_days = F.greatest(F.lit(0), F.floor((10_000 - 2 * 1440 - F.col("id")) / 10))  # all but the first two days
    assert counted.where((F.col("total_visits") != later) | (F.col("recent_visits") != in_last_days)).count() == 0
