"""Running figures over time: events before a moment, and how many are inside at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from renewcast.functions import micros_to_ts, ts_to_micros

_EARLIER = (Window.unboundedPreceding, -1)


def events_before(events: DataFrame, moments: DataFrame, key: str = "customer_id") -> DataFrame:
    """For each distinct (key, ts) of ``moments``, the key's events before it: n_before and last_before.

    Both tables have the columns ``key`` and ``ts``; rows without either are left out.  Counts run
    within a (key, day), and over days in a table of one row per key and day, so that no task
    holds all events of a busy key, and no event is paired with the moments after it.
    """
    points = events.select(key, "ts", F.lit(1).alias("n")).unionByName(moments.select(key, "ts", F.lit(0).alias("n")))
    instants = (points.dropna(subset=[key, "ts"]).groupBy(key, "ts").agg(F.sum("n").alias("n"), (F.min("n") == 0).alias("asked"))
                .withColumns({"day": F.to_date("ts"), "seen": F.when(F.col("n") > 0, F.col("ts"))}))
    in_day = Window.partitionBy(key, "day").orderBy("ts").rowsBetween(*_EARLIER)
    over_days = Window.partitionBy(key).orderBy("day").rowsBetween(*_EARLIER)
    earlier = (instants.groupBy(key, "day").agg(F.sum("n").alias("n"), F.max("seen").alias("seen"))
               .select(key, "day", F.sum("n").over(over_days).alias("n_earlier"), F.max("seen").over(over_days).alias("seen_earlier")))
    counted = instants.withColumns({"n": F.sum("n").over(in_day), "seen": F.max("seen").over(in_day)}).where("asked")
    # Merged, as nothing tells Spark beforehand how many rows the moments are: too many to broadcast.
    return counted.join(earlier.hint("merge"), [key, "day"]).select(
        key, "ts", (F.coalesce("n", F.lit(0)) + F.coalesce("n_earlier", F.lit(0))).alias("n_before"),
        F.coalesce("seen", "seen_earlier").alias("last_before"))


def with_events_before(rows: DataFrame, events: DataFrame, moments: dict[str, Column], ids: list[str],
                       key: str = "customer_id") -> DataFrame:
    """``ids`` and, for each named moment of a row, a struct column of n_before and last_before.

    ``ids`` name a row and contain ``key``.  All moments of all rows are looked up in one join.
    """
    asked = rows.select(*ids, F.explode(F.array(*[F.struct(F.lit(m).alias("moment"), ts.alias("ts")) for m, ts in moments.items()])).alias("_m"))
    asked = asked.select(*ids, "_m.*")
    found = asked.join(events_before(events, asked, key).hint("merge"), [key, "ts"])
    return found.groupBy(*ids).agg(*[F.max(F.when(F.col("moment") == m, F.struct("n_before", "last_before"))).alias(m) for m in moments])


def daily_peaks(stays: DataFrame, place: str = "venue", start: str = "entry_ts", end: str = "exit_ts") -> DataFrame:
    """Most stays of a place at one instant of each day (peak) and the first such instant (peak_ts).

    A stay lasts from ``start`` until just before ``end``; others are left out.  Days without a
    stay have no row.  Changes are summed per instant, then run within a (place, hour), and over
    hours in a table of one row per place and hour: a few places hold all rows.
    """
    first, last = F.to_date(start), F.to_date(end)
    midnights = F.when(last > first, F.transform(  # those who stay past midnight are inside on the next day
        F.sequence(F.date_add(first, 1), last), lambda day: F.struct(day.cast("timestamp_ntz").alias("ts"), F.lit(0).alias("change"))))
    ends = F.array(F.struct(F.col(start).alias("ts"), F.lit(1).alias("change")), F.struct(F.col(end).alias("ts"), F.lit(-1).alias("change")))
    points = stays.where(F.col(start) < F.col(end)).select(place, F.explode(F.when(midnights.isNull(), ends).otherwise(F.concat(ends, midnights))).alias("_p"))
    changes = (points.groupBy(place, F.col("_p.ts").alias("ts")).agg(F.sum("_p.change").alias("change"))
               .withColumn("hour", F.date_trunc("hour", "ts").cast("timestamp_ntz")))
    inside = F.sum("change").over(Window.partitionBy(place, "hour").orderBy("ts"))
    hours = (changes.withColumn("inside", inside).groupBy(place, "hour")
             .agg(F.sum("change").alias("change"), F.max(F.struct("inside", (-ts_to_micros("ts")).alias("at"))).alias("most")))
    before = F.coalesce(F.sum("change").over(Window.partitionBy(place).orderBy("hour").rowsBetween(*_EARLIER)), F.lit(0))
    days = (hours.select(place, F.to_date("hour").alias("day"), F.struct((before + F.col("most.inside")).alias("inside"), "most.at").alias("most"))
            .groupBy(place, "day").agg(F.max("most").alias("most")))
    return days.where("most.inside > 0").select(
        place, "day", F.col("most.inside").alias("peak"), micros_to_ts(-F.col("most.at")).alias("peak_ts"))
