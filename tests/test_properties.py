"""Property checks of the date arithmetic and of interval matching, on generated rows."""

from datetime import date, datetime, timedelta

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from renewcast.functions import weekday_count, whole_days
from renewcast.operators import usage as U

DAYS = st.dates(min_value=date(1990, 1, 1), max_value=date(2040, 12, 31))


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(DAYS, DAYS), min_size=50, max_size=200))
def test_weekday_count_equals_numpy_business_days(spark, pairs):
    df = spark.createDataFrame([(datetime.combine(a, datetime.min.time()), datetime.combine(b, datetime.min.time()))
                                for a, b in pairs], "s timestamp_ntz, e timestamp_ntz")
    got = [r.n for r in df.select(weekday_count("s", "e").alias("n")).collect()]
    want = [max(int(np.busday_count(a, b + timedelta(days=1))), 0) if b >= a else 0 for a, b in pairs]
    assert got == want


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.datetimes(min_value=datetime(2000, 1, 1), max_value=datetime(2030, 1, 1)),
                          st.integers(min_value=-10_000_000, max_value=10_000_000)), min_size=50, max_size=200))
def test_whole_days_floor_elapsed_24_hour_periods(spark, rows):
    data = [(a, a + timedelta(seconds=s)) for a, s in rows]
    df = spark.createDataFrame(data, "s timestamp_ntz, e timestamp_ntz")
    got = [r.d for r in df.select(whole_days("s", "e").alias("d")).collect()]
    want = [(b - a) // timedelta(days=1) for a, b in data]
    assert got == want


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 4), st.integers(0, 700), st.integers(1, 400)), min_size=5, max_size=40),
       st.lists(st.tuples(st.integers(1, 4), st.integers(0, 1200)), min_size=20, max_size=200))
def test_first_match_is_the_earliest_covering_contract(spark, contracts, events):
    base = datetime(2020, 1, 1)
    crows = [(f"k{i:03d}", cust, base + timedelta(days=s), base + timedelta(days=s + n))
             for i, (cust, s, n) in enumerate(contracts)]
    erows = [(cust, base + timedelta(days=d, hours=9)) for cust, d in events]
    cdf = spark.createDataFrame(crows, "contract_no string, customer_id long, start_ts timestamp_ntz, "
                                       "end_ts timestamp_ntz")
    edf = spark.createDataFrame(erows, "customer_id long, entry_ts timestamp_ntz").withColumn("membership", F.lit("m")) \
        .withColumn("exit_ts", F.col("entry_ts")).withColumn("source_file", F.lit("f"))
    matched = U.matched_visits(edf, cdf)
    got = sorted((r.customer_id, r.entry_ts, r.contract_no) for r in U.first_match(matched).collect())
    want = []
    for cust, ts in erows:
        cover = sorted((s, no) for no, c, s, e in crows if c == cust and s <= ts <= e)
        if cover:
            want.append((cust, ts, cover[0][1]))
    assert got == sorted(want)
    usage = {r.contract_no: r.total_visits for r in U.usage_counts(cdf, matched).collect()}
    for no, c, s, e in crows:
        assert usage[no] == sum(1 for cust, ts in erows if cust == c and s <= ts <= e)
