"""Hand-worked cases for the operators, on small rows built here (all made up for the tests)."""

from datetime import datetime as dt

import pytest
from pyspark.sql import functions as F

from renewcast import schemas
from renewcast.operators import contracts as C
from renewcast.operators import features as FE
from renewcast.operators import pricing as P
from renewcast.operators import scoring as SC
from renewcast.operators import splits as SP
from renewcast.operators import usage as U
from renewcast.operators import visits as V
from renewcast.operators.keys import hot_keys, salted_join

CONTRACT_COLS = ["contract_no", "customer_id", "plan", "member_kind", "contract_type", "status",
                 "start_ts", "end_ts"]


def contracts_df(spark, rows):
    full = [dict(zip(CONTRACT_COLS, r)) for r in rows]
    data = [tuple(r.get(f.name) for f in schemas.CONTRACTS.fields) for r in full]
    return spark.createDataFrame(data, schemas.CONTRACTS)


def by_key(df, key, col):
    return {r[key]: r[col] for r in df.collect()}


def test_labels_follow_the_next_contract(spark):
    df = contracts_df(spark, [
        ("a1", 1, "standard", "individual", "new", "closed", dt(2020, 1, 1), dt(2020, 6, 1)),
        ("a2", 1, "standard", "individual", "renewal", "closed", dt(2020, 6, 2), dt(2020, 12, 1)),
        ("a3", 1, "standard", "individual", "new", "active", dt(2021, 1, 1), dt(2021, 6, 1)),
        ("b1", 2, "standard", "individual", "new", "active", dt(2020, 1, 1), dt(2020, 6, 1)),
        ("b2", 2, "standard", "individual", "renewal", "not_started", dt(2020, 7, 1), dt(2020, 12, 1)),
        ("c1", 3, "standard", "individual", "new", "active", dt(2020, 1, 1), dt(2020, 6, 1)),
        ("c2", 3, "standard", "individual", "renewal", "active", dt(2020, 7, 1), dt(2020, 12, 1)),
        ("n1", None, "standard", "individual", "new", "closed", dt(2020, 1, 1), dt(2020, 6, 1)),
        ("n2", None, "standard", "individual", "renewal", "active", dt(2020, 7, 1), dt(2020, 12, 1)),
    ])
    labels = by_key(C.label_renewals(df), "contract_no", "label")
    assert labels == {"a1": 1, "a2": 0, "a3": None, "b1": 1, "b2": 0, "c1": 0, "c2": None, "n1": 0, "n2": None}


def test_only_stripped_lower_case_erroneous_drops_a_contract(spark):
    df = contracts_df(spark, [(n, 1, "standard", "individual", "new", "closed", None, None)
                              for n in ("x1", "x2", "x3", "x4", "x5")])
    cancels = spark.createDataFrame(
        [("x1", None, None, None), ("x2", "moved", None, None), ("x3", " erroneous\t\n", None, None),
         ("x4", "Erroneous", None, None), ("x3", "moved", None, None), ("zz", "erroneous", None, None)],
        schemas.CANCELLATIONS)
    kept = sorted(r.contract_no for r in C.drop_erroneous_contracts(df, cancels).collect())
    assert kept == ["x1", "x2", "x4", "x5"]


def test_marital_rules_last_match_wins(spark):
    df = contracts_df(spark, [("7-S", 5, "family", "dependant", "new", "closed", None, None),
                              ("7-1", 5, "family", "primary", "new", "closed", None, None),
                              ("7-12", 5, "family", "dependant", "new", "closed", None, None),
                              ("7", 5, "family", "primary", "new", "closed", None, None)])
    customers = spark.createDataFrame([(5, None, None, None, dt(2020, 1, 1), None)], schemas.CUSTOMERS)
    got = by_key(C.marital_status_rules(df, customers), "contract_no", "marital_status")
    assert got == {"7-S": "married", "7-1": "single", "7-12": "unspecified", "7": "married"}


def visits_df(spark, rows):
    cols = ["customer_id", "membership", "entry_ts", "exit_ts", "entry_clock", "exit_clock"]
    data = []
    for r in rows:
        d = dict(zip(cols, r))
        data.append(tuple(d.get(f.name, "f1" if f.name == "source_file" else None) for f in schemas.VISITS.fields))
    return spark.createDataFrame(data, schemas.VISITS)


def test_short_visits_read_the_clocks_and_wrap_midnight(spark):
    df = visits_df(spark, [(1, "a", None, None, "10:00", "10:14"), (1, "a", None, None, "10:00", "10:15"),
                           (1, "a", None, None, "23:30", "00:30"), (1, "a", None, None, "xx", "10:00"),
                           (1, "a", None, None, "24:00", "10:00"), (1, "a", None, None, "9.15", "10:00")])
    stays = sorted(r.stay_minutes for r in V.filter_short_visits(df).collect())
    assert stays == [15, 60]


def test_membership_fill_uses_the_last_value_of_the_whole_log(spark):
    df = visits_df(spark, [(1, "A", dt(2020, 1, 1), None), (1, None, dt(2020, 1, 2), None),
                           (1, "B", dt(2020, 1, 3), None), (None, None, dt(2020, 1, 4), None)])
    got = sorted((r.entry_ts, r.membership) for r in V.fill_membership(df).collect())
    assert [m for _, m in got] == ["A", "B", "B", None]


def test_sentinel_exits_take_member_mean_then_fallback(spark):
    d = dt(2020, 1, 1, 10)
    df = visits_df(spark, [(1, "a", d, dt(2020, 1, 1, 11)), (1, "a", d, dt(2020, 1, 1, 12)),
                           (1, "a", d, dt(2020, 1, 1, 23, 59, 59)), (2, "a", d, dt(2020, 1, 1, 10, 30)),
                           (3, "a", d, dt(2020, 1, 1, 23, 59, 59))])
    out = V.repair_sentinel_exits(df).collect()
    stays = sorted((r.customer_id, (r.exit_ts - r.entry_ts).total_seconds() / 60) for r in out)
    # Member 1: mean of 60 and 120 = 90. Member 3 has no usable stay: fallback
    # weighs member means by rows, (90 * 3 + 30 * 1) / 4 = 75.
    assert stays == [(1, 60.0), (1, 90.0), (1, 120.0), (2, 30.0), (3, 75.0)]


def test_clean_visits_single_shuffle_matches_the_steps(spark, sf0001):
    from renewcast.sources import ExportTables
    raw = ExportTables(spark, sf0001).visits
    fused = sorted(map(tuple, V.clean_visits(raw).collect()), key=str)
    steps = sorted(map(tuple, V.clean_visits_stepwise(raw).collect()), key=str)
    assert len(fused) == len(steps)
    for a, b in zip(fused, steps):
        assert a[:3] == b[:3] and a[4] == b[4]
        assert a[3] == b[3] or abs((a[3] - b[3]).total_seconds()) <= 1e-6


def test_first_match_and_all_match_intervals(spark):
    contracts = contracts_df(spark, [
        ("A", 1, "standard", "individual", "new", "closed", dt(2020, 1, 1), dt(2020, 12, 31)),
        ("B", 1, "standard", "individual", "new", "closed", dt(2020, 6, 1), dt(2020, 6, 30)),
        ("C", 2, "standard", "individual", "new", "closed", dt(2020, 1, 1), dt(2020, 1, 31))])
    visits = visits_df(spark, [(1, "a", dt(2020, 6, 15, 9), dt(2020, 6, 15, 10)),
                               (2, "a", dt(2020, 1, 31, 9), dt(2020, 1, 31, 10))])
    matched = U.matched_visits(visits.select(*V.CLEAN_VISIT_COLUMNS), contracts)
    usage = by_key(U.usage_counts(contracts, matched), "contract_no", "total_visits")
    assert usage == {"A": 1, "B": 1, "C": 0}  # a midnight end excludes later visits that day
    first = [r.contract_no for r in U.first_match(matched).collect()]
    assert first == ["A"]
    facts = U.visit_facts(contracts, matched)
    assert by_key(facts, "contract_no", "total_visits") == usage
    profile = by_key(U.visit_profile(U.first_match(matched)), "contract_no", "avg_visit_minutes")
    assert by_key(facts, "contract_no", "avg_visit_minutes") == {"B": None, "C": None} | profile
    assert by_key(facts, "contract_no", "time_band")["B"] is None
    shadowed = [r.contract_no for r in U.shadowed_contracts(facts).collect()]
    assert shadowed == ["B"]


def test_larger_keys_get_more_salts(spark):
    rows = spark.range(1100).select(F.when(F.col("id") < 950, 1).when(F.col("id") < 1070, 2).otherwise(3).alias("k"))
    assert by_key(hot_keys(rows, ["k"], 100), "k", "_salts") == {1: 10, 2: 2}


def test_salted_join_equals_plain_join(spark):
    big = spark.range(2000).select((F.col("id") % 3).alias("k"), F.col("id"))
    big = big.unionByName(spark.range(10).select(F.lit(None).cast("long").alias("k"), F.col("id")))
    small = spark.createDataFrame([(0, "zero"), (1, "one")], "k long, name string")
    plain = sorted(map(tuple, big.join(small, "k", "left").select("k", "id", "name").collect()), key=str)
    salted = sorted(map(tuple, salted_join(big, small, ["k"], "left", hot_threshold=100)
                        .select("k", "id", "name").collect()), key=str)
    assert plain == salted


def test_entitled_days_and_unit_price(spark):
    df = contracts_df(spark, [("w", 1, "five_day_family", "individual", "new", "closed",
                               dt(2024, 1, 1), dt(2024, 1, 31)),
                              ("o", 1, "standard", "individual", "new", "closed", dt(2024, 1, 1), dt(2024, 1, 31))])
    priced = P.unit_price(df.withColumn("adjusted_amount", F.lit(6900.0)))
    assert by_key(priced, "contract_no", "unit_price") == {"w": 300.0, "o": 230.0}


def test_inflation_adjustment_falls_back_to_the_amount(spark):
    index = spark.createDataFrame([(2020, 1, 200.0), (2020, 2, 0.0), (2021, 5, 300.0)],
                                  "year int, month int, index_value double")
    df = contracts_df(spark, [("a", 1, "s", "i", "new", "closed", dt(2020, 1, 5), None),
                              ("b", 1, "s", "i", "new", "closed", dt(2019, 1, 5), None),
                              ("c", 1, "s", "i", "new", "closed", dt(2020, 2, 5), None)]).withColumn("amount", F.lit(100.0))
    got = by_key(P.adjust_for_inflation(df, index), "contract_no", "adjusted_amount")
    assert got == {"a": 150.0, "b": 100.0, "c": 100.0}


def test_household_price_split(spark):
    df = spark.createDataFrame(
        [("7", "primary", dt(2020, 1, 1), 90.0), ("7-S", "dependant", dt(2020, 1, 1), None),
         ("7-1", "dependant", dt(2020, 1, 1), 5.0), ("8-1", "dependant", dt(2020, 1, 1), 5.0)],
        "contract_no string, member_kind string, start_ts timestamp_ntz, unit_price double")
    got = by_key(P.household_price_split(df), "contract_no", "household_price")
    assert got == {"7": 30.0, "7-S": 30.0, "7-1": 30.0, "8-1": 5.0}


def test_base_profile_prefers_supported_levels(spark):
    rates = spark.createDataFrame([("f", "A", 900, 0.2), ("f", "B", 600, 0.5), ("f", "C", 100, 0.9)],
                                  "feature string, level string, n long, renewal_rate double")
    assert FE.base_profile(rates).first().base_level == "B"
    rates = spark.createDataFrame([("f", "A", 900, 0.2), ("f", "B", 400, 0.5), ("f", "C", 100, 0.9)],
                                  "feature string, level string, n long, renewal_rate double")
    assert FE.base_profile(rates).first().base_level == "A"


def test_rare_levels_use_the_smaller_class(spark):
    rows = ([("a", 0)] * 4 + [("a", 1)] * 20 + [("b", 0)] * 6 + [("b", 1)] * 19 + [("c", 0)] * 10
            + [("c", 1)] * 41)
    df = spark.createDataFrame(rows, "plan string, label int")
    got = by_key(FE.rare_level_map(df, ["plan"]), "level", "mapped")
    assert got == {"a": "Others", "b": "b", "c": "c"}


def test_chronological_split_counts(spark):
    df = spark.createDataFrame([(f"c{i}", dt(2020, 1, 1 + i % 3)) for i in range(9)],
                               "contract_no string, start_ts timestamp_ntz")
    splits = [r.split for r in SP.chronological_split(df, 0.8).collect()]
    assert splits.count("train") == 7 and splits.count("test") == 2


def test_stratified_split_is_exact_and_order_free(spark):
    rows = [(f"c{i}", int(i % 3 == 0)) for i in range(101)]
    df = spark.createDataFrame(rows, "contract_no string, label int")
    a = by_key(SP.stratified_split(df, "label", 0.3, 42), "contract_no", "split")
    b = by_key(SP.stratified_split(df.repartition(7).orderBy(F.rand(1)), "label", 0.3, 42), "contract_no", "split")
    assert a == b
    assert sum(v == "test" for v in a.values()) == 31  # ceil(0.3 x 101)


def test_scorecard_sums_matching_levels(spark):
    card = spark.createDataFrame([("intercept", None, 0.5), ("plan", "gold", -1.0), ("gender", "F", 0.5)],
                                 schemas.SCORECARD)
    df = spark.createDataFrame([("x", "gold", "F", "new")], "contract_no string, plan string, gender string, "
                                                             "contract_type string")
    r = SC.score_with_scorecard(df, card, ["plan", "gender", "contract_type"]).first()
    assert r.score == 0.0 and r.probability == 0.5 and r.predicted == 1


def test_successors_within_and_across_start_days(spark):
    df = contracts_df(spark, [
        ("x2", 9, "standard", "individual", "renewal", "closed", dt(2020, 1, 1), dt(2020, 6, 1)),
        ("x1", 9, "standard", "individual", "new", "closed", dt(2020, 1, 1), dt(2020, 6, 1)),
        ("x3", 9, "standard", "individual", "update", "closed", dt(2020, 3, 1), dt(2020, 9, 1)),
        ("x4", 9, "standard", "individual", "new", "closed", None, None),
    ])
    labelled = C.label_renewals(df)
    # x1 -> x2 (same day, by number) renewal; x2 -> x3 (next day) update; x3 -> x4 (missing start
    # sorts last) new; x4 has no successor.
    assert by_key(labelled, "contract_no", "label") == {"x1": 1, "x2": 1, "x3": 0, "x4": 0}
    history = C.renewal_history_point_in_time(labelled).collect()
    got = {r.contract_no: (r.renewal_pct, r.renewal_count) for r in history}
    assert got == {"x1": (None, 0), "x2": (100.0, 1), "x3": (100.0, 2), "x4": (pytest.approx(200 / 3), 2)}


def test_hot_households_and_customers_are_salted_without_changing_results(spark):
    rows = [(f"7-{i}" if i else "7", "primary" if i == 0 else "dependant", dt(2020, 1, 1), 90.0) for i in range(40)]
    rows += [("8", "primary", dt(2020, 1, 1), 10.0)]
    df = spark.createDataFrame(rows, "contract_no string, member_kind string, start_ts timestamp_ntz, "
                                     "unit_price double")
    plain = by_key(P.household_price_split(df), "contract_no", "household_price")
    salted = by_key(P.household_price_split(df, hot_threshold=5), "contract_no", "household_price")
    assert plain == salted and plain["7-3"] == 90.0 / 40 and plain["8"] == 10.0
    labelled = spark.createDataFrame([(f"c{i}", 1 if i % 4 else None, i % 2) for i in range(30)]
                                     + [("n1", None, 1)], "contract_no string, customer_id long, label int")
    a = sorted(map(tuple, C.renewal_history(labelled).select("contract_no", "renewal_pct", "renewal_count").collect()))
    b = sorted(map(tuple, C.renewal_history(labelled, hot_threshold=3)
                   .select("contract_no", "renewal_pct", "renewal_count").collect()))
    assert a == b


def test_enrich_contracts_keeps_the_contract_value_and_one_row_per_contract(spark):
    df = contracts_df(spark, [("a", 1, "s", "i", "new", "closed", None, None),
                              ("b", None, "s", "i", "new", "closed", None, None)])
    customers = spark.createDataFrame([(1, "single", dt(1990, 1, 1), "web", dt(2020, 1, 1), "X"),
                                       (1, "married", dt(1990, 1, 1), "web", dt(2021, 1, 1), "Y")],
                                      schemas.CUSTOMERS)
    out = C.enrich_contracts(df, customers).collect()
    got = {r.contract_no: (r.marital_status, r.city, r.birth_ts) for r in out}
    assert got == {"a": ("married", "Y", None), "b": (None, None, None)}


def test_parse_timestamp_tries_formats_in_order(spark):
    from renewcast.functions import parse_timestamp
    df = spark.createDataFrame([("2024-03-05 10:00:00",), ("05.03.2024",), ("nonsense",), (None,)], "s string")
    got = [r.t for r in df.select(parse_timestamp("s", ["yyyy-MM-dd HH:mm:ss", "dd.MM.yyyy"]).alias("t")).collect()]
    assert got == [dt(2024, 3, 5, 10), dt(2024, 3, 5), None, None]
