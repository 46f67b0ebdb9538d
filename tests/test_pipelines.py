"""The whole way from exports to scores on made-up exports whose results are worked out by hand.

Forty customers have two contracts each.  Those with even numbers visit the club, renew and are still
members; the others are called, never come and leave.
"""

import math
from datetime import datetime

import pytest

from renewcast import schemas
from renewcast.plans import pipelines
from renewcast.plans.context import Snapshot
from renewcast.sources.versions import VersionStore

DAY = {name: datetime.fromisoformat(text) for name, text in {
    "birth": "1990-01-01", "start": "2022-01-01", "end": "2023-01-01", "next": "2023-01-02", "left": "2024-01-02", "open": "2024-12-01"}.items()}


def exports() -> dict[str, list[tuple]]:
    contracts, visits, calls, recent = [], [], [], []
    for i in range(40):
        stays = i % 2 == 0
        own = ("primary", DAY["birth"], "F" if stays else "M", "web", "s1", "card")

        def contract(number: int, kind: str, status: str, start: datetime, end: datetime) -> tuple:
            return (f"{number}{i:02d}", i, "standard", own[0], kind, status, "ok", start, start, end, 365.0, *own[1:])
        contracts += [contract(1, "new", "closed", DAY["start"], DAY["end"]),
                      contract(2, "renewal", "active", DAY["next"], DAY["open"]) if stays else
                      contract(2, "new", "closed", DAY["next"], DAY["left"])]
        if stays:
            for day in (datetime(2022, 6, 1, 10), datetime(2022, 12, 20, 10)):
                visits.append((i, "standard", day, day.replace(hour=11), "10:00", "11:00", "main", "d1", 0, "f"))
        else:
            calls.append((i, datetime(2022, 12, 1, 9), "a1", "no answer", None, "q"))
        if i < 20:
            recent.append((f"3{i:02d}", i, "standard", "RENEWAL", "active", "02.12.2024", "01.12.2026"))
    return {
        "contracts": contracts, "visits": visits, "activities": calls, "recent_contracts": recent,
        "customers": [(i, "single", DAY["birth"], "web", DAY["start"], "X") for i in range(40)],
        "cancellations": [("none", "erroneous", DAY["end"], None)],
        "price_index": [("2022", *[100.0] * 12, None), ("2023", *[200.0] * 12, None)],
        "scorecard": [("intercept", None, 0.5), ("gender", "F", -2.0), ("contract_type", "renewal", 1.0), ("plan", "gold", 9.0)]}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("exports"))
    for name, rows in exports().items():
        spark.createDataFrame(rows, schemas.EXPORTS[name]).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.fixture(scope="module")
def features(spark, folder):
    return pipelines.build_features(spark, folder)


def test_features_of_each_kind_of_contract(features):
    rows = {r.contract_no: r.asDict() for r in features.collect()}
    assert len(rows) == 80 and len(features.columns) == 34
    shared = {"plan": "standard", "member_kind": "primary", "marital_status": "married", "call_count_range": "[0.00-1.00)"}
    want = {
        "100": {"label": 1, "gender": "F", "total_visits": 2, "recent_visits": 1, "usage_pct": 200 / 365, "recent_usage_pct": 100 / 30,
                "avg_visit_minutes": 60.0, "time_band": "6-11", "call_count": 0, "adjusted_amount": 730.0, "unit_price": 2.0, "age": 32,
                "renewal_pct": 100.0, "renewal_count": 1, "recent_usage_pct_range": "[1.00-30.00)"},
        "200": {"label": None, "total_visits": 0, "time_band": "0", "adjusted_amount": 365.0, "unit_price": 365 / 699, "age": 33,
                "renewal_pct": 100.0, "renewal_count": 1, "status": "active", "contract_type": "renewal"},
        "101": {"label": 0, "gender": "M", "total_visits": 0, "avg_visit_minutes": 0.0, "call_count": 1, "unit_price": 2.0,
                "renewal_pct": 0.0, "renewal_count": 0, "recent_usage_pct_range": "[0.00-1.00)"},
        "201": {"label": 0, "call_count": 0, "unit_price": 1.0, "status": "closed"}}
    for number, values in want.items():
        for name, value in (shared | values).items():
            assert rows[number][name] == (pytest.approx(value) if isinstance(value, float) else value), (number, name)


def test_model_table_and_training_rows(spark, folder, features):
    table = pipelines.build_model_table(spark, folder)
    assert table.columns == pipelines.MODEL_TABLE_COLUMNS and len(table.columns) == 20 and table.count() == 80
    training = pipelines.training_rows(table)
    assert training.count() == 60 and dict(training.dtypes)["label"] == "int"
    assert {t for c, t in training.dtypes if c in pipelines.MODEL_FEATURES} == {"string"}
    lacking = features.limit(0).unionByName(features.where("contract_no in ('100', '101')").selectExpr(
        *[f"if(contract_no = '100', null, {c}) as {c}" if c == "plan" else c for c in features.columns]))
    assert [r.contract_no for r in pipelines.training_rows(lacking).collect()] == ["101"]


def test_retrained_scores_add_up_the_coefficients(spark, features):
    result = pipelines.retrain(spark, pipelines.model_table(features), features, "2025-01-01")
    card = {(r.feature, r.level): r.coefficient for r in result["coefficients"].collect()}
    scores = result["scores"].collect()
    assert {r.contract_no for r in scores} == {f"2{i:02d}" for i in range(0, 40, 2)}
    for r in scores:
        score = card["intercept", None] + sum(card.get((c, r[c]), 0.0) for c in pipelines.SCORED_FEATURES)
        assert r.score == pytest.approx(score) and r.probability == pytest.approx(1 / (1 + math.exp(-score)))
    assert sorted(r["rank"] for r in scores) == list(range(1, 21))
    report = {r["class"]: r for r in result["metrics"].collect()}
    assert report["accuracy"].support == 12  # the last fifth of 60 labelled contracts, all of them given up
    assert (report["0"].support, report["1"].support, report["accuracy"].precision) == (12, 0, 1.0)
    assert pipelines.retrain(spark, pipelines.model_table(features), features, "2024-11-30")["scores"].count() == 0


def test_a_saved_scorecard_against_what_happened(spark, folder):
    found = {r.customer_id: r for r in pipelines.backtest_scorecard(spark, folder).collect()}
    assert set(found) == set(range(0, 40, 2))
    for i, r in found.items():
        assert r.score == pytest.approx(-0.5) and r.predicted == 0
        assert (r.renewed, r.correct) == ((1, 0) if i < 20 else (0, 1))


def test_outputs_of_a_run_become_current_together(spark, folder, tmp_path):
    written = {r.table_name: r["rows"] for r in pipelines.write_outputs(spark, folder, str(tmp_path)).collect()}
    assert (written["features"], written["model_table"], written["scores"], written["comparison"], written["confirmed_renewals"]) == (
        80, 80, 20, 20, 10)
    current = VersionStore(spark, str(tmp_path)).current()
    assert set(current) == set(written) and spark.read.parquet(current["comparison"]).where("renewed = 1").count() == 10
    calls = pipelines.full_run(spark, folder, str(tmp_path))
    assert calls.count() == 20 and Snapshot(spark, folder).pending.count() == 20
