"""Regressions fitted together against separate NumPy fits."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from renewcast.operators import newton
from renewcast.plans import seasons
from renewcast.plans.context import Snapshot


def gradient(x: np.ndarray, y: np.ndarray, weight: np.ndarray, point: np.ndarray) -> np.ndarray:
    return x.T @ (weight * (1 / (1 + np.exp(-x @ point)) - y))


def plain_fit(x: np.ndarray, y: np.ndarray, c: float = 1.0) -> np.ndarray:
    """Newton's method on the rows themselves; the last column is the intercept's."""
    point, ridge = np.zeros(x.shape[1]), np.append(np.full(x.shape[1] - 1, 1 / c), 0.0)
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ point))
        point -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + np.diag(ridge), x.T @ (p - y) + ridge * point)
    return point


@pytest.fixture(scope="module")
def made_up(spark):
    """Made-up contracts of four years with a missing and a rare level, and a numeric column."""
    rng = np.random.default_rng(11)
    rows = []
    for i in range(500):
        plan, kind, visits = str(rng.choice(["gold", "silver", "bronze"])), str(rng.choice(["a", "b"])), float(rng.integers(0, 9))
        chance = 1 / (1 + np.exp(-({"gold": 1.0, "silver": 0.0, "bronze": -1.0}[plan] + visits / 5 - 1)))
        rows.append((plan if i % 19 else None, kind if i % 97 else "rare", visits, 2020 + i % 4, int(rng.random() < chance)))
    return spark.createDataFrame(rows, "plan string, kind string, visits double, year int, label int")


def test_models_equal_separate_fits(spark, made_up):
    cols = ["plan", "kind"]
    layout = newton.full_layout(made_up, cols)
    rows = newton.counted_rows(made_up, layout, cols, "year", numeric=["visits"])
    used = np.array([(f, v) not in {("plan", "bronze"), ("kind", "a")} for f, v in layout] + [True])
    weights = [{(y, k): 1.0 + k * heavier for y in years for k in (0, 1)} for years, heavier in (((2020,), 0.0), ((2020, 2021, 2022), 1.5))]
    models = [newton.Model(w, used, c, penalty, np.array([4.0]), np.array([2.5]))
              for w in weights for c, penalty in ((1.0, "l2"), (0.05, "l2"), (0.1, "l1"), (5.0, "l1"))]
    newton.fit(rows, models, len(layout), 1)
    data = made_up.toPandas()
    x = np.column_stack([*[(data[f] == v).astype(float) for f, v in layout], (data["visits"] - 4) / 2.5, np.ones(len(data))])
    for m in models:
        assert not m.coefficients[~used].any()
        weight = np.array([m.weights.get(k, 0.0) for k in zip(data["year"], data["label"])])
        slope = gradient(x, data["label"].to_numpy(), weight, np.append(m.coefficients, m.intercept))
        assert abs(slope[-1]) < 1e-6
        own, slope = m.coefficients[used], slope[:-1][used]
        if m.penalty == "l2":
            assert np.allclose(slope, -own / m.c, atol=1e-6)
        else:  # at an optimum the slope balances the penalty, or stays below it where the coefficient is 0
            assert np.allclose(slope[own != 0], -np.sign(own[own != 0]) / m.c, atol=1e-6) and (np.abs(slope) <= 1 / m.c + 1e-6).all()
    assert any((m.coefficients[used] == 0).any() for m in models if m.penalty == "l1")


def test_average_precision_by_group(spark):
    rows = spark.createDataFrame([(1, 0.9, 1, 1), (1, 0.5, 0, 2), (1, 0.5, 1, 1), (2, 0.4, 0, 5)], "year int, probability double, label int, n int")
    found = {r.year: r.average_precision for r in newton.average_precision_by(rows, "year").collect()}
    assert found == {1: pytest.approx(0.5 * 1.0 + 0.5 * 0.5), 2: 0.0}


def test_yearly_models_equal_separate_fits(spark, sf001):
    found = {r.year: r for r in seasons.walk_forward_evaluation(spark, sf001).collect()}
    cols = seasons.YEARLY_FEATURES
    data = (Snapshot(spark, sf001).known_labels.where("end_ts < timestamp_ntz'2024-10-01'")
            .select(F.year("end_ts").alias("year"), "label", *cols).toPandas())
    assert len(found) >= 4
    for year, row in found.items():
        train, test = data[data["year"] < year], data[data["year"] == year]
        columns = []
        for c in cols:
            rates = train.groupby(c)["label"].agg(["size", "mean"])
            distance = (rates["mean"] - rates["mean"].median()).abs().round(12)
            base = min(rates.index, key=lambda v: (distance[v], -rates["size"][v], v))
            if rates["size"][base] < 500:
                base = min(rates.index, key=lambda v: (-rates["size"][v], v))
            columns += [(c, v) for v in rates.index if v != base]
        x, t = (np.column_stack([*[(d[c] == v).astype(float) for c, v in columns], np.ones(len(d))]) for d in (train, test))
        chance = 1 / (1 + np.exp(-t @ plain_fit(x, train["label"].to_numpy())))
        assert (row.train_rows, row.test_rows) == (len(train), len(test))
        assert row.renewal_rate == pytest.approx(test["label"].mean()) and row.mean_probability == pytest.approx(chance.mean(), abs=1e-6)
        ap, hits, last = 0.0, test["label"].sum(), 0
        for p in sorted(set(chance.round(9)), reverse=True):
            above = chance.round(9) >= p
            ap += (test["label"][above].sum() - last) / hits * test["label"][above].mean()
            last = test["label"][above].sum()
        assert row.average_precision == pytest.approx(ap, abs=1e-6)


def test_next_season_ranks_all_undecided_contracts(spark, sf001):
    scores = seasons.next_cycle_scores(spark, sf001).toPandas().sort_values("rank")
    contracts = seasons.next_season_contracts(Snapshot(spark, sf001).tables)
    assert set(scores["contract_no"]) == {r.contract_no for r in contracts.where("label is null").select("contract_no").collect()}
    assert list(scores["rank"]) == list(range(1, len(scores) + 1)) and scores["probability"].is_monotonic_decreasing
    assert (scores["predicted"] == (scores["probability"] >= 0.5)).all() and scores["probability"].between(0, 1).all()
