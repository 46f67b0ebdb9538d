"""Drift of feature levels between two groups of contracts."""

import math

import pytest
from renewcast.plans import reports


def test_shares_add_up_and_no_drift_is_negative(spark, sf001):
    found = reports.feature_drift(spark, sf001).toPandas()
    sums = found.groupby("feature")[["train_share", "pending_share", "level_drift"]].sum()
    assert set(sums.index) == set(reports.DRIFT_FEATURES)
    assert sums["train_share"].to_numpy() == pytest.approx(1) and sums["pending_share"].to_numpy() == pytest.approx(1)
    assert (found["level_drift"] >= 0).all()
    assert sums["level_drift"].to_dict() == pytest.approx(found.groupby("feature")["feature_drift"].max().to_dict())
