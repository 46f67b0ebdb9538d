"""The leak-free feature table: bins and levels of the training rows, history of earlier contracts."""

import numpy as np
from compare import assert_same_rows, duck
from pyspark.sql import functions as F
from renewcast.plans import point_in_time as PT
from renewcast.plans.context import Snapshot


def test_features_match_sql(spark, sf001, tmp_path):
    features = PT.contract_features(spark, sf001, str(tmp_path))
    assert_same_rows(features, duck(sf001, PT.CONTRACT_FEATURES_SQL))
    saved = {p.name for p in next(tmp_path.iterdir()).iterdir()}
    assert saved == {"features", "rare_levels", "bin_edges"}


def test_later_labels_change_no_earlier_row(spark, sf0001):
    s = Snapshot(spark, sf0001)
    before = {r.contract_no: r for r in PT.contract_facts(s).collect()}
    flipped = next(r for r in sorted(before.values(), key=lambda r: str(r.contract_no))
                   if r.split == "test" and r.customer_id is not None)
    s = Snapshot(spark, sf0001)
    s.labelled = s.labelled.withColumn(
        "label", F.when(F.col("contract_no") == flipped.contract_no, 1 - F.col("label")).otherwise(F.col("label")))
    for r in PT.contract_facts(s).collect():
        later = r.customer_id == flipped.customer_id and (r.start_ts is None or r.start_ts >= flipped.start_ts)
        assert later or r == before[r.contract_no]
