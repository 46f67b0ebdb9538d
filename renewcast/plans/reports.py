"""Reports for the people who run the outreach and watch over the model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewcast.operators.metrics import level_drift
from renewcast.plans.context import Snapshot
from renewcast.plans.gate import ASSIGN_CALLS_FIRST_MATCH_SQL
from renewcast.plans.contracts import LABEL_RENEWALS_SQL
from renewcast.plans.point_in_time import BINNED, contract_features

DRIFT_FEATURES = ["plan", "member_kind", "contract_type", "gender", "lead_source", "time_band",
                  *[f"{c}_range" for c in (*BINNED, "recent_usage_pct")]]


def agent_renewal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agent the calls, the contracts called and how they ended; a row without agent has the uncalled contracts."""
    s = Snapshot(spark, data_dir)
    counts = s.assigned_calls.groupBy("agent", "contract_no").agg(F.count(F.lit(1)).alias("calls"))
    labels = s.labelled.select("contract_no", "label")
    uncalled = labels.join(counts.where(F.col("contract_no").isNotNull()), "contract_no", "left_anti")
    called = counts.join(labels, "contract_no", "left")

    def outcome(of: DataFrame, *keys: str, calls) -> DataFrame:
        ended = of.groupBy(*keys).agg(calls.cast("long").alias("calls"), F.count("contract_no").alias("contracts"),
                                      F.count("label").alias("decided"), F.coalesce(F.sum("label"), F.lit(0)).cast("long").alias("renewed"))
        return ended.withColumn("renewal_rate", F.try_divide("renewed", "decided"))

    nobody = outcome(uncalled, calls=F.lit(0)).withColumn("agent", F.lit(None).cast("string"))
    return outcome(called, "agent", calls=F.sum("calls")).unionByName(nobody)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level shares of every feature among the training contracts and the pending ones, and how far they differ."""
    pending = Snapshot(spark, data_dir).pending.select("contract_no", F.lit(True).alias("_pending"))
    rows = contract_features(spark, data_dir).join(pending, "contract_no", "left")
    group = F.when(F.col("_pending"), "pending").otherwise(F.col("split"))
    return (level_drift(rows.withColumn("_group", group), "_group", DRIFT_FEATURES, "train", "pending")
            .withColumnsRenamed({"before_share": "train_share", "after_share": "pending_share"}))


# Reference SQL (DuckDB) restating the agent report over the raw exports.

AGENT_RENEWAL_REPORT_SQL = f"""
WITH calls AS ({ASSIGN_CALLS_FIRST_MATCH_SQL}), labels AS ({LABEL_RENEWALS_SQL}),
called AS (SELECT DISTINCT agent, contract_no FROM calls WHERE contract_no IS NOT NULL),
agents AS (SELECT agent, count(*) AS calls FROM calls GROUP BY agent),
ended AS (SELECT agent, count(*) AS contracts, count(label) AS decided, coalesce(sum(label), 0) AS renewed
          FROM called JOIN labels USING (contract_no) GROUP BY agent),
rows AS (
  SELECT agent, calls, coalesce(contracts, 0) AS contracts, coalesce(decided, 0) AS decided, coalesce(renewed, 0) AS renewed
  FROM agents LEFT JOIN ended USING (agent)
  UNION ALL
  SELECT NULL, 0, count(*), count(label), coalesce(sum(label), 0) FROM labels
  WHERE contract_no NOT IN (SELECT contract_no FROM called))
SELECT agent, calls, contracts, decided, renewed, renewed / nullif(decided, 0) AS renewal_rate FROM rows"""
