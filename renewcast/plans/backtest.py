"""Jobs that check predictions against the later contract export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from renewcast.operators import backtest as BT
from renewcast.plans.context import DEFAULT_CUTOFF, Snapshot
from renewcast.plans.scoring import SCORED_CTE, scored_pending
from renewcast.plans.sql_common import WHITE_SPACE
from renewcast.session import cut_lineage
from renewcast.sources import ExportTables
from renewcast.sources.sinks import publish


def parse_recent_contract_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The later export with day-first dates parsed leniently."""
    t = ExportTables(spark, data_dir)
    return BT.parse_recent_dates(t.recent_contracts).select("contract_no", "customer_id", "contract_type",
                                                            "start_ts", "end_ts")


def _confirmed(s: Snapshot, scored: DataFrame) -> DataFrame:
    return BT.confirmed_renewals(scored, s.tables.recent_contracts, s.cutoff)


def confirmed_renewals(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Scored customers whose latest later contract is a renewal or update ending after the cutoff."""
    s = Snapshot(spark, data_dir, cutoff)
    return _confirmed(s, scored_pending(s))


def comparison(s: Snapshot) -> DataFrame:
    scored = cut_lineage(scored_pending(s).select("contract_no", "customer_id", "predicted"))
    return BT.compare_predictions(scored, _confirmed(s, scored)).select(
        "contract_no", "customer_id", "predicted", "renewed", "correct")


def compare_predictions(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF,
                        output_dir: str | None = None) -> DataFrame:
    """Each scored contract with the real outcome; the comparison table is written and read back."""
    return publish(comparison(Snapshot(spark, data_dir, cutoff)), "comparison", output_dir)


def backtest_summary(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Scored contracts, confirmed renewals, correct predictions and accuracy."""
    return BT.backtest_summary(comparison(Snapshot(spark, data_dir, cutoff)))


def merge_recent_contracts(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The contract table with the later export upserted by number; written and read back."""
    t = ExportTables(spark, data_dir)
    return publish(BT.merge_recent_contracts(t.contracts, t.recent_contracts), "merged_contracts", output_dir)


# Reference SQL (DuckDB) restating the jobs above over the raw exports.

def _day_first(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}, {WHITE_SPACE}), '[0-9]{{1,2}}[./][0-9]{{1,2}}[./][0-9]{{4}}') "
            f"THEN try_strptime(replace(trim({c}, {WHITE_SPACE}), '/', '.'), '%d.%m.%Y') END")


PARSE_RECENT_CONTRACT_DATES_SQL = f"""
SELECT contract_no, customer_id, contract_type,
       CAST({_day_first('start_date')} AS TIMESTAMP) AS start_ts,
       CAST({_day_first('end_date')} AS TIMESTAMP) AS end_ts
FROM recent_contracts"""

MERGE_RECENT_CONTRACTS_SQL = f"""
WITH r AS (SELECT contract_no, customer_id, plan, contract_type, status,
                  CAST({_day_first('start_date')} AS TIMESTAMP) AS start_ts,
                  CAST({_day_first('end_date')} AS TIMESTAMP) AS end_ts FROM recent_contracts)
SELECT coalesce(r.contract_no, m.contract_no) AS contract_no,
       CASE WHEN r.contract_no IS NOT NULL THEN r.customer_id ELSE m.customer_id END AS customer_id,
       CASE WHEN r.contract_no IS NOT NULL THEN r.plan ELSE m.plan END AS plan,
       CASE WHEN r.contract_no IS NOT NULL THEN r.contract_type ELSE m.contract_type END AS contract_type,
       CASE WHEN r.contract_no IS NOT NULL THEN r.status ELSE m.status END AS status,
       CASE WHEN r.contract_no IS NOT NULL THEN r.start_ts ELSE m.start_ts END AS start_ts,
       CASE WHEN r.contract_no IS NOT NULL THEN r.end_ts ELSE m.end_ts END AS end_ts,
       CASE WHEN r.contract_no IS NOT NULL THEN 'recent' ELSE 'main' END AS origin
FROM contracts m FULL OUTER JOIN r ON m.contract_no = r.contract_no"""

_LATEST_LATER = f"""
parsed AS (SELECT contract_no, customer_id, contract_type,
                  CAST({_day_first('end_date')} AS TIMESTAMP) AS end_ts FROM recent_contracts),
latest AS (
  SELECT customer_id, arg_max(contract_no, (end_ts IS NOT NULL, end_ts, contract_no)) AS contract_no,
         arg_max(contract_type, (end_ts IS NOT NULL, end_ts, contract_no)) AS contract_type,
         arg_max(end_ts, (end_ts IS NOT NULL, end_ts, contract_no)) AS end_ts
  FROM parsed WHERE customer_id IS NOT NULL GROUP BY customer_id)"""

LATEST_CONTRACT_PER_CUSTOMER_SQL = f"""
WITH {_LATEST_LATER}
SELECT customer_id, contract_no, contract_type, end_ts FROM latest"""

_CONFIRMED = SCORED_CTE + f""",
pending AS (SELECT * FROM classed WHERE label IS NULL AND end_ts <= TIMESTAMP '2025-01-01 00:00:00'),
parsed AS (SELECT contract_no, customer_id, contract_type,
                  CAST({_day_first('end_date')} AS TIMESTAMP) AS end_ts FROM recent_contracts
           WHERE customer_id IN (SELECT customer_id FROM pending)),
latest AS (
  SELECT customer_id, arg_max(contract_type, (end_ts IS NOT NULL, end_ts, contract_no)) AS contract_type,
         arg_max(end_ts, (end_ts IS NOT NULL, end_ts, contract_no)) AS end_ts
  FROM parsed WHERE customer_id IS NOT NULL GROUP BY customer_id),
confirmed AS (SELECT customer_id, end_ts FROM latest
              WHERE end_ts > TIMESTAMP '2025-01-01 00:00:00' AND lower(contract_type) IN ('renewal', 'update')),
comparison AS (
  SELECT p.contract_no, p.customer_id, p.predicted,
         CAST(p.customer_id IN (SELECT customer_id FROM confirmed) AS INTEGER) AS renewed
  FROM pending p)"""

CONFIRMED_RENEWALS_SQL = f"""
WITH {_CONFIRMED}
SELECT customer_id, end_ts FROM confirmed"""

COMPARE_PREDICTIONS_SQL = f"""
WITH {_CONFIRMED}
SELECT contract_no, customer_id, predicted, coalesce(renewed, 0) AS renewed,
       CAST(predicted = coalesce(renewed, 0) AS INTEGER) AS correct FROM comparison"""

BACKTEST_SUMMARY_SQL = f"""
WITH {_CONFIRMED}
SELECT count(*) AS scored, coalesce(sum(coalesce(renewed, 0)), 0) AS renewed,
       coalesce(sum(CAST(predicted = coalesce(renewed, 0) AS INTEGER)), 0) AS correct,
       coalesce(sum(CAST(predicted = coalesce(renewed, 0) AS INTEGER)) / nullif(count(*), 0), 0) AS accuracy
FROM comparison"""
