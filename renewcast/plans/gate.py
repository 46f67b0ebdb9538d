"""Jobs over the gate log and the call log: cleaning, matching, usage and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from renewcast.operators import usage as U
from renewcast.operators import visits as V
from renewcast.operators.bins import fixed_bins as fixed_bins_op
from renewcast.plans.context import Snapshot
from renewcast.plans.sql_common import (CLEAN_CONTRACTS_CTE, CLEAN_VISITS_CTE, FIRST_MATCH_CTE, LABELLED_CTE,
                                        PROFILE_CTE, RECENT_BAND_EXPR, SHORT_VISITS_CTE, USAGE_CTE)
from renewcast.session import persist
from renewcast.sources import ExportTables
from renewcast.sources.sinks import publish

_CLEAN = V.CLEAN_VISIT_COLUMNS


def filter_short_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits whose stay read from the clock strings is at least 15 minutes."""
    t = ExportTables(spark, data_dir)
    return V.filter_short_visits(t.visits).select(*_CLEAN, "stay_minutes")


def fill_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept visits with missing memberships filled from the customer's last known one."""
    t = ExportTables(spark, data_dir)
    return V.fill_membership(V.filter_short_visits(t.visits)).select(*_CLEAN)


def filter_member_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled visits of paying memberships only."""
    t = ExportTables(spark, data_dir)
    return V.filter_member_visits(V.fill_membership(V.filter_short_visits(t.visits))).select(*_CLEAN)


def repair_sentinel_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member visits with missed exits replaced by entry + mean stay."""
    t = ExportTables(spark, data_dir)
    members = V.filter_member_visits(V.fill_membership(V.filter_short_visits(t.visits)))
    return V.repair_sentinel_exits(members).select(*_CLEAN)


def clean_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned gate log, written and read back."""
    return publish(Snapshot(spark, data_dir).clean_visits, "clean_visits")


def visit_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per customer and month with the share held by the busiest keys, to size salting.

    ``busiest_share`` sums over the different visit counts, of which n rows can have at most
    sqrt(2n), never over the keys themselves.
    """
    visits = ExportTables(spark, data_dir).visits
    keys = persist(visits.groupBy("customer_id", F.trunc(F.to_date("entry_ts"), "month").alias("month"))
                   .agg(F.count(F.lit(1)).alias("visits")))
    held = keys.groupBy("visits").agg(F.sum("visits").alias("_held"))
    busier = Window.orderBy(F.col("visits").desc()).rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shares = held.select("visits", F.sum("_held").over(everything).alias("_all"),
                         F.sum("_held").over(busier).alias("_busier"))
    return keys.join(shares, "visits").select(
        "customer_id", "month", "visits", (F.col("visits") / F.col("_all")).alias("share"),
        (F.col("_busier") / F.col("_all")).alias("busiest_share"))


def dedupe_gate_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct gate visit with its earliest file and number of copies."""
    return V.dedupe_gate_visits(ExportTables(spark, data_dir).visits)


def assign_visits_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean visits with the earliest-starting covering clean contract; uncovered visits dropped."""
    return Snapshot(spark, data_dir).first_matched_visits.select(*_CLEAN, "contract_no")


def assign_calls_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every call with its earliest-starting covering clean contract, or NULL."""
    return Snapshot(spark, data_dir).assigned_calls.select(
        "customer_id", "call_ts", "agent", "source_file", "contract_no")


def call_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per clean contract."""
    return Snapshot(spark, data_dir).calls.select("contract_no", "call_count")


def usage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All visits and last-30-day visits per clean contract (every covering contract counts a visit)."""
    return Snapshot(spark, data_dir).usage.select("contract_no", "total_visits", "recent_visits")


def utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall and recent usage percentages per clean contract."""
    return Snapshot(spark, data_dir).utilization.select("contract_no", "usage_pct", "recent_usage_pct")


def visit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contract mean clock times, stay and time band over first-match visits."""
    return Snapshot(spark, data_dir).profile


def shadowed_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts with usage but no profile; the feature build drops them."""
    return U.shadowed_contracts(Snapshot(spark, data_dir).visit_facts)


def contract_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage, call and profile facts per contract, inactive ones filled, shadowed ones dropped."""
    s = Snapshot(spark, data_dir)
    return s.activity.select("contract_no", "total_visits", "recent_visits", "usage_pct", "recent_usage_pct",
                             "call_count", "avg_visit_minutes", "time_band")


def fixed_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent usage percentage banded by the fixed edges 0, 1, 30, 100."""
    s = Snapshot(spark, data_dir)
    return fixed_bins_op(s.utilization, "recent_usage_pct").select(
        "contract_no", "recent_usage_pct", "recent_usage_pct_range")


def renewal_rate_by_plan_and_recent_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renewal rate by plan and recent-usage band over labelled clean contracts."""
    s = Snapshot(spark, data_dir)
    banded = fixed_bins_op(s.utilization, "recent_usage_pct").select("contract_no", "recent_usage_pct_range")
    labelled = s.known_labels.select("contract_no", "plan", "label")
    return (labelled.join(banded, "contract_no", "left")
            .groupBy("plan", "recent_usage_pct_range")
            .agg(F.count(F.lit(1)).alias("contracts"), F.sum("label").cast("long").alias("renewed"))
            .withColumn("renewal_rate", F.col("renewed") / F.col("contracts")))


# Reference SQL (DuckDB) restating the jobs above over the raw exports.

FILTER_SHORT_VISITS_SQL = f"""
WITH {SHORT_VISITS_CTE}
SELECT customer_id, membership, entry_ts, exit_ts, source_file, stay_minutes FROM short_kept"""

CLEAN_VISITS_SQL = f"""
WITH {CLEAN_VISITS_CTE}
SELECT * FROM clean_visits"""

DEDUPE_GATE_VISITS_SQL = """
SELECT customer_id, membership, entry_ts, exit_ts, entry_clock, exit_clock, venue, entry_device,
       late_exit_minutes, min(source_file) AS first_file, count(*) AS copies
FROM visits
GROUP BY ALL"""

USAGE_COUNTS_SQL = f"""
WITH {USAGE_CTE}
SELECT contract_no, total_visits, recent_visits FROM usage"""

UTILIZATION_SQL = f"""
WITH {USAGE_CTE}
SELECT contract_no, usage_pct, recent_usage_pct FROM utilization"""

FIXED_BINS_SQL = f"""
WITH {USAGE_CTE}
SELECT contract_no, recent_usage_pct, {RECENT_BAND_EXPR} AS recent_usage_pct_range FROM utilization"""

RENEWAL_RATE_BY_PLAN_AND_RECENT_USAGE_SQL = f"""
WITH {USAGE_CTE}, {LABELLED_CTE.replace(CLEAN_CONTRACTS_CTE + ",", "", 1)}
SELECT l.plan, {RECENT_BAND_EXPR} AS recent_usage_pct_range,
       count(*) AS contracts, sum(l.label) AS renewed, sum(l.label) / count(*) AS renewal_rate
FROM labelled l JOIN utilization u ON l.contract_no = u.contract_no
WHERE l.label IS NOT NULL
GROUP BY ALL"""

ASSIGN_CALLS_FIRST_MATCH_SQL = f"""
WITH {CLEAN_CONTRACTS_CTE},
calls AS (SELECT row_number() OVER () AS call_row, * FROM activities),
matched AS (
  SELECT k.call_row, arg_min(c.contract_no, (c.start_ts, c.contract_no)) AS contract_no
  FROM calls k JOIN clean c ON k.customer_id = c.customer_id AND k.call_ts BETWEEN c.start_ts AND c.end_ts
  GROUP BY k.call_row)
SELECT k.customer_id, k.call_ts, k.agent, k.source_file, m.contract_no
FROM calls k LEFT JOIN matched m ON k.call_row = m.call_row"""

CALL_COUNTS_SQL = f"""
WITH {CLEAN_CONTRACTS_CTE},
calls AS (SELECT row_number() OVER () AS call_row, * FROM activities),
matched AS (
  SELECT k.call_row, arg_min(c.contract_no, (c.start_ts, c.contract_no)) AS contract_no
  FROM calls k JOIN clean c ON k.customer_id = c.customer_id AND k.call_ts BETWEEN c.start_ts AND c.end_ts
  GROUP BY k.call_row)
SELECT c.contract_no, count(m.call_row) AS call_count
FROM clean c LEFT JOIN matched m ON c.contract_no = m.contract_no GROUP BY c.contract_no"""

ASSIGN_VISITS_FIRST_MATCH_SQL = f"""
WITH {FIRST_MATCH_CTE}
SELECT customer_id, membership, entry_ts, exit_ts, source_file, contract_no FROM first_matched"""

VISIT_PROFILE_SQL = f"""
WITH {PROFILE_CTE}
SELECT * FROM profile"""

SHADOWED_CONTRACTS_SQL = f"""
WITH {PROFILE_CTE},
usage AS (
  SELECT c.contract_no, count(v.entry_ts) AS total_visits
  FROM clean c LEFT JOIN clean_visits v ON v.customer_id = c.customer_id AND v.entry_ts BETWEEN c.start_ts AND c.end_ts
  GROUP BY c.contract_no)
SELECT contract_no, total_visits FROM usage
WHERE total_visits > 0 AND contract_no NOT IN (SELECT contract_no FROM profile)"""

CONTRACT_ACTIVITY_SQL = f"""
WITH {USAGE_CTE},
vrow AS (SELECT row_number() OVER () AS vid, * FROM clean_visits),
fm AS (
  SELECT v.vid, arg_min(c.contract_no, (c.start_ts, c.contract_no)) AS contract_no
  FROM vrow v JOIN clean c ON v.customer_id = c.customer_id AND v.entry_ts BETWEEN c.start_ts AND c.end_ts
  GROUP BY v.vid),
first_matched AS (SELECT v.* EXCLUDE (vid), fm.contract_no FROM vrow v JOIN fm ON v.vid = fm.vid),
prof AS (
  SELECT contract_no, avg(date_diff('microsecond', entry_ts, exit_ts) / 60000000.0) AS avg_visit_minutes,
         CAST(sum(hour(entry_ts) * 60 + minute(entry_ts) + hour(exit_ts) * 60 + minute(exit_ts))
              // (count(hour(entry_ts) * 60 + minute(entry_ts) + hour(exit_ts) * 60 + minute(exit_ts)) * 120)
              AS DOUBLE) AS m
  FROM first_matched GROUP BY contract_no),
band AS (
  SELECT contract_no, avg_visit_minutes,
         CASE WHEN floor(m) >= 6 AND floor(m) < 11 THEN '6-11' WHEN floor(m) >= 11 AND floor(m) < 15 THEN '11-15'
              WHEN floor(m) >= 15 AND floor(m) < 19 THEN '15-19' WHEN floor(m) >= 19 AND floor(m) < 23 THEN '19-23'
              ELSE 'Outside Defined Intervals' END AS time_band
  FROM prof),
calls AS (SELECT row_number() OVER () AS call_row, * FROM activities),
cm AS (
  SELECT k.call_row, arg_min(c.contract_no, (c.start_ts, c.contract_no)) AS contract_no
  FROM calls k JOIN clean c ON k.customer_id = c.customer_id AND k.call_ts BETWEEN c.start_ts AND c.end_ts
  GROUP BY k.call_row),
call_counts AS (SELECT contract_no, count(*) AS call_count FROM cm GROUP BY contract_no)
SELECT u.contract_no, u.total_visits, u.recent_visits, u.usage_pct, u.recent_usage_pct,
       coalesce(k.call_count, 0) AS call_count,
       CASE WHEN u.total_visits = 0 AND b.contract_no IS NULL THEN 0.0 ELSE b.avg_visit_minutes END AS avg_visit_minutes,
       CASE WHEN u.total_visits = 0 AND b.contract_no IS NULL THEN '0' ELSE b.time_band END AS time_band
FROM utilization u LEFT JOIN band b ON u.contract_no = b.contract_no
LEFT JOIN call_counts k ON u.contract_no = k.contract_no
WHERE NOT (u.total_visits > 0 AND b.contract_no IS NULL)"""

VISIT_SKEW_REPORT_SQL = """
WITH keys AS (
  SELECT customer_id, CAST(date_trunc('month', entry_ts) AS DATE) AS month, count(*) AS visits
  FROM visits GROUP BY ALL)
SELECT *, visits / sum(visits) OVER () AS share,
       sum(visits) OVER (ORDER BY visits DESC RANGE UNBOUNDED PRECEDING) / sum(visits) OVER () AS busiest_share
FROM keys"""

FILL_MEMBERSHIP_SQL = f"""
WITH {CLEAN_VISITS_CTE}
SELECT customer_id, membership, entry_ts, exit_ts, source_file FROM filled"""

FILTER_MEMBER_VISITS_SQL = f"""
WITH {CLEAN_VISITS_CTE}
SELECT customer_id, membership, entry_ts, exit_ts, source_file FROM members"""

REPAIR_SENTINEL_EXITS_SQL = CLEAN_VISITS_SQL
