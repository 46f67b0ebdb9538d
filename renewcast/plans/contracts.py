"""Jobs over the contract export: cleaning, labels, ages, marital status, history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from renewcast import schemas
from renewcast.functions import entitled_days as entitled_days_expr
from renewcast.functions import household_root as household_root_expr
from renewcast.operators import contracts as C
from renewcast.operators.columns import merge_variants
from renewcast.plans.context import DEFAULT_CUTOFF, Snapshot
from renewcast.plans.sql_common import (CLEAN_CONTRACTS_CTE, CONTRACT_AGES_CTE, ENTITLED_DAYS_EXPR, LABELLED_CTE,
                                        WHITE_SPACE)
from renewcast.sources import ExportTables, read_folder
from renewcast.sources.sinks import publish


# Headers that exports use for a column, beside its own name.
HEADER_VARIANTS = {"customer_code": "customer_id"}


def join_contract_exports(spark: SparkSession, folder: str, customers: DataFrame, cancellations: DataFrame) -> DataFrame:
    """A folder of contract exports with differing headers as one clean contract table, written and read back.

    Every row carries the name of its file.  A column that a file lacks is NULL.  A contract
    that stands in several files, or whose customer is listed twice, has one row.
    """
    types = {f.name: f.dataType for f in schemas.CONTRACTS.fields}
    schema = StructType(schemas.CONTRACTS.fields + [StructField(v, types[c]) for v, c in HEADER_VARIANTS.items()])
    rows = C.dedupe_by_key(merge_variants(read_folder(spark, folder, schema), HEADER_VARIANTS))
    clean = C.clean_contracts(rows, cancellations)
    return publish(C.enrich_contracts(clean, customers).select(
        *C.CONTRACT_CORE, "birth_ts", "gender", "lead_source", "marital_status", "city", "registered_ts", "source_file"),
        "contracts")


def cohort_retention(spark: SparkSession, data_dir: str, last_month: str = "2024-09-01") -> DataFrame:
    """Of the customers who joined in a month, the share still under contract in each later month.

    Overlapping contracts count once, and a customer may leave and return.
    """
    dated = Snapshot(spark, data_dir).clean_contracts.where("customer_id is not null and start_ts <= end_ts")
    last = F.lit(last_month).cast("date")
    month = F.expr("interval 1 month")
    first, final = (F.trunc(F.to_date(c), "month") for c in ("start_ts", "end_ts"))
    covered = (dated.select("customer_id", first.alias("first"), F.least(final, last).alias("final")).where("first <= final")
               .select("customer_id", F.explode(F.sequence("first", "final", month)).alias("month")).distinct())
    joined = covered.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = joined.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.select("cohort_month", "cohort_size", F.posexplode(F.sequence("cohort_month", last, month)).alias("months_since", "month"))
    retained = covered.join(joined, "customer_id").groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("retained"))
    return (grid.join(retained, ["cohort_month", "month"], "left").fillna(0, ["retained"])
            .select("cohort_month", "months_since", "cohort_size", "retained",
                    (F.col("retained") / F.col("cohort_size")).alias("retention_rate")))


COHORT_RETENTION_SQL = f"""
WITH {CLEAN_CONTRACTS_CTE},
dated AS (SELECT * FROM clean WHERE customer_id IS NOT NULL AND start_ts <= end_ts),
joined AS (SELECT customer_id, date_trunc('month', min(start_ts)) AS cohort FROM dated GROUP BY ALL),
months AS (SELECT unnest(generate_series(TIMESTAMP '1900-01-01', TIMESTAMP '2024-09-01', INTERVAL 1 MONTH)) AS month),
held AS (
  SELECT j.cohort, m.month, count(DISTINCT d.customer_id) AS retained
  FROM joined j JOIN dated d USING (customer_id)
  JOIN months m ON d.start_ts < m.month + INTERVAL 1 MONTH AND d.end_ts >= m.month GROUP BY ALL),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM joined GROUP BY ALL)
SELECT CAST(s.cohort AS DATE) AS cohort_month, date_diff('month', s.cohort, m.month) AS months_since, cohort_size,
       coalesce(retained, 0) AS retained, coalesce(retained, 0) / cohort_size AS retention_rate
FROM sizes s JOIN months m ON m.month >= s.cohort LEFT JOIN held h ON h.cohort = s.cohort AND h.month = m.month"""


def exclude_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts that are not staff contracts (a missing plan is kept)."""
    t = ExportTables(spark, data_dir)
    return C.exclude_staff(t.contracts).select("contract_no", "customer_id", "plan")


def drop_erroneous_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts not marked as entered by mistake."""
    t = ExportTables(spark, data_dir)
    return C.drop_erroneous_contracts(t.contracts, t.cancellations).select("contract_no", "customer_id")


def clean_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff and erroneous contracts removed; the population every later stage uses."""
    return Snapshot(spark, data_dir).clean_contracts.select(*C.CONTRACT_CORE)


def label_renewals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renewed (1), not renewed (0) or undecided (NULL) per clean contract."""
    return Snapshot(spark, data_dir).labelled.select("contract_no", "customer_id", "start_ts", "label")


def contract_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age at sale per clean contract, imputed and adjusted as the feature build does."""
    t = ExportTables(spark, data_dir)
    return C.contract_ages(t.contracts, t.cancellations).select("contract_no", "age")


def marital_status_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marital status per clean contract from the customer record and the contract number."""
    s = Snapshot(spark, data_dir)
    return (C.marital_status_rules(s.clean_contracts, s.tables.customers)
            .select("contract_no", "customer_id", "marital_status"))


def renewal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer's renewal percentage and count over all labelled contracts."""
    s = Snapshot(spark, data_dir)
    return C.renewal_history(s.labelled).select("contract_no", "renewal_pct", "renewal_count")


def renewal_history_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leak-free renewal history over the customer's strictly earlier contracts."""
    s = Snapshot(spark, data_dir)
    return C.renewal_history_point_in_time(s.labelled).select("contract_no", "renewal_pct", "renewal_count")


def pending_contracts(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Undecided clean contracts ending by the cutoff."""
    return Snapshot(spark, data_dir, cutoff).pending.select("contract_no", "customer_id", "end_ts")


def entitled_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of entitlement per clean contract: weekdays for five-day plans, else elapsed days."""
    s = Snapshot(spark, data_dir)
    return s.clean_contracts.select("contract_no", "plan",
                                    entitled_days_expr("plan", "start_ts", "end_ts").alias("entitled_days"))


def household_root(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household key of every contract."""
    t = ExportTables(spark, data_dir)
    return t.contracts.select("contract_no", household_root_expr("contract_no").alias("household_root"))


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row weights ``n / (2 x class count)`` over labelled clean contracts."""
    from renewcast.operators.features import balanced_weights as weights
    s = Snapshot(spark, data_dir)
    return weights(s.known_labels, "label").select("contract_no", "label", "weight")


def latest_contract_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's contract with the latest end in the later export."""
    from renewcast.operators.backtest import parse_recent_dates
    t = ExportTables(spark, data_dir)
    parsed = parse_recent_dates(t.recent_contracts).select("customer_id", "contract_no", "contract_type", "end_ts")
    return C.latest_per_key(parsed, "customer_id", "end_ts").select(
        "customer_id", "contract_no", "contract_type", "end_ts")


# Reference SQL (DuckDB) restating the jobs above over the raw exports.

EXCLUDE_STAFF_SQL = """
SELECT contract_no, customer_id, plan FROM contracts WHERE plan IS DISTINCT FROM 'staff'"""

DROP_ERRONEOUS_CONTRACTS_SQL = f"""
SELECT contract_no, customer_id FROM contracts c
WHERE NOT EXISTS (SELECT 1 FROM cancellations x WHERE x.contract_no = c.contract_no
                  AND trim(x.cancel_reason, {WHITE_SPACE}) = 'erroneous')"""

CLEAN_CONTRACTS_SQL = f"""
WITH {CLEAN_CONTRACTS_CTE}
SELECT contract_no, customer_id, plan, member_kind, contract_type, status, sale_ts, start_ts, end_ts, amount
FROM clean"""

LABEL_RENEWALS_SQL = f"""
WITH {LABELLED_CTE}
SELECT contract_no, customer_id, start_ts, label FROM labelled"""

PENDING_CONTRACTS_SQL = f"""
WITH {LABELLED_CTE}
SELECT contract_no, customer_id, end_ts FROM labelled
WHERE label IS NULL AND end_ts <= TIMESTAMP '2025-01-01 00:00:00'"""

RENEWAL_HISTORY_SQL = f"""
WITH {LABELLED_CTE},
per_customer AS (SELECT customer_id, avg(label) * 100 AS renewal_pct, coalesce(sum(label), 0) AS renewal_count
                 FROM labelled WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT l.contract_no, p.renewal_pct, CAST(p.renewal_count AS BIGINT) AS renewal_count
FROM labelled l LEFT JOIN per_customer p ON l.customer_id = p.customer_id"""

RENEWAL_HISTORY_POINT_IN_TIME_SQL = f"""
WITH {LABELLED_CTE}
SELECT contract_no,
  CASE WHEN customer_id IS NULL THEN NULL ELSE avg(label) OVER w * 100 END AS renewal_pct,
  CASE WHEN customer_id IS NULL THEN NULL ELSE CAST(coalesce(sum(label) OVER w, 0) AS BIGINT) END AS renewal_count
FROM labelled
WINDOW w AS (PARTITION BY customer_id ORDER BY start_ts ASC NULLS LAST, contract_no
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

ENTITLED_DAYS_SQL = f"""
WITH {CLEAN_CONTRACTS_CTE}
SELECT contract_no, plan, CAST({ENTITLED_DAYS_EXPR} AS BIGINT) AS entitled_days FROM clean"""

HOUSEHOLD_ROOT_SQL = """
SELECT contract_no, split_part(coalesce(contract_no, ''), '-', 1) AS household_root FROM contracts"""

BALANCED_WEIGHTS_SQL = f"""
WITH {LABELLED_CTE},
known AS (SELECT contract_no, label FROM labelled WHERE label IS NOT NULL)
SELECT contract_no, label,
       (SELECT count(*) FROM known) / (2.0 * count(*) OVER (PARTITION BY label)) AS weight
FROM known"""

CONTRACT_AGES_SQL = f"""
WITH {CONTRACT_AGES_CTE}
SELECT contract_no, age FROM ages"""

MARITAL_STATUS_RULES_SQL = f"""
WITH {CLEAN_CONTRACTS_CTE},
latest AS (SELECT customer_id, arg_max_null(marital_status, (registered_ts, marital_status)) AS m
           FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT c.contract_no, c.customer_id,
       CASE WHEN regexp_matches(c.contract_no, '-[0-9]$') THEN 'single'
            WHEN c.member_kind = 'primary' THEN 'married'
            WHEN contains(c.contract_no, '-S') THEN 'married'
            ELSE coalesce(l.m, 'unspecified') END AS marital_status
FROM clean c LEFT JOIN latest l ON c.customer_id = l.customer_id"""
