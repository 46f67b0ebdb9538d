"""Jobs over the price grid and contract prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewcast.operators import pricing as P
from renewcast.plans.context import Snapshot
from renewcast.plans.contracts import LABEL_RENEWALS_SQL
from renewcast.plans.sql_common import CLEAN_CONTRACTS_CTE, ENTITLED_DAYS_EXPR, WHITE_SPACE
from renewcast.sources import ExportTables


def unpivot_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw yearly grid as one row per year and month with a value."""
    return P.unpivot_price_index(ExportTables(spark, data_dir).price_index)


def latest_index_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """The value of the latest month with one."""
    return P.latest_index_value(P.unpivot_price_index(ExportTables(spark, data_dir).price_index))


def inflation_adjusted_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean contract's amount in prices of the latest index month."""
    s = Snapshot(spark, data_dir)
    return P.adjust_for_inflation(s.clean_contracts, s.price_index).select("contract_no", "amount", "adjusted_amount")


def unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inflation-adjusted price per entitled day."""
    return Snapshot(spark, data_dir).priced.select("contract_no", "unit_price")


def household_price_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The primary member's daily price shared evenly across the household."""
    s = Snapshot(spark, data_dir)
    return P.household_price_split(s.priced).select("contract_no", "household_root", "household_size",
                                                      "household_price")


# Reference SQL (DuckDB) restating the jobs above over the raw exports.

PRICE_INDEX_CTE = f"""
grid AS (SELECT CAST(trim(year, {WHITE_SPACE}) AS INTEGER) AS year, * EXCLUDE (year, extra)
         FROM price_index WHERE regexp_full_match(trim(year, {WHITE_SPACE}), '[0-9]{{1,4}}')),
idx AS (
  SELECT year, CAST(substr(m, 2) AS INTEGER) AS month, index_value
  FROM (UNPIVOT grid ON m01, m02, m03, m04, m05, m06, m07, m08, m09, m10, m11, m12
        INTO NAME m VALUE index_value)
  WHERE index_value IS NOT NULL),
latest AS (SELECT arg_max(index_value, year * 100 + month) AS latest_value FROM idx)"""

UNPIVOT_PRICE_INDEX_SQL = f"""
WITH {PRICE_INDEX_CTE}
SELECT year, month, index_value FROM idx"""

LATEST_INDEX_VALUE_SQL = f"""
WITH {PRICE_INDEX_CTE}
SELECT year, month, index_value FROM idx ORDER BY year DESC, month DESC LIMIT 1"""

ADJUSTED_CTE = CLEAN_CONTRACTS_CTE + "," + PRICE_INDEX_CTE + """,
adjusted AS (
  SELECT c.*, CASE WHEN c.start_ts IS NOT NULL AND c.amount <> 0 AND i.index_value IS NOT NULL
                        AND i.index_value <> 0
                   THEN c.amount * l.latest_value / i.index_value ELSE c.amount END AS adjusted_amount
  FROM clean c LEFT JOIN idx i ON i.year = year(c.start_ts) AND i.month = month(c.start_ts)
  CROSS JOIN latest l),
priced AS (
  SELECT *, CASE WHEN start_ts IS NOT NULL AND end_ts IS NOT NULL AND adjusted_amount IS NOT NULL
                      AND adjusted_amount <> 0 AND (""" + ENTITLED_DAYS_EXPR + """) > 0
                 THEN adjusted_amount / (""" + ENTITLED_DAYS_EXPR + """) END AS unit_price
  FROM adjusted)"""

INFLATION_ADJUSTED_AMOUNT_SQL = f"""
WITH {ADJUSTED_CTE}
SELECT contract_no, amount, adjusted_amount FROM adjusted"""

UNIT_PRICE_SQL = f"""
WITH {ADJUSTED_CTE}
SELECT contract_no, unit_price FROM priced"""

HOUSEHOLD_PRICE_SPLIT_SQL = f"""
WITH {ADJUSTED_CTE},
rooted AS (SELECT *, split_part(contract_no, '-', 1) AS household_root FROM priced),
households AS (
  SELECT household_root, count(*) AS household_size,
         bool_or(coalesce(member_kind = 'primary', false)) AS has_primary,
         arg_min(unit_price, (start_ts IS NULL, start_ts, contract_no))
           FILTER (WHERE member_kind = 'primary') AS primary_price
  FROM rooted GROUP BY household_root)
SELECT r.contract_no, r.household_root, h.household_size,
       CASE WHEN h.has_primary THEN h.primary_price / h.household_size ELSE r.unit_price END AS household_price
FROM rooted r JOIN households h ON r.household_root = h.household_root"""


def household_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per household: size, whether a primary member is present, the shared daily price (NULL without one), how many
    of its contracts are labelled and their renewal rate."""
    s = Snapshot(spark, data_dir)
    shared = P.household_price_split(s.priced.join(s.labelled.select("contract_no", "label"), "contract_no"))
    return shared.groupBy("household_root").agg(
        F.first("household_size").alias("household_size"),
        F.coalesce(F.bool_or(F.col("member_kind") == "primary"), F.lit(False)).alias("has_primary"),
        F.max(F.when(F.col("member_kind") == "primary", F.col("household_price"))).alias("household_price"),
        F.count("label").alias("labelled"),
        F.avg("label").alias("renewal_rate"))


HOUSEHOLD_SUMMARY_SQL = f"""
WITH {ADJUSTED_CTE},
rooted AS (SELECT *, split_part(contract_no, '-', 1) AS household_root FROM priced),
households AS (
  SELECT household_root, count(*) AS household_size,
         bool_or(coalesce(member_kind = 'primary', false)) AS has_primary,
         arg_min(unit_price, (start_ts IS NULL, start_ts, contract_no))
           FILTER (WHERE member_kind = 'primary') AS primary_price
  FROM rooted GROUP BY household_root),
labels AS (SELECT * FROM ({LABEL_RENEWALS_SQL}))
SELECT h.household_root, h.household_size, h.has_primary,
       max(CASE WHEN h.has_primary THEN h.primary_price / h.household_size END) AS household_price,
       count(l.label) AS labelled, avg(l.label) AS renewal_rate
FROM rooted r JOIN households h ON r.household_root = h.household_root
LEFT JOIN labels l ON l.contract_no = r.contract_no
GROUP BY h.household_root, h.household_size, h.has_primary"""
