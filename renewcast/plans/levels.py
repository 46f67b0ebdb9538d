"""Jobs over categorical levels, bins, encodings and splits of the clean contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from renewcast import vocab
from renewcast.operators import bins as B
from renewcast.operators import contracts as C
from renewcast.operators import features as FE
from renewcast.operators import splits as SP
from renewcast.plans.context import Snapshot
from renewcast.plans.sql_common import (BASE_PROFILE_CTE, CLEAN_CONTRACTS_CTE, CONTRACT_AGES_CTE, FEATURE_ORDER,
                                        LABELLED_CTE, LONG_CLEAN_LEVELS, USAGE_CTE)

CATS = list(vocab.CATEGORICAL_FEATURES)


def level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each level of the categorical contract columns."""
    return FE.level_counts(Snapshot(spark, data_dir).clean_contracts, CATS)


def contingency_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level x label counts, margins and expected counts per categorical feature."""
    return FE.contingency_expected(Snapshot(spark, data_dir).labelled, CATS)


def level_target_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and renewal rate per level over labelled clean contracts."""
    return FE.level_target_rates(Snapshot(spark, data_dir).labelled, CATS)


def collapse_rare_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels whose expected count falls below five mapped to 'Others'."""
    return FE.rare_level_map(Snapshot(spark, data_dir).labelled, CATS)


def base_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The base customer: per feature the level nearest the median renewal rate."""
    return FE.base_profile(FE.level_target_rates(Snapshot(spark, data_dir).labelled, CATS))


def first_level_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature's alphabetically first level."""
    return FE.first_level_profile(Snapshot(spark, data_dir).clean_contracts, CATS)


def reference_layout(s: Snapshot, fit_rows: DataFrame | None = None) -> DataFrame:
    """Layout of the one-hot columns without base levels; counts from ``fit_rows`` (default all clean)."""
    rows = s.clean_contracts if fit_rows is None else fit_rows
    base = FE.base_profile(FE.level_target_rates(s.labelled, CATS))
    return FE.encoding_layout(FE.level_counts(rows, CATS), base, CATS)


def reference_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator rows (contract, feature, name, position) of the reference encoding."""
    s = Snapshot(spark, data_dir)
    return FE.encode_rows(s.clean_contracts, reference_layout(s), CATS)


def dummy_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop-first encoding (alphabetically first level as base) with visit counts passed through."""
    s = Snapshot(spark, data_dir)
    layout = FE.encoding_layout(FE.level_counts(s.clean_contracts, CATS),
                                FE.first_level_profile(s.clean_contracts, CATS), CATS)
    rows = FE.encode_rows(s.clean_contracts, layout, CATS)
    return rows.join(s.usage.select("contract_no", "total_visits", "recent_visits"), "contract_no", "left")


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending contracts encoded in the layout fitted on labelled contracts only."""
    s = Snapshot(spark, data_dir)
    layout = reference_layout(s, fit_rows=s.known_labels)
    return FE.encode_rows(s.pending, layout, CATS)


def quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract age in seven equal-frequency ranges (exact quantiles)."""
    s = Snapshot(spark, data_dir)
    ages = C.contract_ages(s.tables.contracts, s.tables.cancellations).select("contract_no", "age")
    return B.quantile_bins(ages, ["age"], q=7).select("contract_no", "age", "age_range")


def quantile_bins_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage percentage in seven equal-frequency ranges from approximate quantiles."""
    s = Snapshot(spark, data_dir)
    usage = s.utilization.select("contract_no", "usage_pct")
    return B.quantile_bins(usage, ["usage_pct"], q=7, approx=True, accuracy=10_000).select(
        "contract_no", "usage_pct", "usage_pct_range")


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest 80% of labelled contracts by start train, the rest test."""
    s = Snapshot(spark, data_dir)
    return SP.chronological_split(s.known_labels, 0.8).select("contract_no", "start_ts", "split")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 70/30 split of labelled contracts keeping each class's share."""
    s = Snapshot(spark, data_dir)
    return SP.stratified_split(s.known_labels, "label", 0.3, 42).select("contract_no", "label", "split")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit counts of labelled contracts as population z-scores."""
    s = Snapshot(spark, data_dir)
    usage = s.usage.join(s.known_labels.select("contract_no"), "contract_no", "left_semi")
    return FE.standardize(usage, ["total_visits", "recent_visits"]).select(
        "contract_no", "total_visits_z", "recent_visits_z")


# Reference SQL (DuckDB) restating the jobs above over the raw exports.

_LONG_LEVELS = """
long AS (
  SELECT contract_no, label, feature, level FROM (
    SELECT contract_no, label, plan, member_kind, contract_type, status, gender, lead_source FROM labelled)
  UNPIVOT (level FOR feature IN (plan, member_kind, contract_type, status, gender, lead_source)))"""

LEVEL_COUNTS_SQL = f"""
WITH {LABELLED_CTE}, {_LONG_LEVELS}
SELECT feature, level, count(*) AS count FROM long GROUP BY feature, level"""

LEVEL_TARGET_RATES_SQL = f"""
WITH {LABELLED_CTE}, {_LONG_LEVELS}
SELECT feature, level, count(*) AS n, avg(label) AS renewal_rate
FROM long WHERE label IS NOT NULL GROUP BY feature, level"""

CONTINGENCY_EXPECTED_SQL = f"""
WITH {LABELLED_CTE}, {_LONG_LEVELS},
obs AS (SELECT feature, level, label, count(*) AS observed FROM long WHERE label IS NOT NULL GROUP BY ALL),
grid AS (SELECT DISTINCT feature, level, l.label FROM obs CROSS JOIN (VALUES (0), (1)) l(label)),
cells AS (SELECT g.feature, g.level, g.label, coalesce(o.observed, 0) AS observed
          FROM grid g LEFT JOIN obs o USING (feature, level, label))
SELECT feature, level, CAST(label AS INTEGER) AS label, observed,
       sum(observed) OVER (PARTITION BY feature, level) AS level_total,
       sum(observed) OVER (PARTITION BY feature, label) AS label_total,
       sum(observed) OVER (PARTITION BY feature) AS n,
       sum(observed) OVER (PARTITION BY feature, level) * sum(observed) OVER (PARTITION BY feature, label)
         / sum(observed) OVER (PARTITION BY feature) AS expected
FROM cells"""

FIRST_LEVEL_PROFILE_SQL = f"""
WITH {LABELLED_CTE}, {_LONG_LEVELS}
SELECT feature, min(level) AS base_level FROM long GROUP BY feature"""

CHRONOLOGICAL_SPLIT_SQL = f"""
WITH {LABELLED_CTE},
known AS (SELECT contract_no, start_ts,
                 row_number() OVER (ORDER BY start_ts, contract_no) AS pos, count(*) OVER () AS n
          FROM labelled WHERE label IS NOT NULL AND start_ts IS NOT NULL)
SELECT contract_no, start_ts, CASE WHEN pos <= floor(n * 4 / 5) THEN 'train' ELSE 'test' END AS split
FROM known"""

COLLAPSE_RARE_LEVELS_SQL = f"""
WITH {LABELLED_CTE}, {_LONG_LEVELS},
obs AS (SELECT feature, level, label, count(*) AS observed FROM long WHERE label IS NOT NULL GROUP BY ALL),
level_tot AS (SELECT feature, level, sum(observed) AS lt FROM obs GROUP BY ALL),
label_tot AS (SELECT feature, l.label, coalesce(sum(observed), 0) AS bt
              FROM (SELECT DISTINCT feature FROM obs) f CROSS JOIN (VALUES (0), (1)) l(label)
              LEFT JOIN obs USING (feature, label) GROUP BY ALL),
n AS (SELECT feature, sum(observed) AS n FROM obs GROUP BY feature),
rare AS (SELECT t.feature, t.level, min(t.lt * b.bt / n.n) < 5 AS is_rare
         FROM level_tot t JOIN label_tot b USING (feature) JOIN n USING (feature) GROUP BY ALL),
all_levels AS (SELECT DISTINCT feature, level FROM long)
SELECT a.feature, a.level, CASE WHEN coalesce(r.is_rare, false) THEN 'Others' ELSE a.level END AS mapped
FROM all_levels a LEFT JOIN rare r USING (feature, level)"""

BASE_PROFILE_SQL = f"""
WITH {LABELLED_CTE}, {BASE_PROFILE_CTE}
SELECT feature, base_level FROM base"""

_LAYOUT = """
layout AS (
  SELECT feature, level, feature || '_' || level AS name,
         CAST(row_number() OVER (ORDER BY {order}, cnt DESC, level) - 1 AS INTEGER) AS position
  FROM (SELECT feature, level, count(*) AS cnt FROM {counted} GROUP BY ALL) c
  WHERE level IS DISTINCT FROM (SELECT base_level FROM {base} b WHERE b.feature = c.feature))"""

REFERENCE_ENCODE_SQL = f"""
WITH {LABELLED_CTE}, {BASE_PROFILE_CTE}, {_LAYOUT.format(order=FEATURE_ORDER, counted="long_clean", base="base")}
SELECT l.contract_no, l.feature, y.name, y.position FROM long_clean l JOIN layout y USING (feature, level)"""

DUMMY_ENCODE_SQL = f"""
WITH {USAGE_CTE}, {LABELLED_CTE.replace(CLEAN_CONTRACTS_CTE + ",", "", 1)}, {LONG_CLEAN_LEVELS},
first_base AS (SELECT feature, min(level) AS base_level FROM long_clean GROUP BY feature),
{_LAYOUT.format(order=FEATURE_ORDER, counted="long_clean", base="first_base")}
SELECT l.contract_no, l.feature, y.name, y.position, u.total_visits, u.recent_visits
FROM long_clean l JOIN layout y USING (feature, level) JOIN usage u ON u.contract_no = l.contract_no"""

ALIGN_FEATURES_SQL = f"""
WITH {LABELLED_CTE}, {BASE_PROFILE_CTE},
known AS (SELECT * FROM long_clean WHERE label IS NOT NULL),
{_LAYOUT.format(order=FEATURE_ORDER, counted="known", base="base")},
pending AS (SELECT contract_no FROM labelled WHERE label IS NULL AND end_ts <= TIMESTAMP '2025-01-01 00:00:00')
SELECT l.contract_no, l.feature, y.name, y.position
FROM long_clean l JOIN layout y USING (feature, level) WHERE l.contract_no IN (SELECT contract_no FROM pending)"""

STANDARDIZE_SQL = f"""
WITH {USAGE_CTE}, {LABELLED_CTE.replace(CLEAN_CONTRACTS_CTE + ",", "", 1)},
known AS (SELECT u.contract_no, u.total_visits, u.recent_visits FROM usage u
          JOIN labelled l ON l.contract_no = u.contract_no WHERE l.label IS NOT NULL),
s AS (SELECT avg(total_visits) AS mt, stddev_pop(total_visits) AS st, avg(recent_visits) AS mr,
             stddev_pop(recent_visits) AS sr FROM known)
SELECT contract_no, (total_visits - mt) / CASE WHEN st = 0 THEN 1 ELSE st END AS total_visits_z,
       (recent_visits - mr) / CASE WHEN sr = 0 THEN 1 ELSE sr END AS recent_visits_z
FROM known CROSS JOIN s"""

QUANTILE_BINS_SQL = f"""
WITH {CONTRACT_AGES_CTE},
edges AS (SELECT list_sort(list_distinct(quantile_cont(CAST(age AS DOUBLE),
                 [0.0, 1.0 / 7, 2.0 / 7, 3.0 / 7, 4.0 / 7, 5.0 / 7, 6.0 / 7, 1.0]))) AS e FROM ages WHERE age IS NOT NULL),
placed AS (SELECT a.contract_no, a.age, e.e, greatest(len(list_filter(e.e, lambda x: x < a.age)), 1) AS i
           FROM ages a CROSS JOIN edges e)
SELECT contract_no, age,
       CASE WHEN age IS NOT NULL AND len(e) >= 2 AND age >= e[1] AND age <= e[len(e)]
            THEN '[' || printf('%.2f', e[i]) || '-' || printf('%.2f', e[i + 1]) || ')' END AS age_range
FROM placed"""
