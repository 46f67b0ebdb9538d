"""Contract features without leaks, for models that are judged on later contracts.

A row's renewal history ends before its own contract, and what is fitted to the data (rare
levels and bin edges) comes from the training period alone.  The fitted tables are saved, so
that contracts of later exports get the same levels and bins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewcast import vocab
from renewcast.operators import bins as B
from renewcast.operators import contracts as C
from renewcast.operators import features as FE
from renewcast.operators import pricing as P
from renewcast.operators import splits as SP
from renewcast.plans.context import Snapshot
from renewcast.plans.contracts import (CONTRACT_AGES_SQL, LABEL_RENEWALS_SQL, MARITAL_STATUS_RULES_SQL,
                                       RENEWAL_HISTORY_POINT_IN_TIME_SQL)
from renewcast.plans.gate import CONTRACT_ACTIVITY_SQL
from renewcast.plans.levels import CHRONOLOGICAL_SPLIT_SQL
from renewcast.plans.pricing import HOUSEHOLD_PRICE_SPLIT_SQL, INFLATION_ADJUSTED_AMOUNT_SQL
from renewcast.plans.sql_common import CLEAN_CONTRACTS_CTE
from renewcast.session import checkpoint_root, cut_lineage
from renewcast.sources.sinks import new_run_folder, write_table

DIGITS = 9  # decimals to which binned values and edges are rounded
BINNED = ["age", "usage_pct", "call_count", "avg_visit_minutes", "household_price", "renewal_pct", "renewal_count"]
ACTIVITY = ["total_visits", "recent_visits", "usage_pct", "recent_usage_pct", "call_count", "avg_visit_minutes", "time_band"]
COLUMNS = ["contract_no", "customer_id", "start_ts", "end_ts", "label", "split", *vocab.CATEGORICAL_FEATURES,
           "marital_status", "age", *ACTIVITY, "adjusted_amount", "household_size", "household_price", "renewal_pct",
           "renewal_count"]


def contract_facts(s: Snapshot) -> DataFrame:
    """One row per contract with activity: its own facts, history so far, and ``split`` (NULL if not labelled)."""
    t = s.tables
    rows = C.marital_status_rules(C.renewal_history_point_in_time(s.labelled), t.customers)
    rows = C.with_ages(rows, s.clean_contracts, C.exclude_staff(t.contracts))
    rows = P.household_price_split(P.unit_price(P.adjust_for_inflation(rows, s.price_index)))
    split = SP.chronological_split(s.known_labels.select("contract_no", "start_ts")).select("contract_no", "split")
    return (rows.join(s.activity.select("contract_no", *ACTIVITY), "contract_no").join(split, "contract_no", "left")
            .select(*COLUMNS))


def fit(training: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(feature, level, mapped)`` and ``(feature, edges)`` of the training rows."""
    return FE.rare_level_map(training), B.sorted_quantile_edges(training, BINNED, 7, DIGITS)


def apply_fitted(facts: DataFrame, levels: DataFrame, edges: DataFrame) -> DataFrame:
    """Collapse rare levels and add the ``_range`` columns; unknown levels stay, values outside the edges give NULL."""
    rows = FE.apply_level_map(facts, levels, vocab.CATEGORICAL_FEATURES)
    rows = B.apply_edges(rows, B.edges_in_one_row(edges, BINNED), BINNED, digits=DIGITS)
    return B.fixed_bins(rows, "recent_usage_pct")


def contract_features(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Raw exports to the leak-free feature table, read back from a new run folder.

    The fitted ``rare_levels`` and ``bin_edges`` are written beside ``features``.
    """
    facts = cut_lineage(contract_facts(Snapshot(spark, data_dir)))
    run = new_run_folder(output_dir or f"{checkpoint_root(spark).rstrip('/')}/runs")
    for name, table in zip(("rare_levels", "bin_edges"), fit(facts.filter(F.col("split") == "train"))):
        write_table(table, f"{run}/{name}")
    fitted = [spark.read.parquet(f"{run}/{name}") for name in ("rare_levels", "bin_edges")]
    return spark.read.parquet(write_table(apply_fitted(facts, *fitted), f"{run}/features"))


# Reference SQL (DuckDB) restating the job over the raw exports.

def _edges_sql(c: str) -> str:
    places = ", ".join(f"{k} / 7.0::DOUBLE" for k in range(8))
    return (f"list_sort(list_distinct(list_transform(quantile_cont(round(CAST({c} AS DOUBLE), {DIGITS}), [{places}]), "
            f"lambda e: round(e, {DIGITS})))) AS {c}_edges")


def _range_sql(c: str) -> str:
    x, e = f"round(CAST({c} AS DOUBLE), {DIGITS})", f"{c}_edges"
    at = f"greatest(len(list_filter({e}, lambda e: e < {x})), 1)"
    return (f"CASE WHEN len({e}) >= 2 AND {x} BETWEEN {e}[1] AND {e}[len({e})] "
            f"THEN '[' || printf('%.2f', {e}[{at}]) || '-' || printf('%.2f', {e}[{at} + 1]) || ')' END AS {c}_range")


def _level_sql(c: str) -> str:
    return f"CASE WHEN list_contains(rare, '{c}=' || {c}) THEN 'Others' ELSE {c} END AS {c}"


CONTRACT_FEATURES_SQL = f"""
WITH {CLEAN_CONTRACTS_CTE},
facts AS MATERIALIZED (
  SELECT c.contract_no, c.customer_id, c.start_ts, c.end_ts, l.label, s.split,
         {", ".join(f"c.{x}" for x in vocab.CATEGORICAL_FEATURES)}, m.marital_status, g.age,
         {", ".join(f"a.{x}" for x in ACTIVITY)}, i.adjusted_amount, h.household_size, h.household_price,
         r.renewal_pct, r.renewal_count
  FROM clean c JOIN ({CONTRACT_ACTIVITY_SQL}) a USING (contract_no)
  JOIN ({LABEL_RENEWALS_SQL}) l USING (contract_no) JOIN ({MARITAL_STATUS_RULES_SQL}) m USING (contract_no)
  JOIN ({CONTRACT_AGES_SQL}) g USING (contract_no) JOIN ({INFLATION_ADJUSTED_AMOUNT_SQL}) i USING (contract_no)
  JOIN ({HOUSEHOLD_PRICE_SPLIT_SQL}) h USING (contract_no) JOIN ({RENEWAL_HISTORY_POINT_IN_TIME_SQL}) r USING (contract_no)
  LEFT JOIN ({CHRONOLOGICAL_SPLIT_SQL}) s USING (contract_no)),
train AS (SELECT * FROM facts WHERE split = 'train'),
long AS (UNPIVOT (SELECT label, {", ".join(vocab.CATEGORICAL_FEATURES)} FROM train)
         ON {", ".join(vocab.CATEGORICAL_FEATURES)} INTO NAME feature VALUE level),
margins AS (SELECT feature, count(*) AS n, least(count_if(label = 0), count_if(label = 1)) AS fewer FROM long GROUP BY feature),
rare AS (SELECT list(name) AS rare FROM (
  SELECT feature || '=' || level AS name FROM long JOIN margins USING (feature)
  GROUP BY feature, level, n, fewer HAVING count(*) * fewer / n < 5)),
edges AS (SELECT {", ".join(_edges_sql(c) for c in BINNED)} FROM train)
SELECT * REPLACE ({", ".join(_level_sql(c) for c in vocab.CATEGORICAL_FEATURES)}),
       {", ".join(_range_sql(c) for c in BINNED)},
       CASE WHEN recent_usage_pct BETWEEN 0 AND 1 THEN '[0.00-1.00)' WHEN recent_usage_pct BETWEEN 1 AND 30 THEN '[1.00-30.00)'
            WHEN recent_usage_pct BETWEEN 30 AND 100 THEN '[30.00-100.00)' END AS recent_usage_pct_range
FROM facts CROSS JOIN rare CROSS JOIN edges"""
