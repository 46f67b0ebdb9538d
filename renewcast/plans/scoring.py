"""Jobs that score contracts with the saved scorecard and measure it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from renewcast import vocab
from renewcast.operators import metrics as M
from renewcast.operators import scoring as SC
from renewcast.plans.context import DEFAULT_CUTOFF, Snapshot
from renewcast.plans.sql_common import LABELLED_CTE
from renewcast.sources import ExportTables
from renewcast.sources.sinks import publish

FEATURES = list(vocab.SCORECARD_FEATURES)
SCORE_COLUMNS = ["contract_no", "customer_id", "score", "probability", "predicted"]


def scored_pending(s: Snapshot) -> DataFrame:
    return SC.score_with_scorecard(s.pending, s.tables.scorecard, FEATURES)


def scored_labelled(s: Snapshot) -> DataFrame:
    return SC.score_with_scorecard(s.known_labels, s.tables.scorecard, FEATURES)


def score_with_scorecard(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF,
                         output_dir: str | None = None) -> DataFrame:
    """Pending contracts scored with the saved scorecard; the score table is written and read back."""
    s = Snapshot(spark, data_dir, cutoff)
    return publish(scored_pending(s).select(*SCORE_COLUMNS), "scores", output_dir)


def load_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved scorecard's level coefficients with its intercept."""
    return SC.load_scorecard(ExportTables(spark, data_dir).scorecard)


def classify_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of scored pending contracts at thresholds 0.3, 0.5 and 0.7."""
    scored = scored_pending(Snapshot(spark, data_dir))
    return SC.classify_thresholds(scored, (0.3, 0.5, 0.7)).select("contract_no", "class_0_3", "class_0_5",
                                                                  "class_0_7")


def rank_by_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored pending contracts ranked from most to least likely to renew."""
    scored = scored_pending(Snapshot(spark, data_dir))
    return SC.rank_by_probability(scored).select("contract_no", "probability", "rank")


def call_lists(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Likely renewers and likely churners; one written list per value (partitioned by ``list``)."""
    scored = scored_pending(Snapshot(spark, data_dir))
    lists = SC.call_lists(scored).select("customer_id", "contract_no", "predicted", "list")
    return publish(lists, "call_lists", output_dir, partition_by=["list"]).select(
        "customer_id", "contract_no", "predicted", "list")


def odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds ratio of every scorecard level."""
    return SC.odds_ratios(ExportTables(spark, data_dir).scorecard)


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level, coefficient and odds ratio of each scored feature of each scored contract."""
    s = Snapshot(spark, data_dir)
    return SC.explain_scores(scored_pending(s), s.tables.scorecard, FEATURES)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the scorecard on labelled contracts."""
    return M.confusion_matrix(scored_labelled(Snapshot(spark, data_dir)))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and per-class precision, recall, F1 and support of the scorecard."""
    return M.classification_report(M.confusion_matrix(scored_labelled(Snapshot(spark, data_dir))))


def _curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.pr_curve(scored_labelled(Snapshot(spark, data_dir)))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall at each distinct probability threshold."""
    return _curve(spark, data_dir).select("threshold", "precision", "recall")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision of the scorecard over labelled contracts."""
    return M.average_precision(_curve(spark, data_dir))


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold with the best F1 and how many contracts it calls positive."""
    return M.best_f1_threshold(_curve(spark, data_dir))


# Reference SQL (DuckDB) restating the jobs above over the raw exports.

SCORED_CTE = LABELLED_CTE + """,
sc AS (SELECT DISTINCT feature, level, coefficient FROM scorecard),
icpt AS (SELECT coalesce(max(coefficient), 0) AS b FROM sc WHERE feature = 'intercept'),
scored AS (
  SELECT l.*, i.b
     + coalesce((SELECT max(coefficient) FROM sc WHERE feature = 'plan' AND level = l.plan), 0)
     + coalesce((SELECT max(coefficient) FROM sc WHERE feature = 'gender' AND level = l.gender), 0)
     + coalesce((SELECT max(coefficient) FROM sc WHERE feature = 'contract_type' AND level = l.contract_type), 0)
     AS score
  FROM labelled l CROSS JOIN icpt i),
probs AS (SELECT *, 1 / (1 + exp(-score)) AS probability FROM scored),
classed AS (SELECT *, CAST(probability >= 0.5 AS INTEGER) AS predicted FROM probs)"""

SCORE_WITH_SCORECARD_SQL = f"""
WITH {SCORED_CTE}
SELECT contract_no, customer_id, score, probability, predicted FROM classed
WHERE label IS NULL AND end_ts <= TIMESTAMP '2025-01-01 00:00:00'"""

CLASSIFY_THRESHOLDS_SQL = f"""
WITH {SCORED_CTE}
SELECT contract_no, CAST(probability >= 0.3 AS INTEGER) AS class_0_3, CAST(probability >= 0.5 AS INTEGER) AS class_0_5,
       CAST(probability >= 0.7 AS INTEGER) AS class_0_7
FROM classed WHERE label IS NULL AND end_ts <= TIMESTAMP '2025-01-01 00:00:00'"""

RANK_BY_PROBABILITY_SQL = f"""
WITH {SCORED_CTE}
SELECT contract_no, probability, row_number() OVER (ORDER BY probability DESC, contract_no) AS rank
FROM classed WHERE label IS NULL AND end_ts <= TIMESTAMP '2025-01-01 00:00:00'"""

CONFUSION_MATRIX_SQL = f"""
WITH {SCORED_CTE},
grid AS (SELECT a.label, b.predicted FROM (VALUES (0), (1)) a(label), (VALUES (0), (1)) b(predicted)),
counts AS (SELECT label, predicted, count(*) AS n FROM classed WHERE label IS NOT NULL GROUP BY ALL)
SELECT g.label, g.predicted, coalesce(c.n, 0) AS count FROM grid g LEFT JOIN counts c USING (label, predicted)"""

PR_CURVE_SQL = f"""
WITH {SCORED_CTE},
known AS (SELECT probability, label FROM classed WHERE label IS NOT NULL),
thresholds AS (SELECT DISTINCT probability AS threshold FROM known)
SELECT t.threshold,
       (SELECT sum(label) FROM known WHERE probability >= t.threshold) * 1.0
         / (SELECT count(*) FROM known WHERE probability >= t.threshold) AS precision,
       coalesce((SELECT sum(label) FROM known WHERE probability >= t.threshold) * 1.0
         / nullif((SELECT sum(label) FROM known), 0), 0) AS recall
FROM thresholds t"""

AVERAGE_PRECISION_SQL = f"""
WITH {SCORED_CTE},
known AS (SELECT probability, label FROM classed WHERE label IS NOT NULL),
curve AS (
  SELECT probability AS threshold,
         sum(sum(label)) OVER (ORDER BY probability DESC) * 1.0
           / sum(count(*)) OVER (ORDER BY probability DESC) AS precision,
         sum(sum(label)) OVER (ORDER BY probability DESC) * 1.0 / (SELECT sum(label) FROM known) AS recall
  FROM known GROUP BY probability),
steps AS (SELECT (recall - coalesce(lag(recall) OVER (ORDER BY threshold DESC), 0)) * precision AS part
          FROM curve)
SELECT coalesce(sum(part), 0) AS ap FROM steps"""

ODDS_RATIOS_SQL = """
SELECT DISTINCT feature, level, coefficient, exp(coefficient) AS odds_ratio FROM scorecard
WHERE feature <> 'intercept'"""

LOAD_SCORECARD_SQL = """
WITH sc AS (SELECT DISTINCT feature, level, coefficient FROM scorecard)
SELECT feature, level, coefficient, (SELECT max(coefficient) FROM sc WHERE feature = 'intercept') AS intercept
FROM sc WHERE feature <> 'intercept'"""

EXPLAIN_SCORES_SQL = f"""
WITH {SCORED_CTE},
pending AS (SELECT * FROM classed WHERE label IS NULL AND end_ts <= TIMESTAMP '2025-01-01 00:00:00'),
long AS (
  SELECT contract_no, 'plan' AS feature, plan AS level FROM pending
  UNION ALL SELECT contract_no, 'gender', gender FROM pending
  UNION ALL SELECT contract_no, 'contract_type', contract_type FROM pending)
SELECT l.contract_no, l.feature, l.level, s.coefficient, exp(s.coefficient) AS odds_ratio
FROM long l LEFT JOIN sc s ON s.feature = l.feature AND s.level = l.level"""

CLASSIFICATION_REPORT_SQL = f"""
WITH {SCORED_CTE},
k AS (SELECT label, predicted FROM classed WHERE label IS NOT NULL),
c AS (SELECT count(*) FILTER (WHERE label = 0 AND predicted = 0) AS tn,
             count(*) FILTER (WHERE label = 0 AND predicted = 1) AS fp,
             count(*) FILTER (WHERE label = 1 AND predicted = 0) AS fn,
             count(*) FILTER (WHERE label = 1 AND predicted = 1) AS tp FROM k),
pr AS (SELECT *, coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0,
              coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
              tn + fp AS s0, tp + fn AS s1, tn + fp + fn + tp AS total FROM c),
f AS (SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1,
             coalesce((tp + tn) / nullif(total, 0), 0) AS acc FROM pr)
SELECT '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'accuracy', acc, acc, acc, total FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total FROM f
UNION ALL SELECT 'weighted avg', coalesce((p0 * s0 + p1 * s1) / nullif(total, 0), 0),
                 coalesce((r0 * s0 + r1 * s1) / nullif(total, 0), 0), coalesce((f0 * s0 + f1 * s1) / nullif(total, 0), 0),
                 total FROM f"""

BEST_F1_THRESHOLD_SQL = f"""
WITH {SCORED_CTE},
known AS (SELECT probability, label FROM classed WHERE label IS NOT NULL),
curve AS (
  SELECT t.threshold, (SELECT count(*) FROM known WHERE probability >= t.threshold) AS pp,
         (SELECT sum(label) FROM known WHERE probability >= t.threshold) * 1.0
           / (SELECT count(*) FROM known WHERE probability >= t.threshold) AS precision,
         coalesce((SELECT sum(label) FROM known WHERE probability >= t.threshold) * 1.0
           / nullif((SELECT sum(label) FROM known), 0), 0) AS recall
  FROM (SELECT DISTINCT probability AS threshold FROM known) t),
f AS (SELECT *, 2 * precision * recall / (precision + recall + 1e-8) AS f1 FROM curve)
SELECT threshold, precision, recall, f1, pp AS predicted_positive FROM f
ORDER BY f1 DESC, threshold ASC LIMIT 1"""

CALL_LISTS_SQL = f"""
WITH {SCORED_CTE}
SELECT customer_id, contract_no, predicted, CASE WHEN predicted = 1 THEN 'renewers' ELSE 'churners' END AS list
FROM classed WHERE label IS NULL AND end_ts <= TIMESTAMP '2025-01-01 00:00:00'"""
