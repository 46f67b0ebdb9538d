"""Linear scorecards: loading, scoring, ranking, call lists and explanations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewcast.functions import classify, sigmoid
from renewcast.operators.ordering import ordered_row_number

INTERCEPT = "intercept"


def load_scorecard(scorecard: DataFrame, intercept_feature: str = INTERCEPT) -> DataFrame:
    """Coefficient rows with the intercept on every row; copies of a row collapse."""
    rows = scorecard.dropDuplicates(["feature", "level"])
    intercept = (rows.filter(F.col("feature") == intercept_feature)
                 .agg(F.max("coefficient").alias("intercept")))
    return (rows.filter(F.col("feature") != intercept_feature)
            .crossJoin(F.broadcast(intercept))
            .select("feature", "level", "coefficient", "intercept"))


def score_with_scorecard(df: DataFrame, scorecard: DataFrame, features: Sequence[str],
                         threshold: float = 0.5) -> DataFrame:
    """``score = intercept + sum of matching level coefficients``; then probability and class.

    Levels match exactly; no match or NULL adds 0.  Each feature joins its own
    rows of the scorecard, which Spark broadcasts while they are few.
    """
    rows = scorecard.dropDuplicates(["feature", "level"])
    intercept = (rows.filter(F.col("feature") == INTERCEPT)
                 .agg(F.coalesce(F.max("coefficient"), F.lit(0.0)).alias("score")))
    out = df.crossJoin(F.broadcast(intercept))
    for f in features:
        own = (rows.filter((F.col("feature") == f) & F.col("level").isNotNull())
               .select(F.col("level").alias("_level"), F.col("coefficient").alias("_term")))
        out = (out.join(own, F.col(f).cast("string") == F.col("_level"), "left")
               .withColumn("score", F.col("score") + F.coalesce("_term", F.lit(0.0))).drop("_level", "_term"))
    return (out.withColumn("probability", sigmoid("score"))
            .withColumn("predicted", classify("probability", threshold)))


def classify_thresholds(scored: DataFrame, thresholds: Sequence[float] = (0.3, 0.5, 0.7)) -> DataFrame:
    """One 0/1 column per threshold, named ``class_0_3`` for 0.3."""
    out = scored
    for t in thresholds:
        out = out.withColumn("class_" + str(t).replace(".", "_"), classify("probability", t))
    return out


def rank_by_probability(scored: DataFrame) -> DataFrame:
    """``rank`` 1..n by falling probability, ties by contract number, without a one-task sort.

    Range partitions on (probability, contract number) keep many contracts
    with the same probability from landing in one task.
    """
    return ordered_row_number(scored, [F.col("probability").desc(), F.col("contract_no")], "rank")


def call_lists(scored: DataFrame, renewers: str = "renewers", churners: str = "churners") -> DataFrame:
    """Tag each scored contract with the call list it belongs to."""
    return scored.withColumn("list", F.when(F.col("predicted") == 1, renewers).otherwise(churners))


def odds_ratios(scorecard: DataFrame, intercept_feature: str = INTERCEPT) -> DataFrame:
    """``e^coefficient`` of every scorecard level."""
    return (scorecard.filter(F.col("feature") != intercept_feature).dropDuplicates(["feature", "level"])
            .select("feature", "level", "coefficient", F.exp("coefficient").alias("odds_ratio")))


def explain_scores(scored: DataFrame, scorecard: DataFrame, features: Sequence[str],
                   intercept_feature: str = INTERCEPT) -> DataFrame:
    """One row per scored contract and feature: its level, coefficient and odds ratio.

    Joined on feature *and* level, so a level name shared by two features
    cannot pick the wrong coefficient.
    """
    stacked = ", ".join(f"'{f}', cast(`{f}` as string)" for f in features)
    long = scored.select("contract_no", F.expr(f"stack({len(features)}, {stacked}) as (feature, level)"))
    coefs = (scorecard.dropDuplicates(["feature", "level"]).filter(F.col("feature") != intercept_feature)
             .select("feature", "level", "coefficient"))
    return (long.join(coefs, ["feature", "level"], "left")
            .select("contract_no", "feature", "level", "coefficient", F.exp("coefficient").alias("odds_ratio")))
