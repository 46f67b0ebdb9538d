"""Categorical level statistics, rare-level collapsing, base levels and encoders.

Every statistic is computed from one ``unpivot`` of the categorical columns
(a single pass over the rows instead of one pass per column).  Fitting
yields small tables -- one row per feature level -- and applying them to
rows is a join per column, which Spark broadcasts while the table is small.
Only the model design, one vector slot per level, is read by the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renewcast import vocab
from renewcast.session import cut_lineage


def long_levels(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``(*keep, feature, level)``: one row per input row and column, NULL levels dropped."""
    stacked = ", ".join(f"'{c}', cast(`{c}` as string)" for c in cols)
    return (df.select(*keep, F.expr(f"stack({len(cols)}, {stacked}) as (feature, level)"))
            .filter(F.col("level").isNotNull()))


def level_counts(df: DataFrame, cols: Sequence[str] = vocab.CATEGORICAL_FEATURES) -> DataFrame:
    """Frequency of every non-NULL level of each column."""
    return long_levels(df, cols).groupBy("feature", "level").agg(F.count(F.lit(1)).alias("count"))


def contingency_expected(df: DataFrame, cols: Sequence[str] = vocab.CATEGORICAL_FEATURES,
                         label: str = "label") -> DataFrame:
    """Level x label counts with margins and expected counts under independence.

    Rows with a NULL label or level are left out of that feature.  Every
    occurring level gets a row for label 0 and 1, also when it has no rows
    of that label.
    """
    long = long_levels(df.filter(F.col(label).isNotNull()), cols, [label])
    observed = long.groupBy("feature", "level", label).agg(F.count(F.lit(1)).alias("observed"))
    labels = df.sparkSession.range(1).select(F.explode(F.array(F.lit(0), F.lit(1))).alias(label))
    grid = observed.select("feature", "level").distinct().crossJoin(F.broadcast(labels))
    cells = grid.join(observed, ["feature", "level", label], "left").fillna(0, ["observed"])
    by_level = Window.partitionBy("feature", "level")
    by_label = Window.partitionBy("feature", label)
    by_feature = Window.partitionBy("feature")
    return (cells.withColumn("level_total", F.sum("observed").over(by_level))
            .withColumn("label_total", F.sum("observed").over(by_label))
            .withColumn("n", F.sum("observed").over(by_feature))
            .withColumn("expected", F.col("level_total") * F.col("label_total") / F.col("n"))
            .select("feature", "level", F.col(label).cast("int").alias(label),
                    *[F.col(c).cast("long").alias(c) for c in ("observed", "level_total", "label_total", "n")],
                    "expected"))


def rare_level_map(df: DataFrame, cols: Sequence[str] = vocab.CATEGORICAL_FEATURES, label: str = "label",
                   min_expected: float = 5.0, other: str = vocab.OTHERS) -> DataFrame:
    """``(feature, level, mapped)`` for every occurring level; rare ones map to ``other``.

    A level is rare when any expected count is below ``min_expected``:
    ``level_total x smaller label_total / n``.  Levels seen only on
    unlabelled rows are not rare.
    """
    table = contingency_expected(df, cols, label)
    rare = (table.groupBy("feature", "level")
            .agg((F.min("expected") < F.lit(min_expected)).alias("_rare")))
    return (level_counts(df, cols).join(rare, ["feature", "level"], "left")
            .select("feature", "level",
                    F.when(F.coalesce("_rare", F.lit(False)), F.lit(other)).otherwise(F.col("level")).alias("mapped")))


def apply_level_map(df: DataFrame, mapping: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace levels of ``cols`` through a ``(feature, level, mapped)`` table; unknown levels stay."""
    changed = cut_lineage(mapping.filter(F.col("level") != F.col("mapped")))
    out = df
    for c in cols:
        own = (changed.filter(F.col("feature") == c)
               .select(F.col("level").alias("_level"), F.col("mapped").alias("_mapped")))
        out = (out.join(own, F.col(c).cast("string") == F.col("_level"), "left")
               .withColumn(c, F.coalesce("_mapped", F.col(c))).drop("_level", "_mapped"))
    return out


def level_target_rates(df: DataFrame, cols: Sequence[str] = vocab.CATEGORICAL_FEATURES,
                       label: str = "label") -> DataFrame:
    """Rows and mean label per level, over rows with a label."""
    long = long_levels(df.filter(F.col(label).isNotNull()), cols, [label])
    return long.groupBy("feature", "level").agg(F.count(F.lit(1)).alias("n"),
                                                F.avg(F.col(label).cast("double")).alias("renewal_rate"))


def base_profile(rates: DataFrame, min_support: int = 500, by: Sequence[str] = ()) -> DataFrame:
    """Per feature the level whose rate is nearest the median level rate.

    The median is unweighted over levels; distances are rounded to 12
    decimals and ties go to the larger sample, then the smaller level.  If
    that level has fewer than ``min_support`` rows the most frequent level is
    used instead.  With ``by``, every group of rates has base levels of its own.
    """
    keys = [*by, "feature"]
    med = rates.groupBy(*keys).agg(F.median("renewal_rate").alias("_median"))
    dist = F.round(F.abs(F.col("renewal_rate") - F.col("_median")), 12)
    scored = rates.join(F.broadcast(med), keys)
    best = scored.groupBy(*keys).agg(
        F.min_by(F.struct("level", "n"), F.struct(dist, -F.col("n"), F.col("level"))).alias("_near"),
        F.min_by(F.col("level"), F.struct(-F.col("n"), F.col("level"))).alias("_frequent"))
    return best.select(*keys, F.when(F.col("_near.n") >= min_support, F.col("_near.level"))
                       .otherwise(F.col("_frequent")).alias("base_level"))


def first_level_profile(df: DataFrame, cols: Sequence[str] = vocab.CATEGORICAL_FEATURES) -> DataFrame:
    """Per feature the smallest level in code-point order."""
    return long_levels(df, cols).groupBy("feature").agg(F.min("level").alias("base_level"))


def encoding_layout(counts: DataFrame, base: DataFrame,
                    cols: Sequence[str] = vocab.CATEGORICAL_FEATURES) -> DataFrame:
    """``(feature, level, name, position)`` of the one-hot columns without each base level.

    Per feature the non-base levels by falling count, then level text;
    features in ``cols`` order; positions 0-based over the whole layout.
    """
    order = F.create_map(*chain.from_iterable((F.lit(c), F.lit(i)) for i, c in enumerate(cols)))
    kept = (counts.filter(F.col("feature").isin(*cols))
            .join(F.broadcast(base), "feature", "left")
            .filter(~F.col("level").eqNullSafe(F.col("base_level"))))
    w = Window.orderBy(F.element_at(order, F.col("feature")), F.col("count").desc(), F.col("level"))
    return kept.select("feature", "level", F.concat_ws("_", "feature", "level").alias("name"),
                       (F.row_number().over(w) - 1).cast("int").alias("position"))


def encode_rows(df: DataFrame, layout: DataFrame, cols: Sequence[str] = vocab.CATEGORICAL_FEATURES,
                key: str = "contract_no") -> DataFrame:
    """``(key, feature, name, position)`` for every row and feature whose level is in the layout."""
    long = long_levels(df, cols, [key])
    return long.join(layout, ["feature", "level"]).select(key, "feature", "name", "position")


def balanced_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """``weight = n / (2 x rows with the same label)``."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_class_n"))
    total = counts.agg(F.sum("_class_n").alias("_n"))
    return (df.join(F.broadcast(counts), label).crossJoin(F.broadcast(total))
            .withColumn("weight", F.col("_n") / (F.lit(2.0) * F.col("_class_n")))
            .drop("_class_n", "_n"))


def standardize(df: DataFrame, cols: Sequence[str], suffix: str = "_z") -> DataFrame:
    """Z-scores by the population standard deviation (a zero deviation divides by 1)."""
    stats = df.agg(*chain.from_iterable((F.avg(c).alias(f"_m_{c}"), F.stddev_pop(c).alias(f"_s_{c}"))
                                        for c in cols))
    out = df.crossJoin(F.broadcast(stats))
    for c in cols:
        sd = F.when(F.col(f"_s_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"_s_{c}"))
        out = out.withColumn(f"{c}{suffix}", (F.col(c) - F.col(f"_m_{c}")) / sd)
    return out.drop(*[f"_m_{c}" for c in cols], *[f"_s_{c}" for c in cols])
