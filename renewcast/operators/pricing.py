"""Price index, inflation adjustment, unit prices and household price sharing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewcast import vocab
from renewcast.functions import entitled_days, household_root, strip_unicode
from renewcast.operators.keys import salted_join, salts
from renewcast.session import persist

MONTH_COLUMNS = [f"m{m:02d}" for m in range(1, 13)]
# A data row's year: any whole number once white space is stripped.
_YEAR = r"^[+-]?[0-9]+$"


def unpivot_price_index(grid: DataFrame, year_col: str = "year",
                        month_cols: Sequence[str] = MONTH_COLUMNS) -> DataFrame:
    """Year x month grid to ``(year, month, index_value)`` rows with a value.

    Title, header, blank and footnote rows fail the year test and drop out;
    months are taken by position.
    """
    year = strip_unicode(year_col)
    stacked = ", ".join(f"{i + 1}, `{c}`" for i, c in enumerate(month_cols))
    return (grid.filter(year.rlike(_YEAR))
            .select(year.try_cast("int").alias("year"),
                    F.expr(f"stack({len(month_cols)}, {stacked}) as (month, index_value)"))
            .filter(F.col("year").isNotNull() & F.col("index_value").isNotNull())
            .select("year", F.col("month").cast("int").alias("month"), "index_value"))


def latest_index_value(index: DataFrame) -> DataFrame:
    """One row: the latest (year, month) with a value, and that value."""
    best = F.max_by(F.struct("year", "month", "index_value"), F.struct("year", "month"))
    return index.filter(F.col("index_value").isNotNull()).agg(best.alias("_b")).select("_b.*")


def adjust_for_inflation(contracts: DataFrame, index: DataFrame, amount: str = "amount",
                         date: str = "start_ts") -> DataFrame:
    """``adjusted_amount = amount x latest index / index of the start month``.

    Unchanged when the date is missing, the amount is 0, or the start month
    has no index or an index of 0.
    """
    monthly = index.groupBy("year", "month").agg(F.max("index_value").alias("_start_index"))
    latest = latest_index_value(index).select(F.col("index_value").alias("_latest_index"))
    df = (contracts.withColumn("_y", F.year(date)).withColumn("_m", F.month(date))
          .join(monthly, (F.col("_y") == F.col("year")) & (F.col("_m") == F.col("month")), "left")
          .drop("year", "month", "_y", "_m")
          .crossJoin(F.broadcast(latest)))
    ok = (F.col(date).isNotNull() & (F.col(amount) != 0) & F.col("_start_index").isNotNull()
          & (F.col("_start_index") != 0))
    adjusted = F.when(ok, F.col(amount) * F.try_divide(F.col("_latest_index"), F.col("_start_index")))
    return (df.withColumn("adjusted_amount", F.coalesce(adjusted, F.col(amount)))
            .drop("_start_index", "_latest_index"))


def unit_price(df: DataFrame, weekday_plans: Sequence[str] = vocab.WEEKDAY_PLANS) -> DataFrame:
    """``unit_price = adjusted_amount / entitled days``; NULL without dates, amount or days."""
    days = entitled_days("plan", "start_ts", "end_ts", weekday_plans)
    ok = (F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull() & F.col("adjusted_amount").isNotNull()
          & (F.col("adjusted_amount") != 0) & (days > 0))
    return df.withColumn("unit_price", F.when(ok, F.col("adjusted_amount") / days))


def household_price_split(df: DataFrame, primary: str = vocab.KIND_PRIMARY,
                          price: str = "unit_price", hot_threshold: int = 1_000_000) -> DataFrame:
    """Share the first primary member's price evenly across the household.

    A household is every contract with the same root number.  With a primary
    member each contract gets ``primary price / household size`` (NULL if
    that price is NULL); without one, prices stay.  Household figures are
    pre-aggregated and joined back; households larger than ``hot_threshold``
    (known from that same aggregate) are salted in the join.
    """
    rooted = df.withColumn("household_root", household_root("contract_no"))
    is_primary = F.col("member_kind") == primary
    order = F.struct(F.col("start_ts").isNull(), F.col("start_ts"), F.col("contract_no"))
    per_household = persist(rooted.groupBy("household_root").agg(
        F.count(F.lit(1)).alias("household_size"),
        F.coalesce(F.bool_or(is_primary), F.lit(False)).alias("_has_primary"),
        F.min_by(F.col(price), F.when(is_primary, order)).alias("_primary_price")))
    hot = (per_household.filter(F.col("household_size") > hot_threshold)
           .select("household_root", salts(F.col("household_size"), hot_threshold)))
    return (salted_join(rooted, per_household, ["household_root"], "left", hot_threshold,
                        spread_by=["contract_no"], hot=hot)
            .withColumn("household_price",
                        F.when(F.col("_has_primary"), F.col("_primary_price") / F.col("household_size"))
                        .otherwise(F.col(price)))
            .drop("_has_primary", "_primary_price"))
