"""Jobs that refit the renewal model from season to season, and check how it did in past years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewcast.functions import strip_unicode
from renewcast.operators import backtest as BT
from renewcast.operators import contracts as C
from renewcast.operators import newton
from renewcast.operators.ordering import ordered_row_number
from renewcast.plans.context import Snapshot
from renewcast.session import cut_lineage
from renewcast.sources import ExportTables
from renewcast.sources.sinks import publish

# What is known when a contract starts; its status would reveal the outcome.
YEARLY_FEATURES = ["plan", "member_kind", "contract_type", "gender", "lead_source"]
SEASON_FEATURES = ["plan", "contract_type"]
EXPORT_DATE = "2024-10-01"


def walk_forward_evaluation(spark: SparkSession, data_dir: str, decided_before: str = EXPORT_DATE) -> DataFrame:
    """For each year a model fitted to the contracts that ended before it, judged on those that ended in it.

    Contracts that end from ``decided_before`` on are left out, as few of them were decided.  Each year has an
    encoding of its own, from its training rows.  Years whose training rows lack either label are left out.
    """
    s = Snapshot(spark, data_dir)
    known = cut_lineage(s.known_labels.where(F.col("end_ts") < C.cutoff_timestamp(decided_before))
                        .withColumn("year", F.year("end_ts")).select("year", "label", *YEARLY_FEATURES))
    layout = newton.full_layout(known, YEARLY_FEATURES)
    rows = cut_lineage(newton.counted_rows(known, layout, YEARLY_FEATURES, "year"))
    labels = {r["group"]: set(r["labels"]) for r in rows.groupBy("group").agg(F.collect_set("label").alias("labels")).collect()}
    before = {y: {x for x in labels if x < y} for y in labels}
    before = {y: years for y, years in before.items() if set().union(*(labels[x] for x in years)) == {0, 1}}
    columns = newton.reference_columns(known, layout, YEARLY_FEATURES, "year", before)
    years = sorted(before)
    models = newton.fit(rows, [newton.Model({(x, label): 1.0 for x in before[y] for label in (0, 1)}, columns[y]) for y in years],
                        len(layout))
    tested = newton.predict(rows.where(F.col("group").isin(years)), dict(zip(years, models)), len(layout))
    tested = cut_lineage(tested)
    sizes = rows.groupBy("group").agg(F.sum("n").alias("n"))
    train = (sizes.join(spark.createDataFrame([(y, x) for y in years for x in before[y]], "year int, group int"), "group")
             .groupBy("year").agg(F.sum("n").alias("train_rows")))
    figures = tested.groupBy(F.col("group").alias("year")).agg(
        F.sum("n").alias("test_rows"), (F.sum(F.col("n") * F.col("label")) / F.sum("n")).alias("renewal_rate"),
        (F.sum(F.col("n") * F.col("probability")) / F.sum("n")).alias("mean_probability"))
    precision = newton.average_precision_by(tested, "group").withColumnRenamed("group", "year")
    return (train.join(figures, "year").join(precision, "year")
            .select("year", "train_rows", "test_rows", "renewal_rate", "mean_probability", "average_precision"))


def next_season_contracts(tables: ExportTables) -> DataFrame:
    """The contracts after the later export, without staff and erroneous ones, with their labels renewed."""
    merged = BT.merge_recent_contracts(tables.contracts, tables.recent_contracts)
    merged = merged.withColumn("contract_type", F.lower(strip_unicode("contract_type")))
    return C.label_renewals(C.clean_contracts(merged, tables.cancellations))


def next_cycle_scores(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Take in the later export, relabel, refit and rank every contract that is still undecided.

    The relabelled contracts, the refitted scorecard and the ranked list are written; the list is read back.
    """
    contracts = publish(next_season_contracts(ExportTables(spark, data_dir)), "season_contracts", output_dir)
    known = contracts.where(F.col("label").isNotNull()).withColumn("season", F.lit(0))
    layout = newton.full_layout(known, SEASON_FEATURES)
    rows = cut_lineage(newton.counted_rows(known, layout, SEASON_FEATURES, "season"))
    columns = newton.reference_columns(known, layout, SEASON_FEATURES, "season", {0: {0}})[0]
    model = newton.fit(rows, [newton.Model({(0, 0): 1.0, (0, 1): 1.0}, columns)], len(layout))[0]
    scorecard = [(f, v, float(w)) for (f, v), w, used in zip(layout, model.coefficients, columns) if used]
    publish(spark.createDataFrame([*scorecard, ("intercept", None, model.intercept)], "feature string, level string, coefficient double"),
            "season_scorecard", output_dir)
    undecided = newton.with_cells(contracts.where(F.col("label").isNull()), layout, SEASON_FEATURES)
    scores = newton.predict(undecided.withColumns({"numbers": F.array().cast("array<double>"), "season": F.lit(0)}), {0: model},
                            len(layout), model_of="season")
    ranked = ordered_row_number(scores, [F.desc("probability"), F.col("contract_no")], "rank")
    return publish(ranked.select("contract_no", "customer_id", "plan", "end_ts", "probability",
                                 (F.col("probability") >= 0.5).cast("int").alias("predicted"), F.col("rank").cast("long").alias("rank")),
                   "season_scores", output_dir)
