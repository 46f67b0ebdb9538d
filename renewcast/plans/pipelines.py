"""End-to-end jobs: raw exports -> features -> model table -> scorecard -> scores -> backtest.

The steps run in the order that changes results (see the README): labels
before the shadowed-contract drop, rare levels collapsed after prices but
before the household split, history and household size over the rows left.
The joined contract-level table is checkpointed once before the fit steps
(rare levels, bin edges) so they do not each recompute the visit joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewcast.operators import backtest as BT
from renewcast.operators import bins as B
from renewcast.operators import contracts as C
from renewcast.operators import features as FE
from renewcast.operators import metrics as M
from renewcast.operators import models as MD
from renewcast.operators import pricing as P
from renewcast.operators import scoring as SC
from renewcast.operators import splits as SP
from renewcast.plans.context import DEFAULT_CUTOFF, Snapshot
from renewcast.session import checkpoint_root, cut_lineage, persist
from renewcast.sources import ExportTables
from renewcast.sources.sinks import new_run_folder, publish, write_table
from renewcast.sources.versions import VersionStore

TEXT_FEATURES = ["plan", "status", "status_detail", "gender", "marital_status", "contract_type", "member_kind",
                 "lead_source", "time_band"]
QUANTILE_BINNED = ["age", "call_count", "usage_pct", "avg_visit_minutes", "unit_price", "renewal_pct",
                   "renewal_count"]
# Continuous columns get approximate quantiles (bounded memory); the others exact ones.
APPROX_BINNED = ["usage_pct", "avg_visit_minutes", "unit_price"]
FEATURE_COLUMNS = (["customer_id", "contract_no", "start_ts", "end_ts", "label"] + TEXT_FEATURES
                   + ["total_visits", "recent_visits", "amount", "adjusted_amount"]
                   + ["age", "call_count", "usage_pct", "recent_usage_pct", "avg_visit_minutes", "unit_price",
                      "renewal_pct", "renewal_count"]
                   + [f"{c}_range" for c in ["age", "call_count", "usage_pct", "recent_usage_pct",
                                             "avg_visit_minutes", "unit_price", "renewal_pct", "renewal_count"]])
MODEL_FEATURES = ([c for c in TEXT_FEATURES if c != "status_detail"]
                  + [f"{c}_range" for c in ["age", "call_count", "usage_pct", "recent_usage_pct",
                                            "avg_visit_minutes", "unit_price", "renewal_pct", "renewal_count"]])
MODEL_TABLE_COLUMNS = ["contract_no", "customer_id", "start_ts", "label"] + MODEL_FEATURES
# The columns a saved scorecard sums: the model's features without status,
# member kind, lead source, time band and the renewal-count bin.
SCORED_FEATURES = ["plan", "gender", "marital_status", "contract_type", "recent_usage_pct_range",
                   "usage_pct_range", "age_range", "call_count_range", "unit_price_range",
                   "avg_visit_minutes_range", "renewal_pct_range"]


def features_table(s: Snapshot, approx_accuracy: int = 100_000) -> DataFrame:
    """The 34-column per-contract feature table (labels, usage, prices, household, history, bins)."""
    t = s.tables
    base = C.with_ages(C.marital_status_rules(s.labelled, t.customers), s.clean_contracts, C.exclude_staff(t.contracts))
    priced = P.unit_price(P.adjust_for_inflation(base, s.price_index))
    activity = s.activity.select("contract_no", "total_visits", "recent_visits", "usage_pct", "recent_usage_pct",
                                 "call_count", "avg_visit_minutes", "time_band")
    joined = (priced.join(activity, "contract_no")
              .select("customer_id", "contract_no", "sale_ts", "start_ts", "end_ts", "label", *TEXT_FEATURES,
                      "total_visits", "recent_visits", "amount", "adjusted_amount", "age", "call_count",
                      "usage_pct", "recent_usage_pct", "avg_visit_minutes", "unit_price"))
    joined = cut_lineage(joined)
    collapsed = FE.apply_level_map(joined, FE.rare_level_map(joined, TEXT_FEATURES), TEXT_FEATURES)
    shared = (P.household_price_split(collapsed).withColumn("unit_price", F.col("household_price"))
              .drop("household_price", "household_root", "household_size"))
    history = C.renewal_history(shared)
    stable = cut_lineage(history)
    exact = [c for c in QUANTILE_BINNED if c not in APPROX_BINNED]
    edges = B.quantile_edges(stable, exact, 7).crossJoin(
        B.quantile_edges(stable, APPROX_BINNED, 7, approx=True, accuracy=approx_accuracy))
    binned = B.fixed_bins(B.apply_edges(stable, edges, QUANTILE_BINNED), "recent_usage_pct")
    return binned.select(*FEATURE_COLUMNS)


def model_table(features: DataFrame) -> DataFrame:
    """The 20-column model table: IDs, start, label and the sixteen model features."""
    return features.select(*MODEL_TABLE_COLUMNS)


def build_features(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Raw exports to the feature table, written and read back."""
    return publish(features_table(Snapshot(spark, data_dir)), "features", output_dir)


def build_model_table(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Raw exports to the model table, written and read back."""
    features = build_features(spark, data_dir, output_dir)
    return publish(model_table(features), "model_table", output_dir)


def training_rows(table: DataFrame, features=MODEL_FEATURES) -> DataFrame:
    """Rows with a label, plan and start; features as text and the label as an integer."""
    return (table.filter(F.col("label").isNotNull() & F.col("plan").isNotNull() & F.col("start_ts").isNotNull())
            .select("contract_no", "customer_id", "start_ts", F.col("label").cast("int").alias("label"),
                    *[F.col(c).cast("string").alias(c) for c in features]))


def retrain(spark: SparkSession, table: DataFrame, features: DataFrame, cutoff: str = DEFAULT_CUTOFF,
            model_features=MODEL_FEATURES, scored_features=SCORED_FEATURES) -> dict[str, DataFrame]:
    """Prepared model table -> base profile, coefficients, holdout metrics and ranked pending scores."""
    rows = persist(training_rows(table, model_features))
    base = FE.base_profile(FE.level_target_rates(rows, model_features))
    layout = FE.encoding_layout(FE.level_counts(rows, model_features), base, model_features).collect()
    design = MD.Design(layout)
    split = SP.chronological_split(rows, 0.8)
    train = persist(design.assemble(split.filter(F.col("split") == "train")))
    test = design.assemble(split.filter(F.col("split") == "test"))
    model = MD.fit_logistic(train, c=1.0, penalty="l2")
    coefficients = MD.coefficient_table(spark, model, design)
    report = M.classification_report(M.confusion_matrix(MD.predict(model, test)))
    pending = C.pending_contracts(features, cutoff)
    scored = SC.score_with_scorecard(pending, coefficients.select("feature", "level", "coefficient"),
                                     scored_features)
    ranked = SC.rank_by_probability(scored).select("contract_no", "customer_id", *scored_features, "score",
                                                   "probability", "predicted", "rank")
    return {"base_profile": base, "coefficients": coefficients, "metrics": report, "scores": ranked}


def retrain_and_score(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF,
                      output_dir: str | None = None) -> DataFrame:
    """Feature build, then the logistic scorecard retrained and the ranked score list of pending contracts.

    The base profile, coefficients and holdout metrics are written beside the scores, which
    are returned as read back.
    """
    features = build_features(spark, data_dir, output_dir)
    result = retrain(spark, model_table(features), features, cutoff)
    run = new_run_folder(output_dir or f"{checkpoint_root(spark).rstrip('/')}/runs")
    for name in ("base_profile", "coefficients", "metrics"):
        write_table(result[name], f"{run}/{name}")
    return publish_to(result["scores"], f"{run}/scores")


def backtest(features: DataFrame, recent: DataFrame, scorecard: DataFrame, cutoff: str = DEFAULT_CUTOFF,
             scored_features=SCORED_FEATURES) -> DataFrame:
    """Score pending contracts with a saved scorecard and compare with the later export."""
    scored = SC.score_with_scorecard(C.pending_contracts(features, cutoff), scorecard, scored_features)
    renewed = BT.confirmed_renewals(scored, recent, cutoff)
    return BT.compare_predictions(scored, renewed)


def backtest_scorecard(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The saved scorecard applied to the feature table and checked against the later export."""
    t = ExportTables(spark, data_dir)
    features = build_features(spark, data_dir)
    return backtest(features, t.recent_contracts, t.scorecard, cutoff).select(
        "contract_no", "customer_id", *SCORED_FEATURES, "score", "probability", "predicted", "renewed", "correct")


def full_run(spark: SparkSession, data_dir: str, output_dir: str | None = None,
             cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Raw exports to features, model table, base profile, coefficients and call lists in one output folder.

    Returns the ranked call list read back from that folder.
    """
    run = new_run_folder(output_dir or f"{checkpoint_root(spark).rstrip('/')}/runs")
    features = publish_to(features_table(Snapshot(spark, data_dir)), f"{run}/features")
    table = publish_to(model_table(features), f"{run}/model_table")
    result = retrain(spark, table, features, cutoff)
    for name in ("base_profile", "coefficients", "metrics"):
        write_table(result[name], f"{run}/{name}")
    lists = SC.call_lists(result["scores"])
    write_table(lists, f"{run}/call_lists", partition_by=["list"])
    return spark.read.parquet(f"{run}/call_lists")


def publish_to(df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def write_outputs(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                  cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Every result table of a run saved side by side; returns ``(table_name, path, rows)``.

    The tables become the current ones of ``output_dir`` together, once all are complete
    (see :class:`renewcast.sources.versions.VersionStore`).
    """
    t = ExportTables(spark, data_dir)
    store = VersionStore(spark, output_dir or f"{checkpoint_root(spark).rstrip('/')}/outputs")
    run = store.new_folder()
    features = publish_to(features_table(Snapshot(spark, data_dir)), f"{run}/features")
    table = publish_to(model_table(features), f"{run}/model_table")
    result = retrain(spark, table, features, cutoff)
    scores = publish_to(result["scores"], f"{run}/scores")
    renewed = BT.confirmed_renewals(scores, t.recent_contracts, cutoff)
    outputs = {
        "base_profile": result["base_profile"], "coefficients": result["coefficients"], "metrics": result["metrics"],
        "confirmed_renewals": renewed, "comparison": BT.compare_predictions(scores, renewed),
    }
    for name, df in outputs.items():
        write_table(df, f"{run}/{name}")
    paths = {name: f"{run}/{name}" for name in ("features", "model_table", "scores", *outputs)}
    store.publish(paths)
    counts = [(name, path, spark.read.parquet(path).count()) for name, path in paths.items()]
    return spark.createDataFrame(counts, "table_name string, path string, rows long")
