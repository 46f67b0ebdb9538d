"""Late files, unusual years and large scorecards: nothing is skipped or refused."""

import os
import time
from datetime import datetime

from pyspark.sql import functions as F

from renewcast import schemas
from renewcast.operators import pricing, scoring
from renewcast.plans import contracts
from renewcast.sources.ingest import ingest_files
from renewcast.streaming import gate


def visit(customer: int, day: datetime) -> tuple:
    return (customer, "standard", day, day.replace(hour=12), "10:00", "12:00", "main", "d1", 0)


def add_file(spark, folder, name: str, rows: list[tuple], days_old: int = 0) -> None:
    """One made-up monthly export, as old as said."""
    path = f"{folder}/source_file={name}"
    columns = [f for f in schemas.VISITS.fieldNames() if f != "source_file"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.VISITS.fields if f.name in columns)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    then = time.time() - days_old * 86_400
    for file in os.listdir(path):
        os.utime(f"{path}/{file}", (then, then))


def test_an_older_file_that_arrives_later_is_loaded(spark, tmp_path):
    source, june, may = f"{tmp_path}/files", datetime(2024, 6, 3, 10), datetime(2024, 5, 2, 10)
    add_file(spark, source, "june", [visit(1, june), visit(2, june)])
    for k in range(2):
        ingest_files(spark, source, f"{tmp_path}/table", f"{tmp_path}/check", schemas.VISITS).awaitTermination()
        gate.start_gate_log(spark, source, f"{tmp_path}/log", f"{tmp_path}/log_check").awaitTermination()
        gate.start_visit_table(spark, source, f"{tmp_path}/visits", f"{tmp_path}/visits_check").awaitTermination()
        gate.start_daily_counts(spark, f"{tmp_path}/log", f"{tmp_path}/daily", f"{tmp_path}/daily_check").awaitTermination()
        if k == 0:
            add_file(spark, source, "may", [visit(1, may), visit(1, june)], days_old=400)
    assert spark.read.parquet(f"{tmp_path}/table").count() == 4
    visits = gate.read_visit_table(spark, f"{tmp_path}/visits")
    assert gate.read_visit_table(spark, f"{tmp_path}/visits", ["2024-05"]).count() == 1
    assert sorted((r.customer_id, r.entry_ts, r.copies) for r in visits.collect()) == [(1, may, 1), (1, june, 2), (2, june, 1)]
    daily = gate.current_daily_counts(spark, f"{tmp_path}/daily").collect()
    assert sorted((r.visit_date.month, r.visits) for r in daily) == [(5, 1), (6, 2)]


def test_many_files_of_one_month_come_in_few_batches(spark, tmp_path):
    rows = [(*visit(k, datetime(2024, 6, 3, 10)), f"branch{k:02}") for k in range(12)]
    columns = [f for f in schemas.VISITS.fields if f.name != "source_file"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in columns) + ", source_file string"
    spark.createDataFrame(rows, schema).repartition("source_file").write.partitionBy("source_file").parquet(f"{tmp_path}/files")
    gate.start_visit_table(spark, f"{tmp_path}/files", f"{tmp_path}/visits", f"{tmp_path}/visits_check", files_per_batch=1).awaitTermination()
    gate.start_gate_log(spark, f"{tmp_path}/files", f"{tmp_path}/log", f"{tmp_path}/log_check").awaitTermination()
    gate.start_daily_counts(spark, f"{tmp_path}/log", f"{tmp_path}/daily", f"{tmp_path}/daily_check", files_per_batch=1).awaitTermination()
    for stream in ("visits", "log", "daily"):  # each batch writes or counts the month again
        assert len([f for f in os.listdir(f"{tmp_path}/{stream}_check/commits") if f.isdigit()]) <= 4
    assert gate.read_visit_table(spark, f"{tmp_path}/visits").count() == 12
    assert [(r.visits, r.visitors) for r in gate.current_daily_counts(spark, f"{tmp_path}/daily").collect()] == [(12, 12)]


def test_any_whole_number_is_a_year(spark):
    values = [float(m) for m in range(1, 13)]
    grid = spark.createDataFrame([(y, *values) for y in (" 12020", "-5", "2024", "year", "2024.5", "99999999999", None)],
                                 ["year", *pricing.MONTH_COLUMNS])
    assert {r.year for r in pricing.unpivot_price_index(grid).collect()} == {12020, -5, 2024}


def test_a_scorecard_of_many_levels_scores(spark):
    levels = spark.range(150_000).select(F.lit("plan").alias("feature"), F.concat(F.lit("p"), "id").alias("level"),
                                         (F.col("id") / 1000.0).alias("coefficient"))
    card = levels.unionByName(spark.createDataFrame([("intercept", None, 1.0)], "feature string, level string, coefficient double"))
    rows = spark.createDataFrame([("a", "p149000"), ("b", None), ("c", "unknown"), ("a", "p149000")], "contract_no string, plan string")
    found = sorted((r.contract_no, r.score) for r in scoring.score_with_scorecard(rows, card, ["plan"]).collect())
    assert found == [("a", 150.0), ("a", 150.0), ("b", 1.0), ("c", 1.0)]


def test_exports_with_differing_headers_give_one_row_per_contract(spark, tmp_path):
    day = datetime(2024, 1, 1)
    folder = f"{tmp_path}/exports"
    spark.createDataFrame([("1", 7, "standard", day), ("2", None, "staff", day), ("3", 8, "family", day)],
                          "contract_no string, customer_id long, plan string, start_ts timestamp_ntz").write.parquet(f"{folder}/a")
    spark.createDataFrame([("1", 7, "standard", day), ("4", 9, "trial", day)],
                          "contract_no string, customer_code long, plan string, start_ts timestamp_ntz").write.parquet(f"{folder}/b")
    customers = spark.createDataFrame([(7, "single", day, "A"), (7, "married", day, "B"), (7, "single", datetime(2020, 1, 1), "C"), (9, None, None, "D")],
                                      "customer_id long, marital_status string, registered_ts timestamp_ntz, city string")
    cancelled = spark.createDataFrame([("3", " erroneous\t")] * 2, "contract_no string, cancel_reason string")
    found = contracts.join_contract_exports(spark, folder, customers, cancelled)
    assert sorted((r.contract_no, r.customer_id, r.marital_status, r.city) for r in found.collect()) == [("1", 7, "married", "B"), ("4", 9, None, "D")]
    assert found.where("source_file is null").count() == 0
