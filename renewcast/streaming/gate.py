"""The gate log as a stream of monthly export files.

The visit table holds one row per visit.  New files are merged into it by entry month: only the
months that their rows belong to are written again, whichever file brings the rows.  Each batch is
merged once, also when it is repeated after a failure.

Daily counts come from a raw log to which files are appended as they are.  A second stream over the
log recomputes only the days a new batch touches, so a late row corrects its day.  No watermark drops
anything, and no state store has to hold every visit ever seen; the tables themselves are the state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from renewcast import schemas
from renewcast.operators.visits import dedupe_gate_visits
from renewcast.sources.ingest import NO_AGE_LIMIT, batch_size, ingest_files, stream_export_files
from renewcast.sources.versions import VersionStore


def _with_month(stream: DataFrame) -> DataFrame:
    return stream.withColumn("entry_month", F.date_format("entry_ts", "yyyy-MM"))


VISIT_TABLE_SCHEMA = StructType([*[f for f in schemas.VISITS.fields if f.name in schemas.VISIT_IDENTITY],
                                 StructField("first_file", StringType()), StructField("copies", LongType())])


def merge_visits(stored: DataFrame, new: DataFrame) -> DataFrame:
    """One row per distinct visit of both: its earliest file and the number of its copies."""
    both = stored.unionByName(dedupe_gate_visits(new))
    return both.groupBy(*schemas.VISIT_IDENTITY).agg(F.min("first_file").alias("first_file"), F.sum("copies").alias("copies"))


def start_visit_table(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                      files_per_batch: int | None = None) -> StreamingQuery:
    """Merge new gate files into the visit table, which has one row per visit and is stored by entry month.

    A restart with the same ``checkpoint_dir`` merges only files that arrived since.
    """
    table = VersionStore(spark, table_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        source = f"{checkpoint_dir} {batch_id}"
        if table.has(source):  # the batch is repeated, as its end was not recorded
            return
        months = [r["entry_month"] for r in _with_month(batch).select("entry_month").distinct().collect()]
        merged = merge_visits(table.read(VISIT_TABLE_SCHEMA, months), batch)
        table.replace_parts(_with_month(merged), "entry_month", source)

    stream = stream_export_files(spark, source_dir, schemas.VISITS, files_per_batch=files_per_batch)
    return (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def read_visit_table(spark: SparkSession, table_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """The visit table, optionally only some entry months (``yyyy-MM``)."""
    return VersionStore(spark, table_dir).read(VISIT_TABLE_SCHEMA, months)


def start_gate_log(spark: SparkSession, source_dir: str, log_dir: str, checkpoint_dir: str,
                   files_per_batch: int | None = 1) -> StreamingQuery:
    """Append new monthly gate files to the visit log (partitioned by ``entry_month``)."""
    return ingest_files(spark, source_dir, log_dir, checkpoint_dir, schemas.VISITS, "source_file",
                        partition_by=["entry_month"], files_per_batch=files_per_batch, transform=_with_month)


def read_gate_log(spark: SparkSession, log_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """The committed rows of the visit log, optionally only some entry months (partition pruning)."""
    log = spark.read.parquet(log_dir)
    if months:
        log = log.filter(F.col("entry_month").isin(*months))
    return log.drop("entry_month")


def daily_visits(log: DataFrame) -> DataFrame:
    """Distinct visits and distinct visitors per calendar day and venue."""
    visits = dedupe_gate_visits(log)
    return (visits.groupBy(F.to_date("entry_ts").alias("visit_date"), "venue")
            .agg(F.count(F.lit(1)).alias("visits"), F.count_distinct("customer_id").alias("visitors")))


def start_daily_counts(spark: SparkSession, log_dir: str, counts_dir: str, checkpoint_dir: str,
                       files_per_batch: int | None = None) -> StreamingQuery:
    """Keep running daily visit and visitor counts per venue as the visit log grows.

    The log written by :func:`start_gate_log` is read as a stream.  Each
    micro-batch recomputes, from the whole log but only its affected entry
    months (partition pruning), the counts of the (day, venue) groups the
    batch touched, and appends them tagged with the batch id.  A late row
    therefore corrects its own day.  A batch replayed after a failure
    appends the same values again, so counts are never added twice;
    :func:`current_daily_counts` reads the latest version of each group.
    """
    log = spark.read.parquet(log_dir)
    reader = spark.readStream.schema(log.schema).option("maxFileAge", NO_AGE_LIMIT)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", batch_size(log, files_per_batch))
    stream = reader.parquet(log_dir)

    def update(batch: DataFrame, batch_id: int) -> None:
        touched = batch.select(F.to_date("entry_ts").alias("visit_date"), "venue", "entry_month").distinct()
        touched = touched.persist()
        # One entry per month present in the batch: a bounded list for partition pruning.
        months = [r.entry_month for r in touched.select("entry_month").distinct().collect()]
        if not months:
            touched.unpersist()
            return
        counts = (daily_visits(read_gate_log(spark, log_dir, months))
                  .join(touched.select("visit_date", "venue"), ["visit_date", "venue"], "left_semi")
                  .withColumn("batch_id", F.lit(batch_id).cast("long")))
        counts.write.mode("append").parquet(counts_dir)
        touched.unpersist()

    return (stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def current_daily_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """The latest counts of every (day, venue) group written by :func:`start_daily_counts`."""
    versions = spark.read.parquet(counts_dir)
    latest = F.max_by(F.struct("visits", "visitors"), F.col("batch_id")).alias("_v")
    return versions.groupBy("visit_date", "venue").agg(latest).select("visit_date", "venue", "_v.visits",
                                                                         "_v.visitors")
