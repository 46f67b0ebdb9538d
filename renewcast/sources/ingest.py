"""Loading export files into tables: whole snapshots and incremental folders.

Incremental loads use Structured Streaming's file source with a
``Trigger.AvailableNow`` run: the checkpoint records which files were
consumed and the file sink commits each batch exactly once, so a stopped
and restarted load picks up only new files and never appends a file twice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from renewcast import schemas
from renewcast.sources.tables import read_table
from renewcast.sources.versions import VersionStore

NO_AGE_LIMIT = "36500d"
CONTRACT_EXPORTS = ("contracts", "customers", "cancellations", "recent_contracts")
FULL_BATCHES = 4  # that the files of a folder come in at most, however many they are


class MissingExportError(FileNotFoundError):
    """A required export was not supplied."""


def ingest_exports(spark: SparkSession, paths: Mapping[str, str], output_dir: str,
                   required: Sequence[str] = CONTRACT_EXPORTS, fmt: str = "parquet") -> DataFrame:
    """Load each export with its declared schema as the current table of its name in ``output_dir``.

    Fails before writing anything when a required export is missing.  All tables switch to the new
    exports together, and a rerun replaces them (see :class:`renewcast.sources.versions.VersionStore`).
    Returns ``(table_name, row_count, null_key_count)`` read from the written
    tables; the key is each export's first column.
    """
    missing = [name for name in required if name not in paths]
    frames = {}
    for name in required:
        if name in missing:
            continue
        try:
            df = read_table(spark, paths[name], schemas.EXPORTS[name], fmt)
            df.inputFiles()  # resolves the path now, so a missing export fails before any write
            frames[name] = df
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                missing.append(name)
            else:
                raise
    if missing:
        raise MissingExportError(f"required exports missing: {', '.join(sorted(missing))}")
    summaries = []
    for name, path in VersionStore(spark, output_dir).replace(frames).items():
        stored = spark.read.schema(schemas.EXPORTS[name]).parquet(path)
        key = schemas.EXPORTS[name].fields[0].name
        summaries.append(stored.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                                    F.count_if(F.col(key).isNull()).alias("null_key_count")))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def batch_size(files: DataFrame, least: int) -> int:
    """How many files a batch takes: ``least``, or a fixed share of all if that is more.

    A batch may have to write or count again whatever its rows touch.  With a fixed number of
    files in each, that work would grow with the square of the number of files.
    """
    return max(least, -(-len(files.inputFiles()) // FULL_BATCHES))


def stream_export_files(spark: SparkSession, source_dir: str, schema: StructType, file_column: str = "source_file",
                        fmt: str = "parquet", files_per_batch: int | None = None) -> DataFrame:
    """A stream of the rows of every export file appearing in ``source_dir``, tagged with the file name.

    ``source_dir`` holds one folder per export file named ``<file_column>=<file name>``
    (the layout Spark's partitioned writers produce), so the tag comes from
    partition discovery.  Unreadable files are skipped.  A file counts as new
    however old it is: late exports can be far older than those loaded before.
    With ``files_per_batch`` files come in batches of :func:`batch_size`.
    """
    reader = (spark.readStream.schema(schema).format(fmt)
              .option("ignoreCorruptFiles", "true").option("maxFileAge", NO_AGE_LIMIT))
    if files_per_batch:
        present = spark.read.schema(schema).format(fmt).load(source_dir)
        reader = reader.option("maxFilesPerTrigger", batch_size(present, files_per_batch))
    return reader.load(source_dir)


def ingest_files(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                 schema: StructType, file_column: str = "source_file", partition_by: Sequence[str] = (),
                 fmt: str = "parquet", files_per_batch: int | None = None,
                 transform=None) -> StreamingQuery:
    """Append every not-yet-loaded export file of ``source_dir`` to the table at ``table_dir``.

    Runs as an ``availableNow`` streaming query; call ``awaitTermination()``
    on the result.  Restarting with the same ``checkpoint_dir`` loads only
    files that arrived since.
    """
    stream = stream_export_files(spark, source_dir, schema, file_column, fmt, files_per_batch)
    if transform is not None:
        stream = transform(stream)
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", table_dir).option("checkpointLocation", checkpoint_dir)
              .trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start()


def file_summary(table: DataFrame, ts: str, file_column: str = "source_file",
                 first: str = "first_entry", last: str = "last_entry", null_times: bool = False) -> DataFrame:
    """Per loaded file: rows, earliest and latest ``ts``, rows without a time (optional) and without a customer."""
    aggs = [F.count(F.lit(1)).alias("rows"), F.min(ts).alias(first), F.max(ts).alias(last)]
    if null_times:
        aggs.append(F.count_if(F.col(ts).isNull()).alias("null_times"))
    aggs.append(F.count_if(F.col("customer_id").isNull()).alias("null_customers"))
    return table.groupBy(file_column).agg(*aggs)
