"""Declared-schema readers for the exports.

Parquet and CSV are splittable, so a large export is read by many tasks;
filters and projections written later reach the scan (pushed filters,
pruned read schema) because nothing here forces an early materialisation.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from renewcast import schemas


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
               **options: str) -> DataFrame:
    """Load one export with a declared schema (no inference)."""
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("mode", "PERMISSIVE")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)


def read_folder(spark: SparkSession, folder: str, schema: StructType, fmt: str = "parquet",
                glob: str | None = None, file_column: str = "source_file") -> DataFrame:
    """Load every matching file of a folder as one table tagged with its file name.

    Unreadable files are skipped (``ignoreCorruptFiles``) rather than failing
    the whole load.  The tag comes from the file metadata, so it is right
    however the files are split into tasks.
    """
    data_schema = StructType([f for f in schema.fields if f.name != file_column])
    reader = (spark.read.schema(data_schema).format(fmt)
              .option("ignoreCorruptFiles", "true").option("recursiveFileLookup", "true"))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if fmt == "csv":
        reader = reader.option("header", "true")
    df = reader.load(folder)
    return df.withColumn(file_column, F.col("_metadata.file_name"))


class ExportTables:
    """The exports of one snapshot folder, loaded lazily with declared schemas.

    ``folder`` holds one ``<name>.parquet`` per export (file or directory).
    """

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet"):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.{self.fmt}")

    def load(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), schemas.EXPORTS[name], self.fmt)

    @cached_property
    def contracts(self) -> DataFrame:
        return self.load("contracts")

    @cached_property
    def customers(self) -> DataFrame:
        return self.load("customers")

    @cached_property
    def cancellations(self) -> DataFrame:
        return self.load("cancellations")

    @cached_property
    def visits(self) -> DataFrame:
        return self.load("visits")

    @cached_property
    def activities(self) -> DataFrame:
        return self.load("activities")

    @cached_property
    def recent_contracts(self) -> DataFrame:
        return self.load("recent_contracts")

    @cached_property
    def price_index(self) -> DataFrame:
        return self.load("price_index")

    @cached_property
    def scorecard(self) -> DataFrame:
        return self.load("scorecard")


def union_exports(*frames: DataFrame) -> DataFrame:
    """Stack exports by column name; a column missing from one export is NULL for its rows."""
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
