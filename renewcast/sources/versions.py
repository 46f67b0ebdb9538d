"""Tables whose readers see one complete version at a time.

Nothing is overwritten.  A new version goes to a new folder, and only then one small file is added
to the store's log that names everything the version consists of.  Readers follow the latest entries
of the log: a failed write changes nothing for them, and several tables, or several parts of one
table, switch together.  Old folders stay until their owner removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "version long, part string, path string, source string"


class VersionStore:
    """Named parts under one folder, each with a current version; a part is a table or a piece of one."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.folder}/log")
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def new_folder(self) -> str:
        return f"{self.folder}/data/{uuid.uuid4().hex}"

    def current(self, parts: Sequence[str] | None = None) -> dict[str, str]:
        """The path of the current version of each part (of all parts, or of those named)."""
        log = self.log() if parts is None else self.log().where(F.col("part").isin(*parts))
        latest = log.groupBy("part").agg(F.max_by("path", F.struct("version", "path")).alias("path"))
        return {r["part"]: r["path"] for r in latest.collect()}

    def has(self, source: str) -> bool:
        """Whether a version made from ``source`` was published before."""
        return not self.log().where(F.col("source") == source).isEmpty()

    def publish(self, paths: Mapping[str, str], source: str | None = None) -> None:
        """Make finished folders the current versions of their parts, all at once."""
        version = (self.log().agg(F.max("version")).first()[0] or 0) + 1
        rows = [(version, part, path, source) for part, path in paths.items()] or [(version, "", "", source)]
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.folder}/log")

    def replace(self, tables: Mapping[str, DataFrame]) -> dict[str, str]:
        """Write whole tables and make them current together; returns their paths."""
        folder = self.new_folder()
        for name, df in tables.items():
            df.write.parquet(f"{folder}/{name}")
        paths = {name: f"{folder}/{name}" for name in tables}
        self.publish(paths)
        return paths

    def replace_parts(self, df: DataFrame, part: str, source: str | None = None) -> None:
        """Write the rows of ``df`` by the value of the text column ``part``; each value's rows replace those it had.

        ``source`` names what the rows came from, so that a repeated attempt can be told by :meth:`has`.
        """
        folder = self.new_folder()
        df.write.partitionBy(part).parquet(folder)
        written = self.spark.read.schema(df.schema).parquet(folder)
        values = [r[part] for r in written.select(part).distinct().collect()]
        self.publish({v: f"{folder}/{part}={v}" for v in values}, source)

    def read(self, schema, parts: Sequence[str] | None = None) -> DataFrame:
        """All rows of the current versions of the parts; no rows if there are none yet."""
        paths = sorted(p for p in self.current(parts).values() if p)
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
