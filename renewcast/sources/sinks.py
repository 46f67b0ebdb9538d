"""Writing result tables.

Writes never delete: every table goes to a folder that does not exist yet
(a new run folder, or a fresh name under the shared checkpoint root), so a
rerun produces a new, complete copy instead of overwriting files in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from renewcast.session import scratch_path


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: Sequence[str] | None = None) -> str:
    """Write ``df`` to a new folder ``path`` (fails if it exists) and return the path."""
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(path)
    return path


def new_run_folder(output_dir: str) -> str:
    """A fresh sub-folder name of ``output_dir`` for one run's outputs."""
    return f"{output_dir.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"


def publish(df: DataFrame, name: str, output_dir: str | None = None,
            partition_by: Sequence[str] | None = None) -> DataFrame:
    """Write a result table and return it read back from storage.

    Without ``output_dir`` the table goes to a fresh folder under the
    session's checkpoint root.  Reading back cuts the lineage: later steps
    and retried tasks start from the stored table.
    """
    path = f"{new_run_folder(output_dir)}/{name}" if output_dir else scratch_path(df.sparkSession, name)
    write_table(df, path, partition_by=partition_by)
    return df.sparkSession.read.parquet(path)
