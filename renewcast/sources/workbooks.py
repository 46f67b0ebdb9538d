"""Decoding many workbook files in parallel.

Files are listed with Spark's ``binaryFile`` source and decoded inside tasks
by ``mapInPandas`` with a caller-supplied decoder (bytes -> pandas frame of
the first sheet).  Each file is one row of the binary listing, so files are
spread over tasks; one file's rows never leave its task before they are a
DataFrame.  A file that fails to decode yields one error row instead of
failing the job.
"""

from __future__ import annotations

import io
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def csv_decoder(content: bytes) -> pd.DataFrame:
    """Decode a CSV export (header row, all cells as text)."""
    return pd.read_csv(io.StringIO(content.decode("utf-8")), dtype=str, keep_default_na=False)


def read_workbooks(spark: SparkSession, glob: str, schema: T.StructType,
                   decode: Callable[[bytes], pd.DataFrame] = csv_decoder,
                   skip_rows: int = 0, n_rows: int | None = None) -> DataFrame:
    """Rows of every matching file's first sheet, cast to ``schema`` (text columns recommended).

    ``skip_rows`` and ``n_rows`` select a row window of each sheet.  Adds
    ``source_file``, ``row_number`` (0-based within the window) and ``error``
    (NULL for decoded rows; for a file that could not be decoded a single row
    with only ``source_file`` and ``error`` set).
    """
    names = [f.name for f in schema.fields]
    out_schema = T.StructType(list(schema.fields) + [
        T.StructField("source_file", T.StringType()), T.StructField("row_number", T.LongType()),
        T.StructField("error", T.StringType())])

    def decode_batches(batches):
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                name = path.rsplit("/", 1)[-1]
                try:
                    sheet = decode(bytes(content))
                    sheet = sheet.iloc[skip_rows: None if n_rows is None else skip_rows + n_rows]
                    frame = pd.DataFrame({c: (sheet[c].astype(object).where(sheet[c].notna(), None)
                                              if c in sheet.columns else None) for c in names})
                    frame["source_file"] = name
                    frame["row_number"] = range(len(frame))
                    frame["error"] = None
                except Exception as err:  # a bad file becomes an error row
                    frame = pd.DataFrame({c: [None] for c in names})
                    frame["source_file"] = name
                    frame["row_number"] = [None]
                    frame["error"] = [f"{type(err).__name__}: {err}"]
                yield frame

    folder, pattern = glob.rsplit("/", 1)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(folder))
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields] +
                               list(out_schema.fields[len(schema.fields):]))
    decoded = files.select("path", "content").repartition(F.col("path")).mapInPandas(decode_batches, text_schema)
    return decoded.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields],
                          "source_file", "row_number", "error")
