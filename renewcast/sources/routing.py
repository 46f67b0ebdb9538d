"""Routing uploaded files to datasets by name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def route_files(files: DataFrame, rules: Sequence[tuple[str, str, str]], required: Sequence[str],
                extensions: Sequence[str] = (".xlsx", ".xls", ".csv", ".parquet"),
                name_col: str = "file_name") -> DataFrame:
    """Assign each file to a dataset and report the required datasets no file provides.

    ``rules`` are ``(kind, pattern, dataset)`` with kind ``"exact"`` or
    ``"prefix"``; exact names win over prefixes, earlier rules over later
    ones.  Output rows: ``(file_name, dataset, extension_ok, status)`` with
    status ``routed``, ``bad_extension`` or ``unrouted``, plus one
    ``(NULL, dataset, NULL, 'missing')`` row per required dataset without a
    routed file.
    """
    name = F.col(name_col)
    ordered = sorted(enumerate(rules), key=lambda r: (r[1][0] != "exact", r[0]))
    dataset = None
    for _, (kind, pattern, target) in ordered:
        cond = (name == F.lit(pattern)) if kind == "exact" else name.startswith(pattern)
        dataset = F.when(cond, F.lit(target)) if dataset is None else dataset.when(cond, F.lit(target))
    ext_ok = F.lower(F.regexp_extract(name, r"(\.[^.]+)$", 1)).isin(*[e.lower() for e in extensions])
    routed = (files.select(name.alias("file_name"), dataset.alias("dataset"), ext_ok.alias("extension_ok"))
              .withColumn("status", F.when(F.col("dataset").isNull(), "unrouted")
                          .when(~F.col("extension_ok"), "bad_extension").otherwise("routed")))
    needed = files.sparkSession.createDataFrame([(d,) for d in required], "dataset string")
    present = routed.filter(F.col("status") == "routed").select("dataset")
    missing = (needed.join(present, "dataset", "left_anti")
               .select(F.lit(None).cast("string").alias("file_name"), "dataset",
                       F.lit(None).cast("boolean").alias("extension_ok"), F.lit("missing").alias("status")))
    return routed.unionByName(missing)
