"""Column-name hygiene for exports whose headers carry spaces, dots or brackets."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_UNSAFE = re.compile(r"[^0-9A-Za-z_]")


def sanitize_name(name: str) -> str:
    """Every character outside letters, digits and underscore becomes ``_``."""
    return _UNSAFE.sub("_", name)


def sanitize_column_names(df: DataFrame) -> DataFrame:
    """Rename all columns with :func:`sanitize_name`; two columns mapping to one name is an error."""
    new = [sanitize_name(c) for c in df.columns]
    dupes = sorted({n for n in new if new.count(n) > 1})
    if dupes:
        raise ValueError(f"column names collide after sanitizing: {dupes}")
    return df.toDF(*new)


def find_column(df: DataFrame, fragment: str) -> str:
    """The one column whose name contains ``fragment`` (case-insensitive)."""
    hits = [c for c in df.columns if fragment.lower() in c.lower()]
    if len(hits) != 1:
        raise KeyError(f"{len(hits)} columns contain {fragment!r}: {hits}")
    return hits[0]


def merge_variants(df: DataFrame, variants: dict[str, str]) -> DataFrame:
    """Fold each accepted variant of a column into the canonical one, where that is NULL."""
    out = df
    for variant, name in variants.items():
        out = out.withColumn(name, F.coalesce(name, variant)).drop(variant)
    return out


def conform_columns(df: DataFrame, renames: dict[str, str] | None = None,
                    drop: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Rename column variants to their canonical names and drop listed columns when present.

    ``renames`` maps each accepted variant to the canonical name; variants not
    in the table are ignored, as are dropped columns that are absent.
    """
    present = {k: v for k, v in (renames or {}).items() if k in df.columns}
    out = df.withColumnsRenamed(present) if present else df
    return out.drop(*[c for c in drop if c in out.columns])
