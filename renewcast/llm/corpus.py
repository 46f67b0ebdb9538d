"""Readers and small helpers that the corpus operators share."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``pages`` table: page_id, url, html."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a public vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def in_chunks(texts: Iterable[str], max_chars: int = 2_000_000) -> Iterator[list[str]]:
    """Group texts so that one group holds about ``max_chars`` characters.

    Every text stays whole; a longer one forms a group of its own.
    """
    group: list[str] = []
    held = 0
    for text in texts:
        group.append(text)
        held += len(text)
        if held >= max_chars:
            yield group
            group, held = [], 0
    if group:
        yield group
