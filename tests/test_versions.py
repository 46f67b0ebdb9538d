"""Stored tables: a rerun replaces what readers see, a failed run changes nothing."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from renewcast import schemas
from renewcast.sources.ingest import ingest_exports
from renewcast.sources.versions import VersionStore
from renewcast.streaming import gate

NUMBERS = "part string, n long"


def rows(spark, *values):
    return spark.createDataFrame(list(values), NUMBERS)


def test_a_failed_write_leaves_the_current_version(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path))
    assert store.read(NUMBERS).count() == 0
    store.replace({"a": rows(spark, ("x", 1)), "b": rows(spark, ("y", 2))})
    broken = rows(spark, ("x", 5)).withColumn("n", F.raise_error(F.lit("made-up failure")).cast("long"))
    with pytest.raises(Exception, match="made-up failure"):
        store.replace({"a": rows(spark, ("x", 3)), "b": broken})
    assert {r.n for r in store.read(NUMBERS).collect()} == {1, 2}
    store.replace({"a": rows(spark, ("x", 3))})
    assert {r.n for r in store.read(NUMBERS).collect()} == {3, 2} and [r.n for r in store.read(NUMBERS, ["a"]).collect()] == [3]


def test_parts_are_replaced_one_by_one(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path))
    store.replace_parts(rows(spark, ("jan", 1), ("feb", 2), ("feb", 3)), "part", "first")
    store.replace_parts(rows(spark, ("feb", 4), ("mar", 5)), "part", "second")
    store.replace_parts(rows(spark), "part", "nothing new")
    assert sorted(r.n for r in store.read("n long").collect()) == [1, 4, 5]
    assert store.has("nothing new") and not store.has("third")


def test_a_rerun_of_the_ingestion_replaces_the_tables(spark, sf0001, tmp_path):
    paths = {name: f"{sf0001}/{name}.parquet" for name in ("contracts", "customers", "cancellations", "recent_contracts")}
    store = VersionStore(spark, str(tmp_path))
    for _ in range(2):
        summary = {r.table_name: r.row_count for r in ingest_exports(spark, paths, str(tmp_path)).collect()}
        for name, path in paths.items():
            stored, given = store.read(schemas.EXPORTS[name], [name]), spark.read.schema(schemas.EXPORTS[name]).parquet(path)
            assert stored.count() == summary[name] == given.count() and stored.exceptAll(given).isEmpty()


def test_a_repeated_batch_is_merged_once(spark, tmp_path):
    day = datetime(2024, 6, 3, 10)
    visit = (1, "standard", day, day.replace(hour=12), "10:00", "12:00", "main", "d1", 0)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.VISITS.fields if f.name != "source_file")
    spark.createDataFrame([visit, visit], columns).write.parquet(f"{tmp_path}/files/source_file=june")
    gate.start_visit_table(spark, f"{tmp_path}/files", f"{tmp_path}/visits", f"{tmp_path}/check").awaitTermination()
    # As after a failure between the merge and the stream's own note of it.
    commit = tmp_path / "check" / "commits" / "0"
    commit.rename(tmp_path / "removed")
    (tmp_path / "check" / "commits" / ".0.crc").rename(tmp_path / "removed.crc")
    gate.start_visit_table(spark, f"{tmp_path}/files", f"{tmp_path}/visits", f"{tmp_path}/check").awaitTermination()
    assert [r.copies for r in gate.read_visit_table(spark, f"{tmp_path}/visits").collect()] == [2]
