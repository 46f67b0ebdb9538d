"""Workbook decoding, file routing and header hygiene on files written by the tests (made up)."""

import pytest
from pyspark.sql import types as T

from renewcast.operators.columns import find_column, sanitize_column_names
from renewcast.sources.routing import route_files
from renewcast.sources.workbooks import read_workbooks


def test_workbooks_decode_in_parallel_with_error_rows(spark, tmp_path):
    (tmp_path / "a.csv").write_text("code,kind\n1,x\n2,y\n3,z\n")
    (tmp_path / "b.csv").write_text("code,kind\n4,w\n")
    (tmp_path / "broken.csv").write_bytes(b"\xff\xfe not text")  # made-up corrupt file
    schema = T.StructType([T.StructField("code", T.LongType()), T.StructField("kind", T.StringType())])
    rows = read_workbooks(spark, f"{tmp_path}/*.csv", schema, skip_rows=1, n_rows=1).collect()
    good = sorted((r.source_file, r.code, r.kind, r.row_number) for r in rows if r.error is None)
    assert good == [("a.csv", 2, "y", 0)]
    bad = [r for r in rows if r.error]
    assert [r.source_file for r in bad] == ["broken.csv"]


def test_route_files_by_exact_name_then_prefix(spark):
    files = spark.createDataFrame([("gate_2020_01.xlsx",), ("gate_notes.txt",), ("contracts.xlsx",), ("misc.csv",)],
                                  "file_name string")
    rules = [("prefix", "gate_", "visits"), ("exact", "contracts.xlsx", "contracts")]
    got = {(r.file_name, r.dataset, r.status) for r in route_files(files, rules, ["contracts", "visits", "calls"])
           .collect()}
    assert got == {("gate_2020_01.xlsx", "visits", "routed"), ("gate_notes.txt", "visits", "bad_extension"),
                   ("contracts.xlsx", "contracts", "routed"), ("misc.csv", None, "unrouted"),
                   (None, "calls", "missing")}


def test_sanitize_column_names_and_find_key(spark):
    df = spark.createDataFrame([(1, "a")], "`Contract No.` int, `Plan (name)` string")
    clean = sanitize_column_names(df)
    assert clean.columns == ["Contract_No_", "Plan__name_"]
    assert find_column(clean, "contract") == "Contract_No_"
    with pytest.raises(ValueError):
        sanitize_column_names(spark.createDataFrame([(1, 2)], "`a b` int, `a-b` int"))


def test_conform_union_and_dedupe(spark):
    from renewcast.operators.columns import conform_columns
    from renewcast.operators.contracts import dedupe_by_key
    from renewcast.sources.tables import union_exports
    a = spark.createDataFrame([("c1", 1, "x")], "`Contract No` string, customer long, junk string")
    b = spark.createDataFrame([("c1", 1), ("c2", 2)], "contract_no string, customer long")
    a2 = conform_columns(a, {"Contract No": "contract_no", "Sözleşme No": "contract_no"}, ["junk", "absent"])
    assert a2.columns == ["contract_no", "customer"]
    both = union_exports(a2, b, spark.createDataFrame([("c3", "extra")], "contract_no string, note string"))
    assert both.count() == 4 and "note" in both.columns
    deduped = dedupe_by_key(both.drop("note"), "contract_no", ("customer",))
    assert sorted(r.contract_no for r in deduped.collect()) == ["c1", "c2", "c3"]
