"""Every stage of the corpus pipeline on a small corpus with odd rows added to it."""

import pytest
from pyspark.sql import functions as F
from renewcast.llm import bpe, simhash
from renewcast.llm.corpus import documents

NUMBERS = "0 1 2 3 4 5 6 7 8 9"


@pytest.fixture(scope="module")
def corpus(spark, sf0001):
    """Documents, and made-up ones without text, without letters, repeated and without a language or source."""
    docs = documents(spark, sf0001)
    text = docs.where("length(text) > 400").orderBy("doc_id").first()["text"]
    odd = [(900_001, None, "en", "web", 0), (900_002, "", "en", "web", 0), (900_003, NUMBERS, "en", "web", 19),
           (900_004, text, None, None, len(text)), (900_004, text, None, None, len(text))]
    return docs.unionByName(spark.createDataFrame(odd, docs.schema)).withColumn("added", F.lit("x"))


def stored(spark, df, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('stage')}/docs"
    df.write.parquet(path)
    return spark.read.parquet(path)


def ids(df) -> set:
    return {r.doc_id for r in df.select("doc_id").collect()}


def test_odd_texts_are_encoded_too(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "a<|endoftext|>é"), (3, "a<|endoftext|>é")], "doc_id int, text string")
    found = sorted((r.doc_id, len(r.ids), r.decodes_to_text) for r in bpe.encode_checked(rows).collect())
    assert [f[0] for f in found] == [1, 2, 3, 3] and found[0][1] == found[1][1] == 0 and all(f[2] for f in found)
