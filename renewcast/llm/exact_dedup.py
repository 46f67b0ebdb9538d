"""Exact deduplication by content-defined chunk recipes.

Texts are cut where their own content says so, equal chunks get one verified identifier,
and two documents are equal when their ordered identifier lists, their recipes, are.  Only
digests move between tasks, never the text of a document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from renewcast.llm.corpus import documents

# A chunk ends at the first sentence or clause end after its least length, or else at its
# greatest length.
MIN_CHARS, MAX_CHARS = 1024, 8192
CHUNK = rf"(?s).{{{MIN_CHARS},{MAX_CHARS - 2}}}?[.!?;:,] |.{{1,{MAX_CHARS}}}"


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space turned into one space; empty for NULL."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def recipes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns key, text_sha256 and recipe, the ordered identifiers of the text's chunks.

    An identifier is the place (key, chunk number) where a chunk first occurs.  It is
    verified: chunks share one only if their length, 64-bit hash and SHA-256 digest agree.
    """
    whole = docs.select(F.col(key).alias("key"), normalised(F.col(text)).alias("text"))
    cut = whole.select("key", F.sha2("text", 256).alias("text_sha256"),
                       F.posexplode_outer(F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0))).alias("number", "chunk"))
    chunks = cut.select("key", "text_sha256", "number", F.length("chunk").alias("length"),
                        F.xxhash64("chunk").alias("hash"), F.unhex(F.sha2("chunk", 256)).alias("digest"))
    found = ["length", "hash", "digest"]
    store = chunks.where("number is not null").groupBy(*found).agg(F.min(F.struct("key", "number")).alias("id"))
    # A set, so that a repeated row adds nothing; an empty text has no chunk and an empty recipe.
    return (chunks.join(store, found, "left").groupBy("key", "text_sha256")
            .agg(F.sort_array(F.collect_set(F.when(F.col("id").isNotNull(), F.struct("number", "id")))).alias("parts"))
            .select("key", "text_sha256", F.col("parts.id").alias("recipe")))


def duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: the key that stays for its text, the group's size, kept or not.

    Texts are equal when they are after turning each run of ASCII white space into one
    space; NULL is an empty text.  The smallest key of a group stays.  Repeated rows count
    once.  Other columns are not read, so their names cannot clash.
    """
    made = recipes(docs, key, text)
    groups = made.groupBy("recipe").agg(F.min("key").alias("keep_id"), F.count("*").alias("group_size"))
    return made.join(groups, "recipe").select(
        F.col("key").alias(key), "keep_id", "group_size", (F.col("key") == F.col("keep_id")).alias("kept"), "text_sha256")


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicate groups of all documents, the dropped ones included."""
    return duplicate_groups(documents(spark, data_dir))


DUPLICATE_GROUPS_SQL = """
with norm as (
    select doc_id, regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]+', ' ', 'g') as text from documents
)
select doc_id, min(doc_id) over same as keep_id, count(*) over same as group_size,
       doc_id = min(doc_id) over same as kept, sha256(text) as text_sha256
from norm window same as (partition by text)
"""
