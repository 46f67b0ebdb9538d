"""Document fingerprints: bottom-k sketches of word-shingle hashes.

A sketch holds the k smallest distinct hashes of a text's five-word shingles.  Sketches of
parts merge into the sketch of the whole, and two of them estimate how much two texts
resemble or contain each other and how many distinct shingles a text has.  All of it is
column expressions, so it runs in the JVM beside the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from renewcast.llm.corpus import documents

SHINGLE_WORDS = 5
SKETCH_SIZE = 128  # standard error of a resemblance j: sqrt(j (1 - j) / 128), 0.044 at most


def smallest(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def shingle_hashes(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """A hash for each run of ``words`` words; one for the whole of a shorter text.

    Words are runs of anything but ASCII white space.  A text without words has no hash.
    """
    hashed = F.transform(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), ""), lambda w: F.xxhash64(w))

    def shingles(all_words: Column) -> Column:
        starts = F.slice(all_words, F.lit(1), F.greatest(F.size(all_words) - words + 1, F.lit(0)))
        return (F.when(F.size(all_words) == 0, F.array().cast("array<bigint>"))
                .when(F.size(all_words) < words, F.array(F.xxhash64(all_words)))
                .otherwise(F.transform(starts, lambda first, i: F.xxhash64(
                    first, *(F.get(all_words, i + k) for k in range(1, words))))))

    # One-element transform: binds the word hashes to a variable, so they are computed once.
    return F.get(F.transform(F.array(hashed), shingles), F.lit(0))


def sketch(text: Column, k: int = SKETCH_SIZE) -> Column:
    """The fingerprint of a whole text as a sorted array of at most ``k`` hashes."""
    return smallest(shingle_hashes(text), k)


def merge(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of two texts' shingles together."""
    return smallest(F.concat(a, b), k)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of common shingles among all shingles of two texts, 0 to 1.

    Two texts without shingles resemble each other fully, one without and one with not at all.
    """
    union = merge(a, b, k)
    common = F.size(F.array_intersect(union, F.array_intersect(a, b)))
    return F.when(F.size(union) == 0, 1.0).otherwise(common / F.size(union))


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles: exact below ``k``, else from the k-th hash's rank."""
    share = (F.element_at(a, -1).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first text's shingles that the second one has, 0 to 1."""
    common = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, k)))


def as_text(a: Column) -> Column:
    """The sketch as hexadecimal digits, 16 for each hash."""
    return F.concat_ws("", F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")))


def with_next_row(df: DataFrame, key: str, columns: list[str], rows_per_bucket: int = 2048, max_buckets: int = 100_000) -> DataFrame:
    """Add ``next_<column>`` from the row with the next smaller key; the smallest key's is the largest's.

    Keys are dealt into ranges that one task sorts each.  Every range also gets a copy of
    the row that ends the range before it; there are ``max_buckets`` of these at most,
    which bounds the broadcast.  Keys must be distinct whole numbers.
    """
    span = df.agg(F.count("*").alias("n"), F.min(key).alias("low"), F.max(key).alias("high")).first()
    if not span.n:
        return df.select("*", *(F.col(c).alias(f"next_{c}") for c in columns))
    buckets = min(max_buckets, -(-span.n // rows_per_bucket))
    width = -(-(span.high - span.low + 1) // buckets)
    bucket = F.floor((F.col(key) - span.low) / width)
    ends = df.groupBy(bucket.alias("_bucket")).agg(F.max(key).alias(key))
    order = Window.orderBy("_bucket")
    guests = ends.select("_bucket", F.coalesce(F.lag(key).over(order), F.lit(span.high)).alias(key))
    rows = df.withColumns({"_bucket": bucket, "_own": F.lit(True)}).unionByName(
        df.join(F.broadcast(guests), key).withColumn("_own", F.lit(False)))
    before = Window.partitionBy("_bucket").orderBy("_own", key)
    return (rows.withColumns({f"next_{c}": F.lag(c).over(before) for c in columns})
            .where("_own").drop("_bucket", "_own"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited form, and how alike they are.

    The edited form has the text's second half replaced by as much of the next document.
    NULL texts count as empty; columns besides doc_id and text are not read.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("sketch", sketch(F.col("text")))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    paired = (with_next_row(rows, "doc_id", ["text", "sketch"]).withColumn("n_chars", F.length("text").cast("long"))
              .withColumn("edited", F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int")),
                                             F.substring("next_text", F.lit(1), half)))
              .select("doc_id", "n_chars", "sketch", "next_sketch", F.sha2("edited", 256).alias("edited_sha256"),
                      sketch(F.col("edited")).alias("edited_sketch")))
    own, edited, following = F.col("sketch"), F.col("edited_sketch"), F.col("next_sketch")
    return paired.select(
        "doc_id", "n_chars", "edited_sha256", as_text(own).alias("fingerprint"), as_text(edited).alias("edited_fingerprint"),
        resemblance(own, edited).alias("near_edited"), resemblance(own, following).alias("near_next"),
        distinct_shingles(own).alias("distinct_shingles"), containment(own, edited).alias("contained_in_edited"))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, each beside its edited text's and the next document's."""
    return edited_fingerprints(documents(spark, data_dir))
