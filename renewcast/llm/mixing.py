"""Mixing sources to target weights by hierarchical token budgets.

Sources form a tree, for example domain, language, source.  A budget of tokens goes down the
tree by the nodes' weights.  A node that holds too little gives the rest to its siblings
first, and only what all of them cannot use goes back to the level above.  Each leaf then
takes whole documents from the front of seeded shuffles, its epochs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from renewcast.llm.corpus import documents
from renewcast.session import cut_lineage

PARTS = 1024  # tasks over which the rows of one leaf can spread
LEVELS = ("domain", "lang", "source")
# Relative to siblings; a node that is not named weighs 1.
WEIGHTS = {("prose",): 4.0, ("table",): 1.0, ("prose", "en"): 2.0}


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for NULL."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")).cast("long")


def domain_of(text: Column) -> Column:
    """``table`` for texts with cells divided by bars, else ``prose``."""
    return F.when(F.contains(text, F.lit(" | ")), "table").otherwise("prose")


def node_weight(path: Column, depth: int, weights: Mapping[tuple, float]) -> Column:
    weight = F.lit(1.0)
    for node, value in weights.items():
        if len(node) == depth:
            weight = F.when(path == F.array(*(F.lit(n).cast("string") for n in node)), float(value)).otherwise(weight)
    return weight


def leaf_budgets(leaves: DataFrame, depth: int, total_tokens: Column, max_epochs: int, weights: Mapping[tuple, float]) -> DataFrame:
    """Add ``budget`` to rows (path array<string>, tokens), one for each leaf of the tree.

    Among siblings, budget = min(capacity, share x weight), where the share that uses the
    parent's budget up is the greatest of those found by taking out the siblings with the
    least capacity for their weight one after the other.
    """
    capacity = (F.col("tokens") * max_epochs).cast("double")
    nodes = leaves.agg(F.array().cast("array<string>").alias("parent"), F.least(total_tokens, F.sum(capacity)).alias("given"))
    for level in range(1, depth + 1):
        path = F.slice("path", 1, level)
        children = leaves.groupBy(path.alias("path")).agg(F.sum(capacity).alias("capacity"))
        children = (children.withColumn("weight", node_weight(F.col("path"), level, weights))
                    .withColumn("parent", F.slice("path", 1, level - 1)).join(nodes, "parent"))
        siblings = Window.partitionBy("parent").orderBy(F.col("capacity") / F.col("weight"), "path")
        before = siblings.rowsBetween(Window.unboundedPreceding, -1)
        rest = siblings.rowsBetween(0, Window.unboundedFollowing)
        share = (F.col("given") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
        nodes = (children.withColumn("share", share)
                 .withColumn("share", F.max("share").over(Window.partitionBy("parent")))
                 .select(F.col("path").alias("parent"), F.least("capacity", F.col("share") * F.col("weight")).alias("given")))
    return leaves.join(nodes.select(F.col("parent").alias("path"), F.col("given").alias("budget")), "path")


def select_epochs(docs: DataFrame, levels: Sequence[str] = LEVELS, weights: Mapping[tuple, float] = WEIGHTS,
                  share: float = 1.0, max_epochs: int = 2, seed: int = 42, key: str = "doc_id", tokens: str = "n_tokens") -> DataFrame:
    """Columns key, the levels, tokens and epoch (from 0): the documents that the mix holds.

    The mix has ``share`` times the corpus's tokens, or as many as all leaves can give in
    ``max_epochs``.  A document used in two epochs has two rows.  In its last epoch a leaf
    takes documents in an order drawn from ``seed`` until its budget is reached, so it
    exceeds it by less than one document.  Documents without tokens are never selected.  A
    NULL level is a node of its own.  Weights must be positive.
    """
    rows = docs.where(F.col(tokens) > 0).select(key, *levels, tokens, F.array(*(F.col(c).cast("string") for c in levels)).alias("path"))
    leaves = cut_lineage(rows.groupBy("path").agg(F.sum(tokens).alias("tokens")))
    total = leaves.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0] * share
    budgets = leaf_budgets(leaves, len(levels), F.lit(float(total)), max_epochs, weights).select(
        "path", F.floor(F.col("budget") / F.col("tokens")).cast("int").alias("whole"),
        (F.col("budget") % F.col("tokens")).alias("rest"), F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    # The order is cut into ranges, so that a leaf with most of the corpus is sorted by many tasks.
    order = F.xxhash64(F.lit(seed), "whole", key)
    spread = rows.withColumn("part", F.pmod(F.xxhash64(key), F.lit(PARTS)).cast("int"))
    placed = spread.join(budgets, ["path", "part"]).withColumn("order", order).withColumn("range", F.shiftright("order", 54))
    ranges = placed.groupBy("path", "range").agg(F.sum(tokens).alias("held"))
    ranges = ranges.select("path", "range", F.coalesce(F.sum("held").over(
        Window.partitionBy("path").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))
    inside = Window.partitionBy("path", "range").orderBy("order", key).rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.col("earlier") + F.coalesce(F.sum(tokens).over(inside), F.lit(0))
    epochs = F.col("whole") + F.when(ahead < F.col("rest"), 1).otherwise(0)
    return (placed.join(ranges, ["path", "range"]).withColumn("epochs", epochs).where("epochs > 0")
            .select(key, *levels, tokens, F.explode(F.sequence(F.lit(0), F.col("epochs") - 1)).alias("epoch")))


def with_levels(docs: DataFrame) -> DataFrame:
    """The columns that the mix of the ``documents`` table is made by."""
    return docs.select("doc_id", domain_of(F.col("text")).alias("domain"), "lang", "source", word_count(F.col("text")).alias("n_tokens"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents and epochs of the training mix drawn from the whole corpus."""
    return select_epochs(with_levels(documents(spark, data_dir)))
