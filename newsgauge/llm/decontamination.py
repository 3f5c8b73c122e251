"""Benchmark decontamination by size-partitioned MinHash containment.

A short test item inside a long document has a tiny Jaccard similarity, so
whole-document signatures miss it.  Here an item's MinHash sketch is its few
smallest shingle hashes, and a document is searched for them shingle by
shingle: the share of a sketch that is found estimates the item's containment
whatever the document's length.  Items are partitioned by size: larger ones
have larger sketches and must show more of them.  Candidates are then verified
on the full shingle sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsgauge.llm.words import free_name
from newsgauge.session import materialize

SHINGLE_WORDS = 5
#: (items up to this many shingles, sketch size, sketch hashes a document must hold).  An item
#: contained to 75 percent shows fewer with a chance below 1 in 10,000.
SIZE_PARTITIONS = ((32, 8, 1), (1 << 62, 16, 5))


def shingles(text: Column) -> Column:
    """Hashes of all runs of five words of the lower-cased text, in order; none for fewer words."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _runs(docs: DataFrame, column: str) -> DataFrame:
    """Turn a column of word hashes into one of shingle hashes, doubling the run length twice."""
    join = lambda a, b: F.zip_with(a, b, lambda x, y: F.xxhash64(x, y))
    tail = lambda name, skip, size: F.slice(name, skip + 1, F.greatest(F.size(column) - size + 1, F.lit(0)))
    pairs = docs.withColumn("_pairs", join(tail(column, 0, 2), tail(column, 1, 2)))
    fours = pairs.withColumn("_fours", join(tail("_pairs", 0, 4), tail("_pairs", 2, 4)))
    return fours.withColumn(column, join(tail("_fours", 0, 5), tail(column, 4, 5))).drop("_pairs", "_fours")


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.75) -> DataFrame:
    """Pairs of a document and a test item it contains: ``doc_id``, ``item_id``, ``containment``.

    Containment is the share of the item's distinct five-word shingles that the
    document holds, ``least`` or more.  ``docs`` needs ``doc_id`` and ``text``,
    ``benchmark`` ``item_id`` and ``text``; other columns are ignored.  Null
    texts and items of fewer than five words match nothing.  Repeated rows give
    one pair, of the largest containment.
    """
    hashed = benchmark.select("item_id", shingles(F.col("text")).alias("item")).distinct()
    items = _runs(hashed, "item").select("item_id", F.sort_array(F.array_distinct("item")).alias("item")).where("size(item) > 0")
    size, need = F.lit(None).cast("int"), F.lit(None).cast("int")
    for most, sketch, hits in reversed(SIZE_PARTITIONS):
        size = F.when(F.size("item") <= most, sketch).otherwise(size)
        need = F.when(F.size("item") <= most, hits).otherwise(need)
    items = materialize(items.select("item_id", "item", F.xxhash64("item").alias("item_key"), size.alias("size"), need.alias("need")), "test_items")
    # Read from its own small table, so Spark knows the sketches' size and broadcasts them only below its threshold.
    sketches = materialize(items.select("item_id", "item_key", "need", F.explode(F.slice("item", F.lit(1), F.col("size"))).alias("shingle")), "sketches")

    held = docs.select(F.col("doc_id").cast("long"), shingles(F.col("text")).alias("held"))
    found = _runs(held, "held").select("doc_id", F.explode(F.array_distinct("held")).alias("shingle")).join(sketches, "shingle")
    candidates = (found.groupBy("doc_id", "item_id", "item_key", "need").agg(F.countDistinct("shingle").alias("n"))
                  .where("n >= need").select("doc_id", "item_id", "item_key"))
    candidates = materialize(candidates, "leak_candidates")
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    full = _runs(texts.select("doc_id", shingles(F.col("text")).alias("held")), "held")
    common = F.size(F.array_intersect("item", "held")) / F.size("item")
    return (candidates.join(items.select("item_id", "item_key", "item"), ["item_id", "item_key"]).join(full, "doc_id")
            .select("doc_id", "item_id", common.alias("containment")).where(F.col("containment") >= least)
            .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment")))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.75) -> DataFrame:
    """The documents that contain no test item, with all their columns.  Rows without an id stay."""
    own = free_name(docs, "leak_id")
    leaks = find_leaks(docs, benchmark, least).select(F.col("doc_id").alias(own))
    return docs.join(leaks, docs["doc_id"] == F.col(own), "left_anti")
