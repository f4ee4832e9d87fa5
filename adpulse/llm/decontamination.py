"""Finds benchmark items inside documents, however long these are: MinHash search by containment.

An item is found where a document holds at least 80 % of its five-word shingles. Then the document also
holds one of the item's least hashes, if slightly more of them are looked up than may be missing. How many
that is depends on the item's size, so items are partitioned by size: each partition has one sketch length,
and documents too small for it skip it. Every hit is verified by exact containment.

Words are lower-cased runs of letters and digits, so case, punctuation and line breaks don't matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.expressions import window_hashes

SHINGLE = 5
CONTAINMENT = 0.8

#: Most sketch rows or ids sent to every executor (under 100 MB); of larger tables, both sides of the join are shuffled.
MAX_BROADCAST_ROWS = 2_000_000


def _words(text: str) -> Column:
    return F.filter(F.split(F.lower(F.col(text).cast("string")), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(text: str, size: int) -> Column:
    """Hashes of a text's distinct shingles; null where there are fewer words."""
    return F.array_distinct(window_hashes(_words(text), size))


def _small(rows: DataFrame) -> DataFrame:
    """The rows, to be broadcast if there are few enough."""
    return F.broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def find_leaks(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row for each document and item that it holds: their ids, n_shingles of the item, n_shared and containment.

    An item of fewer than five words is found where its whole word sequence stands; it counts as one shingle.
    Null texts, and texts or items without words, are never part of a leak. Items with the same text, or without
    an id, are reported each; repeated rows are reported once, and documents with a null id are left out.
    """
    items = items.select(F.col(item_id), F.col(item_text).cast("string").alias("_text")).withColumn("_item", F.xxhash64(item_id, "_text"))
    items = items.dropDuplicates(["_item"]).withColumn("_words", F.least(F.size(_words("_text")), F.lit(SHINGLE))).where("_words > 0").checkpoint()
    docs = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("_doc"), F.col(text).cast("string").alias("_text"))
    found = None
    for row in items.select("_words").distinct().collect():  # five at most, and one unless there are short items
        leaks = _find(docs, items.where(F.col("_words") == row["_words"]), row["_words"])
        found = leaks if found is None else found.union(leaks)
    if found is None:
        found = _find(docs.limit(0), items, SHINGLE)
    names = items.select("_item", F.col(item_id).alias("_item_id"))
    return found.join(_small(names), "_item").select(
        F.col("_doc").alias(doc_id), F.col("_item_id").alias(item_id), F.col("_n").alias("n_shingles"), "n_shared", (F.col("n_shared") / F.col("_n")).alias("containment")
    )


def _find(docs: DataFrame, items: DataFrame, size: int) -> DataFrame:
    """Columns _doc, _item, _n and n_shared of the items that documents hold, by shingles of `size` words."""
    known = items.select("_item", _shingles("_text", size).alias("shingles")).withColumn("_n", F.size("shingles"))
    known = known.withColumn("_class", F.floor(F.log2("_n")).cast("int")).withColumn("_least", F.expr(f"ceil(CAST({CONTAINMENT} AS decimal(3, 2)) * _n)"))
    # A document misses at most n - least shingles; the sketch length holds for the largest item of the class.
    length = f"least(_n, CAST(floor({1 - CONTAINMENT:.2f} * (shiftleft(2, _class) - 1)) AS int) + 1)"
    sketch = known.select("_least", F.expr(f"explode(slice(sort_array(shingles), 1, {length}))").alias("hash")).groupBy("hash").agg(F.min("_least").alias("_least"))
    hashes = docs.select("_doc", _shingles("_text", size).alias("shingles")).select("_doc", F.coalesce(F.size("shingles"), F.lit(0)).alias("_size"), F.explode_outer("shingles").alias("hash"))
    hits = hashes.join(_small(sketch), "hash").where("_size >= _least").select("_doc").distinct().checkpoint()

    # Few documents hold part of an item, so their ids are sent around instead of all texts. Their shingles meet those of all items, each once.
    held = docs.join(_small(hits), "_doc", "left_semi").select("_doc", F.xxhash64("_text").alias("_version"), F.explode(_shingles("_text", size)).alias("hash"))
    shared = held.join(_small(known.select("_item", "_n", "_least", F.explode("shingles").alias("hash"))), "hash")
    shared = shared.groupBy("_doc", "_version", "_item", "_n", "_least").agg(F.count_distinct("hash").alias("n_shared"))
    return shared.where("n_shared >= _least").groupBy("_doc", "_item", "_n").agg(F.max("n_shared").alias("n_shared"))


def remove_leaks(docs: DataFrame, items: DataFrame, **columns: str) -> DataFrame:
    """The documents that hold no item. Rows with a null id stay."""
    doc_id = columns.get("doc_id", "doc_id")
    found = find_leaks(docs, items, **columns).select(F.col(doc_id).alias("_leaked")).distinct().checkpoint()
    return docs.join(_small(found), docs[doc_id] == F.col("_leaked"), "left_anti")
