"""Find benchmark items inside documents: size-partitioned MinHash containment search.

A short item inside a long document has a tiny Jaccard similarity to it, so plain MinHash
banding misses it. Here only the item is sketched, by its smallest shingle hashes, and a
document is a candidate when it holds any of them. Items are partitioned by size, and each
partition keeps just enough hashes that an item sharing the wanted part of its shingles must
show at least one: with n shingles and containment t at most (1 - t) n are absent, so one
hash more than that can never all be missing. The search therefore loses nothing, and the
exact containment of each candidate is counted afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytocohort.llm.shingles import WORDS_PER_SHINGLE, shingle_hashes, words
from cytocohort.session import materialize

MIN_CONTAINMENT = 0.8


def item_sketches(items: DataFrame, k: int = WORDS_PER_SHINGLE, containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Per item: its distinct shingle hashes, its size partition and that partition's MinHash sketch."""
    hashes = F.array_sort(F.array_distinct(shingle_hashes(words(F.col("text")), k)))
    sized = (items.select("item_id", hashes.alias("shingles")).distinct()
             .withColumn("n", F.size("shingles")).where("n > 0")
             .withColumn("partition", F.ceil(F.log2(F.col("n"))).cast("int")))
    largest = F.pow(F.lit(2), F.col("partition"))
    keep = (F.floor(largest * F.lit(1 - containment) + F.lit(1e-9)) + 1).cast("int")
    return sized.withColumn("sketch", F.slice("shingles", F.lit(1), keep))


def contaminated(docs: DataFrame, items: DataFrame, k: int = WORDS_PER_SHINGLE,
                 containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    ``docs`` has doc_id and text, ``items`` item_id and text. Returns distinct rows of doc_id,
    item_id, item_shingles, shared_shingles and containment (shared part of the item's
    shingles), at least ``containment``. Texts of fewer than ``k`` words, NULL among them, have
    no shingles and match nothing; so do empty tables. Neither table is broadcast by force: the
    sketches are written first, so that their size decides how they are joined.
    """
    sketches = materialize(item_sketches(items, k, containment), "item-sketches")
    wanted = materialize(sketches.select("item_id", F.explode("sketch").alias("shingle")), "item-hashes")
    text = docs.select("doc_id", "text")
    found = text.select("doc_id", F.explode(shingle_hashes(words(F.col("text")), k)).alias("shingle"))
    candidates = materialize(found.join(wanted, "shingle").select("doc_id", "item_id").distinct(), "item-candidates")
    shared = F.size(F.array_intersect("doc_shingles", "shingles"))
    return (
        text.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
        .select("doc_id", F.array_distinct(shingle_hashes(words(F.col("text")), k)).alias("doc_shingles"))
        .join(candidates, "doc_id").join(sketches, "item_id")
        .select("doc_id", "item_id", F.col("n").alias("item_shingles"), shared.alias("shared_shingles"))
        .withColumn("containment", F.col("shared_shingles") / F.col("item_shingles"))
        .where(F.col("containment") >= containment).distinct()
    )
