"""Near-duplicate documents by ProbMinHash, banding and exact verification.

A document is a set of word shingles. Each shingle sends a stream of random arrivals, a Poisson
process whose rate is its weight, and every arrival hits one of ``REGISTERS`` registers at random;
a register keeps the shingle that arrives first. Two documents agree in a register with a
probability equal to the probability Jaccard similarity of their weights. All weights are equal,
however often a text repeats a shingle: that probability is then the Jaccard similarity of the
sets, by which links are defined, so texts that repeat a passage differently still meet. A
stream ends as soon as its next arrival is later than all registers, so long documents cost
about one arrival per shingle.

Documents that agree in all registers of a band are candidates. Each bucket first ties its
members to one of them; candidates are verified by the exact Jaccard similarity of their
shingle sets, and verified links form classes. Members that did not join the largest class of
a bucket are then compared with a few members of each other class in it, and those that are still
apart with all of them, so no link between different texts is lost, while the pairs within a
class of copies are never listed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytocohort.llm.components import components
from cytocohort.llm.hashing import WordHashes, mix64, shingles, slabs
from cytocohort.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORDS_PER_SHINGLE = 5
MIN_SIMILARITY = 0.8
BANDS, ROWS = 48, 7
REGISTERS = BANDS * ROWS
LONGEST_BLOCK = 64
SAMPLES = 8
COUNTERS = 2**18
COPY_SLOTS = 256


def prob_minhash(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, sets: int,
                 registers: int = REGISTERS) -> np.ndarray:
    """Signatures of many weighted sets at once, as an array of (sets, registers) elements.

    ``elements`` are 64-bit hashes, ``owner`` the number of the set each belongs to. Arrivals are
    drawn in blocks that double in length; those after the last register's time change nothing.
    """
    first = np.full(sets * registers, np.inf)
    holder = np.zeros(sets * registers, np.uint64)
    latest = np.full(sets, np.inf)
    clock = np.zeros(len(elements))
    drawn, block = 0, 1
    while len(elements):
        step = mix64(np.arange(drawn, drawn + block, dtype=np.uint64))
        bits = mix64(elements[:, None] ^ step[None, :])
        gaps = -np.log(((bits >> np.uint64(12)).astype(float) + 0.5) * 2.0**-52) / weights[:, None]
        times = clock[:, None] + np.cumsum(gaps, axis=1)
        slots = owner[:, None] * registers + (mix64(bits) % np.uint64(registers)).astype(np.int64)
        early = times < latest[owner][:, None]
        t, s = times[early], slots[early]
        np.minimum.at(first, s, t)
        won = first[s] == t
        holder[s[won]] = np.broadcast_to(elements[:, None], times.shape)[early][won]
        latest = first.reshape(sets, registers).max(axis=1)
        going = times[:, -1] < latest[owner]
        elements, weights, owner, clock = elements[going], weights[going], owner[going], times[going, -1]
        drawn, block = drawn + block, min(2 * block, LONGEST_BLOCK)
    return holder.reshape(sets, registers)


def band_keys(signatures: np.ndarray, rows: int = ROWS) -> np.ndarray:
    """One 64-bit key per band, different for equal values in different bands."""
    bands = signatures.reshape(len(signatures), -1, rows)
    keys = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2]).copy()
    for i in range(rows):
        keys = mix64(keys ^ bands[:, :, i])
    return keys.view(np.int64)


def _signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    words = WordHashes()
    for batch in batches:
        texts = batch["text"].tolist()
        for part in slabs(texts):
            sets = [np.unique(shingles(words.of(t.lower().split()), WORDS_PER_SHINGLE)) for t in texts[part]]
            sizes = [len(s) for s in sets]
            keys = band_keys(prob_minhash(
                np.concatenate(sets), np.ones(sum(sizes)),
                np.repeat(np.arange(len(sets)), sizes), len(sets)))
            yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[part], "copy_key": batch["copy_key"].iloc[part],
                                "bands": [k if n else k[:0] for k, n in zip(keys, sizes)]})


def _shingled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    words = WordHashes()
    for batch in batches:
        sets = [np.unique(shingles(words.of(t.lower().split()), WORDS_PER_SHINGLE)).tobytes() for t in batch["text"]]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": sets})


def _similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        same = []
        for x, y in zip(batch["x"], batch["y"]):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            same.append(both / max(1, len(x) + len(y) - both))
        yield pd.DataFrame({"a": batch["a"], "b": batch["b"], "similarity": np.array(same, float)})


def _first_copies(keyed: DataFrame) -> DataFrame:
    """Distinct (doc_id, first) from (doc_id, copy_key); ``first`` is the smallest doc_id with that key.

    A key's rows are dealt over ``COPY_SLOTS`` slots. Only the slots' smallest ids meet in one place, so a
    text that a large part of all documents repeat is spread over many tasks.
    """
    dealt = keyed.withColumn("slot", F.pmod(F.xxhash64("doc_id"), F.lit(COPY_SLOTS)).cast("int"))
    slots = materialize(dealt.groupBy("copy_key", "slot").agg(F.min("doc_id").alias("least")), "copy-slots")
    firsts = slots.groupBy("copy_key").agg(F.min("least").alias("first"))
    named = slots.select("copy_key", "slot").join(firsts, "copy_key")
    return dealt.join(named, ["copy_key", "slot"]).select("doc_id", "first").distinct()


def _with_prefixes(sets: DataFrame, least: float) -> DataFrame:
    """Per document the shingles of which a similar one must share at least one: doc_id, n, prefix.

    Under any order of all shingles, two sets with a Jaccard similarity of ``least`` or more share one of
    the first n - least * n + 1 of either, or of fewer once both sizes are known. Putting rare shingles
    first makes that a sharp test: documents that merely share a passage differ in their rare ones. How
    common a shingle is comes from a table of ``COUNTERS`` sums, whose size does not depend on the data.
    """
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for own in batch["shingles"]:
                np.add.at(total, (np.frombuffer(own, np.uint64) % np.uint64(COUNTERS)).astype(np.int64), 1)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"counter": used, "n": total[used]})

    sums = sets.mapInPandas(counted, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    common = np.zeros(COUNTERS, np.int64)
    common[sums["counter"].to_numpy(np.int64)] = sums["n"].to_numpy(np.int64)
    shared = sets.sparkSession.sparkContext.broadcast(common)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for own in batch["shingles"]:
                own = np.frombuffer(own, np.uint64)
                rare = np.lexsort((own, shared.value[(own % np.uint64(COUNTERS)).astype(np.int64)]))
                out.append(own[rare[: len(own) - int(np.ceil(least * len(own) - 1e-9)) + 1]].view(np.int64))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n": [len(b) // 8 for b in batch["shingles"]], "prefix": out})

    return materialize(sets.mapInPandas(cut, "doc_id long, n long, prefix array<long>"), "prefixes")


def _verified(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose shingle sets have an exact Jaccard similarity of at least ``least``."""
    x, y = (sets.select(F.col("doc_id").alias(k), F.col("shingles").alias(v)) for k, v in (("a", "x"), ("b", "y")))
    scored = pairs.join(x, "a").join(y, "b").mapInPandas(_similar, "a long, b long, similarity double")
    return materialize(scored.where(F.col("similarity") >= least).select("a", "b"), "links")


def _open_buckets(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members of the buckets whose members are not all of one class: bucket, id, class, main.

    ``main`` is the largest class of the bucket.
    """
    tied = components(links)
    classed = materialize(members.join(tied, members["id"] == tied["node"], "left")
                          .select("bucket", "id", F.coalesce("component", "id").alias("class")), "classed")
    counts = classed.groupBy("bucket", "class").agg(F.count("*").alias("n"))
    mixed = (counts.groupBy("bucket").agg(F.max_by("class", F.struct("n", "class")).alias("main"), F.count("*").alias("k"))
             .where("k > 1").drop("k"))
    return materialize(classed.join(mixed, "bucket"), "open-buckets")


def _across(left: DataFrame, right: DataFrame, tested: DataFrame, least: float) -> DataFrame:
    """Distinct pairs (a < b) of one bucket and different classes that can be similar and are not ``tested``."""
    apart = left.select("bucket", F.col("id").alias("a"), F.col("class").alias("of_a"), F.col("n").alias("n_a"),
                        F.col("prefix").alias("of_this"))
    others = right.select("bucket", F.col("id").alias("b"), F.col("class").alias("of_b"), F.col("n").alias("n_b"),
                          F.col("prefix").alias("of_that"))
    # Sets of these sizes must share so many shingles, and then one among the rarest that could be left out.
    needed = F.ceil((F.col("n_a") + F.col("n_b")) * F.lit(least / (1 + least)) - 1e-9)
    rarest = [F.slice(p, F.lit(1), (F.col(n) - needed + 1).cast("int")) for p, n in (("of_this", "n_a"), ("of_that", "n_b"))]
    possible = F.when((F.col("of_a") != F.col("of_b")) & (needed <= F.least("n_a", "n_b")), F.arrays_overlap(*rarest))
    pairs = apart.join(others, (apart["bucket"] == others["bucket"]) & possible).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return materialize(pairs.join(tested, ["a", "b"], "left_anti"), "pairs")


def duplicate_classes(docs: DataFrame, least: float = MIN_SIMILARITY) -> DataFrame:
    """The class of near-duplicates of every document: doc_id, class_id (its smallest doc_id).

    ``docs`` has doc_id and text. Classes are the connected components of links between texts
    whose sets of five-word shingles (lower-case words between ASCII white space) have a Jaccard
    similarity of at least ``least``; texts of one to four words count as one shingle. One row
    per distinct doc_id. Equal texts, empty ones among them, are one class. A NULL text is a class of
    its own, rows without doc_id are left out, and an empty table gives no rows.
    """
    named = docs.where("doc_id IS NOT NULL")
    text = named.select("doc_id", F.col("text").cast("binary").alias("text")).where("text IS NOT NULL")
    signed = materialize(text.select("doc_id", F.unhex(F.md5("text")).alias("copy_key"), "text")
                         .mapInPandas(_signed, "doc_id long, copy_key binary, bands array<long>"), "signatures")
    copies = materialize(_first_copies(signed.select("doc_id", "copy_key")), "copies")
    buckets = (signed.join(copies.where("doc_id = first").select("doc_id"), "doc_id", "left_semi")
               .select(F.col("doc_id").alias("id"), F.explode("bands").alias("bucket")))
    hubs = buckets.groupBy("bucket").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub != last")
    shared = materialize(buckets.join(hubs.select("bucket", "hub"), "bucket"), "buckets")

    # The sets are joined with their documents in one way at all sizes, by a merge join.
    nodes = shared.select(F.col("id").alias("doc_id")).distinct()
    sets = materialize(text.join(nodes.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
                       .mapInPandas(_shingled, "doc_id long, shingles binary"), "shingle-sets")

    pairs = materialize(shared.where("id != hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct(), "pairs")
    links, tested = _verified(pairs, sets, least), pairs
    left = _open_buckets(shared.select("bucket", "id"), links)
    prefixes = _with_prefixes(sets.join(left.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi"), least)
    described = left.join(prefixes.withColumnRenamed("doc_id", "id"), "id")
    # Most documents outside the largest class are near some of its members, so try a few first.
    some = described.withColumn("turn", F.pmod(F.xxhash64("id"), F.lit(SAMPLES))).groupBy("bucket", "class", "turn").agg(
        F.min(F.struct("id", "n", "prefix")).alias("one")).select("bucket", "class", "one.*")
    pairs = _across(described.where("class != main"), some, tested, least)
    links, tested = links.union(_verified(pairs, sets, least)), tested.union(pairs)
    # What is still apart is compared with every member of the other classes.
    left = _open_buckets(left.select("bucket", "id"), links).join(prefixes.withColumnRenamed("doc_id", "id"), "id")
    links = links.union(_verified(_across(left.where("class != main"), left, tested, least), sets, least))

    tied = components(links)
    classes = copies.join(tied, copies["first"] == tied["node"], "left").groupBy("doc_id").agg(
        F.min(F.coalesce("component", "first")).alias("class_id"))
    return classes.union(named.where("text IS NULL").select("doc_id", F.col("doc_id").alias("class_id")).distinct()
                         .join(copies, "doc_id", "left_anti"))
