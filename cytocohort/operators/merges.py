"""Upserting the subject and count change feeds into the stored tables.

Both merges keep, per key, the newest version and whether that newest time
carries more than one distinct version. That state is built from two plain
aggregates over structs that lead with the time: the maximum picks the newest
time and, within it, the greatest version; the minimum over the negated time
picks the newest time and its smallest version. The newest time is conflicting
exactly when the two versions differ. Max and min are idempotent and order-free,
so re-delivered rows change nothing, late rows count whenever they are newest,
and the same state can be kept by a streaming aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytocohort.schema import SUBJECT_ATTRS

COUNT_KEY = ("sample_id", "population")


def newest_state(feed: DataFrame, keys: list[str], time_col: str, version: list[str]) -> DataFrame:
    """Per key: newest time, the greatest and smallest versions at that time, and a conflict flag."""
    micros = F.unix_micros(F.col(time_col))
    hi = F.max(F.struct(micros.alias("t"), *[F.col(c) for c in version])).alias("_hi")
    lo = F.min(F.struct((-micros).alias("t"), *[F.col(c) for c in version])).alias("_lo")
    return feed.groupBy(*keys).agg(hi, lo)


def resolve_state(state: DataFrame, keys: list[str], time_col: str, version: list[str]) -> DataFrame:
    """From the aggregated state, the winning version per key and whether it conflicts."""
    same = F.lit(True)
    for c in version:
        same = same & F.col(f"_hi.{c}").eqNullSafe(F.col(f"_lo.{c}"))
    return state.select(
        *keys,
        F.timestamp_micros(F.col("_hi.t")).alias(time_col),
        *[F.col(f"_hi.{c}").alias(c) for c in version],
        (~same).alias("conflict"),
    )


def subject_update_state(updates: DataFrame) -> DataFrame:
    return resolve_state(newest_state(updates, ["subject_id"], "updated_at", list(SUBJECT_ATTRS)),
                         ["subject_id"], "updated_at", list(SUBJECT_ATTRS))


def apply_subject_state(subjects: DataFrame, state: DataFrame) -> DataFrame:
    """Stored subjects with non-conflicting newest updates replacing or adding rows."""
    winners = state.filter(~F.col("conflict")).select("subject_id", *SUBJECT_ATTRS)
    kept = subjects.join(winners.select("subject_id"), "subject_id", "left_anti")
    return kept.select("subject_id", *SUBJECT_ATTRS).unionByName(winners)


def merge_subject_updates(subjects: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(merged subjects, conflicting subject_ids). Conflicting subjects keep their stored row."""
    state = subject_update_state(updates)
    return apply_subject_state(subjects, state), state.filter("conflict").select("subject_id", "updated_at")


def subject_update_conflicts(updates: DataFrame, subjects: DataFrame) -> DataFrame:
    """Subjects whose newest time carries several distinct rows, with the number of versions."""
    state = subject_update_state(updates).filter("conflict").select("subject_id", "updated_at")
    versions = (
        updates.join(state, ["subject_id", "updated_at"], "left_semi")
        .select("subject_id", "updated_at", *SUBJECT_ATTRS).distinct()
        .groupBy("subject_id", "updated_at").agg(F.count(F.lit(1)).alias("n_versions"))
    )
    stored = subjects.select("subject_id").distinct().select("subject_id", F.lit(True).alias("in_store"))
    return versions.join(stored, "subject_id", "left").select(
        "subject_id", "updated_at", "n_versions", F.coalesce("in_store", F.lit(False)).alias("in_store"))


def usable_counts(feed: DataFrame, samples: DataFrame) -> DataFrame:
    """Feed rows with a reading and a known sample."""
    return feed.filter(F.col("count").isNotNull()).join(
        samples.select("sample_id"), "sample_id", "left_semi")


def count_feed_state(feed: DataFrame, samples: DataFrame) -> DataFrame:
    usable = usable_counts(feed, samples)
    return resolve_state(newest_state(usable, list(COUNT_KEY), "reported_at", ["count"]),
                         list(COUNT_KEY), "reported_at", ["count"])


def apply_count_state(counts: DataFrame, state: DataFrame) -> DataFrame:
    """Stored counts with each non-conflicting newest report replacing or adding its key."""
    winners = state.filter(~F.col("conflict")).select(*COUNT_KEY, "count")
    kept = counts.join(winners.select(*COUNT_KEY), list(COUNT_KEY), "left_anti")
    return kept.select(*COUNT_KEY, "count").unionByName(winners)


def merge_count_feed(counts: DataFrame, feed: DataFrame, samples: DataFrame) -> DataFrame:
    """Merged counts: the latest usable report per key wins unless its time conflicts."""
    return apply_count_state(counts, count_feed_state(feed, samples))


def count_feed_rejects(feed: DataFrame, samples: DataFrame) -> DataFrame:
    """Distinct feed rows the merge sets aside, one row per reason."""
    rows = feed.select(*COUNT_KEY, "count", "reported_at", "received_at").distinct()
    known = samples.select("sample_id").distinct().select("sample_id", F.lit(True).alias("_known"))
    tagged = rows.join(known, "sample_id", "left").withColumn("_known", F.coalesce("_known", F.lit(False)))
    conflicts = count_feed_state(feed, samples).filter("conflict").select(
        *COUNT_KEY, F.col("reported_at").alias("_t"), F.lit(True).alias("_conflict"))
    tagged = tagged.join(conflicts, list(COUNT_KEY), "left")
    usable = F.col("count").isNotNull() & F.col("_known")
    reasons = F.array(
        F.when(F.col("count").isNull(), F.lit("null_count")),
        F.when(~F.col("_known"), F.lit("unknown_sample")),
        F.when(usable & F.coalesce(F.col("_conflict"), F.lit(False)) & (F.col("reported_at") == F.col("_t")),
               F.lit("same_time_conflict")),
    )
    return tagged.select(*COUNT_KEY, "count", "reported_at", "received_at",
                         F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"))


