"""Batch merge jobs: apply a change feed and write the merged table with its quarantine.

Both jobs write one new store version holding the merged table and the rows set
aside; they are deterministic, so running them again with the same feed writes
equal tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cytocohort.operators import merges
from cytocohort.operators.history import subject_history
from cytocohort.sources.store import Store


def write_subject_merge(spark: SparkSession, subjects: DataFrame, updates: DataFrame, store_root: str) -> Store:
    """Write ``subjects`` (merged) and ``subject_conflicts`` (subject_id, updated_at)."""
    merged, conflicts = merges.merge_subject_updates(subjects, updates)
    store = Store(spark, store_root)
    store.write({"subjects": merged, "subject_conflicts": conflicts})
    return store


def write_count_merge(spark: SparkSession, counts: DataFrame, feed: DataFrame, samples: DataFrame,
                      store_root: str) -> Store:
    """Write ``cell_counts`` (merged) and ``count_rejects`` (feed rows set aside, with reasons)."""
    store = Store(spark, store_root)
    store.write({
        "cell_counts": merges.merge_count_feed(counts, feed, samples),
        "count_rejects": merges.count_feed_rejects(feed, samples),
    })
    return store


def write_subject_history(spark: SparkSession, subjects: DataFrame, updates: DataFrame, store_root: str) -> Store:
    """Write ``subject_history``: every dated version of each subject."""
    store = Store(spark, store_root)
    store.write({"subject_history": subject_history(subjects, updates)})
    return store
