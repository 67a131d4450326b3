"""Loads: quarantine laws, the incremental load across a restart, and repeatability."""

from __future__ import annotations

import os
from cytocohort.plans import queries


def test_merge_jobs_write_tables_and_quarantines(spark, scratch, sf001):
    from cytocohort.operators import merges
    from cytocohort.plans import merging
    from cytocohort.sources import read_table, read_trial_tables, table_path
    subjects, samples, counts = read_trial_tables(spark, sf001)
    updates = read_table(spark, table_path(sf001, "subject_updates"))
    feed = read_table(spark, table_path(sf001, "count_feed"))
    s1 = merging.write_subject_merge(spark, subjects, updates, f"{scratch}/subjects")
    s2 = merging.write_subject_merge(spark, subjects, updates, f"{scratch}/subjects")
    assert sorted(s1.read("subjects").collect()) == sorted(s2.read("subjects").collect())
    conflicts = merges.subject_update_conflicts(updates, subjects).select("subject_id")
    assert sorted(s1.read("subject_conflicts").select("subject_id").collect()) == sorted(conflicts.collect())
    c = merging.write_count_merge(spark, counts, feed, samples, f"{scratch}/counts")
    assert c.read("cell_counts").count() == merges.merge_count_feed(counts, feed, samples).count()
    assert c.read("count_rejects").count() == merges.count_feed_rejects(feed, samples).count()


def joins(df):
    return df._jdf.queryExecution().executedPlan().toString().count("SortMergeJoin")
