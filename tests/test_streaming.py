"""Streams stop and restart from their checkpoints and end equal to the batch merges."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq

from cytocohort.operators import merges
from cytocohort.plans import queries
from cytocohort.sources import read_trial_tables
from cytocohort.streaming import CountFeedStream, SubjectUpdateStream


def split_by_time(src: str, out: str, column: str, parts: int) -> list[str]:
    """Write a table as ``parts`` files in arrival order; returns their paths."""
    table = pq.read_table(src).sort_by(column)
    step = -(-table.num_rows // parts)
    os.makedirs(out, exist_ok=True)
    paths = []
    for i in range(parts):
        path = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def stream_of(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_count_feed_stream_restarts(spark, scratch, sf001):
    subjects, samples, counts = read_trial_tables(spark, sf001)
    feed = spark.read.parquet(f"{sf001}/count_feed.parquet")
    staged = f"{scratch}/staged"
    paths = split_by_time(f"{sf001}/count_feed.parquet", staged, "received_at", 4)
    incoming = f"{scratch}/incoming"
    os.makedirs(incoming)
    for p in paths[:2]:
        os.rename(p, os.path.join(incoming, os.path.basename(p)))
    CountFeedStream(spark, f"{scratch}/job", samples).run(stream_of(spark, incoming, feed.schema))
    for p in paths[2:]:
        os.rename(p, os.path.join(incoming, os.path.basename(p)))
    job = CountFeedStream(spark, f"{scratch}/job", samples)
    job.run(stream_of(spark, incoming, feed.schema))
    want = merges.merge_count_feed(counts, feed, samples)
    assert sorted(job.merged(counts).collect()) == sorted(want.collect())
    assert sorted(job.rejects().collect()) == sorted(merges.count_feed_rejects(feed, samples).collect())
    store = job.publish(counts)
    assert store.read("cell_counts").count() == want.count()


def test_subject_stream_matches_batch_merge(spark, scratch, sf001):
    subjects = read_trial_tables(spark, sf001)[0]
    updates = spark.read.parquet(f"{sf001}/subject_updates.parquet")
    staged = f"{scratch}/upd"
    split_by_time(f"{sf001}/subject_updates.parquet", staged, "updated_at", 3)
    job = SubjectUpdateStream(spark, f"{scratch}/job")
    job.run(stream_of(spark, staged, updates.schema))
    merged, conflicts = merges.merge_subject_updates(subjects, updates)
    assert sorted(job.merged(subjects).collect()) == sorted(merged.collect())
    assert sorted(job.conflicts().collect()) == sorted(conflicts.collect())
    assert sorted(job.publish(subjects).read("subjects").collect()) == sorted(merged.collect())
