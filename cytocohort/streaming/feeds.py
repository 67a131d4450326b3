"""Streaming merges of the count feed and the subject change feed.

The per-key state (newest time, greatest and smallest version at that time) is a
streaming aggregation of max and min over structs, kept in Spark's state store
and recovered from the checkpoint after a restart. Each micro-batch emits the
new state of the keys it touched (update mode), and a foreachBatch sink writes
those rows to a folder named after the batch id, replacing it if the batch is
replayed, so every batch is applied exactly once. The merged table is the stored
table overlaid with the newest state of every key. No watermark is set: a late
row is never dropped, and it wins whenever it is the newest report.

A micro-batch touches only its own rows: checks against other tables (such as
whether a sample is known) are applied when the merged table is read, so the
cost of a batch does not grow with the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cytocohort.operators import merges
from cytocohort.schema import SUBJECT_ATTRS
from cytocohort.sources.files import list_names
from cytocohort.sources.store import Store


class _KeyedFeedStream:
    keys: tuple[str, ...] = ()
    time_col = ""
    version: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _usable(self, stream: DataFrame) -> DataFrame:
        return stream

    def _logged(self, stream: DataFrame) -> DataFrame | None:
        return None

    def start(self, stream: DataFrame, available_now: bool = True,
              publish_over: DataFrame | None = None) -> list[StreamingQuery]:
        """Start the state query (and the feed-log query, if any) on a streaming DataFrame.

        With ``publish_over``, the stored table that the feed changes, every batch ends by publishing
        the merged table, so that readers of the store see it while the stream runs. Each publish
        writes the whole table; the feed log may be a batch behind until the next one.
        """
        state = merges.newest_state(self._usable(stream), list(self.keys), self.time_col, list(self.version))
        resolved = merges.resolve_state(state, list(self.keys), self.time_col, list(self.version))

        def write_changes(batch: DataFrame, epoch: int) -> None:
            batch.write.mode("overwrite").parquet(f"{self.root}/changes/epoch={epoch}")
            if publish_over is not None:
                self.publish(publish_over)

        w = resolved.writeStream.outputMode("update").foreachBatch(write_changes).option(
            "checkpointLocation", f"{self.root}/_checkpoints/state")
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
        queries = [w.start()]
        logged = self._logged(stream)
        if logged is not None:
            def write_log(batch: DataFrame, epoch: int) -> None:
                batch.write.mode("overwrite").parquet(f"{self.root}/feed_log/epoch={epoch}")

            r = logged.writeStream.foreachBatch(write_log).option(
                "checkpointLocation", f"{self.root}/_checkpoints/feed_log")
            r = r.trigger(availableNow=True) if available_now else r.trigger(processingTime="10 seconds")
            queries.append(r.start())
        return queries

    def run(self, stream: DataFrame) -> None:
        """Process everything available now, then stop."""
        for q in self.start(stream, available_now=True):
            q.awaitTermination()

    def publish(self, stored: DataFrame) -> Store:
        raise NotImplementedError

    def state(self) -> DataFrame | None:
        """Newest state per key across all committed batches, or None before the first batch."""
        if not [n for n in list_names(self.spark, f"{self.root}/changes") if n.startswith("epoch=")]:
            return None
        changes = self.spark.read.parquet(f"{self.root}/changes")
        cols = [self.time_col, *self.version, "conflict"]
        latest = changes.groupBy(*self.keys).agg(F.max_by(F.struct(*cols), F.col("epoch")).alias("_s"))
        return latest.select(*self.keys, *[F.col(f"_s.{c}").alias(c) for c in cols])


class CountFeedStream(_KeyedFeedStream):
    """Keeps stored counts current as count-feed rows stream in.

    The state covers every row with a reading; rows of unknown samples are set
    aside when the merged table is read. Every feed row is also appended to a
    log, from which the rejected rows and their reasons are listed.
    """

    keys = merges.COUNT_KEY
    time_col = "reported_at"
    version = ("count",)

    def __init__(self, spark: SparkSession, root: str, samples: DataFrame):
        super().__init__(spark, root)
        self.samples = samples

    def _usable(self, stream: DataFrame) -> DataFrame:
        return stream.filter(F.col("count").isNotNull())

    def _logged(self, stream: DataFrame) -> DataFrame:
        return stream.select(*merges.COUNT_KEY, "count", "reported_at", "received_at")

    def merged(self, counts: DataFrame) -> DataFrame:
        state = self.state()
        if state is None:
            return counts.select(*merges.COUNT_KEY, "count")
        known = state.join(self.samples.select("sample_id"), "sample_id", "left_semi")
        return merges.apply_count_state(counts, known)

    def feed_log(self) -> DataFrame | None:
        if not list_names(self.spark, f"{self.root}/feed_log"):
            return None
        return self.spark.read.parquet(f"{self.root}/feed_log").drop("epoch")

    def rejects(self) -> DataFrame | None:
        log = self.feed_log()
        return None if log is None else merges.count_feed_rejects(log, self.samples)

    def publish(self, counts: DataFrame) -> Store:
        """Write the current merged counts and the rejected feed rows as a new store version."""
        tables = {"cell_counts": self.merged(counts)}
        rejects = self.rejects()
        if rejects is not None:
            tables["count_rejects"] = rejects
        store = Store(self.spark, f"{self.root}/store")
        store.write(tables)
        return store


class SubjectUpdateStream(_KeyedFeedStream):
    """Keeps stored subjects current as subject updates stream in."""

    keys = ("subject_id",)
    time_col = "updated_at"
    version = SUBJECT_ATTRS

    def merged(self, subjects: DataFrame) -> DataFrame:
        state = self.state()
        if state is None:
            return subjects.select("subject_id", *SUBJECT_ATTRS)
        return merges.apply_subject_state(subjects, state)

    def conflicts(self) -> DataFrame | None:
        state = self.state()
        return None if state is None else state.filter("conflict").select("subject_id", "updated_at")

    def publish(self, subjects: DataFrame) -> Store:
        """Write the current merged subjects and the conflicting subjects as a new store version."""
        tables = {"subjects": self.merged(subjects)}
        conflicts = self.conflicts()
        if conflicts is not None:
            tables["subject_conflicts"] = conflicts
        store = Store(self.spark, f"{self.root}/store")
        store.write(tables)
        return store
