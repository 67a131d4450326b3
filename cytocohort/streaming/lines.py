"""Streaming load of export lines with a current quarantine.

Each micro-batch of export lines is appended to a line log in a folder named by batch id (replaced on
replay, so a restart neither loses nor doubles lines) and then added to the loaded tables. A line whose
sample is repeated by a later arrival moves to the quarantine with that arrival. Only the buckets of the
tables that a batch touches are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cytocohort.operators.quarantine import loaded_tables, quarantine_rows, with_reasons
from cytocohort.plans.upkeep import CurrentTables
from cytocohort.schema import POPULATIONS
from cytocohort.sources.files import list_names
from cytocohort.sources.parts import PartStore


class LineStream:
    """Streams export lines into a line log and keeps the loaded tables current.

    With ``publish_each_batch=False`` the tables are only updated when ``run`` ends or ``publish`` is
    called; ``current`` always reflects the committed lines.
    """

    def __init__(self, spark: SparkSession, root: str, populations=POPULATIONS, publish_each_batch: bool = True):
        self.spark, self.root, self.populations = spark, root.rstrip("/"), populations
        self.publish_each_batch = publish_each_batch
        self.tables = CurrentTables(spark, f"{self.root}/store", populations)

    def start(self, stream: DataFrame, available_now: bool = True) -> StreamingQuery:
        def append(batch: DataFrame, epoch: int) -> None:
            batch.write.mode("overwrite").option("compression", "zstd").parquet(f"{self.root}/lines/epoch={epoch}")
            if self.publish_each_batch:
                self.publish()

        w = stream.writeStream.foreachBatch(append).option("checkpointLocation", f"{self.root}/_checkpoints/lines")
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
        return w.start()

    def run(self, stream: DataFrame) -> PartStore:
        """Process everything available now, then publish the tables."""
        self.start(stream, available_now=True).awaitTermination()
        return self.publish()

    def _batches(self) -> list[str]:
        return [n for n in list_names(self.spark, f"{self.root}/lines") if n.startswith("epoch=")]

    def lines(self) -> DataFrame:
        if not self._batches():
            raise FileNotFoundError("no export lines have been committed yet")
        return self.spark.read.parquet(f"{self.root}/lines").drop("epoch")

    def current(self) -> tuple[dict[str, DataFrame], DataFrame]:
        """The loaded tables and the quarantine as of the last committed batch."""
        reasoned = with_reasons(self.lines(), self.populations)
        return loaded_tables(reasoned, self.populations), quarantine_rows(reasoned)

    def publish(self) -> PartStore:
        """Bring the tables up to date with the batches that they do not include yet."""
        new = sorted(set(self._batches()) - self.tables.store.notes())
        if new:
            self.tables.add(self.spark.read.parquet(*[f"{self.root}/lines/{n}" for n in new]), set(new))
        return self.tables.store
