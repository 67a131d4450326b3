"""Dated versions of every subject, so that an analysis can be repeated as of any earlier time.

At any time a subject is what merging the updates up to then gives: its newest update, or its stored
row while that newest time carries different versions. The change points are therefore the distinct
update times of a subject, and each needs only the state just before it. One subject may hold a large
part of the feed, so no window runs over a whole subject: rows are range-partitioned by (subject,
time) into slices, windows run inside slices, and each slice passes on a single row, its last or
first one, to its neighbour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cytocohort.operators.merges import newest_state, resolve_state
from cytocohort.schema import SUBJECT_ATTRS
from cytocohort.session import materialize

ATTRS = list(SUBJECT_ATTRS)
# A stored row holds before any update: it sorts first, as NULL does.
ORDER = ["subject_id", "valid_from"]


def _neighbour(sliced: DataFrame, before: bool) -> DataFrame:
    """Each row with the row before (or after) it in the order of (subject, time), as ``near``.

    Only one row per slice crosses a slice's edge.
    """
    row = F.struct(*[c for c in sliced.columns if c != "_slice"])
    key = F.struct(*ORDER)
    edge = (F.max_by if before else F.min_by)(row, key)
    slices = Window.orderBy(F.col("_slice") if before else F.col("_slice").desc())
    edges = sliced.groupBy("_slice").agg(edge.alias("_edge")).select("_slice", F.lag("_edge").over(slices).alias("_edge"))
    inside = Window.partitionBy("_slice").orderBy(*ORDER)
    near = (F.lag if before else F.lead)(row).over(inside)
    near_row = F.coalesce(F.col("_near"), F.col("_edge"))
    same = near_row["subject_id"] == F.col("subject_id")
    return (sliced.withColumn("_near", near).join(edges, "_slice")
            .withColumn("near", F.when(same, near_row)).drop("_near", "_edge"))


def subject_states(subjects: DataFrame, updates: DataFrame) -> DataFrame:
    """The state of every subject from each of its change points on.

    Columns: subject_id, valid_from (NULL for the stored row), held (whether the subject exists from
    then on) and its attributes. Update times that change nothing are still included.
    """
    stored = subjects.groupBy("subject_id").agg(F.min(F.struct(*ATTRS)).alias("_stored"))
    times = resolve_state(newest_state(updates, ["subject_id", "updated_at"], "updated_at", ATTRS),
                          ["subject_id"], "updated_at", ATTRS)
    # Only conflicting times need the stored row.
    clear = times.where("NOT conflict").select("subject_id", F.col("updated_at").alias("valid_from"),
                                               F.lit(True).alias("held"), *ATTRS)
    back = times.where("conflict").select("subject_id", "updated_at").join(stored, "subject_id", "left").select(
        "subject_id", F.col("updated_at").alias("valid_from"), F.col("_stored").isNotNull().alias("held"),
        *[F.col(f"_stored.{a}").alias(a) for a in ATTRS])
    start = stored.select("subject_id", F.lit(None).cast("timestamp").alias("valid_from"), F.lit(True).alias("held"),
                          *[F.col(f"_stored.{a}").alias(a) for a in ATTRS])
    return clear.unionByName(back).unionByName(start)


def _differs(near: Column) -> Column:
    same = near["held"] == F.col("held")
    for a in ATTRS:
        same = same & near[a].eqNullSafe(F.col(a))
    return ~same


def subject_history(subjects: DataFrame, updates: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per subject and longest span in which its state exists and does not change.

    ``valid_from`` is inclusive and NULL where the stored row opens the span, ``valid_to`` exclusive and
    NULL while the span still holds. ``partitions`` is the number of slices, by default the session's
    shuffle partitions. If stored rows repeat a subject, the smallest one counts.
    """
    spark = subjects.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = materialize(subject_states(subjects, updates).repartitionByRange(n, *ORDER)
                         .withColumn("_slice", F.spark_partition_id()), "subject-states")
    near = F.col("near")
    begins = F.when(near.isNull(), F.col("held")).otherwise(_differs(near))
    changes = materialize(_neighbour(sliced, before=True).where(begins).drop("near"), "subject-changes")
    return (_neighbour(changes, before=False).where("held")
            .select("subject_id", "valid_from", F.col("near.valid_from").alias("valid_to"), *ATTRS))


def subjects_as_of(history: DataFrame, time: Column) -> DataFrame:
    """The subjects table as it was known at ``time``."""
    open_ = (F.col("valid_from").isNull() | (F.col("valid_from") <= time)) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > time))
    return history.where(open_).select("subject_id", *ATTRS)
