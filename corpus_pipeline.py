"""Prepare a text corpus for training: five stages, each on what the one before has kept.

``run(spark, tables_dir)`` applies the stages to the documents of a folder of tables. Every stage
takes (spark, docs, tables_dir) and returns a DataFrame with the columns of ``docs``; its result is
written as Parquet below the checkpoint folder and read again, so a lost executor never costs more
than the stage at hand. The last stage returns the mix: each document once per time it is taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytocohort.llm import decontaminate, mixing, neardup, pii, quality
from cytocohort.session import materialize

KEY = "_row_key"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique key per row, written once, so that every later read finds the same keys.

    A doc_id may be missing or repeated, so it cannot decide which rows stay.
    """
    return materialize(docs.withColumn(KEY, F.monotonically_increasing_id()), "keyed")


def _without(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Keyed rows whose key is not among ``keys``, without their key."""
    return rows.join(keys.select(KEY).distinct(), KEY, "left_anti").drop(KEY)


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the co-trained quality classifier does not reject."""
    rows = _keyed(docs)
    scored = quality.quality(rows, _table(spark, tables_dir, "labels"), key=KEY)
    return _without(rows, materialize(scored.where("NOT keep").select(KEY), "rejected"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near-duplicates, the one with the smallest doc_id.

    Only texts decide: rows that share a doc_id but not their text all stay, and copies without a
    doc_id go like others.
    """
    rows = _keyed(docs)
    classes = neardup.duplicate_classes(rows.withColumn("doc_id", F.col(KEY))).withColumnRenamed("doc_id", KEY)
    classes = materialize(classes.join(rows.select(KEY, "doc_id"), KEY), "classes")
    first = classes.groupBy("class_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", KEY)).alias("first"))
    copies = classes.join(first.select(f"first.{KEY}"), KEY, "left_anti")
    return _without(rows, materialize(copies.select(KEY), "copies"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    rows = _keyed(docs)
    found = decontaminate.contaminated(rows.withColumn("doc_id", F.col(KEY)), _table(spark, tables_dir, "benchmark"))
    return _without(rows, materialize(found.select(F.col("doc_id").alias(KEY)), "leaks"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with each piece of personal data replaced by its kind in angle brackets."""
    return pii.mask_personal_data(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of the weighted mix; one that is taken twice is returned twice."""
    return mixing.mixed(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("mix", mix_to_targets),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = _table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
