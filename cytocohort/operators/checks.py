"""Validation queries over export lines and stored tables.

Each check returns the violations themselves or their counts, so a load can be
refused, or a store flagged, without collecting data rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytocohort.functions.text import clean, int_is_valid, is_blank
from cytocohort.operators.normalize import has_key, subject_attributes
from cytocohort.schema import INT_FIELDS, POPULATIONS, SUBJECT_ATTRS, TEXT_FIELDS

KEY_FIELDS = ("subject", "sample")


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def duplicate_keys(lines: DataFrame, key: str = "sample") -> DataFrame:
    """Key values found on two or more lines, compared exactly, with their line count."""
    return (
        lines.filter(has_key(key)).groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("n_rows") > 1)
    )


def null_violations(lines: DataFrame, populations=POPULATIONS) -> DataFrame:
    """Per required column, the number of lines where it is NULL or blank; zeros included."""
    aggs = [F.count_if(~has_key(c)).alias(c) for c in KEY_FIELDS]
    aggs += [F.count_if(is_blank(c)).alias(c) for c in populations]
    wide = lines.agg(*aggs)
    names = [*KEY_FIELDS, *populations]
    return wide.unpivot([], names, "column_name", "n_violations")


def invalid_fields(lines: DataFrame, populations=POPULATIONS) -> DataFrame:
    """One row per line and failing field, with the rule broken and the raw text."""
    checks = [(c, "missing", ~has_key(c)) for c in KEY_FIELDS]
    checks += [(c, "bad_integer", ~int_is_valid(c)) for c in INT_FIELDS]
    checks += [(c, "bad_count", ~int_is_valid(c, allow_blank=False)) for c in populations]
    entries = F.array(*[
        F.when(failed, F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"),
                                F.col(c).alias("raw_value")))
        for c, rule, failed in checks
    ])
    return (
        lines.select("row_seq", F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e"))
        .select("row_seq", "e.column_name", "e.rule", "e.raw_value")
    )


def orphan_keys(subjects: DataFrame, samples: DataFrame, counts: DataFrame) -> DataFrame:
    """Samples whose subject is not stored, and count keys whose sample is not stored."""
    samples_orphans = samples.join(subjects, "subject_id", "left_anti").select(
        F.lit("samples").alias("relation"), F.col("sample_id").alias("key_value"),
        F.lit(1).cast("bigint").alias("n_rows"),
    )
    counts_orphans = (
        counts.join(samples.select("sample_id"), "sample_id", "left_anti")
        .groupBy("sample_id").agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit("cell_counts").alias("relation"), F.col("sample_id").alias("key_value"), "n_rows")
    )
    return samples_orphans.unionByName(counts_orphans)


def validate_store(subjects: DataFrame, samples: DataFrame, counts: DataFrame) -> DataFrame:
    """Counts of each kind of key, NOT NULL and reference violation in the stored tables."""

    def dup(df: DataFrame, keys: list[str], name: str) -> DataFrame:
        return (
            df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
            .agg(F.count(F.lit(1)).alias("n_violations"))
            .select(F.lit(name).alias("check_name"), "n_violations")
        )

    def rows(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n_violations")).select(
            F.lit(name).alias("check_name"), "n_violations")

    nulls = samples.agg(F.count_if(F.col("subject_id").isNull()).alias("n_violations")).select(
        F.lit("samples_null_subject").alias("check_name"), "n_violations")
    count_nulls = counts.agg(F.count_if(
        F.col("sample_id").isNull() | F.col("population").isNull() | F.col("count").isNull()
    ).alias("n_violations")).select(F.lit("counts_null").alias("check_name"), "n_violations")
    return _union([
        dup(subjects, ["subject_id"], "subjects_duplicate_id"),
        dup(samples, ["sample_id"], "samples_duplicate_id"),
        dup(counts, ["sample_id", "population"], "counts_duplicate_key"),
        nulls,
        count_nulls,
        rows(samples.join(subjects.select("subject_id"), "subject_id", "left_anti"), "samples_orphan"),
        rows(counts.join(samples.select("sample_id"), "sample_id", "left_anti"), "counts_orphan"),
    ])


def conflicting_subject_rows(lines: DataFrame) -> DataFrame:
    """(subject, attribute) pairs whose lines disagree, with the distinct count and first value.

    Each line contributes one row per attribute. Distinct values are counted by
    grouping on (subject, attribute, value) first, which aggregates a subject that
    holds many lines on every task before the shuffle.
    """
    attrs = subject_attributes(lines)
    as_text = [
        F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in SUBJECT_ATTRS
    ]
    long = attrs.select("subject_id", "row_seq", F.explode(F.array(*as_text)).alias("e")).select(
        F.col("subject_id").alias("subject"), "row_seq", "e.attribute", "e.value")
    per_value = long.groupBy("subject", "attribute", "value").agg(F.min("row_seq").alias("first_seq"))
    return (
        per_value.groupBy("subject", "attribute")
        .agg(F.count(F.lit(1)).alias("n_values"),
             F.min_by(F.col("value"), F.col("first_seq")).alias("first_value"))
        .filter(F.col("n_values") >= 2)
    )


def zero_total_samples(counts: DataFrame) -> DataFrame:
    """Samples whose counts over all populations sum to exactly zero."""
    return (
        counts.groupBy("sample_id")
        .agg(F.sum("count").alias("_total"), F.count(F.lit(1)).alias("n_populations"))
        .filter(F.col("_total") == 0)
        .select("sample_id", "n_populations")
    )


def category_profile(lines: DataFrame) -> DataFrame:
    """Line counts of every cleaned value of each category attribute, NULL included."""
    pairs = F.array(*[
        F.struct(F.lit(c).alias("attribute"), clean(c).alias("value")) for c in TEXT_FIELDS
    ])
    return (
        lines.select(F.explode(pairs).alias("e"))
        .groupBy(F.col("e.attribute").alias("attribute"), F.col("e.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
