"""The master relation: counts joined to samples and subjects, with totals and shares.

Joins go samples-to-subjects first, because samples are several times smaller
than counts, and then counts-to-samples on the unique sample key. Cohort and
other sample-level predicates are applied to the dimension tables before the
joins, so Parquet scans receive them and the count table is never widened in
vain. Sample totals use a window partitioned by sample, which reuses the
partitioning of the sample-key join instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cytocohort.functions.numeric import share
from cytocohort.schema import FREQUENCY_COLUMNS, MASTER_COLUMNS


def master_join(subjects: DataFrame, samples: DataFrame, counts: DataFrame,
                subject_filter: Column | None = None, sample_filter: Column | None = None) -> DataFrame:
    """One row per count whose sample and subject are stored, with the master columns."""
    subj = subjects.select("subject_id", "project", "condition", "treatment", "response", "sex")
    if subject_filter is not None:
        subj = subj.filter(subject_filter)
    samp = samples.select("sample_id", "subject_id", "sample_type", "time_from_treatment_start")
    if sample_filter is not None:
        samp = samp.filter(sample_filter)
    dims = samp.join(subj, "subject_id")
    joined = counts.select("sample_id", "population", "count").join(dims, "sample_id")
    return joined.select(
        F.col("sample_id").alias("sample"), "population", "count",
        F.col("subject_id").alias("subject"), "sample_type", "time_from_treatment_start",
        "project", "condition", "treatment", "response", "sex",
    )


def sample_totals(master: DataFrame) -> DataFrame:
    """Adds each sample's total count over all of its master rows as ``total_count``."""
    return master.withColumn("total_count", F.sum("count").over(Window.partitionBy("sample")))


def relative_frequency(with_totals: DataFrame) -> DataFrame:
    """Adds the unrounded percentage share; NULL when the sample total is zero."""
    return with_totals.withColumn("percentage", share("count", "total_count"))


def shares(subjects: DataFrame, samples: DataFrame, counts: DataFrame,
           subject_filter: Column | None = None, sample_filter: Column | None = None) -> DataFrame:
    """Master rows with ``total_count`` and ``percentage``.

    Filters must be sample-level (constant within a sample), so totals still
    cover every population of each kept sample.
    """
    m = master_join(subjects, samples, counts, subject_filter, sample_filter)
    return relative_frequency(sample_totals(m)).select(*MASTER_COLUMNS, "total_count", "percentage")


def frequency_table(master_shares: DataFrame, sort: bool = True) -> DataFrame:
    """The five frequency columns for every sample and population, sorted by sample then population."""
    out = master_shares.select(*FREQUENCY_COLUMNS)
    return out.orderBy("sample", "population") if sort else out


def population_filter(frequencies: DataFrame, populations: list[str] | None = None) -> DataFrame:
    """Frequency rows of the chosen populations; shares still count every population.

    ``None`` keeps every population and an empty list keeps none.
    """
    if populations is None:
        return frequencies
    if not populations:
        return frequencies.filter(F.lit(False))
    return frequencies.filter(F.col("population").isin(list(populations)))


def population_list(frequencies: DataFrame) -> DataFrame:
    """Distinct populations, ordered by code point."""
    return frequencies.select("population").distinct().orderBy("population")


def distinct_samples(frequencies: DataFrame, baseline: DataFrame) -> DataFrame:
    """Row and distinct-sample counts of the frequency table and of the baseline subset."""

    def one(df: DataFrame, scope: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("sample").alias("n_samples")).select(
            F.lit(scope).alias("scope"), "n_rows", "n_samples")

    return one(frequencies, "frequencies").unionByName(one(baseline, "baseline"))
