"""Cohort, response and baseline filters, and the baseline breakdowns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytocohort.schema import ARMS, COHORT, Cohort


def cohort_subject_filter(cohort: Cohort = COHORT) -> Column:
    return (F.col("condition") == F.lit(cohort.condition)) & (F.col("treatment") == F.lit(cohort.treatment))


def cohort_sample_filter(cohort: Cohort = COHORT) -> Column:
    return F.col("sample_type") == F.lit(cohort.sample_type)


def in_arms(arms: tuple[str, str] = ARMS) -> Column:
    """Whether ``response`` names one of the two arms exactly."""
    return F.col("response").isin(*arms)


def cohort_filter(master_shares: DataFrame, cohort: Cohort = COHORT) -> DataFrame:
    """Rows of the cohort, matched exactly and case-sensitively; NULL never matches."""
    return master_shares.filter(cohort_subject_filter(cohort) & cohort_sample_filter(cohort))


def response_filter(cohort_rows: DataFrame, arms: tuple[str, str] = ARMS) -> DataFrame:
    """Rows of either arm, all timepoints pooled."""
    return cohort_rows.filter(in_arms(arms))


def baseline_filter(cohort_rows: DataFrame, timepoint: int = 0) -> DataFrame:
    """Rows at treatment start, with no response filter; a NULL timepoint leaves."""
    return cohort_rows.filter(F.col("time_from_treatment_start") == F.lit(timepoint))


def baseline_samples(baseline: DataFrame) -> DataFrame:
    """One row per baseline sample with its sample and subject attributes."""
    cols = ["sample", "subject", "project", "response", "sex", "sample_type", "time_from_treatment_start"]
    return baseline.select(*cols).dropDuplicates(["sample"])


def baseline_subjects(samples: DataFrame) -> DataFrame:
    """One row per baseline subject with its subject attributes."""
    return samples.select("subject", "project", "response", "sex").dropDuplicates(["subject"])


def _breakdown(df: DataFrame, key: str, counted: str, name: str) -> DataFrame:
    return (
        df.filter(F.col(key).isNotNull()).groupBy(key)
        .agg(F.count_distinct(counted).alias(name)).orderBy(key)
    )


def samples_by_project(samples: DataFrame) -> DataFrame:
    return _breakdown(samples, "project", "sample", "n_samples")


def subjects_by_response(subjects: DataFrame) -> DataFrame:
    return _breakdown(subjects, "response", "subject", "n_subjects")


def subjects_by_sex(subjects: DataFrame) -> DataFrame:
    return _breakdown(subjects, "sex", "subject", "n_subjects")


SECTIONS = ("total_samples", "samples_by_project", "subjects_by_response", "subjects_by_sex")


def subset_summary(samples: DataFrame) -> DataFrame:
    """The baseline total and three breakdowns as one (section, group_value, n) table.

    Project counts samples, while response and sex count subjects. The input holds
    one row per baseline sample, so sample counts are plain row counts; subjects
    are collapsed once and counted per response and per sex with grouping sets.
    """
    # An aggregate without groups has a row, 0, even for an empty baseline.
    total = samples.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("total_samples").alias("section"), F.lit(None).cast("string").alias("group_value"), "n")
    by_sample = total.unionByName(samples.groupBy("project").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("samples_by_project").alias("section"), F.col("project").alias("group_value"), "n"))
    by_subject = (
        baseline_subjects(samples).groupingSets([["response"], ["sex"]], "response", "sex")
        .agg(F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("n"))
        .select(F.when(F.col("_gid") == 1, F.lit("subjects_by_response")).otherwise(F.lit("subjects_by_sex"))
                .alias("section"),
                F.when(F.col("_gid") == 1, F.col("response")).otherwise(F.col("sex")).alias("group_value"), "n")
    )
    out = by_sample.unionByName(by_subject).filter(
        (F.col("section") == "total_samples") | F.col("group_value").isNotNull())
    order = F.array_position(F.array(*[F.lit(s) for s in SECTIONS]), F.col("section"))
    return out.orderBy(order, "group_value")


def approx_subjects_by_project(master: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct subjects per project, by HyperLogLog++ with relative standard error ``rsd``.

    The default keeps every estimate well within 5% even for projects of a few
    dozen subjects, at about 48 KB of sketch per project and task.
    """
    return (
        master.filter(F.col("project").isNotNull()).groupBy("project")
        .agg(F.approx_count_distinct("subject", rsd).cast("double").alias("n_subjects_est"))
    )
