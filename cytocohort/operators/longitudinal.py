"""Changes of shares over the course of treatment, and cohort sizes per project."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytocohort.operators.ranks import by_arm, order_statistics, value_counts, value_ranks
from cytocohort.schema import ARMS, POPULATIONS
from cytocohort.session import materialize


def cohort_samples(cohort_rows: DataFrame) -> DataFrame:
    """One row per cohort sample with its subject attributes."""
    return cohort_rows.select("sample", "subject", "project", "response", "time_from_treatment_start") \
        .dropDuplicates(["sample"])


def cohort_sizes_by_project(cohort_rows: DataFrame, arms: tuple[str, str] = ARMS) -> DataFrame:
    """Per project: cohort samples, subjects, and samples in each response arm."""
    return (
        cohort_samples(cohort_rows).filter(F.col("project").isNotNull()).groupBy("project")
        .agg(F.count(F.lit(1)).alias("n_samples"), F.count_distinct("subject").alias("n_subjects"),
             F.count_if(F.col("response") == F.lit(arms[0])).alias("n_responder_samples"),
             F.count_if(F.col("response") == F.lit(arms[1])).alias("n_non_responder_samples"))
        .orderBy("project")
    )


def share_change_from_baseline(cohort_rows: DataFrame, baseline: int = 0) -> DataFrame:
    """Per subject, population and later timepoint: mean share there minus mean share at baseline.

    Shares are averaged over a subject's cohort samples at each timepoint, NULL
    shares skipped. Both means are aggregated per (subject, population,
    timepoint) first, so a subject's rows meet only its own baseline in the join.
    """
    per_time = (
        cohort_rows.filter(F.col("percentage").isNotNull() & F.col("time_from_treatment_start").isNotNull())
        .groupBy("subject", "population", "time_from_treatment_start")
        .agg(F.mean("percentage").alias("pct"), F.first("response").alias("response"))
    )
    base = per_time.filter(F.col("time_from_treatment_start") == baseline).select(
        "subject", "population", F.col("pct").alias("baseline_pct"))
    later = per_time.filter(F.col("time_from_treatment_start") > baseline)
    return later.join(base, ["subject", "population"]).select(
        "subject", "population", "time_from_treatment_start", "response", "baseline_pct", "pct",
        (F.col("pct") - F.col("baseline_pct")).alias("change"))


def share_summary_by_timepoint(responder_rows: DataFrame, populations=POPULATIONS,
                               arms: tuple[str, str] = ARMS) -> DataFrame:
    """Per timepoint, tested population and arm: count, mean, spread, range and exact median of shares.

    Moments come from one partial aggregation; the median is read off the
    distributed cumulative counts, so no group is gathered in one task.
    """
    keys = ["time_from_treatment_start", "population"]
    obs = responder_rows.filter(
        F.col("population").isin(list(populations)) & F.col("response").isin(*arms)
        & F.col("percentage").isNotNull() & F.col("time_from_treatment_start").isNotNull())
    moments = obs.groupBy(*keys, "response").agg(
        F.count(F.lit(1)).alias("n"), F.mean("percentage").alias("mean_pct"),
        F.stddev_samp("percentage").alias("sd_pct"), F.min("percentage").alias("min_pct"),
        F.max("percentage").alias("max_pct"))
    counts = materialize(value_counts(obs, keys, arms=arms), "value-counts")
    ranked = materialize(value_ranks(counts, keys), "value-ranks")
    medians = order_statistics(by_arm(ranked, keys, arms), keys, {"median_pct": 0.5}, midpoint=True).select(
        *keys, F.col("arm").alias("response"), "median_pct")
    return moments.join(medians, [*keys, "response"]).select(
        *keys, "response", "n", "mean_pct", "sd_pct", "min_pct", "median_pct", "max_pct")
