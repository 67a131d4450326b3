"""Two-sided Mann-Whitney U test of responders against non-responders, per group.

All groups are computed together. With a, b the arm counts of a distinct value
and B the non-responders strictly below it:  U = sum a * (B + b/2)  and the tie
term  T = sum (t**3 - t)  with t = a + b. 2U and T are summed as DECIMAL(38,0), so
they are exact and cannot overflow. The p-value is exact when the smaller arm has
at most 8 observations and no value is tied, and otherwise comes from the normal
approximation with tie and continuity corrections.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cytocohort.functions.numeric import erfc, round_half_even
from cytocohort.operators.exact import MAX_SMALL_ARM, exact_p_series
from cytocohort.operators.ranks import by_arm, order_statistics, value_counts, value_ranks
from cytocohort.schema import ALPHA, ARMS, POPULATIONS, STATS_COLUMNS
from cytocohort.session import materialize

exact_p_udf = F.pandas_udf(exact_p_series, T.DoubleType())


def tested(obs: DataFrame, populations=POPULATIONS) -> DataFrame:
    """Only the listed populations are tested."""
    return obs.filter(F.col("population").isin(list(populations)))


def arm_sizes(obs: DataFrame, groups: list[str], arms: tuple[str, str] = ARMS) -> DataFrame:
    """Rows per arm (NULL percentages included); groups with an empty arm are dropped."""
    return sizes_from_counts(value_counts(obs, groups, arms=arms), groups)


def sizes_from_counts(counts: DataFrame, groups: list[str]) -> DataFrame:
    """Arm sizes and the number of NULL observations, from per-value arm counts."""
    return (
        counts.groupBy(*groups)
        .agg(F.sum("a").alias("n_responders"), F.sum("b").alias("n_non_responders"),
             F.sum(F.when(F.col("v").isNull(), F.col("a") + F.col("b")).otherwise(F.lit(0))).alias("n_null"))
        .filter((F.col("n_responders") > 0) & (F.col("n_non_responders") > 0))
    )


def rank_sums(ranked: DataFrame, groups: list[str]) -> DataFrame:
    """2U (as u2) and the tie term T per group, both DECIMAL(38,0)."""
    dec = "decimal(38,0)"
    a, b, before = (F.col(c).cast(dec) for c in ("a", "b", "b_before"))
    t = (F.col("a") + F.col("b")).cast(dec)
    return ranked.groupBy(*groups).agg(
        F.sum(a * (F.lit(2).cast(dec) * before + b)).alias("u2"),
        F.sum(t * t * t - t).alias("ties_t"),
    )


def arm_medians(ranked: DataFrame, groups: list[str], arms: tuple[str, str] = ARMS) -> DataFrame:
    """Exact median of each arm's non-NULL values, the mean of the middle two for even counts."""
    med = order_statistics(by_arm(ranked, groups, arms), groups, {"median": 0.5}, midpoint=True)
    return med.groupBy(*groups).agg(
        F.max(F.when(F.col("arm") == arms[0], F.col("median"))).alias("median_responder_pct"),
        F.max(F.when(F.col("arm") == arms[1], F.col("median"))).alias("median_non_responder_pct"),
    )


def asymptotic(n1: Column, n2: Column, u: Column, ties: Column) -> tuple[Column, Column]:
    """(z, p) of the normal approximation with tie and continuity corrections."""
    n1d, n2d = n1.cast("double"), n2.cast("double")
    n = n1d + n2d
    # With a single distinct value sigma is 0; rounding would hide that for large groups.
    size = (n1 + n2).cast("decimal(12,0)")
    constant = F.coalesce(ties.cast("decimal(38,0)") == size * size * size - size, F.lit(False))
    sigma = F.sqrt(n1d * n2d / F.lit(12.0) * (n + F.lit(1.0) - F.try_divide(ties.cast("double"), n * (n - 1))))
    z = F.when(~constant & (sigma > 0), (F.abs(u - n1d * n2d / F.lit(2.0)) - F.lit(0.5)) / sigma)
    p = (
        F.when(u.isNull(), F.lit(None).cast("double"))
        .when(z.isNull() | (z <= 0), F.lit(1.0))
        .otherwise(F.least(F.lit(1.0), erfc(z / F.lit(math.sqrt(2.0)))))
    )
    return F.when(u.isNotNull(), z), p


def comparison(obs: DataFrame, groups: list[str], arms: tuple[str, str] = ARMS,
               partitions: int | None = None) -> DataFrame:
    """Unrounded comparison per group: sizes, medians, U, T, z, both p-values, and the method."""
    counts = materialize(value_counts(obs, groups, arms=arms), "value-counts")
    sizes = sizes_from_counts(counts, groups)
    ranked = materialize(value_ranks(counts, groups, partitions=partitions), "value-ranks")
    sums = rank_sums(ranked, groups)
    meds = arm_medians(ranked, groups, arms)
    out = sizes.join(sums, groups, "left").join(meds, groups, "left")
    has_null = F.col("n_null") > 0
    u = F.when(~has_null, F.col("u2").cast("double") / F.lit(2.0))
    ties = F.when(~has_null, F.col("ties_t"))
    out = out.select(*groups, "n_responders", "n_non_responders", "median_responder_pct",
                     "median_non_responder_pct", u.alias("u_statistic"), ties.alias("ties_t"),
                     F.when(~has_null, F.col("u2")).alias("u2"))
    exact = (
        F.col("u2").isNotNull()
        & (F.least("n_responders", "n_non_responders") <= F.lit(MAX_SMALL_ARM))
        & (F.col("ties_t") == 0)
    )
    # One row per group: small, written once so the columns below do not recompute it.
    out = materialize(out.withColumn("exact", exact), "comparison-groups")
    z, p_asym = asymptotic(F.col("n_responders"), F.col("n_non_responders"), F.col("u_statistic"),
                           F.col("ties_t"))
    # The UDF only sees qualifying groups; the others get NULL inputs.
    on = F.col("exact")
    p_exact = exact_p_udf(F.when(on, F.col("n_responders")), F.when(on, F.col("n_non_responders")),
                          F.when(on, F.col("u2").cast("double")))
    return out.select("*", z.alias("z"), p_asym.alias("p_asymptotic"), p_exact.alias("p_exact")).withColumn(
        "p_value", F.when(F.col("exact"), F.col("p_exact")).otherwise(F.col("p_asymptotic")))


def round_and_flag(cmp: DataFrame, groups: list[str], alpha: float = ALPHA) -> DataFrame:
    """Display rounding (medians 3, U 1, p 4 places, half to even) and the flag on the unrounded p."""
    return cmp.select(
        *groups, "n_responders", "n_non_responders",
        round_half_even("median_responder_pct", 3).alias("median_responder_pct"),
        round_half_even("median_non_responder_pct", 3).alias("median_non_responder_pct"),
        round_half_even("u_statistic", 1).alias("u_statistic"),
        round_half_even("p_value", 4).alias("p_value"),
        F.coalesce(F.col("p_value") < F.lit(alpha), F.lit(False)).alias("significant"),
    )


def list_order(populations=POPULATIONS) -> Column:
    return F.array_position(F.array(*[F.lit(p) for p in populations]), F.col("population"))


def responder_stats(obs: DataFrame, groups: list[str] | None = None, populations=POPULATIONS,
                    arms: tuple[str, str] = ARMS, alpha: float = ALPHA,
                    partitions: int | None = None) -> DataFrame:
    """The full comparison per (groups, population), rounded and flagged, in list order."""
    groups = list(groups or [])
    keys = [*groups, "population"]
    cmp = comparison(tested(obs, populations), keys, arms, partitions)
    out = round_and_flag(cmp, keys, alpha)
    return out.orderBy(*groups, list_order(populations)).select(*groups, *STATS_COLUMNS)


def subject_observations(obs: DataFrame) -> DataFrame:
    """One observation per (subject, population): the mean of its non-NULL percentages."""
    return (
        obs.filter(F.col("percentage").isNotNull())
        .groupBy("subject", "population")
        .agg(F.mean("percentage").alias("percentage"), F.first("response").alias("response"))
    )


def significant_populations(stats: DataFrame, populations=POPULATIONS) -> DataFrame:
    """Populations flagged significant, with their 1-based place in the list, in that order."""
    pos = list_order(populations).cast("int")
    return stats.filter("significant").select("population", pos.alias("position")).orderBy("position")
