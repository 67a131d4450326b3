"""Boxplot statistics as tables: quartiles, whisker ends and outliers per group and arm.

Quartiles are exact order statistics read off distributed cumulative counts
(see ``ranks``), interpolated linearly at position p*(n-1). Whiskers reach the
most extreme observations within 1.5 IQR of the box, and never inside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytocohort.operators.ranks import by_arm, order_statistics, value_counts, value_ranks
from cytocohort.operators.ranktest import tested
from cytocohort.schema import ARMS, POPULATIONS
from cytocohort.session import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def box_stats(obs: DataFrame, groups: list[str] | None = None, populations=POPULATIONS,
              arms: tuple[str, str] = ARMS, partitions: int | None = None) -> DataFrame:
    """One row per (groups, population, response) with at least one non-NULL value."""
    keys = [*(groups or []), "population"]
    obs = tested(obs, populations).filter(F.col("response").isin(*arms))
    counts = materialize(value_counts(obs, keys, arms=arms), "value-counts")
    ranked = materialize(value_ranks(counts, keys, partitions=partitions), "value-ranks")
    per_arm = by_arm(ranked, keys, arms)
    q = order_statistics(per_arm, keys, QUARTILES)
    iqr = F.col("q3") - F.col("q1")
    fences = q.select("*", (F.col("q1") - F.lit(1.5) * iqr).alias("_flo"),
                      (F.col("q3") + F.lit(1.5) * iqr).alias("_fhi"))
    reach = per_arm.join(fences.select(*keys, "arm", "_flo", "_fhi"), [*keys, "arm"]).groupBy(*keys, "arm").agg(
        F.min(F.when(F.col("v") >= F.col("_flo"), F.col("v"))).alias("_low"),
        F.max(F.when(F.col("v") <= F.col("_fhi"), F.col("v"))).alias("_high"),
    )
    return q.join(reach, [*keys, "arm"]).select(
        *keys, F.col("arm").alias("response"), "n", "q1", "median", "q3",
        F.least("q1", "_low").alias("whisker_low"), F.greatest("q3", "_high").alias("whisker_high"),
    )


def box_outliers(obs: DataFrame, stats: DataFrame, groups: list[str] | None = None,
                 populations=POPULATIONS) -> DataFrame:
    """Observations strictly outside their group's whiskers."""
    keys = [*(groups or []), "population", "response"]
    whiskers = stats.select(*keys, "whisker_low", "whisker_high")
    return (
        tested(obs, populations).filter(F.col("percentage").isNotNull())
        .join(whiskers, keys)
        .filter((F.col("percentage") < F.col("whisker_low")) | (F.col("percentage") > F.col("whisker_high")))
        .select(*keys, "sample", "percentage")
    )


def approx_arm_quantiles(obs: DataFrame, populations=POPULATIONS, arms: tuple[str, str] = ARMS,
                         accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per population and arm from a mergeable quantile sketch.

    ``accuracy`` bounds the rank error by n / accuracy, while memory stays fixed per group.
    """
    obs = tested(obs, populations).filter(F.col("response").isin(*arms) & F.col("percentage").isNotNull())
    q = F.percentile_approx("percentage", [0.25, 0.5, 0.75], accuracy)
    return obs.groupBy("population", "response").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "population", "response", "n", F.col("_q")[0].alias("q1_est"), F.col("_q")[1].alias("median_est"),
        F.col("_q")[2].alias("q3_est"))
