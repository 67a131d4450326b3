"""Combining the projects' own differences between responders and non-responders.

Projects differ in how they measure, so each is compared only with itself. A random-effects estimate
(DerSimonian and Laird) then weighs the projects' differences by their precision and tells how far the true
differences spread between projects. Everything is a sum per population over one row per project, and each
of those comes from counts, means and squared deviations that aggregate partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytocohort.operators.ranktest import list_order
from cytocohort.schema import ARMS, POPULATIONS
from cytocohort.session import materialize

Z95 = 1.959964


def project_differences(obs: DataFrame, arms: tuple[str, str] = ARMS) -> DataFrame:
    """Per population and project with both arms: n1, n2, the difference ``d`` of means, and squared deviations ``within``."""
    # var_pop keeps a running mean, so that large values do not cancel.
    per_arm = obs.groupBy("population", "project", "response").agg(
        F.count("percentage").alias("n"), F.avg("percentage").alias("mean"), F.var_pop("percentage").alias("spread"))
    pick = lambda arm, c: F.max(F.when(F.col("response") == arm, F.col(c)))
    both = per_arm.groupBy("population", "project").agg(
        pick(arms[0], "n").alias("n1"), pick(arms[1], "n").alias("n2"), (pick(arms[0], "mean") - pick(arms[1], "mean")).alias("d"),
        F.sum(F.col("n") * F.col("spread")).alias("within"))
    return both.where("n1 > 0 AND n2 > 0")


def effect_across_projects(obs: DataFrame, populations=POPULATIONS) -> DataFrame:
    """One pooled difference per population with its 95% interval and the spread between projects.

    ``obs`` has population, project, response and percentage, one row per subject. The estimates are NULL where no project
    has more than one subject per arm, or where all of an arm's subjects agree everywhere.
    """
    usable = obs.where(F.col("project").isNotNull() & F.col("percentage").isNotNull() & F.col("response").isin(*ARMS)
                       & F.col("population").isin(*populations))
    projects = materialize(project_differences(usable), "project-differences")
    totals = projects.groupBy("population").agg(
        F.count("*").alias("k"), F.sum(F.col("n1") + F.col("n2")).alias("n"), F.sum("within").alias("within"))
    noise = F.when((F.col("n") > 2 * F.col("k")) & (F.col("within") > 0), F.col("within") / (F.col("n") - 2 * F.col("k")))
    weighed = (projects.select("population", "n1", "n2", "d").join(totals.withColumn("r", noise), "population")
               .withColumn("v", F.col("r") * (1 / F.col("n1") + 1 / F.col("n2"))).withColumn("w", 1 / F.col("v")))
    fixed = weighed.groupBy("population").agg(
        F.sum("w").alias("sw"), F.sum(F.col("w") * F.col("w")).alias("sw2"), (F.sum(F.col("w") * F.col("d")) / F.sum("w")).alias("m"))
    centred = weighed.join(fixed, "population")
    spread = centred.groupBy("population").agg(
        F.sum(F.col("w") * (F.col("d") - F.col("m")) ** 2).alias("q"), F.first("k").alias("k1"), F.first("sw").alias("sw"), F.first("sw2").alias("sw2"))
    between = F.when(F.col("k1") == 1, F.when(F.col("sw").isNotNull(), F.lit(0.0))).when(
        F.col("q").isNotNull(), F.greatest(F.lit(0.0), (F.col("q") - F.col("k1") + 1) / (F.col("sw") - F.col("sw2") / F.col("sw"))))
    pooled = (weighed.join(spread.select("population", between.alias("t")), "population").withColumn("u", 1 / (F.col("v") + F.col("t")))
              .groupBy("population").agg(F.first("k").alias("n_projects"), F.first("n").alias("n_subjects"), F.sum("u").alias("su"),
                                         (F.sum(F.col("u") * F.col("d")) / F.sum("u")).alias("diff_pct"), F.sqrt(F.first("t")).alias("between_sd")))
    half = F.lit(Z95) / F.sqrt("su")
    return pooled.orderBy(list_order(populations)).select(
        "population", "n_projects", "n_subjects", "diff_pct", (F.col("diff_pct") - half).alias("ci_low"),
        (F.col("diff_pct") + half).alias("ci_high"), "between_sd")
