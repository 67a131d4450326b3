"""Exact ranks and order statistics without holding a group in one task.

The rank test and the exact quantiles need, for every distinct value of a group,
how many observations of each arm lie strictly below it. A window partitioned by
the group alone would put a whole population (one of only five groups) into one
task. Instead:

1. observations are reduced to one row per (group, distinct value) with the
   count of each arm, which aggregates partially before the shuffle;
2. the distinct values are range-partitioned on (group, value), with bounds taken
   from a sample, so every partition holds a balanced, contiguous slice and a
   large group spreads over many partitions;
3. a window over (partition, group) gives running counts inside each slice, and a
   window over the small per-slice totals gives each slice's offset.

Slices only balance the work; the counts are exact for any partitioning.
Callers write the value counts and the ranks once below the checkpoint folder,
so the observations are read once and the ranking runs once, however many
statistics are taken from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cytocohort.schema import ARMS
from cytocohort.session import materialize


def value_counts(obs: DataFrame, groups: list[str], value: str = "percentage",
                 arm: str = "response", arms: tuple[str, str] = ARMS) -> DataFrame:
    """One row per group and distinct value (NULL included) with the count of each arm (a, b).

    This is the only pass over the observations; everything downstream reads it.
    """
    return (
        obs.groupBy(*groups, F.col(value).alias("v"))
        .agg(F.count_if(F.col(arm) == F.lit(arms[0])).alias("a"),
             F.count_if(F.col(arm) == F.lit(arms[1])).alias("b"))
    )


def value_ranks(counts: DataFrame, groups: list[str], partitions: int | None = None) -> DataFrame:
    """Distinct non-NULL values with arm counts (a, b) and the counts strictly below (a_before, b_before).

    ``counts`` is the output of ``value_counts``. ``partitions`` is the number of slices, by default
    the session's shuffle partitions. The sliced rows are written once, because two branches
    read them and both must see the same slices.
    """
    spark = counts.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = materialize(
        counts.filter(F.col("v").isNotNull()).select(*groups, "v", "a", "b")
        .repartitionByRange(n, *[F.col(g) for g in groups], F.col("v"))
        .withColumn("_slice", F.spark_partition_id()), "value-slices")
    # One row per (slice, group): bounded by the number of slices times the groups a slice meets.
    totals = sliced.groupBy("_slice", *groups).agg(F.sum("a").alias("_sa"), F.sum("b").alias("_sb"))
    earlier = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(g).alias(f"_{g}") for g in groups], F.col("_slice").alias("_at"),
        F.coalesce(F.sum("_sa").over(earlier), F.lit(0)).alias("_a_off"),
        F.coalesce(F.sum("_sb").over(earlier), F.lit(0)).alias("_b_off"),
    )
    inside = Window.partitionBy("_slice", *groups).orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    local = sliced.select(
        *groups, "v", "a", "b", "_slice",
        F.coalesce(F.sum("a").over(inside), F.lit(0)).alias("_a_in"),
        F.coalesce(F.sum("b").over(inside), F.lit(0)).alias("_b_in"),
    )
    same = F.col("_slice") == F.col("_at")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_{g}"))
    return local.join(offsets, same).select(
        *groups, "v", "a", "b",
        (F.col("_a_in") + F.col("_a_off")).alias("a_before"),
        (F.col("_b_in") + F.col("_b_off")).alias("b_before"),
    )


def by_arm(ranked: DataFrame, groups: list[str], arms: tuple[str, str] = ARMS) -> DataFrame:
    """Ranked values split per arm: (groups, arm, v, cnt, before), rows with cnt > 0."""
    entries = F.array(
        F.struct(F.lit(arms[0]).alias("arm"), F.col("a").alias("cnt"), F.col("a_before").alias("before")),
        F.struct(F.lit(arms[1]).alias("arm"), F.col("b").alias("cnt"), F.col("b_before").alias("before")),
    )
    return (
        ranked.select(*groups, "v", F.explode(entries).alias("e"))
        .select(*groups, F.col("e.arm").alias("arm"), "v", F.col("e.cnt").alias("cnt"),
                F.col("e.before").alias("before"))
        .filter(F.col("cnt") > 0)
    )


def order_statistics(per_arm: DataFrame, groups: list[str], probs: dict[str, float],
                     midpoint: bool = False) -> DataFrame:
    """Exact quantiles per (groups, arm) by linear interpolation at position p*(n-1).

    Returns ``n`` (non-NULL observations) and one column per entry of ``probs``.
    With ``midpoint`` the two straddling values are averaged as (lo + hi) / 2,
    which is how a median of an even count is taken.
    """
    keys = [*groups, "arm"]
    sizes = per_arm.groupBy(*keys).agg(F.sum("cnt").alias("n"))
    pos = []
    for name, p in probs.items():
        x = F.lit(p) * (F.col("n") - F.lit(1)).cast("double")
        pos += [F.floor(x).cast("bigint").alias(f"_{name}_lo"), F.ceil(x).cast("bigint").alias(f"_{name}_hi"),
                (x - F.floor(x)).alias(f"_{name}_t")]
    sized = sizes.select(*keys, "n", *pos)
    joined = per_arm.join(sized, keys)

    def covers(j: str):
        return (F.col("before") <= F.col(j)) & (F.col(j) < F.col("before") + F.col("cnt"))

    aggs = [F.first("n").alias("n")]
    for name in probs:
        aggs += [F.max(F.when(covers(f"_{name}_lo"), F.col("v"))).alias(f"_{name}_vlo"),
                 F.max(F.when(covers(f"_{name}_hi"), F.col("v"))).alias(f"_{name}_vhi"),
                 F.first(f"_{name}_t").alias(f"_{name}_t")]
    picked = joined.groupBy(*keys).agg(*aggs)
    outs = []
    for name in probs:
        lo, hi, t = F.col(f"_{name}_vlo"), F.col(f"_{name}_vhi"), F.col(f"_{name}_t")
        value = (lo + hi) / F.lit(2.0) if midpoint else lo + (hi - lo) * t
        outs.append(F.when(F.col(f"_{name}_t") == 0, lo).otherwise(value).alias(name))
    return picked.select(*keys, "n", *outs)
