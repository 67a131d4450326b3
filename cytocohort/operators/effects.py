"""How far responders' shares lie above non-responders': the median difference with its interval.

The estimate is the median of all differences between a responder's and a non-responder's value
(Hodges and Lehmann), and the ends of its interval are two further ranks among them. n1 times n2
differences are far too many to list, so the ranks are selected by counting:

1. values are cut into cells whose width is a power of two, which floating-point division keeps
   exact, and each arm is reduced to its number of values per cell;
2. two values whose cells lie e apart differ by more than (e - 1) and less than (e + 1) widths, so
   counting pairs per distance of cells tells within which few distances a wanted rank lies;
3. only pairs at those distances are counted again with finer cells, until the pairs that are left
   are about as many as the values. Those are listed, and the rank is read off them.

Every join is an equality join on cells that hold few rows, however many observations share a value
and however dense the values lie. Cell widths only decide how soon the listing starts, never the result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cytocohort.operators.ranks import value_counts, value_ranks
from cytocohort.operators.ranktest import list_order, rank_sums, tested
from cytocohort.schema import ARMS, POPULATIONS
from cytocohort.session import materialize

Z95 = 1.959964
# Halvings of the cells before the first count, and before each further one.
FIRST_BITS, STEP_BITS = 8, 4
# Cells stay whole numbers of 64 bits.
MOST_BITS = 60
# Pairs that may be listed in place of another round of counting, for each distinct value.
PAIRS_PER_VALUE = 8
ALWAYS_LISTED = 1_000_000
EXACT = "decimal(38,0)"


def _count(c: str) -> Column:
    return F.col(c).cast("decimal(19,0)")


def _cells(counts: DataFrame, groups: list[str], arm: str, width: float) -> DataFrame:
    """Occupied cells of one arm, with its observations (``n``) and distinct values (``d``) in each."""
    return (counts.where(F.col(arm) > 0).groupBy(*groups, F.floor(F.col("v") / F.lit(width)).alias("cell"))
            .agg(F.sum(arm).alias("n"), F.count("*").alias("d")))


def _near(left: DataFrame, right: DataFrame, state: DataFrame, groups: list[str], shrink: int) -> DataFrame:
    """Rows of both arms whose coarse cells (``shrink`` cells wide) lie at the distances a rank may have.

    ``state`` holds, per wanted rank, the distance ``at`` that the search has reached.
    """
    coarse = lambda: F.floor(F.col("cell") / F.lit(shrink))
    distance = F.explode(F.sequence(F.col("at") - 2, F.col("at") + 1))
    asked = (left.join(state, groups).withColumn("_distance", distance)
             .withColumn("_coarse", coarse() - F.col("_distance")).drop("_distance", "at"))
    other = right.withColumn("_coarse", coarse()).select(
        *groups, "_coarse", *[F.col(c).alias(f"_{c}") for c in right.columns if c not in groups])
    return asked.join(other, [*groups, "_coarse"]).drop("_coarse")


def pair_ranks(counts: DataFrame, wanted: DataFrame, groups: list[str],
               always_listed: int = ALWAYS_LISTED) -> DataFrame:
    """The wanted order statistics of all differences a - b: groups, ``rank`` and ``difference``.

    ``counts`` is the output of ``value_counts`` without NULL values, and ``wanted`` has one row per
    group and rank (from 1). Group columns hold no NULLs.
    """
    ends = counts.agg(F.max(F.abs("v")), F.count("*")).first()
    top = 2.0 ** (math.frexp(ends[0] or 1.0)[1])
    limit = max(always_listed, PAIRS_PER_VALUE * ends[1])
    keys, bits, step = [*groups, "rank"], 0, FIRST_BITS
    # All values lie in the cells -1 and 0, so every pair is at one of the first distances.
    state = wanted.select(*keys, F.lit(0).cast("long").alias("at"), F.lit(0).cast(EXACT).alias("below"))
    while bits + step <= MOST_BITS:
        width = top / 2.0 ** (bits + step)
        met = _near(_cells(counts, groups, "a", width), _cells(counts, groups, "b", width),
                    state.drop("below"), groups, 1 << step)
        per = met.groupBy(*keys, (F.col("cell") - F.col("_cell")).alias("e")).agg(
            F.sum(_count("n") * _count("_n")).cast(EXACT).alias("n"), F.sum(F.col("d") * F.col("_d")).alias("pairs"))
        per = materialize(per, "pair-distances")
        # At most a few hundred distances for each rank.
        upto = F.sum("n").over(Window.partitionBy(*keys).orderBy("e"))
        total = per.withColumn("upto", upto).join(state.drop("at"), keys)
        found = total.where(F.col("upto") + F.col("below") >= F.col("rank")).groupBy(*keys).agg(F.min("e").alias("to"))
        near = F.col("e").between(F.col("to") - 2, F.col("to") + 1)
        state = materialize(total.join(found, keys).groupBy(*keys).agg(
            F.first("to").alias("at"),
            (F.first("below") + F.sum(F.when(F.col("e") < F.col("to") - 2, F.col("n")).otherwise(0))).cast(EXACT).alias("below"),
            F.sum(F.when(near, F.col("pairs")).otherwise(0)).alias("pairs")), "pair-state")
        bits, step = bits + step, STEP_BITS
        left = state.agg(F.sum("pairs")).first()[0] or 0
        state = state.drop("pairs")
        if left <= limit:
            break
    cell = F.floor(F.col("v") / F.lit(top / 2.0**bits)).alias("cell")
    arm = lambda name: counts.where(F.col(name) > 0).select(*groups, cell, "v", F.col(name).alias("n"))
    listed = (_near(arm("a"), arm("b"), state.drop("below"), groups, 1)
              .groupBy(*keys, (F.col("v") - F.col("_v")).alias("v"))
              .agg(F.sum(_count("n") * _count("_n")).cast(EXACT).alias("a")).withColumn("b", F.lit(0)))
    ranked = value_ranks(listed, keys).join(state.drop("at"), keys)
    reached = F.col("below") + F.col("a_before") + F.col("a") >= F.col("rank")
    return ranked.where(reached).groupBy(*keys).agg(F.min("v").alias("difference"))


def effect_sizes(obs: DataFrame, groups: list[str], arms: tuple[str, str] = ARMS, z: float = Z95,
                 always_listed: int = ALWAYS_LISTED) -> DataFrame:
    """Per group with both arms: sizes, median difference, its interval, and the chance of superiority.

    ``superiority`` is the fraction of pairs in which the responder's value is the larger one, ties
    counting half. NULL values are left out. Group columns hold no NULLs.
    """
    counts = materialize(value_counts(obs.where("percentage IS NOT NULL"), groups, arms=arms), "value-counts")
    sizes = counts.groupBy(*groups).agg(F.sum("a").alias("n1"), F.sum("b").alias("n2")).where("n1 > 0 AND n2 > 0")
    pairs = (_count("n1") * _count("n2")).cast(EXACT)
    n = F.col("pairs").cast("double")
    low = F.floor(n / 2 - F.lit(z) * F.sqrt(n * (F.col("n1") + F.col("n2") + 1) / 12))
    half = F.floor((F.col("pairs") + 1) / 2).cast(EXACT)
    sizes = sizes.withColumn("pairs", pairs).withColumn("low", F.greatest(F.lit(1), low).cast(EXACT))
    sizes = materialize(sizes.select(*groups, "n1", "n2", "pairs", "low", half.alias("mid"),
                                     (F.col("pairs") + 1 - half).cast(EXACT).alias("mid2"),
                                     (F.col("pairs") + 1 - F.col("low")).cast(EXACT).alias("high")), "arm-sizes")
    places = ["low", "mid", "mid2", "high"]
    wanted = sizes.select(*groups, F.explode(F.array_distinct(F.array(*places))).alias("rank"))
    at = pair_ranks(counts, wanted, groups, always_listed).join(sizes, groups)
    found = at.groupBy(*groups).agg(
        F.first("n1").alias("n_responders"), F.first("n2").alias("n_non_responders"), F.first("pairs").alias("pairs"),
        *[F.max(F.when(F.col("rank") == F.col(p), F.col("difference"))).alias(p) for p in places])
    wins = rank_sums(value_ranks(counts, groups), groups)
    return found.join(wins, groups).select(
        *groups, "n_responders", "n_non_responders", ((F.col("mid") + F.col("mid2")) / 2).alias("shift_pct"),
        F.col("low").alias("ci_low"), F.col("high").alias("ci_high"),
        (F.col("u2").cast("double") / 2 / F.col("pairs").cast("double")).alias("superiority"))


def responder_effect_sizes(obs: DataFrame, groups: list[str] | None = None, populations=POPULATIONS) -> DataFrame:
    """Effect sizes per (groups, population) of the listed populations, in list order."""
    groups = list(groups or [])
    return effect_sizes(tested(obs, populations), [*groups, "population"]).orderBy(*groups, list_order(populations))
