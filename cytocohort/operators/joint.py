"""One test of several populations together, so that testing many does not by itself yield a significant one.

Each population gets the standardised rank sum z of the responders. Under the hypothesis that response has nothing
to do with any share, every choice of as many responders among the subjects is equally likely, and a population's
joint p is the fraction of choices in which the largest |z| of all populations reaches its own. Whole subjects are
drawn, so the ways in which their shares depend on each other stay as they are.

The draws are spread over Spark tasks by slices of subjects. How many of a draw's subjects fall into a slice follows
from halving the range of slices again and again; each half's number is drawn with a seed of its own, so all tasks
agree on it without talking to each other. A slice then picks its subjects and adds up their ranks, and only sums per
draw are shuffled. Where both arms are so large that rank sums are normal to well within the error of the draws,
the largest |z| is drawn from that normal distribution, which needs nothing but the products of ranks.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytocohort.operators.ranks import value_counts, value_ranks
from cytocohort.schema import ARMS, POPULATIONS
from cytocohort.session import materialize

# Ship this code with the tasks, so the workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A fraction of so many draws is off by more than 0.01 less than once in a million times.
DRAWS = 2**16
NORMAL_DRAWS = 2**20
SEED = 20_240_229
SLICE_SUBJECTS, MOST_SLICES = 500, 1_000
BLOCK = 64
# Subjects in the smaller arm, discounted for ties, from which rank sums count as normal.
NORMAL_FROM = 10_000
REACHED = 1e-9
SCHEMA = "population string, n_responders bigint, n_non_responders bigint, z double, p_joint double"


def centred_ranks(obs: DataFrame, populations=POPULATIONS, arms: tuple[str, str] = ARMS) -> DataFrame:
    """Per subject with a value in every population: subject, response, and one rank per population (r0, r1, ...).

    Ranks are means over ties, less the mean of all ranks. ``obs`` has one row per subject and population.
    """
    used = obs.where(F.col("population").isin(*populations) & F.col("response").isin(*arms) & F.col("percentage").isNotNull())
    values = [F.max(F.when(F.col("population") == p, F.col("percentage"))).alias(f"v{i}") for i, p in enumerate(populations)]
    whole = used.groupBy("subject", "response").agg(*values).dropna(subset=[f"v{i}" for i in range(len(populations))])
    whole = materialize(whole, "whole-subjects")
    entries = F.array(*[F.struct(F.lit(i).alias("place"), F.col(f"v{i}").alias("v")) for i in range(len(populations))])
    long = whole.select("subject", "response", F.explode(entries).alias("e")).select("subject", "response", "e.*")
    ranked = value_ranks(materialize(value_counts(long, ["place"], "v", arms=arms), "value-counts"), ["place"])
    n = whole.count()
    before = F.col("a_before") + F.col("b_before")
    ranked = ranked.select("place", "v", (before + (F.col("a") + F.col("b") - n) / 2).alias("rank"))
    return long.join(ranked, ["place", "v"]).groupBy("subject", "response").agg(
        *[F.max(F.when(F.col("place") == i, F.col("rank"))).alias(f"r{i}") for i in range(len(populations))])


def drawn_from(part: int, sizes: np.ndarray, chosen: int, draws: int, seed: int) -> np.ndarray:
    """How many of the ``chosen`` subjects each draw takes from slice ``part`` of slices with these sizes."""
    ends = np.concatenate([[0], np.cumsum(sizes)])
    low, high, taken = 0, len(sizes), np.full(draws, chosen)
    while high - low > 1:
        middle = (low + high) // 2
        left = np.random.default_rng([seed, low, high]).hypergeometric(
            ends[middle] - ends[low], ends[high] - ends[middle], taken)
        low, high, taken = (low, middle, left) if part < middle else (middle, high, taken - left)
    return taken


def rank_sums_of_draws(ranks: np.ndarray, taken: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Sums of the rows of ``ranks`` over a random choice of ``taken[i]`` of them, for every draw i."""
    sums, open_ = np.zeros((ranks.shape[1], len(taken))), taken.astype(float)
    for start in range(0, len(ranks), BLOCK):
        block = ranks[start : start + BLOCK]
        picked = np.empty((len(block), len(taken)))
        for i in range(len(block)):
            # A row is taken as often as open places are among the rows that are left.
            np.less(rng.random(len(taken)) * (len(ranks) - start - i), open_, out=picked[i])
            open_ -= picked[i]
        sums += block.T @ picked
    return sums


def _largest_by_draws(ranks: DataFrame, names: list[str], scale: np.ndarray, chosen: int, n: int, own: np.ndarray) -> list[float]:
    """Per population the fraction of random choices whose largest |z| reaches its own."""
    slices = min(MOST_SLICES, 1 + n // SLICE_SUBJECTS)
    dealt = materialize(ranks.select(F.pmod(F.xxhash64("subject"), F.lit(slices)).cast("int").alias("part"), "subject", *names),
                        "dealt-ranks")
    sizes = np.zeros(slices, np.int64)
    for r in dealt.groupBy("part").count().collect():
        sizes[r["part"]] = r["count"]

    def draw(rows: pd.DataFrame) -> pd.DataFrame:
        part = int(rows["part"].iloc[0])
        taken = drawn_from(part, sizes, chosen, DRAWS, SEED)
        own_ranks = rows.sort_values("subject")[names].to_numpy(float)
        sums = rank_sums_of_draws(own_ranks, taken, np.random.default_rng([SEED, part]))
        return pd.DataFrame({"draw": np.arange(DRAWS), **dict(zip(names, sums))})

    # Slices are small, and without a stated number Spark would merge them into one task.
    sums = dealt.repartition(slices, "part").groupBy("part").applyInPandas(draw, "draw long, " + ", ".join(f"{c} double" for c in names))
    each = sums.groupBy("draw").agg(*[F.sum(c).alias(c) for c in names])
    largest = F.greatest(*[F.abs(F.col(c)) * float(s) for c, s in zip(names, scale)], F.lit(0.0))
    hits = each.select(largest.alias("z")).agg(*[F.count_if(F.col("z") >= float(z) - REACHED) for z in own]).first()
    # The actual choice counts as one more draw.
    return [(h + 1) / (DRAWS + 1) for h in hits]


def _largest_if_normal(products: np.ndarray, own: np.ndarray) -> list[float]:
    """The same fractions for normal rank sums with these products of ranks."""
    spread = np.sqrt(np.diag(products))
    spread[spread == 0] = 1
    level, axes = np.linalg.eigh(products / np.outer(spread, spread))
    mix = axes * np.sqrt(np.maximum(level, 0))
    rng, hits = np.random.default_rng(SEED), np.zeros(len(own))
    for _ in range(NORMAL_DRAWS // DRAWS):
        largest = np.abs(rng.standard_normal((DRAWS, len(own))) @ mix.T).max(axis=1)
        hits += (largest[:, None] >= own - REACHED).sum(axis=0)
    return [float(h + 1) / (NORMAL_DRAWS + 1) for h in hits]


def joint_responder_test(obs: DataFrame, populations=POPULATIONS, arms: tuple[str, str] = ARMS,
                         normal_from: float = NORMAL_FROM) -> DataFrame:
    """z and joint p of every listed population, over the subjects with a value in each of them.

    ``obs`` has subject, population, response and percentage, one row per subject and population. z is positive where
    responders rank higher, and 0 where all values are equal. ``p_joint`` is within 0.01 of the fraction of all
    choices, and reruns agree. Without subjects in both arms there are no rows.
    """
    ranks = materialize(centred_ranks(obs, populations, arms), "subject-ranks")
    names = [f"r{i}" for i in range(len(populations))]
    first = F.col("response") == arms[0]
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    total = ranks.agg(
        F.count_if(first).alias("n1"), F.count_if(~first).alias("n2"),
        *[F.sum(F.when(first, F.col(c)).otherwise(0.0)).alias(f"sum_{c}") for c in names],
        *[F.max(F.abs(c)).alias(f"top_{c}") for c in names],
        *[F.sum(F.col(names[i]) * F.col(names[j])).alias(f"of_{i}_{j}") for i, j in pairs]).first()
    n1, n2 = total["n1"], total["n2"]
    if not n1 or not n2:
        return obs.sparkSession.createDataFrame([], SCHEMA)
    n, products = n1 + n2, np.zeros((len(names), len(names)))
    for i, j in pairs:
        products[i, j] = products[j, i] = total[f"of_{i}_{j}"]
    squares = np.diag(products)
    varied = squares > 0
    scale = np.zeros(len(names))
    scale[varied] = 1 / np.sqrt(n1 * n2 / (n * (n - 1)) * squares[varied])
    z = np.array([total[f"sum_{c}"] for c in names]) * scale
    top = np.array([total[f"top_{c}"] for c in names])
    smooth = min(n1, n2) * np.min(squares[varied] / top[varied] ** 2, initial=n) / n
    if smooth >= normal_from:
        joint = _largest_if_normal(products, np.abs(z))
    else:
        joint = _largest_by_draws(ranks, names, scale, min(n1, n2), n, np.abs(z))
    return obs.sparkSession.createDataFrame(
        [(p, n1, n2, float(a), b) for p, a, b in zip(populations, z, joint)], SCHEMA)
