"""How fast shares change during treatment in each response arm, with one random level per subject.

Samples of one subject resemble each other, so a plain regression would count them as more evidence than they
are. The model gives every subject its own level (variance S) next to the noise of each sample (variance E).
For a known ratio r = S / E, generalised least squares needs only two kinds of sums: squares within subjects,
and squares between the means of subjects, where a subject with n samples weighs n / (1 + n * r). So Spark
reduces the samples once to a few moments per population, arm and number of samples, and the likelihood is then
maximised over r on those. Their number depends on how many different sample counts subjects have.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytocohort.schema import ARMS, POPULATIONS

Z95 = 1.959964
# Trial values of r; 0 stands for no difference between subjects.
RATIOS = np.concatenate([[0.0], np.geomspace(1e-9, 1e12, 421)])
# Squares this small beside the values' own are rounding errors.
NOTHING = 1e-24
SCHEMA = ("population string, n_subjects bigint, n_samples bigint, slope_non_responder double, slope_responder double, "
          "slope_difference double, ci_low double, ci_high double")


def moments(rows: DataFrame, populations=POPULATIONS, arms: tuple[str, str] = ARMS) -> DataFrame:
    """Per population, arm and number of samples ``n``: ``k`` subjects, and their squares within and between them.

    Variances keep a running mean, so that large values do not cancel.
    """
    t, y = "time_from_treatment_start", "percentage"
    used = rows.where(F.col("population").isin(*populations) & F.col("response").isin(*arms)
                      & F.col(t).isNotNull() & F.col(y).isNotNull() & F.col("subject").isNotNull())
    used = used.select("population", "subject", "response", F.col(t).cast("double").alias("t"), F.col(y).alias("y"))
    each = used.groupBy("population", "subject", "response").agg(
        F.count("*").alias("n"), F.avg("t").alias("mt"), F.avg("y").alias("my"),
        F.var_pop("t").alias("tt"), F.covar_pop("t", "y").alias("ty"), F.var_pop("y").alias("yy"))
    inside = [F.sum(F.col("n") * F.col(c)).alias(f"in_{c}") for c in ("tt", "ty", "yy")]
    return each.groupBy("population", "response", "n").agg(
        F.count("*").alias("k"), F.avg("mt").alias("t"), F.avg("my").alias("y"), *inside,
        F.var_pop("mt").alias("tt"), F.covar_pop("mt", "my").alias("ty"), F.var_pop("my").alias("yy"))


class _Arm:
    """The regression line of one arm for any ratio r, from its moments."""

    def __init__(self, cells: list):
        column = lambda c: np.array([r[c] for r in cells], float)
        self.n, self.k, self.t, self.y = (column(c) for c in ("n", "k", "t", "y"))
        self.tt, self.ty, self.yy = (column(c) for c in ("tt", "ty", "yy"))
        self.inside = [math.fsum(column(f"in_{c}")) for c in ("tt", "ty", "yy")]

    def line(self, r: float) -> tuple[float, float, float, float]:
        """Slope, squares of time behind it, squares left over, and how fast those fall as r grows."""
        v = self.n / (1 + self.n * r)
        w = v * self.k
        t, y = self.t - w @ self.t / w.sum(), self.y - w @ self.y / w.sum()
        tt, ty, yy = (a + w @ b for a, b in zip(self.inside, (self.tt + t * t, self.ty + t * y, self.yy + y * y)))
        if tt <= NOTHING * (1 + self.k @ self.t**2):
            return math.nan, 0.0, yy, 0.0
        slope = ty / tt
        between = self.yy - 2 * slope * self.ty + slope**2 * self.tt + (y - slope * t) ** 2
        return slope, tt, max(0.0, yy - slope * ty), float(v**2 @ (self.k * between))

    def left_inside(self) -> float:
        """Squares within subjects that no slope explains."""
        tt, ty, yy = self.inside
        return max(0.0, yy - (ty * ty / tt if tt > 0 else 0.0))


def _best_ratio(arms: list[_Arm], samples: int) -> float:
    """The r of the largest likelihood: the best trial value, refined where the derivative changes sign."""
    def loss(r: float) -> float:
        return samples * math.log(sum(a.line(r)[2] for a in arms)) + sum(float(a.k @ np.log1p(a.n * r)) for a in arms)

    def rises(r: float) -> bool:
        lines = [a.line(r) for a in arms]
        fall = samples * sum(x[3] for x in lines) / sum(x[2] for x in lines)
        return sum(float(a.k @ (a.n / (1 + a.n * r))) for a in arms) >= fall

    best = int(np.argmin([loss(r) for r in RATIOS]))
    low, high = RATIOS[max(0, best - 1)], RATIOS[min(len(RATIOS) - 1, best + 1)]
    if low == 0 and rises(0.0):
        return 0.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (low, middle) if rises(middle) else (middle, high)
    return high


def fit(cells: list, arms: tuple[str, str] = ARMS) -> tuple[float, ...] | None:
    """Slopes of the second and the first arm, their difference and its interval; None without one finite maximum."""
    both = [_Arm([r for r in cells if r["response"] == arm]) for arm in arms]
    if not all(len(a.k) for a in both) or any(math.isnan(a.line(0.0)[0]) for a in both):
        return None
    samples, subjects = int(sum(a.n @ a.k for a in both)), int(sum(a.k.sum() for a in both))
    size = sum(float(a.n * a.k @ (a.y**2 + a.yy)) + a.inside[2] for a in both)
    single = samples == subjects
    left = sum(a.line(0.0)[2] if single else a.left_inside() for a in both)
    if left <= NOTHING * size:
        # Samples without any noise make the likelihood grow without end.
        return None
    # With one sample for each subject, the two variances cannot be told apart and any ratio gives the same lines.
    r = 0.0 if single else _best_ratio(both, samples)
    yes, no = (a.line(r) for a in both)
    noise = (yes[2] + no[2]) / samples
    half = Z95 * math.sqrt(noise * (1 / yes[1] + 1 / no[1]))
    d = yes[0] - no[0]
    return tuple(float(x) for x in (no[0], yes[0], d, d - half, d + half))


def share_trajectories(rows: DataFrame, populations=POPULATIONS, arms: tuple[str, str] = ARMS) -> DataFrame:
    """Change of share per unit of time in each arm, and the difference with its 95% interval.

    ``rows`` has population, subject, response, time_from_treatment_start and percentage, one row per sample and
    population; rows with a NULL in any of them are left out. One row per listed population, in list order. The
    estimates are NULL where an arm has no subjects or a single time, or where the lines fit every subject exactly.
    """
    found = moments(rows, populations, arms).collect()
    out = []
    for p in populations:
        cells = [r for r in found if r["population"] == p]
        counts = sum(r["k"] for r in cells), sum(r["k"] * r["n"] for r in cells)
        out.append((p, *counts, *(fit(cells, arms) or [None] * 5)))
    return rows.sparkSession.createDataFrame(out, SCHEMA)
