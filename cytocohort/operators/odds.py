"""How the odds of response change with a population's baseline share, adjusted for age and sex.

Each population gets an unpenalised logistic regression over its subjects. All populations are
fitted together by Newton's method: every step is one aggregation of gradient and curvature sums over
the observations, and only those sums (a few numbers per population) reach the driver. There are at most
as many models as listed populations.

A maximum need not exist. If some combination of the inputs never contradicts the responses, the
likelihood keeps rising along it: Newton steps then stay about one unit long while there is ever less
to gain, whereas near a true maximum steps shrink with the gain. Inputs that determine each other
leave the maximum open and show as a singular correlation matrix.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytocohort.schema import ARMS, POPULATIONS
from cytocohort.session import materialize

Z95 = 1.959964
INPUTS = ("share", "age", "male")
MOST_STEPS = 200
GAIN_LEFT = 1e-9
SCHEMA = "population string, n_subjects bigint, odds_ratio double, ci_low double, ci_high double"


def subject_observations(baseline: DataFrame, subjects: DataFrame, populations=POPULATIONS, arms=ARMS) -> DataFrame:
    """One row per population and subject: population, y, share, age and male.

    Subjects without a share or an age, or of another sex than M and F, are left out.
    """
    rows = baseline.where(F.col("population").isin(*populations) & F.col("percentage").isNotNull()
                          & F.col("sex").isin("M", "F") & F.col("response").isin(*arms))
    shares = rows.groupBy("population", "subject", "response", "sex").agg(F.avg("percentage").alias("share"))
    ages = subjects.where("age IS NOT NULL").select(F.col("subject_id").alias("subject"), F.col("age").cast("double"))
    return shares.join(ages, "subject").select(
        "population", (F.col("response") == arms[0]).cast("double").alias("y"), "share", "age",
        (F.col("sex") == "M").cast("double").alias("male"))


def _by_population(values: dict[str, float]) -> Column:
    """A value for each row's population, from a small table of constants."""
    return F.create_map(*[F.lit(v) for pair in values.items() for v in pair])[F.col("population")]


def _symmetric(row, n: int, name: str) -> np.ndarray:
    out = np.zeros((n, n))
    for i in range(n):
        for j in range(i, n):
            out[i, j] = out[j, i] = row[f"{name}{i}_{j}"]
    return out


def _products(terms: list[Column], weight: Column, name: str) -> list[Column]:
    return [F.sum(weight * terms[i] * terms[j]).alias(f"{name}{i}_{j}")
            for i in range(len(terms)) for j in range(i, len(terms))]


def _scales(obs: DataFrame, inputs: tuple[str, ...]) -> dict[str, dict]:
    """Size, means and spreads per population, and whether one maximum is possible at all."""
    first = {r["population"]: r for r in obs.groupBy("population").agg(
        F.count("*").alias("n"), F.sum("y").alias("ones"), *[F.avg(c).alias(c) for c in inputs]).collect()}
    if not first:
        return {}
    centred = [F.col(c) - _by_population({p: float(r[c]) for p, r in first.items()}) for c in inputs]
    found = {}
    for r in obs.groupBy("population").agg(*_products(centred, F.lit(1.0), "s")).collect():
        head = first[r["population"]]
        cover = _symmetric(r, len(inputs), "s") / head["n"]
        spread = np.sqrt(np.diag(cover))
        level = np.array([head[c] for c in inputs])
        varied = bool((spread > 1e-9 * (1 + np.abs(level))).all())
        open_ = not varied or np.linalg.eigvalsh(cover / np.outer(spread, spread))[0] < 1e-10
        found[r["population"]] = {"n": head["n"], "mean": level, "spread": spread,
                                  "possible": not open_ and 0 < head["ones"] < head["n"]}
    return found


def fit(obs: DataFrame, inputs: tuple[str, ...] = INPUTS) -> dict[str, dict]:
    """Per population: its size ``n`` and, where one finite maximum exists, ``beta`` and ``cover``.

    ``obs`` has population, y (1 or 0) and the inputs. ``beta`` holds the intercept and one coefficient
    per input, for inputs divided by their spread and centred; ``cover`` is the inverse of the observed information.
    """
    models = _scales(obs, inputs)
    size = len(inputs) + 1
    beta = {p: np.zeros(size) for p, m in models.items() if m["possible"]}
    for _ in range(MOST_STEPS):
        if not beta:
            break
        here = obs.where(F.col("population").isin(*beta))
        terms = [F.lit(1.0)] + [
            (F.col(c) - _by_population({p: float(models[p]["mean"][i]) for p in beta}))
            / _by_population({p: float(models[p]["spread"][i]) for p in beta}) for i, c in enumerate(inputs)]
        logit = sum((_by_population({p: float(b[i]) for p, b in beta.items()}) * t for i, t in enumerate(terms)), F.lit(0.0))
        sign = F.col("y") * 2 - 1
        here = here.select("population", "y", (sign * logit).alias("margin"), *[t.alias(f"t{i}") for i, t in enumerate(terms)])
        terms = [F.col(f"t{i}") for i in range(size)]
        wrong = 1 / (1 + F.exp(F.col("margin")))
        sums = here.groupBy("population").agg(
            *[F.sum(sign * wrong * t).alias(f"g{i}") for i, t in enumerate(terms)],
            *_products(terms, wrong * (1 - wrong), "h"), F.min("margin").alias("margin")).collect()
        for r in sums:
            p = r["population"]
            slope = np.array([r[f"g{i}"] for i in range(size)])
            curve = _symmetric(r, size, "h")
            if r["margin"] > 0 or np.linalg.cond(curve) > 1e14:
                # Every response is on its side, or the likelihood is flat: it has no finite maximum.
                del beta[p]
                continue
            step = np.linalg.solve(curve, slope)
            gain = float(slope @ step)
            # Far from the maximum a full step may overshoot.
            beta[p] = beta[p] + step / max(1.0, np.abs(step).max() / 2)
            if gain < GAIN_LEFT:
                if np.abs(step).max() < 0.05:
                    models[p].update(beta=beta[p], cover=np.linalg.inv(curve))
                del beta[p]
    return models


def response_odds(baseline: DataFrame, subjects: DataFrame, populations=POPULATIONS) -> DataFrame:
    """Odds ratio of response per percentage point of baseline share, with its 95% interval.

    One row per listed population, in list order. The three estimates are NULL where the likelihood has
    no single finite maximum, as with one arm or perfectly separated responses.
    """
    obs = materialize(subject_observations(baseline, subjects, populations), "odds-observations")
    models = fit(obs)
    rows = []
    for p in populations:
        m = models.get(p, {"n": 0})
        if "beta" not in m:
            rows.append((p, m["n"], None, None, None))
            continue
        b, s = m["beta"][1] / m["spread"][0], math.sqrt(m["cover"][1, 1]) / m["spread"][0]
        rows.append((p, m["n"], *(_exp(b + z * s) for z in (0.0, -Z95, Z95))))
    return baseline.sparkSession.createDataFrame(rows, SCHEMA)


def _exp(x: float) -> float:
    return math.exp(x) if x < 709 else math.inf
