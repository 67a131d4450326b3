"""Effect sizes, odds ratios and subject history against brute force and hand-written rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cytocohort.operators import effects, history, merges, odds, pooled

OBS = "project string, population string, response string, percentage double"


def brute_effect(yes, no):
    d = sorted(x - y for x in yes for y in no)
    n, n1, n2 = len(d), len(yes), len(no)
    k = max(1, math.floor(n / 2 - 1.959964 * math.sqrt(n * (n1 + n2 + 1) / 12)))
    wins = sum(x > 0 for x in d) + sum(x == 0 for x in d) / 2
    return n1, n2, (d[(n - 1) // 2] + d[n // 2]) / 2, d[k - 1], d[n - k], wins / n


def test_effect_sizes_of_a_small_example(spark):
    rows = [("p", "b_cell", "yes", v) for v in (3.0, 5.0, 8.0, None)] + [("p", "b_cell", "no", v) for v in (1.0, 4.0)]
    rows += [("p", "monocyte", "yes", 1.0), ("p", "treg", "yes", 1.0), ("p", "treg", "no", 1.0)]
    got = effects.responder_effect_sizes(spark.createDataFrame(rows, OBS)).collect()
    assert [tuple(r) for r in got] == [("b_cell", 3, 2, 3.0, -1.0, 7.0, pytest.approx(5 / 6))]


def test_effect_sizes_equal_all_differences(spark):
    """Ties, a dense cluster of values, far outliers, negative values and zeros, in several groups."""
    rnd = random.Random(5)
    kinds = {
        "ties": lambda: float(rnd.choice(range(6))),
        "dense": lambda: 40 + rnd.random() * 1e-9,
        "far": lambda: rnd.choice([-1, 1]) * 10 ** rnd.uniform(-12, 6),
        "even": lambda: rnd.random() * 100,
        "zero": lambda: 0.0,
    }
    rows, want = [], {}
    for name, draw in kinds.items():
        yes, no = [draw() for _ in range(60)], [draw() for _ in range(45)]
        want[name] = brute_effect(yes, no)
        rows += [(name, "b_cell", "yes", v) for v in yes] + [(name, "b_cell", "no", v) for v in no]
    obs = spark.createDataFrame(rows, OBS)
    # With no pairs listed early, the search counts down to the finest cells.
    for listed in (0, effects.ALWAYS_LISTED):
        got = effects.effect_sizes(obs, ["project"], always_listed=listed).collect()
        assert {r.project: tuple(r)[1:] for r in got} == want


def test_effect_sizes_without_rows(spark):
    assert effects.responder_effect_sizes(spark.createDataFrame([], OBS)).collect() == []


def test_pooled_differences_of_hand_written_projects(spark):
    rows = [("b_cell", "p", "yes", 3.0), ("b_cell", "p", "yes", 5.0), ("b_cell", "p", "no", 1.0), ("b_cell", "p", "no", 2.0),
            ("b_cell", "lone", "yes", 9.0), ("b_cell", None, "no", 9.0), ("b_cell", "p", "no", None),
            # One subject per arm leaves nothing to estimate the noise from, and equal subjects none to find.
            ("monocyte", "p", "yes", 3.0), ("monocyte", "p", "no", 1.0),
            *[("nk_cell", p, r, v) for p in "pq" for r, v in (("yes", 2.0), ("yes", 2.0), ("no", 1.0))]]
    obs = spark.createDataFrame(rows, "population string, project string, response string, percentage double")
    got = {r.population: tuple(r)[1:] for r in pooled.effect_across_projects(obs).collect()}
    # Squared deviations 2 and 0.5 over two degrees of freedom: a variance of 1.25 for a difference of 2.5.
    half = 1.959964 * math.sqrt(1.25)
    assert got == {"b_cell": (1, 4, 2.5, pytest.approx(2.5 - half), pytest.approx(2.5 + half), 0.0),
                   "monocyte": (1, 2, None, None, None, None), "nk_cell": (2, 6, None, None, None, None)}
    assert pooled.effect_across_projects(obs.limit(0)).count() == 0


def newton(x, y):
    x = np.column_stack([np.ones(len(x)), x])
    b = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ b))
        h = x.T @ (x * (p * (1 - p))[:, None])
        b = b + np.linalg.solve(h, x.T @ (y - p))
    return b, np.sqrt(np.diag(np.linalg.inv(h)))


def test_odds_equal_an_independent_fit_and_detect_missing_maxima(spark):
    rng = np.random.default_rng(3)
    n = 300
    share, age, male = rng.normal(20, 4, n), rng.integers(20, 80, n).astype(float), rng.integers(0, 2, n).astype(float)
    y = (rng.random(n) < 1 / (1 + np.exp(-(0.2 * (share - 20) + 0.5 * male)))).astype(float)
    cases = {
        "fitted": (y, share, age, male),
        "separated": ((share > 20).astype(float), share, age, male),
        # All men respond, so the coefficient of being male has no finite best value.
        "partly": (np.where(male == 1, 1.0, y), share, age, male),
        "one_arm": (np.ones(n), share, age, male),
        "one_sex": (y, share, age, np.zeros(n)),
        "tied_inputs": (y, share, 2 * share + 1, male),
    }
    rows = [(name, *map(float, r)) for name, columns in cases.items() for r in zip(*columns)]
    models = odds.fit(spark.createDataFrame(rows, "population string, y double, share double, age double, male double"))
    assert {p for p, m in models.items() if "beta" in m} == {"fitted"}
    b, s = newton(np.column_stack([share, age, male]), y)
    m = models["fitted"]
    assert m["beta"][1:] / m["spread"] == pytest.approx(b[1:], rel=1e-6)
    assert np.sqrt(np.diag(m["cover"]))[1:] / m["spread"] == pytest.approx(s[1:], rel=1e-4)


def test_odds_have_a_row_for_every_population(spark):
    base = spark.createDataFrame([("s1", "b_cell", 3.0, "yes", "M"), ("s1", "b_cell", 5.0, "yes", "M"), ("s2", "b_cell", 1.0, "no", None)],
                                 "subject string, population string, percentage double, response string, sex string")
    subjects = spark.createDataFrame([("s1", 40), ("s2", 50)], "subject_id string, age long")
    got = odds.response_odds(base, subjects).collect()
    assert [tuple(r) for r in got] == [(p, int(p == "b_cell"), None, None, None) for p in odds.POPULATIONS]


SUBJECT = "subject_id string, project string, condition string, age long, sex string, treatment string, response string"


def day(n):
    return dt.datetime(2024, 1, n)


def test_history_of_hand_written_updates(spark):
    stored = spark.createDataFrame([("a", "p", "c", 1, "F", "t", "no"), ("quiet", "p", None, None, None, None, None)], SUBJECT)
    version = lambda s, age, n: (s, "p", "c", age, "F", "t", "no", day(n))
    updates = spark.createDataFrame([
        version("a", 1, 2),                        # changes nothing
        version("a", 2, 3), version("a", 2, 3),    # sent twice
        version("a", 3, 5), version("a", 4, 5),    # two versions at one time: back to the stored row
        version("a", 2, 7), version("a", 2, 9),
        version("new", 5, 4), version("new", 6, 6), version("new", 7, 6), version("new", 5, 8),
        version("never", 1, 1), version("never", 2, 1),
    ], SUBJECT + ", updated_at timestamp")
    want = {("a", None, day(3), 1), ("a", day(3), day(5), 2), ("a", day(5), day(7), 1), ("a", day(7), None, 2),
            ("quiet", None, None, None), ("new", day(4), day(6), 5), ("new", day(8), None, 5)}
    for slices in (1, 7):
        got = history.subject_history(stored, updates, partitions=slices)
        assert {(r.subject_id, r.valid_from, r.valid_to, r.age) for r in got.collect()} == want
        assert got.count() == len(want)
    key = lambda r: str(tuple(r))
    for n in (1, 4, 5, 6, 8, 20):
        known, _ = merges.merge_subject_updates(stored, updates.where(F.col("updated_at") <= F.lit(day(n))))
        assert sorted(history.subjects_as_of(got, F.lit(day(n))).collect(), key=key) == sorted(known.collect(), key=key)


def test_history_of_one_busy_subject_spreads_over_slices(spark):
    """A subject that holds the whole feed is cut into slices, and no span is lost at their edges."""
    updates = spark.range(5000).select(
        F.lit("a").alias("subject_id"), F.lit("p").alias("project"), F.lit("c").alias("condition"),
        (F.col("id") / 2).cast("long").alias("age"), *[F.lit("x").alias(c) for c in ("sex", "treatment", "response")],
        F.timestamp_seconds(F.col("id")).alias("updated_at"))
    got = history.subject_history(spark.createDataFrame([], SUBJECT), updates, partitions=16).orderBy("valid_from").collect()
    assert len(got) == 2500 and [r.age for r in got] == list(range(2500))
    assert all(a.valid_to == b.valid_from for a, b in zip(got, got[1:])) and got[-1].valid_to is None
    assert history.subject_history(spark.createDataFrame([], SUBJECT), updates.limit(0)).count() == 0
