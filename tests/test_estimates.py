"""Queries without reference SQL, checked against brute force or their stated error bounds."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cytocohort.operators import predictor, ranktest
from cytocohort.plans import queries
from cytocohort.schema import POPULATIONS


def test_approx_subjects_within_error(spark, sf001):
    est = {r.project: r.n_subjects_est for r in queries.approx_subjects_by_project(spark, sf001).collect()}
    exact = {r.project: r.n for r in queries.master_join(spark, sf001).filter("project IS NOT NULL")
             .groupBy("project").agg(F.count_distinct("subject").alias("n")).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[p] - exact[p]) / exact[p] for p in exact]
    assert max(errors) <= 0.05
    assert sum(e <= 0.02 for e in errors) >= 0.95 * len(errors)


def test_approx_quartiles_within_rank_error(spark, sf001):
    obs = ranktest.tested(queries.response_filter(spark, sf001)).filter("percentage IS NOT NULL")
    values = {}
    for r in obs.select("population", "response", "percentage").collect():
        values.setdefault((r.population, r.response), []).append(r.percentage)
    for r in queries.approx_arm_quantiles(spark, sf001).collect():
        xs = sorted(values[(r.population, r.response)])
        n = len(xs)
        assert r.n == n
        for p, est in ((0.25, r.q1_est), (0.5, r.median_est), (0.75, r.q3_est)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == est]
            assert ranks, "estimate must be an observed value"
            target = math.ceil(p * n)
            assert min(abs(k - target) for k in ranks) <= 0.001 * n + 1


def test_exact_groups_match_enumeration(spark, sf001):
    obs = ranktest.tested(queries.response_filter(spark, sf001)).filter("project IS NOT NULL")
    groups = {}
    for r in obs.select("project", "population", "response", "percentage").collect():
        groups.setdefault((r.project, r.population), {"yes": [], "no": []})[r.response].append(r.percentage)
    rows = queries.mwu_p_exact(spark, sf001).collect()
    assert rows
    for r in rows[:40]:
        g = groups[(r.project, r.population)]
        yes, no = g["yes"], g["no"]
        u = sum((y > x) + 0.5 * (y == x) for y in yes for x in no)
        assert r.u_statistic == u
        k = min(u, len(yes) * len(no) - u)
        allv = yes + no
        hits = sum(
            sum(allv[i] > allv[j] for i in pick for j in range(len(allv)) if j not in pick) <= k
            for pick in map(set, itertools.combinations(range(len(allv)), len(yes)))
        )
        assert r.p_value == pytest.approx(min(1.0, 2 * hits / math.comb(len(allv), len(yes))), abs=1e-12)
    dist = queries.mwu_exact_distribution(spark, sf001)
    sums = dist.groupBy("project", "population").agg(F.sum("n_splits").alias("s"), F.sum("probability").alias("p"))
    sizes = {(r.project, r.population): math.comb(r.n_responders + r.n_non_responders, r.n_responders) for r in rows}
    for r in sums.collect():
        assert r.s == sizes[(r.project, r.population)]
        assert r.p == pytest.approx(1.0)


def newton_logistic(x: np.ndarray, y: np.ndarray, iters: int = 50) -> np.ndarray:
    """Unregularised logistic regression by Newton's method, as an independent fit."""
    xb = np.hstack([np.ones((len(x), 1)), x])
    w = np.zeros(xb.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xb @ w))
        grad = xb.T @ (y - p)
        hess = xb.T @ (xb * (p * (1 - p))[:, None])
        w = w + np.linalg.solve(hess, grad)
    return w


def test_predictor_matches_independent_fit(spark, sf001):
    base = queries.cohorts.response_filter(queries.baseline_filter(spark, sf001))
    feats = predictor.subject_features(base).cache()
    preds = {r.subject: r.probability for r in predictor.response_predictions(feats).collect()}
    rows = feats.collect()
    train = [r for r in rows if r.split == "train"]
    cols = list(POPULATIONS)
    x = np.array([[r[c] for c in cols] for r in train])
    y = np.array([r.label for r in train])
    w = newton_logistic(x, y)
    for r in rows:
        p = 1 / (1 + math.exp(-(w[0] + sum(wi * r[c] for wi, c in zip(w[1:], cols)))))
        assert preds[r.subject] == pytest.approx(p, abs=1e-4)
    assert {r.split for r in rows} == {"train", "test"}
    auc = predictor.held_out_auc(predictor.response_predictions(feats))
    assert 0.0 <= auc <= 1.0


def test_responder_change_stats_match_direct_counts(spark, sf001):
    changes = queries.share_change_from_baseline(spark, sf001).filter(F.col("response").isin("yes", "no"))
    groups = {}
    for r in changes.collect():
        if r.population in POPULATIONS:
            groups.setdefault((r.time_from_treatment_start, r.population), {"yes": [], "no": []})[r.response].append(
                r.change)
    rows = queries.responder_change_stats(spark, sf001).collect()
    assert rows
    for r in rows:
        g = groups[(r.time_from_treatment_start, r.population)]
        yes, no = g["yes"], g["no"]
        assert (r.n_responders, r.n_non_responders) == (len(yes), len(no))
        u = sum((y > x) + 0.5 * (y == x) for y in yes for x in no)
        assert r.u_statistic == round(u, 1)
        assert r.median_responder_pct == pytest.approx(float(np.median(yes)), abs=6e-4)
