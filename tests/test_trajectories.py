"""Slopes of shares during treatment against a likelihood written with covariance matrices."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cytocohort.operators.trajectories import share_trajectories

ROWS = "population string, subject string, response string, time_from_treatment_start bigint, percentage double"


def dense_fit(rows):
    """Slopes and interval by trying ratios of the variances with covariance matrices that are inverted as they stand."""
    groups = {}
    for _, subject, arm, t, y in rows:
        groups.setdefault(subject, []).append((1.0, float(arm == "yes"), t, t * (arm == "yes"), y))
    groups = [np.array(g, float) for g in groups.values()]

    def at(r):
        # Columns of the model and the values, each multiplied by the inverse covariance of the subject's samples.
        products, log_det = np.zeros((5, 5)), 0.0
        for g in groups:
            v = np.eye(len(g)) + r
            products += g.T @ np.linalg.inv(v) @ g
            log_det += np.linalg.slogdet(v)[1]
        cover = np.linalg.inv(products[:4, :4])
        b = cover @ products[:4, 4]
        e = (products[4, 4] - b @ products[:4, 4]) / len(rows)
        return len(rows) * np.log(e) + log_det, b, e * cover

    low, high = 0.0, 50.0
    for _ in range(12):
        tried = np.linspace(low, high, 21)
        best = int(np.argmin([at(r)[0] for r in tried]))
        low, high = tried[max(0, best - 1)], tried[min(20, best + 1)]
    _, b, cover = at(tried[best])
    half = 1.959964 * np.sqrt(cover[3, 3])
    return b[2], b[2] + b[3], b[3], b[3] - half, b[3] + half


@pytest.mark.parametrize("level", [0.0, 0.5, 4.0])
def test_slopes_equal_a_fit_with_covariance_matrices(spark, level):
    rnd = random.Random(int(level * 10) + 1)
    rows = []
    for s in range(40):
        own, arm = rnd.gauss(30, level), rnd.choice(["yes", "no"])
        for _ in range(rnd.randint(1, 5)):
            t = rnd.choice([0, 7, 14, 21])
            rows.append(("b_cell", f"s{s}", arm, t, own + (0.1 if arm == "yes" else -0.05) * t + rnd.gauss(0, 1)))
    odd = [("b_cell", "s0", "yes", None, 5.0), ("b_cell", "s0", "yes", 7, None), ("b_cell", "x", None, 7, 9.0),
           ("treg", "s0", "yes", 7, 9.0)]
    got = share_trajectories(spark.createDataFrame(rows + odd, ROWS)).collect()
    assert [r.population for r in got] == ["b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte"]
    assert tuple(got[0])[1:3] == (40, len(rows))
    assert tuple(got[0])[3:] == pytest.approx(dense_fit(rows), rel=1e-5, abs=1e-7)
    assert tuple(got[1])[1:] == (0, 0, None, None, None, None, None)


def test_slopes_that_are_open_or_fit_exactly_are_null(spark):
    def arm(p, name, values):
        return [(p, f"{name}{s}", name, t, v) for s, t, v in values]

    noisy = [(1, 0, 3.0), (1, 7, 5.0), (2, 0, 4.0), (2, 7, 4.5)]
    rows = arm("b_cell", "yes", noisy)
    rows += arm("cd8_t_cell", "yes", noisy) + arm("cd8_t_cell", "no", [(1, 7, 3.0), (2, 7, 4.0)])
    exact = [(1, 0, 3.1), (1, 7, 4.5), (2, 0, 20.3), (2, 7, 21.7)]
    rows += arm("cd4_t_cell", "yes", exact) + arm("cd4_t_cell", "no", exact)
    # One sample for each subject: an ordinary regression in each arm.
    rows += arm("nk_cell", "yes", [(1, 0, 1.0), (2, 7, 9.0), (3, 14, 15.0)]) + arm("nk_cell", "no", [(1, 0, 2.0), (2, 7, 2.0)])
    got = {r.population: tuple(r)[1:] for r in share_trajectories(spark.createDataFrame(rows, ROWS)).collect()}
    assert got["b_cell"] == (2, 4, None, None, None, None, None)
    assert got["cd8_t_cell"] == (4, 6, None, None, None, None, None)
    assert got["cd4_t_cell"] == (4, 8, None, None, None, None, None)
    assert got["nk_cell"][:5] == (5, 5, pytest.approx(0.0), pytest.approx(1.0), pytest.approx(1.0))
