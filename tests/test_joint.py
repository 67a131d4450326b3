"""The joint test of all populations against a list of every choice of responders."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from cytocohort.operators.joint import drawn_from, joint_responder_test, rank_sums_of_draws
from cytocohort.schema import POPULATIONS

OBS = "subject string, population string, response string, percentage double"


def every_choice(values, n1):
    """z and joint p from all choices; the first n1 subjects are the responders."""
    n = len(values)
    ranks = np.array([[sum(w < v for w in column) + (sum(w == v for w in column) + 1) / 2 for v in column]
                      for column in values.T]).T - (n + 1) / 2
    sigma = np.sqrt(n1 * (n - n1) / (n * (n - 1)) * (ranks**2).sum(axis=0))
    z = lambda chosen: np.divide(ranks[list(chosen)].sum(axis=0), sigma, out=np.zeros(len(sigma)), where=sigma > 0)
    own = z(range(n1))
    largest = np.array([np.abs(z(c)).max() for c in itertools.combinations(range(n), n1)])
    return own, [(largest >= abs(v) - 1e-9).mean() for v in own]


def observations(values, n1, names=("yes", "no")):
    return [(f"s{i}", p, names[i >= n1], float(v)) for i, row in enumerate(values) for p, v in zip(POPULATIONS, row)]


def test_joint_p_equals_the_fraction_of_all_choices(spark):
    rnd = random.Random(4)
    common = [rnd.gauss(0, 1) for _ in range(13)]
    values = np.array([[c + rnd.gauss(0, 1) + 1.2 * (i < 5), round(c), rnd.random(), 7.0, -c] for i, c in enumerate(common)])
    # Subjects without a value in every population, or outside both arms, take no part.
    odd = [("x", "b_cell", "yes", 99.0), ("y", "b_cell", None, 99.0)] + [("w", p, "no", None) for p in POPULATIONS]
    got = joint_responder_test(spark.createDataFrame(observations(values, 5) + odd, OBS)).collect()
    z, p = every_choice(values, 5)
    assert [tuple(r)[:3] for r in got] == [(name, 5, 8) for name in POPULATIONS]
    assert [r.z for r in got] == pytest.approx(list(z), abs=1e-12)
    assert [r.p_joint for r in got] == pytest.approx(p, abs=0.01)
    assert got[3].z == 0 and got[3].p_joint == 1
    swapped = joint_responder_test(spark.createDataFrame(observations(values, 5, ("no", "yes")), OBS)).collect()
    assert [-r.z for r in swapped] == pytest.approx(list(z), abs=1e-12)


def test_normal_rank_sums_agree_with_draws_over_many_slices(spark):
    rng = np.random.default_rng(8)
    values = rng.normal(size=(1600, 5)) + rng.normal(size=(1600, 1))
    values[:700, 0] += 0.17
    obs = spark.createDataFrame(observations(values, 700), OBS)
    drawn, normal = joint_responder_test(obs).collect(), joint_responder_test(obs, normal_from=0).collect()
    assert [r.p_joint for r in drawn] == pytest.approx([r.p_joint for r in normal], abs=0.01)
    assert sorted(drawn, key=lambda r: abs(r.z)) == sorted(drawn, key=lambda r: (-r.p_joint, abs(r.z)))


def test_slices_share_out_every_draw():
    sizes = np.array([3, 0, 5, 4, 8])
    taken = np.array([drawn_from(i, sizes, 6, 2000, 1) for i in range(5)])
    assert (taken.sum(axis=0) == 6).all() and (taken <= sizes[:, None]).all()
    assert taken.mean(axis=1) == pytest.approx(6 * sizes / 20, abs=0.12)
    sums = rank_sums_of_draws(np.eye(8), taken[4], np.random.default_rng(2))
    assert (sums.sum(axis=0) == taken[4]).all() and set(np.unique(sums)) == {0.0, 1.0}


def test_one_arm_gives_no_rows(spark):
    assert joint_responder_test(spark.createDataFrame(observations(np.ones((3, 5)), 3), OBS)).collect() == []
    assert joint_responder_test(spark.createDataFrame([], OBS)).collect() == []
