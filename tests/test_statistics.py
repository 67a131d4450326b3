"""Statistical vectors, brute-force checks of the exact test, and boxplot edge cases."""

from __future__ import annotations

import itertools
import math
import random

import pytest

from cytocohort.operators import boxstats, ranktest
from cytocohort.operators.exact import distribution, exact_p_value, tail_count


def observations(spark, yes, no, population="b_cell"):
    rows = [(population, "yes", float(v), f"y{i}") for i, v in enumerate(yes)]
    rows += [(population, "no", float(v), f"n{i}") for i, v in enumerate(no)]
    return spark.createDataFrame(rows, "population string, response string, percentage double, sample string")


@pytest.mark.parametrize("yes,no,u,exact,p", [
    ([19, 22, 16, 29, 24], [20, 11, 17, 12], 17.0, True, 0.1111111111),
    ([1, 2, 3], [4, 5, 6], 0.0, True, 0.1),
    ([1], [2], 0.0, True, 1.0),
    ([1, 2, 2, 3], [2, 3, 4, 5], 2.5, False, 0.1366582477),
    ([5, 5, 5], [5, 5], 3.0, False, 1.0),
    (list(range(1, 9)), list(range(9, 18)), 0.0, True, 0.0000822707),
    (list(range(1, 10)), list(range(10, 19)), 0.0, False, 0.0004122948),
])
def test_vectors(spark, yes, no, u, exact, p):
    row = ranktest.comparison(observations(spark, yes, no), ["population"]).first()
    assert row.u_statistic == u
    assert row.exact == exact
    assert row.p_value == pytest.approx(p, abs=1e-10)


def test_forced_asymptotic(spark):
    row = ranktest.comparison(observations(spark, [19, 22, 16, 29, 24], [20, 11, 17, 12]), ["population"]).first()
    assert row.p_asymptotic == pytest.approx(0.1113468865, abs=1e-10)


def brute_p(yes, no):
    values = sorted(yes + no)
    n1, n2 = len(yes), len(no)
    u_obs = sum((y > x) + 0.5 * (y == x) for y in yes for x in no)
    k = min(u_obs, n1 * n2 - u_obs)
    hits = total = 0
    for pick in itertools.combinations(range(len(values)), n1):
        chosen = set(pick)
        ys = [values[i] for i in pick]
        xs = [values[i] for i in range(len(values)) if i not in chosen]
        u = sum((y > x) + 0.5 * (y == x) for y in ys for x in xs)
        hits += u <= k
        total += 1
    return min(1.0, 2 * hits / total)


@pytest.mark.parametrize("seed", range(12))
def test_exact_p_matches_enumeration(seed):
    rnd = random.Random(seed)
    n1, n2 = rnd.randint(1, 6), rnd.randint(1, 7)
    values = rnd.sample(range(1000), n1 + n2)
    yes, no = values[:n1], values[n1:]
    u = sum(y > x for y in yes for x in no)
    assert exact_p_value(n1, n2, u) == pytest.approx(brute_p(yes, no), abs=1e-12)


@pytest.mark.parametrize("m,big", [(1, 5), (3, 4), (4, 7), (8, 9), (3, 2000), (8, 300)])
def test_tail_counts_agree_with_distribution(m, big):
    c = distribution(m, big)
    assert sum(c) == math.comb(m + big, m)
    assert list(c) == list(reversed(c))
    running = 0
    for k in range(0, m * big + 1, max(1, m * big // 40)):
        running = sum(c[: k + 1])
        assert tail_count(m, big, k) == running


def test_large_arm_uses_no_large_table():
    # The tail count for a huge larger arm comes from interpolation, not a table of its size.
    assert tail_count(2, 10**9, 0) == 1
    assert tail_count(1, 10**9, 10**9) == 10**9 + 1


@pytest.mark.parametrize("values,q1,med,q3,low,high,outliers", [
    (list(range(1, 10)) + [100], 3.25, 5.5, 7.75, 1, 9, [100]),
    ([0, 10, 10, 10], 7.5, 10, 10, 7.5, 10, [0]),
    ([-2, 1, 2, 3, 6], 1, 2, 3, -2, 6, []),
    ([7], 7, 7, 7, 7, 7, []),
])
def test_box_vectors(spark, values, q1, med, q3, low, high, outliers):
    obs = observations(spark, values, [])
    stats = boxstats.box_stats(obs)
    r = stats.first()
    assert (r.n, r.q1, r.median, r.q3, r.whisker_low, r.whisker_high) == (len(values), q1, med, q3, low, high)
    got = sorted(x.percentage for x in boxstats.box_outliers(obs, stats).collect())
    assert got == outliers


def test_range_slicing_does_not_change_results(spark, sf001):
    from cytocohort.plans import queries
    obs = ranktest.tested(queries.response_filter(spark, sf001))
    a = ranktest.comparison(obs, ["population"], partitions=1).drop("exact").collect()
    b = ranktest.comparison(obs, ["population"], partitions=37).drop("exact").collect()
    c = ranktest.comparison(obs, ["population"]).drop("exact").collect()
    assert sorted(a, key=lambda r: r.population) == sorted(c, key=lambda r: r.population)
    assert sorted(a, key=lambda r: r.population) == sorted(b, key=lambda r: r.population)


def test_u_equals_pair_count_and_swaps(spark):
    rnd = random.Random(3)
    yes = [rnd.choice(range(30)) / 3 for _ in range(40)]
    no = [rnd.choice(range(30)) / 3 for _ in range(35)]
    u = sum((y > x) + 0.5 * (y == x) for y in yes for x in no)
    r = ranktest.comparison(observations(spark, yes, no), ["population"]).first()
    s = ranktest.comparison(observations(spark, no, yes), ["population"]).first()
    assert r.u_statistic == u
    assert s.u_statistic == len(yes) * len(no) - u
    assert r.p_value == pytest.approx(s.p_value, rel=1e-12)


@pytest.mark.parametrize("n1,n2,start,stop", [(3, 5, 0, 16), (8, 40, 100, 200), (2, 3000, 2990, 3010), (5, 5, 7, 9)])
def test_distribution_chunks_match_full_distribution(n1, n2, start, stop):
    from cytocohort.operators.exact import distribution_chunk
    assert distribution_chunk(n1, n2, start, stop) == list(distribution(n1, n2)[start:stop])


def test_chunked_distribution_rows(spark):
    from cytocohort.operators.distribution import exact_distribution
    groups = spark.createDataFrame([("g1", 3, 7), ("g2", 1, 1), ("g3", 8, 30)],
                                   "project string, n_responders int, n_non_responders int")
    rows = exact_distribution(groups, ["project"], chunk=7).collect()
    by = {}
    for r in rows:
        by.setdefault(r.project, {})[r.u] = r.n_splits
    for name, n1, n2 in (("g1", 3, 7), ("g2", 1, 1), ("g3", 8, 30)):
        assert [by[name][u] for u in range(n1 * n2 + 1)] == list(distribution(n1, n2))
        assert len(by[name]) == n1 * n2 + 1
