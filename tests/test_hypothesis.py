"""Randomised properties of the rank test, generated with hypothesis."""

from __future__ import annotations

import itertools
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cytocohort.operators import ranktest
from cytocohort.operators.exact import exact_p_value


def pairs_u(yes, no):
    return sum((y > x) + 0.5 * (y == x) for y in yes for x in no)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 60), min_size=2, max_size=11, unique=True), st.data())
def test_exact_p_equals_enumeration(values, data):
    n1 = data.draw(st.integers(1, len(values) - 1))
    yes, no = values[:n1], values[n1:]
    u = pairs_u(yes, no)
    k = min(u, n1 * len(no) - u)
    hits = sum(pairs_u([values[i] for i in pick], [values[i] for i in range(len(values)) if i not in pick]) <= k
               for pick in map(set, itertools.combinations(range(len(values)), n1)))
    assert math.isclose(exact_p_value(n1, len(no), u), min(1.0, 2 * hits / math.comb(len(values), n1)),
                        abs_tol=1e-12)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(0, 12), min_size=1, max_size=25), st.lists(st.integers(0, 12), min_size=1, max_size=25))
def test_u_counts_pairs_with_ties(spark, yes, no):
    rows = [("b_cell", "yes", v / 4.0) for v in yes] + [("b_cell", "no", v / 4.0) for v in no]
    obs = spark.createDataFrame(rows, "population string, response string, percentage double")
    r = ranktest.comparison(obs, ["population"]).first()
    u = pairs_u([v / 4.0 for v in yes], [v / 4.0 for v in no])
    assert r.u_statistic == u
    assert 0 <= r.u_statistic <= len(yes) * len(no)
    assert (r.n_responders, r.n_non_responders) == (len(yes), len(no))
    assert r.p_value is not None and 0.0 <= r.p_value <= 1.0


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(-50, 400), min_size=1, max_size=40))
def test_box_stats_match_numpy(spark, values):
    import numpy as np
    from cytocohort.operators import boxstats
    xs = [v / 8.0 for v in values]
    obs = spark.createDataFrame([("b_cell", "yes", x, f"s{i}") for i, x in enumerate(xs)],
                                "population string, response string, percentage double, sample string")
    stats = boxstats.box_stats(obs)
    r = stats.first()
    q1, med, q3 = np.percentile(xs, [25, 50, 75])
    iqr = q3 - q1
    low = min(q1, min(x for x in xs if x >= q1 - 1.5 * iqr))
    high = max(q3, max(x for x in xs if x <= q3 + 1.5 * iqr))
    assert r.n == len(xs)
    for got, want in ((r.q1, q1), (r.median, med), (r.q3, q3), (r.whisker_low, low), (r.whisker_high, high)):
        assert math.isclose(got, want, rel_tol=1e-12, abs_tol=1e-12)
    outliers = sorted(o.percentage for o in boxstats.box_outliers(obs, stats).collect())
    assert outliers == sorted(x for x in xs if x < r.whisker_low or x > r.whisker_high)


# White space of every kind Python strips, a zero-width space it does not, and text around integers.
_ALPHABET = (" \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2003\u200a\u200b\u2028\u202f\u205f\u3000"
             "0123456789+-.,eE_aZ\uff15\u0663")


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=_ALPHABET, max_size=8), min_size=1, max_size=60))
def test_cleaning_matches_python_rules(spark, texts):
    import re
    from cytocohort.functions.text import clean, int_is_valid, parse_int
    df = spark.createDataFrame([(t,) for t in texts], "s string").select(
        "s", clean("s").alias("c"), parse_int("s").alias("v"), int_is_valid("s").alias("ok"))
    for r in df.collect():
        stripped = r.s.strip()
        assert r.c == (stripped or None), repr(r.s)
        plain = re.fullmatch(r"[+-]?[0-9]+", stripped) is not None
        value = int(stripped) if plain else None
        if value is not None and not -2**63 <= value < 2**63:
            value = None
        assert r.v == value, repr(r.s)
        assert r.ok == (stripped == "" or value is not None), repr(r.s)
