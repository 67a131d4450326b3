"""Exact null distribution of the Mann-Whitney U statistic for tie-free samples.

With arm sizes m <= M and N = m + M, the number of ways to pick the m values of
the smaller arm such that its U equals u is the coefficient of q**u in the
Gaussian binomial  prod_{i=1..m} (1 - q**(M+i)) / (1 - q**i).

For the tail count sum_{u<=k} c_u the numerator is expanded over its 2**m
subsets S, which leaves P_m(k - sigma_S), the number of partitions of at most
that size into parts no larger than m. P_m is a quasi-polynomial of degree m
with period lcm(1..m), so it is tabulated on small arguments and extended to
any argument by exact Lagrange interpolation. The cost depends on m only, never
on the size of the larger arm.
"""

from __future__ import annotations

import math
import sys
from fractions import Fraction
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# These functions run inside Python workers; ship their code with the task, so
# the workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Largest smaller-arm size for which the exact test is used.
MAX_SMALL_ARM = 8


# Per-process caches; plain dictionaries so they travel with the pickled code.
_TABLES: dict[int, tuple[int, ...]] = {}
_DENOMINATORS: dict[int, tuple[int, ...]] = {}


def _period(m: int) -> int:
    return math.lcm(*range(1, m + 1)) if m > 0 else 1


def _partition_table(m: int) -> tuple[int, ...]:
    """P_m(w) for 0 <= w < period * (m + 1): partitions of at most w into parts <= m."""
    if m in _TABLES:
        return _TABLES[m]
    size = _period(m) * (m + 2)
    p = [0] * size
    p[0] = 1
    for part in range(1, m + 1):
        for w in range(part, size):
            p[w] += p[w - part]
    cumulative, total = [], 0
    for w in range(size):
        total += p[w]
        cumulative.append(total)
    _TABLES[m] = tuple(cumulative)
    return _TABLES[m]


def partitions_up_to(m: int, v: int) -> int:
    """P_m(v); zero for negative v."""
    if v < 0:
        return 0
    table = _partition_table(m)
    if v < len(table):
        return table[v]
    period = _period(m)
    r, t = v % period, v // period
    # P_m(r + period * s) is a polynomial of degree <= m in s; interpolate at s = t.
    nodes = list(range(m + 1))
    total = Fraction(0)
    for i in nodes:
        term = Fraction(table[r + period * i])
        for j in nodes:
            if j != i:
                term *= Fraction(t - j, i - j)
        total += term
    assert total.denominator == 1
    return int(total)


def tail_count(m: int, big: int, k: int) -> int:
    """Number of m-subsets of m + big distinct values whose U is at most k."""
    if k < 0:
        return 0
    total = 0
    shifts = [big + i for i in range(1, m + 1)]
    for size in range(m + 1):
        sign = -1 if size % 2 else 1
        for subset in combinations(shifts, size):
            total += sign * partitions_up_to(m, k - sum(subset))
    return total


def exact_p_value(n1: int, n2: int, u: float) -> float:
    """Two-sided exact p: min(1, 2 * P(U' <= min(U, n1*n2 - U)))."""
    m, big = min(n1, n2), max(n1, n2)
    k = int(math.floor(min(u, n1 * n2 - u) + 1e-9))
    count = tail_count(m, big, k)
    return min(1.0, 2 * count / math.comb(m + big, m))


def distribution(n1: int, n2: int) -> np.ndarray:
    """Exact counts c_u for u = 0..n1*n2, as Python integers (object array)."""
    m, big = min(n1, n2), max(n1, n2)
    top = m * big
    c = np.zeros(top + 1, dtype=object)
    c[0] = 1
    for i in range(1, m + 1):
        # Divide by (1 - q**i): running sums with stride i.
        for r in range(i):
            c[r::i] = np.cumsum(c[r::i])
        # Multiply by (1 - q**(big + i)).
        s = big + i
        if s <= top:
            c[s:] = c[s:] - c[:-s].copy()
    return c


def exact_p_series(n1: pd.Series, n2: pd.Series, u2: pd.Series) -> pd.Series:
    """Vectorised wrapper: NULL inputs give NULL, so only qualifying groups are computed."""
    out = []
    for a, b, twice_u in zip(n1, n2, u2):
        if pd.isna(a) or pd.isna(b) or pd.isna(twice_u):
            out.append(None)
        else:
            out.append(exact_p_value(int(a), int(b), float(twice_u) / 2.0))
    return pd.Series(out, dtype="float64")


def _denominator(m: int) -> tuple[int, ...]:
    """Coefficients of prod_{i=1..m} (1 - q**i)."""
    if m in _DENOMINATORS:
        return _DENOMINATORS[m]
    d = [1]
    for i in range(1, m + 1):
        nxt = d + [0] * i
        for j, v in enumerate(d):
            nxt[j + i] -= v
        d = nxt
    _DENOMINATORS[m] = tuple(d)
    return _DENOMINATORS[m]


def _numerator(m: int, big: int) -> dict[int, int]:
    """Sparse coefficients of prod_{i=1..m} (1 - q**(big + i))."""
    terms: dict[int, int] = {}
    shifts = [big + i for i in range(1, m + 1)]
    for size in range(m + 1):
        for subset in combinations(shifts, size):
            key = sum(subset)
            terms[key] = terms.get(key, 0) + (-1 if size % 2 else 1)
    return terms


def distribution_chunk(n1: int, n2: int, start: int, stop: int) -> list[int]:
    """Exact counts c_u for start <= u < stop, without computing the values before ``start``.

    Multiplying the generating function by prod (1 - q**i) leaves the sparse
    numerator, so the counts follow a linear recurrence of order m(m+1)/2. The
    recurrence is seeded just below ``start`` from differences of the closed-form
    tail count; chunks of one group are therefore independent of each other.
    """
    m, big = min(n1, n2), max(n1, n2)
    d = _denominator(m)
    order = len(d) - 1
    num = _numerator(m, big)
    window = []
    for u in range(start - order, start):
        window.append(tail_count(m, big, u) - tail_count(m, big, u - 1) if u >= 0 else 0)
    out = []
    for u in range(start, stop):
        c = num.get(u, 0)
        for j in range(1, order + 1):
            dj = d[j]
            if dj:
                c -= dj * window[-j]
        out.append(c)
        window.append(c)
        if len(window) > order:
            window.pop(0)
    return out
