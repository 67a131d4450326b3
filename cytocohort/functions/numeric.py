"""Numeric helpers that Spark lacks or computes differently from NumPy and SciPy."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def share(count: Column | str, total: Column | str) -> Column:
    """Percentage share: divide first, then multiply by 100; NULL when the total is 0."""
    count = F.col(count) if isinstance(count, str) else count
    total = F.col(total) if isinstance(total, str) else total
    return F.try_divide(count.cast("double"), total.cast("double")) * F.lit(100.0)


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round like NumPy: scale by 10**digits, round half to even, scale back."""
    c = F.col(c) if isinstance(c, str) else c
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def erfc(x: Column) -> Column:
    """Complementary error function for x >= 0, as two JVM-side folds.

    Below 2 it sums the series of erf; from 2 on it evaluates the continued
    fraction of erfc. Both agree with ``math.erfc`` to about 2e-13 relative error.
    """
    x2 = x * x
    series = F.aggregate(
        F.sequence(F.lit(40), F.lit(1), F.lit(-1)),
        F.lit(1.0),
        lambda s, k: F.lit(1.0) + s * F.lit(2.0) * x2 / (F.lit(2.0) * k + F.lit(1.0)),
    )
    small = F.lit(1.0) - F.lit(2.0 / math.sqrt(math.pi)) * x * F.exp(-x2) * series
    fraction = F.aggregate(
        F.sequence(F.lit(60), F.lit(1), F.lit(-1)),
        x,
        lambda f, k: x + (k.cast("double") / F.lit(2.0)) / f,
    )
    large = F.exp(-x2) / (F.lit(math.sqrt(math.pi)) * fraction)
    return F.when(x < F.lit(2.0), small).otherwise(large)
