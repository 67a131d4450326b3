"""Numeric column helpers against Python and NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cytocohort.functions.numeric import erfc, round_half_even, share


def test_erfc_matches_math(spark):
    xs = [i / 20 for i in range(0, 400)] + [1.999999, 2.0, 2.000001, 26.5]
    rows = spark.createDataFrame([(x,) for x in xs], "x double").select("x", erfc(F.col("x")).alias("e")).collect()
    for r in rows:
        want = math.erfc(r.x)
        assert r.e == pytest.approx(want, rel=1e-11, abs=1e-300)


@pytest.mark.parametrize("x,d", [(0.0625, 3), (2.0035, 3), (0.05, 4), (1.00005, 4), (2.5, 0), (3.5, 0),
                                 (-2.5, 0), (123.45, 1), (0.000049999, 4), (1e-9, 3)])
def test_round_half_even_matches_numpy(spark, x, d):
    got = spark.createDataFrame([(x,)], "x double").select(round_half_even("x", d).alias("r")).first().r
    assert got == float(np.round(x, d))


def test_share_divides_first_and_is_null_for_zero_total(spark):
    rows = spark.createDataFrame([(1, 3), (0, 0), (5, -5), (-3, 7)], "c bigint, t bigint").select(
        share("c", "t").alias("p")).collect()
    assert rows[0].p == 1 / 3 * 100
    assert rows[1].p is None
    assert rows[2].p == -100.0
    assert rows[3].p == -3 / 7 * 100
