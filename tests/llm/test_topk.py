"""Exact top-k search against brute force on invented vectors."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from cytocohort.llm import topk

SCHEMA = "vec_id long, embedding array<double>, score string, code long"


def brute(rows, k, asks, scale=256):
    codes = {}
    for i, v in rows:
        if i is None or not v or any(x is None or not math.isfinite(x) for x in v):
            continue
        code = [math.floor(x * scale) for x in v]
        codes[i] = min(codes.get(i, code), code)
    out = set()
    for q, a in codes.items():
        if asks(q):
            best = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in codes.items() if i != q and len(b) == len(a))
            out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best[:k])}
    return out


@pytest.mark.parametrize("size,tile", [(1.0, 2048), (1.0, 7), (1e6, 2048)])
def test_top_products_equal_brute_force(spark, monkeypatch, size, tile):
    """Ties, repeated ids and vectors, odd vectors, and products beyond exact doubles."""
    monkeypatch.setattr(topk, "QUERY_ROWS", 10)
    monkeypatch.setattr(topk, "TILE_ROWS", tile)
    rnd = random.Random(4)
    rows = [(i, [size * rnd.choice([-1.5, -0.3, 0.0, 0.7, rnd.random()]) for _ in range(6)]) for i in range(200)]
    rows += [(i, [size] * 6) for i in range(200, 240)]
    rows += [(3, rows[3][1]), (5, rows[9][1]), (None, [1.0] * 6), (300, None), (305, []), (310, [1.0, None]),
             (315, [math.nan] * 6), (320, [math.inf] * 6), (325, [1.0, 2.0]), (330, [0.5, 2.0]), (335, [0.0] * 6), (-5, [0.1] * 6)]
    table = spark.createDataFrame([(i, v, "clash", 1) for i, v in rows], SCHEMA).repartition(5)
    got = topk.top_products(table, F.col("vec_id") % 5 == 0, k=4).collect()
    assert {tuple(r) for r in got} == brute(rows, 4, lambda i: i % 5 == 0) and len(got) == len({tuple(r) for r in got})


def test_top_products_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0], "", 1), (1, [2.0], "", 1)], SCHEMA)
    assert [tuple(r) for r in topk.top_products(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 256 * 512)]
    assert topk.top_products(table.limit(1), F.lit(True)).count() == 0
    assert topk.top_products(table.limit(0), F.lit(True)).count() == 0
