"""Nearest neighbours by stable random projections and a kd-tree.

Vectors are projected to ``PROJECTED`` dimensions by a Gaussian matrix. The squared ratio of a
projected to an original distance then follows a chi-square distribution, so projected distances
tell how likely a nearer vector is still missing. Vectors are cut into blocks by a hash of their
id, and each block gets a kd-tree over its projections. For a query, the tree's leaves are visited
by projected distance and their vectors verified by the original one, until the chi-square test
says that a vector nearer than the k-th found would have shown up with probability ``CONFIDENCE``.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cytocohort.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PROJECTED = 8
CONFIDENCE = 0.97
BLOCK_ROWS = 8192
QUERY_ROWS = 4096
LEAF_ROWS = 256
QUERIES_AT_ONCE = 64


def chi_square_cdf(x: np.ndarray, freedom: int = PROJECTED) -> np.ndarray:
    """Chi-square distribution function for an even number of degrees of freedom."""
    half = np.minimum(x / 2, 700.0)
    return 1 - np.exp(-half) * sum(half**i / math.factorial(i) for i in range(freedom // 2))


def kd_leaves(points: np.ndarray, rows: np.ndarray, size: int = LEAF_ROWS) -> list[np.ndarray]:
    """The leaves of a kd-tree: row numbers, halved at the median of the widest dimension."""
    if len(rows) <= size:
        return [rows]
    spread = points[rows].max(axis=0) - points[rows].min(axis=0)
    order = rows[np.argsort(points[rows, spread.argmax()], kind="stable")]
    return kd_leaves(points, order[: len(order) // 2], size) + kd_leaves(points, order[len(order) // 2 :], size)


def nearest_rows(vectors: np.ndarray, queries: np.ndarray, barred: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and squared distances of the k nearest vectors of every query.

    Distances come from differences: norms and products would lose those of vectors that are small or far from zero.
    """
    square = np.empty((len(queries), len(vectors)))
    for i in range(0, len(queries), QUERIES_AT_ONCE):
        apart = vectors - queries[i : i + QUERIES_AT_ONCE, None]
        square[i : i + QUERIES_AT_ONCE] = np.einsum("qrd,qrd->qr", apart, apart)
    square[barred] = np.inf
    near = np.argsort(square, axis=1, kind="stable")[:, :k]
    return near, np.take_along_axis(square, near, axis=1)


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
           confidence: float = CONFIDENCE, projected: int = PROJECTED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k nearest vectors found for every query, as (query row, vector row, distance)."""
    plane = np.random.default_rng(7).standard_normal((vectors.shape[1], projected))
    low, asked = vectors @ plane, queries @ plane
    # Rows come in order of id, and leaves keep it, so equal distances go to the smaller id.
    leaves = [np.sort(leaf) for leaf in kd_leaves(low, np.arange(len(ids)))]
    gap = np.stack([np.maximum(np.maximum(low[m].min(axis=0) - asked, asked - low[m].max(axis=0)), 0) for m in leaves])
    reach = (gap**2).sum(axis=2).T
    order = np.argsort(reach, axis=1, kind="stable")
    best_row, best = np.full((len(queries), k), -1), np.full((len(queries), k), np.inf)
    open_, at, step = np.arange(len(queries)), 0, 1
    while len(open_) and at < len(leaves):
        wanted = np.zeros((len(open_), len(leaves)), bool)
        np.put_along_axis(wanted, order[open_, at : at + step], True, axis=1)
        for j in np.flatnonzero(wanted.any(axis=0)):
            who, rows = open_[wanted[:, j]], leaves[j]
            near, square = nearest_rows(vectors[rows], queries[who], ids[rows] == query_ids[who][:, None], k)
            both = np.concatenate([best[who], square], axis=1)
            row = np.concatenate([best_row[who], rows[near]], axis=1)
            first = np.lexsort((row, both), axis=1)[:, :k]
            best[who], best_row[who] = np.take_along_axis(both, first, axis=1), np.take_along_axis(row, first, axis=1)
        at, step = at + step, step * 2
        if at < len(leaves):
            ahead, worst = reach[open_, order[open_, at]], best[open_, -1]
            ratio = np.where(worst > 0, np.minimum(ahead, 1e20 * worst) / np.maximum(worst, 1e-280), np.where(ahead > 0, np.inf, 0.0))
            open_ = open_[~(chi_square_cdf(np.where(np.isfinite(worst), ratio, 0.0), projected) >= confidence)]
    q, c = np.nonzero(np.isfinite(best))
    r = best_row[q, c]
    return q, r, np.sqrt(((vectors[r] - queries[q]) ** 2).sum(axis=1))


def usable(vector: Column) -> Column:
    """Whether a vector has components, all finite, and is not zero."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, confidence: float = CONFIDENCE) -> DataFrame:
    """The k nearest other vectors of every query: query_id, rank, vec_id, score (Euclidean distance).

    ``vectors`` has vec_id and embedding; ``is_query`` selects the queries among them. Every vector is
    indexed. NULL and zero vectors and those with a NULL or non-finite component take no part, nor do
    rows without vec_id; a repeated vec_id counts once; vectors of different length are never
    compared. Equal distances go to the smaller vec_id. Blocks of vectors meet blocks of queries, so
    memory does not grow with either.
    """
    rows = materialize(vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
                       .select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("asks"))
                       .dropDuplicates(["vec_id"]).withColumn("length", F.size("embedding")), "vectors")
    size = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, parts = -(-size[0] // BLOCK_ROWS) or 1, -(-size[1] // QUERY_ROWS) or 1
    place = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    key = ["block", "part", "length"]
    data = rows.select("vec_id", "embedding", "length", place(blocks, "block").alias("block"), every(parts).alias("part"))
    asks = rows.where("asks").select("vec_id", "embedding", "length", place(parts, "part").alias("part"), every(blocks).alias("block"))

    def found(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        left, right = left.sort_values("vec_id"), right.sort_values("vec_id")
        ids, query_ids = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        q, r, score = search(ids, np.stack(left["embedding"]), query_ids, np.stack(right["embedding"]), k, confidence)
        return pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[r], "score": score})

    near = data.groupBy(*key).cogroup(asks.groupBy(*key)).applyInPandas(found, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
