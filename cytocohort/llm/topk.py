"""Exact top-k search by inner product, as tiled matrix products.

Queries are cut into blocks and the other vectors into shards. A task holds one block and streams the
vectors of one shard past it in tiles: a tile's scores are one matrix product, from which only each
query's best k are selected, and those are merged into the block's running lists. Lists of different
shards meet in a last merge per query. The shards are files that are written once and read by the
tasks, so no vector is copied for every block of queries. A shard is a share of the files, at most
``SHARDS`` of them, so what the last merge receives stays in proportion to the queries.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cytocohort.llm.files import shared
from cytocohort.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

QUERY_ROWS = 2048
TILE_ROWS = 2048
SHARDS = 16
# Whole numbers below this are exact in double precision.
EXACT = float(2**53)


class TopLists:
    """The best k of each query so far: highest scores first, equal ones by smaller id."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids, self.queries, self.k = query_ids, queries, k
        self.largest = float(np.abs(queries).max(initial=0))
        self.ids = np.zeros((len(query_ids), 0), np.int64)
        self.scores = np.zeros((len(query_ids), 0), np.int64)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Score one tile, whose ids are in ascending order, and merge its best into the lists."""
        bound = self.largest * float(np.abs(vectors).max(initial=0)) * vectors.shape[1]
        if bound < EXACT:
            scores = self.queries.astype(float) @ vectors.T.astype(float)
            never = -np.inf
        else:
            scores, never = self.queries @ vectors.T, np.iinfo(np.int64).min
        at = np.minimum(np.searchsorted(ids, self.query_ids), len(ids) - 1)
        own = np.flatnonzero(ids[at] == self.query_ids)
        scores[own, at[own]] = never
        every = np.arange(len(scores))
        best_ids, best = [], []
        for _ in range(min(self.k, len(ids))):
            # The first of equal scores has the smallest id.
            top = scores.argmax(axis=1)
            value = scores[every, top]
            scores[every, top] = never
            best_ids.append(np.where(value == never, -1, ids[top]))
            best.append(np.where(value == never, np.iinfo(np.int64).min, value).astype(np.int64))
        self._merge(np.stack(best_ids, 1), np.stack(best, 1))

    def _merge(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.hstack([self.ids, ids]), np.hstack([self.scores, scores])
        # ~score reverses the order of whole numbers without overflow.
        order = np.lexsort((ids, ~scores), axis=1)[:, : self.k]
        self.ids, self.scores = np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)

    def table(self) -> pd.DataFrame:
        row, place = np.nonzero(self.scores > np.iinfo(np.int64).min)
        return pd.DataFrame({"query_id": self.query_ids[row], "vec_id": self.ids[row, place],
                             "score": self.scores[row, place]})


def _matrix(codes: pd.Series) -> np.ndarray:
    return np.stack(codes.to_numpy()).astype(np.int64)


def _tiles(file: str):
    """The vectors of one file in tiles of equal length, each in order of id."""
    system, path = shared(file)
    with system.open_input_file(path) as source:
        for batch in pq.ParquetFile(source).iter_batches(TILE_ROWS, columns=["vec_id", "code"]):
            for length, tile in _by_length(batch.to_pandas().sort_values("vec_id")):
                yield length, tile["vec_id"].to_numpy(), _matrix(tile["code"])


def _by_length(rows: pd.DataFrame):
    return rows.groupby(rows["code"].map(len))


def quantised(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down, in double precision; NULL if one is missing or not finite."""
    usable = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return F.when(usable & (F.size(vector) > 0), F.transform(vector, lambda v: F.floor(v.cast("double") * scale)))


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The k highest inner products of every query: query_id, rank (from 1), vec_id, score.

    ``vectors`` has vec_id and embedding, whose components are multiplied by ``scale`` and rounded down,
    so scores are whole numbers; they have to fit 64 bits. ``is_query`` selects the queries, which
    are compared with every vector but those of their own id. Equal scores go to the smaller vec_id.
    NULL and empty vectors, those with a NULL or non-finite component and rows without vec_id take no
    part; of rows that repeat a vec_id, the smallest vector counts; vectors of different length are
    never compared.
    """
    rows = vectors.where("vec_id IS NOT NULL").select(
        "vec_id", quantised(F.col("embedding"), scale).alias("code"), is_query.alias("asks")).where("code IS NOT NULL")
    # Repeated ids are looked for among the ids alone, so that the vectors need no shuffle.
    twice = materialize(rows.groupBy("vec_id").count().where("count > 1").select("vec_id"), "repeated-ids")
    once = (rows.join(twice, "vec_id", "left_semi").groupBy("vec_id")
            .agg(F.min("code").alias("code"), F.max("asks").alias("asks")))
    codes = materialize(rows.join(twice, "vec_id", "left_anti").unionByName(once), "vector-codes")
    blocks = -(-codes.where("asks").count() // QUERY_ROWS) or 1
    tasks = min(blocks * SHARDS, SHARDS * int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    key = ["block", "shard"]
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    spread = lambda name, n: F.pmod(F.xxhash64(name), F.lit(n)).cast("int")
    asked = codes.where("asks").select("vec_id", "code", spread("vec_id", blocks).alias("block"), every(SHARDS).alias("shard"))
    files = codes.select(F.col("_metadata.file_path").alias("file")).distinct().select(
        "file", spread("file", SHARDS).alias("shard"), every(blocks).alias("block"))

    def found(queries: pd.DataFrame, places: pd.DataFrame) -> pd.DataFrame:
        lists = {n: TopLists(q["vec_id"].to_numpy(), _matrix(q["code"]), k) for n, q in _by_length(queries)}
        for file in places["file"] if lists else []:
            for length, ids, tile in _tiles(file):
                if length in lists:
                    lists[length].add(ids, tile)
        return pd.concat([t.table() for t in lists.values()]) if lists else pd.DataFrame(
            {"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    # Rows are few and small but the work is not: a stated number keeps Spark from merging the tasks.
    near = (asked.repartition(tasks, *key).groupBy(*key).cogroup(files.repartition(tasks, *key).groupBy(*key))
            .applyInPandas(found, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
