"""The exact null distribution of U, as rows, for small tie-free groups."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytocohort.operators.exact import distribution_chunk

# These functions run inside Python workers; ship their code with the task, so
# the workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LARGEST = 10**38 - 1
# Values of u computed by one task.
CHUNK = 50_000


def exact_distribution(groups: DataFrame, keys: list[str], chunk: int = CHUNK) -> DataFrame:
    """One row per group and u = 0..n1*n2 with the number of splits and their probability.

    ``groups`` holds one row per qualifying group with n_responders and
    n_non_responders. Each group's range of u is cut into chunks of ``chunk``
    values, the chunks are spread over tasks, and each chunk is computed on its
    own, so even a group with a very large arm never lands in one task.
    """
    key_types = ", ".join(f"{k} {dict(groups.dtypes)[k]}" for k in keys)
    schema = f"{key_types}, u bigint, n_splits decimal(38,0), probability double"
    top = F.col("n_responders") * F.col("n_non_responders")
    chunks = groups.select(
        *keys, "n_responders", "n_non_responders",
        F.explode(F.sequence(F.lit(0).cast("bigint"), (top / F.lit(chunk)).cast("bigint"))).alias("chunk_id"),
    )
    # A stated number of partitions: the rows are small, so Spark would merge them into one task.
    chunks = chunks.repartition(int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions")), "chunk_id", *keys)

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                n1, n2 = int(row.n_responders), int(row.n_non_responders)
                start = int(row.chunk_id) * chunk
                stop = min(n1 * n2 + 1, start + chunk)
                counts = distribution_chunk(n1, n2, start, stop)
                total = math.comb(n1 + n2, n1)
                out = {k: [getattr(row, k)] * len(counts) for k in keys}
                out["u"] = np.arange(start, stop, dtype=np.int64)
                if max(counts) > _LARGEST:
                    group = ", ".join(f"{k}={getattr(row, k)}" for k in keys)
                    raise OverflowError(f"a number of splits has more than 38 digits in group {group}")
                out["n_splits"] = [Decimal(c) for c in counts]
                out["probability"] = np.array([c / total for c in counts], dtype=np.float64)
                yield pd.DataFrame(out)

    return chunks.mapInPandas(expand, schema)
