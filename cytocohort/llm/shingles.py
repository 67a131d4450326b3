"""Word shingles as column expressions, for joins that stay inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS_PER_SHINGLE = 5


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits, so that punctuation and spacing do not matter."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def shingle_hashes(tokens: Column, k: int = WORDS_PER_SHINGLE) -> Column:
    """Hashes of all runs of ``k`` words, in text order; empty for shorter texts and NULL."""
    def hashed(t: Column) -> Column:
        starts = F.when(F.size(t) >= k, F.sequence(F.lit(0), F.size(t) - k))
        return F.transform(F.coalesce(starts, F.array().cast("array<int>")),
                           lambda i: F.xxhash64(*[F.get(t, i + j) for j in range(k)]))

    # The outer transform binds the words, which would else be split again for every shingle.
    return F.transform(F.array(tokens), hashed)[0]
