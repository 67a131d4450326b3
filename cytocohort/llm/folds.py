"""Splits of documents that every run and every engine makes alike."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_of(doc_id: Column, folds: int) -> Column:
    """CRC-32 of the id's decimal text, modulo ``folds``; NULL for a NULL id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds
