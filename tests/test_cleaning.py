"""Cleaning and parsing rules on small invented lines, including odd padding and junk."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cytocohort.functions.text import clean, int_is_valid, parse_int


@pytest.mark.parametrize("raw,cleaned", [
    (" melanoma\t", "melanoma"), (" PBMC　", "PBMC"), (" F", "F"), ("\x1cM\x1f", "M"),
    ("  ", None), ("", None), (None, None), ("Melanoma", "Melanoma"), ("NA", "NA"), ("a  b", "a  b"),
])
def test_clean_text(spark, raw, cleaned):
    row = spark.createDataFrame([(raw,)], "s string").select(clean("s").alias("c")).first()
    assert row.c == cleaned


@pytest.mark.parametrize("raw,value,valid_blank_ok,valid_strict", [
    (" 57 ", 57, True, True), ("+57", 57, True, True), ("-3", -3, True, True), ("007", 7, True, True),
    ("57.0", None, False, False), ("1e2", None, False, False), ("1_000", None, False, False),
    ("５７", None, False, False), ("d7", None, False, False), ("", None, True, False),
    (None, None, True, False), ("NaN", None, False, False), ("12,5", None, False, False),
    ("9223372036854775807", 9223372036854775807, True, True), ("9223372036854775808", None, False, False),
    ("\t12　", 12, True, True),
])
def test_integer_rules(spark, raw, value, valid_blank_ok, valid_strict):
    row = spark.createDataFrame([(raw,)], "s string").select(
        parse_int("s").alias("v"), int_is_valid("s").alias("ok"), int_is_valid("s", allow_blank=False).alias("strict")
    ).first()
    assert (row.v, row.ok, row.strict) == (value, valid_blank_ok, valid_strict)
