"""Small hand-written cases: CSV headers, empty baselines, constant groups, slices and late timepoints."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from cytocohort.operators import cohorts, distribution, longitudinal, ranks, ranktest
from cytocohort.schema import EXPORT_FIELDS
from cytocohort.sources import read_export_csv


def csv_file(folder, name, columns, rows):
    with open(os.path.join(folder, name), "w") as f:
        f.write(",".join(columns) + "\n")
        for row in rows:
            f.write(",".join(row.get(c, "x") for c in columns) + "\n")


def row(i):
    """An invented export line."""
    counts = {p: str(10 + i) for p in ("b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte")}
    return {"project": f"p{i}", "subject": f"s{i}", "condition": "melanoma", "age": "50", "sex": "F", "treatment": "miraclib",
            "response": "yes", "sample": f"a{i}", "sample_type": "PBMC", "time_from_treatment_start": "0", **counts}


def test_missing_header_column_is_an_error(spark, scratch):
    csv_file(scratch, "1.csv", EXPORT_FIELDS, [row(1)])
    csv_file(scratch, "2.csv", [c for c in EXPORT_FIELDS if c != "response"], [row(2)])
    with pytest.raises(ValueError, match="response"):
        read_export_csv(spark, scratch)


def test_empty_baseline_has_a_total_of_zero(spark):
    none = spark.createDataFrame([], "sample string, subject string, project string, response string, sex string")
    assert [tuple(r) for r in cohorts.subset_summary(none).collect()] == [("total_samples", None, 0)]


def test_constant_group_has_no_z(spark):
    n1, n2 = 165_146, 165_146
    n = n1 + n2
    z, p = ranktest.asymptotic(*(F.lit(x).cast(t) for x, t in (
        (n1, "bigint"), (n2, "bigint"), (n1 * n2 / 2, "double"), (n**3 - n, "decimal(38,0)"))))
    assert tuple(spark.range(1).select(z, p).first()) == (None, 1.0)


def test_numbers_of_splits_are_exact_or_fail(spark):
    def splits(n1, n2):
        groups = spark.createDataFrame([("b_cell", n1, n2)], "population string, n_responders bigint, n_non_responders bigint")
        return [int(r.n_splits) for r in distribution.exact_distribution(groups, ["population"]).orderBy("u").collect()]
    assert splits(2, 2) == [1, 1, 2, 1, 1]
    assert sum(splits(8, 2000)) == math.comb(2008, 8) > 2**63


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ranks_hold_with_and_without_shuffle_reuse(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        values = spark.range(1_000_000).select(
            F.lit("g").alias("population"), (F.pmod(F.col("id") * 7919, F.lit(1_000_000))).cast("double").alias("v"),
            F.lit(1).alias("a"), F.lit(2).alias("b"))
        wrong = ranks.value_ranks(values, ["population"]).where("a_before != v OR b_before != 2 * v")
        assert wrong.count() == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_times_before_the_baseline_are_not_later(spark):
    rows = spark.createDataFrame([("s", "b_cell", t, "yes", float(50 + t)) for t in (-7, 0, 7)],
                                 "subject string, population string, time_from_treatment_start int, response string, percentage double")
    got = longitudinal.share_change_from_baseline(rows).collect()
    assert [(r.time_from_treatment_start, r.change) for r in got] == [(7, 7.0)]
