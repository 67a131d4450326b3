"""Store checks on small invented tables with injected defects."""

from __future__ import annotations

from cytocohort.operators import checks
from cytocohort.schema import COUNTS_SCHEMA, SAMPLES_SCHEMA, SUBJECTS_SCHEMA


def test_store_checks_count_each_defect(spark):
    # Invented store: a repeated subject, a repeated sample, a repeated count key,
    # a NULL subject reference, NULL count fields and orphans on both levels.
    subjects = spark.createDataFrame([
        ("s1", "p", "melanoma", 40, "F", "miraclib", "yes"),
        ("s1", "p", "melanoma", 41, "F", "miraclib", "no"),
        ("s2", "p", "healthy", 30, "M", "none", None),
    ], SUBJECTS_SCHEMA)
    samples = spark.createDataFrame([
        ("a", "s1", "PBMC", 0), ("a", "s1", "PBMC", 7), ("b", "s2", "PBMC", 0),
        ("c", "s9", "WB", 0), ("d", None, "PBMC", 0),
    ], SAMPLES_SCHEMA)
    counts = spark.createDataFrame([
        ("a", "b_cell", 1), ("a", "b_cell", 2), ("b", "b_cell", 3), ("z", "b_cell", 4), ("z", "nk_cell", 5),
        (None, "b_cell", 6), ("b", None, 7), ("b", "nk_cell", None),
    ], COUNTS_SCHEMA)
    got = {r.check_name: r.n_violations for r in checks.validate_store(subjects, samples, counts).collect()}
    assert got == {
        "subjects_duplicate_id": 1, "samples_duplicate_id": 1, "counts_duplicate_key": 1,
        "samples_null_subject": 1, "counts_null": 3, "samples_orphan": 2, "counts_orphan": 3,
    }
    orphans = {(r.relation, r.key_value, r.n_rows) for r in checks.orphan_keys(subjects, samples, counts).collect()}
    assert orphans == {("samples", "c", 1), ("samples", "d", 1), ("cell_counts", "z", 2), ("cell_counts", None, 1)}


def test_zero_totals_include_cancelling_counts(spark):
    counts = spark.createDataFrame([("a", "x", 5), ("a", "y", -5), ("b", "x", 0), ("c", "x", 1)], COUNTS_SCHEMA)
    got = {(r.sample_id, r.n_populations) for r in checks.zero_total_samples(counts).collect()}
    assert got == {("a", 2), ("b", 1)}
