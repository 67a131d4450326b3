"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same, duck
from cytocohort.plans import queries
from cytocohort.plans.reference_sql import BY_QUERY

ORDERED = {"frequency_table", "population_list", "samples_by_project", "subjects_by_response",
           "subjects_by_sex", "subset_summary", "subset_summary_current", "arm_sizes", "arm_medians",
           "mwu_statistic", "mwu_p_asymptotic", "cohort_sizes_by_project", "responder_stats", "round_and_flag",
           "significant_populations", "responder_stats_by_project", "responder_stats_by_timepoint",
           "responder_stats_subject_level", "responder_stats_current", "stream_responder_stats",
           "responder_change_stats"}
BATCH = sorted(n for n in BY_QUERY if hasattr(queries, n))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", BATCH)
def test_matches_reference(spark, data_root, folder, name):
    tables_dir = f"{data_root}/{folder}"
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables")
    df = getattr(queries, name)(spark, tables_dir)
    got = df.collect()
    want = duck(tables_dir).sql(BY_QUERY[name])
    assert df.columns == [c for c in want.columns], f"columns differ: {df.columns} vs {want.columns}"
    assert_same(got, want.fetchall(), ordered=name in ORDERED)
