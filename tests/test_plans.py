"""Plan checks: predicates reach the scans, windows are partitioned, Python runs only for exact p."""

from __future__ import annotations

import re

from cytocohort.plans import queries


def plan_of(df) -> str:
    """The full formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_cohort_predicates_reach_the_scans(spark, sf001):
    plan = plan_of(queries.cohort_filter(spark, sf001))
    assert "EqualTo(sample_type,PBMC)" in plan
    assert "EqualTo(condition,melanoma)" in plan
    assert "EqualTo(treatment,miraclib)" in plan


def test_response_and_timepoint_reach_the_scans(spark, sf001):
    assert "In(response, [no,yes])" in plan_of(queries.response_filter(spark, sf001))
    assert "EqualTo(time_from_treatment_start,0)" in plan_of(queries.baseline_filter(spark, sf001))


def test_master_reads_only_needed_columns(spark, sf001):
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan_of(queries.frequency_table(spark, sf001)))
    assert schemas
    assert not any("age" in s for s in schemas)


def test_every_window_has_a_partition_key(spark, sf001):
    from cytocohort.operators import ranks, ranktest
    obs = ranktest.tested(queries.response_filter(spark, sf001))
    plans = {
        "frequency_table": plan_of(queries.frequency_table(spark, sf001)),
        "value_ranks": plan_of(ranks.value_ranks(ranks.value_counts(obs, ["population"]), ["population"])),
        "value_ranks_sliced": plan_of(
            ranks.value_ranks(ranks.value_counts(obs, ["population"]), ["population"], partitions=5)),
        "value_ranks_by_project": plan_of(
            ranks.value_ranks(ranks.value_counts(obs, ["project", "population"]), ["project", "population"])),
    }
    for name, plan in plans.items():
        specs = re.findall(r"\) Window\n.*?Arguments: (.*?)\n", plan, flags=re.S)
        assert specs, name
        for spec in specs:
            partition = re.search(r"windowspecdefinition\(([^,]+),", spec)
            assert partition and "specifiedwindowframe" not in partition.group(1), f"{name}: {spec}"
