"""Properties over the real tables: shares, row counts, partition independence, repeat loads."""

from __future__ import annotations

from pyspark.sql import functions as F

from cytocohort.plans import queries


def test_shares_sum_to_100(spark, sf001):
    sums = (queries.relative_frequency(spark, sf001).filter("total_count <> 0").groupBy("sample")
            .agg(F.sum("percentage").alias("s")))
    assert sums.filter(F.abs(F.col("s") - 100) > 1e-9).count() == 0


def test_totals_are_constant_within_a_sample(spark, sf001):
    t = queries.sample_totals(spark, sf001).groupBy("sample").agg(F.count_distinct("total_count").alias("n"))
    assert t.filter("n > 1").count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = queries.responder_stats_by_project(spark, sf001).collect()
        b = queries.box_stats(spark, sf001).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        c = queries.responder_stats_by_project(spark, sf001).collect()
        d = queries.box_stats(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == c
    assert sorted(b) == sorted(d)


def test_population_filter_is_a_union_of_single_names(spark, sf001):
    both = queries.population_filter(spark, sf001, ["b_cell", "treg"])
    one = queries.population_filter(spark, sf001, ["b_cell"]).unionByName(
        queries.population_filter(spark, sf001, ["treg"]))
    assert both.exceptAll(one).count() == 0 and one.exceptAll(both).count() == 0
    empty = queries.population_filter(spark, sf001, [])
    assert empty.count() == 0 and empty.columns == ["sample", "total_count", "population", "count", "percentage"]
