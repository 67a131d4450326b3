"""Sources and sinks: CSV order across splits, missing and partial tables, CSV outputs."""

from __future__ import annotations

import os

import pytest

from cytocohort.plans import analysis, queries
from cytocohort.schema import EXPORT_FIELDS
from cytocohort.sources import StoreMissing, read_export_csv, read_trial_tables


def test_row_order_survives_many_splits(spark, scratch):
    path = os.path.join(scratch, "big.csv")
    with open(path, "w") as f:
        f.write(",".join(EXPORT_FIELDS) + "\n")
        for i in range(3000):
            f.write(f"p,s{i % 7},melanoma,40,F,miraclib,yes,sample{i},PBMC,0,1,2,3,4,{i}\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_export_csv(spark, path)
        rows = lines.select("row_seq", "monocyte").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted((r.row_seq, int(r.monocyte)) for r in rows) == [(i + 1, i) for i in range(3000)]


def test_missing_csv_fails(spark, scratch):
    with pytest.raises(FileNotFoundError):
        read_export_csv(spark, os.path.join(scratch, "absent.csv"))


def test_scan_fails_when_a_table_is_absent(spark, scratch, sf001):
    for name in ("trial_subjects", "trial_samples"):
        src = f"{sf001}/{name}.parquet"
        os.symlink(src, f"{scratch}/{name}.parquet")
    with pytest.raises(StoreMissing):
        read_trial_tables(spark, scratch)


def test_analysis_outputs_write_csv(spark, scratch, sf001):
    out = f"{scratch}/out"
    counts = {r.output_name: r.n_rows for r in analysis.analysis_outputs(spark, *read_trial_tables(spark, sf001), out).collect()}
    stats = spark.read.option("header", True).csv(f"{out}/responder_stats")
    assert "significant_p<0.05" in stats.columns
    assert stats.count() == counts["responder_stats"]
    again = {r.output_name: r.n_rows for r in analysis.analysis_outputs(spark, *read_trial_tables(spark, sf001), out).collect()}
    assert again == counts
    freq = spark.read.option("header", True).csv(f"{out}/frequency_table")
    assert freq.count() == counts["frequency_table"] == queries.frequency_table(spark, sf001).count()


def test_export_csv_round_trip(spark, scratch, sf001):
    from cytocohort.operators import ranktest
    from cytocohort.operators import master as m
    subjects, samples, counts = read_trial_tables(spark, sf001)
    stats = ranktest.responder_stats(queries.response_filter(spark, sf001))
    freq = m.frequency_table(m.shares(subjects, samples, counts))
    back = analysis.export_csv(spark, freq, stats, f"{scratch}/csv")
    assert back.columns[-1] == "significant_p<0.05"
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in stats.collect())
    freq_back = spark.read.schema("sample string, total_count bigint, population string, count bigint, "
                                  "percentage double").option("header", True).csv(f"{scratch}/csv/frequency_table")
    assert freq_back.exceptAll(freq).count() == 0 and freq.exceptAll(freq_back).count() == 0


def test_tables_kept_as_folders_are_read_and_streamed(spark, scratch, sf001):
    import shutil
    for name in ("trial_subjects", "trial_samples", "trial_counts", "count_feed"):
        os.makedirs(f"{scratch}/{name}.parquet")
        shutil.copy(f"{sf001}/{name}.parquet", f"{scratch}/{name}.parquet/part-0.parquet")
    assert queries.scan_tables(spark, scratch).collect() == queries.scan_tables(spark, sf001).collect()
    got = queries.stream_count_feed(spark, scratch)
    assert got.exceptAll(queries.merge_count_feed(spark, sf001)).count() == 0
    os.makedirs(f"{scratch}/trial_samples.parquet/_temporary")
    with pytest.raises(StoreMissing):
        read_trial_tables(spark, scratch)


def test_command_line_writes_a_query(spark, scratch, sf001):
    from cytocohort.__main__ import available, main
    assert "responder_stats" in available() and "lines" not in available()
    assert main(["subset_summary", sf001, "--out", f"{scratch}/summary"]) == 0
    got = spark.read.option("header", True).csv(f"{scratch}/summary")
    assert got.count() == queries.subset_summary(spark, sf001).count()


def test_own_folders_are_removed(spark):
    from cytocohort.session import made_folders, materialize, remove_own_folders
    staged = materialize(spark.range(5), "probe")
    folder = made_folders()[-1]
    path = staged.inputFiles()[0]
    assert remove_own_folders(spark, ["/not/made/here"]) == 0
    assert remove_own_folders(spark, [folder]) == 1
    assert folder not in made_folders()
    assert not os.path.exists(path.replace("file:", ""))
