"""The batch analysis outputs and the dashboard's master relation."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cytocohort.operators import boxstats, cohorts, master, ranktest
from cytocohort.plans.loading import STORE_TABLES, store_tables
from cytocohort.sources.exports import read_csv_table, write_csv
from cytocohort.sources.files import exists, is_complete
from cytocohort.sources.store import Store
from cytocohort.sources.tables import StoreMissing, read_trial_tables, table_path
from cytocohort.session import materialize

OUTPUTS = ("frequency_table", "responder_stats", "box_stats", "box_outliers", "subset_summary")


def cohort_rows(subjects: DataFrame, samples: DataFrame, counts: DataFrame, cohort=cohorts.COHORT) -> DataFrame:
    """Cohort master rows with shares; the cohort predicates are applied to the dimensions first."""
    return master.shares(subjects, samples, counts, cohorts.cohort_subject_filter(cohort),
                         cohorts.cohort_sample_filter(cohort))


def responder_rows(subjects: DataFrame, samples: DataFrame, counts: DataFrame, cohort=cohorts.COHORT) -> DataFrame:
    """Cohort master rows of either response arm; subjects outside the arms are dropped before the joins."""
    return master.shares(subjects, samples, counts, cohorts.cohort_subject_filter(cohort) & cohorts.in_arms(),
                         cohorts.cohort_sample_filter(cohort))


def baseline_rows(subjects: DataFrame, samples: DataFrame, counts: DataFrame, cohort=cohorts.COHORT) -> DataFrame:
    """Baseline cohort master rows; other timepoints are dropped before the joins."""
    at_start = cohorts.cohort_sample_filter(cohort) & (F.col("time_from_treatment_start") == 0)
    return master.shares(subjects, samples, counts, cohorts.cohort_subject_filter(cohort), at_start)


def analysis_outputs(spark: SparkSession, subjects: DataFrame, samples: DataFrame, counts: DataFrame,
                     out_dir: str) -> DataFrame:
    """Write the five analysis outputs as CSV with headers and report the rows of each."""
    out_dir = out_dir.rstrip("/")
    all_rows = master.shares(subjects, samples, counts)
    # The responder rows feed three outputs; they are computed once.
    responders = materialize(responder_rows(subjects, samples, counts), "responders")
    box = boxstats.box_stats(responders)
    base = cohorts.baseline_samples(baseline_rows(subjects, samples, counts))
    frames = {
        "frequency_table": master.frequency_table(all_rows),
        "responder_stats": ranktest.responder_stats(responders),
        "box_stats": box,
        "box_outliers": boxstats.box_outliers(responders, box),
        "subset_summary": cohorts.subset_summary(base),
    }
    rename = {"responder_stats": {"significant": "significant_p<0.05"}}

    def one(item: tuple[str, DataFrame]) -> tuple[str, int]:
        name, df = item
        obs = Observation(name)
        write_csv(df.observe(obs, F.count(F.lit(1)).alias("n")), f"{out_dir}/{name}", rename.get(name))
        return name, int(obs.get["n"])

    # The five outputs are independent Spark jobs and run concurrently.
    with ThreadPoolExecutor(max_workers=len(frames)) as pool:
        counts_out = list(pool.map(one, frames.items()))
    return spark.createDataFrame(counts_out, "output_name string, n_rows bigint")


STATS_CSV_SCHEMA = (
    "population string, n_responders bigint, n_non_responders bigint, median_responder_pct double, "
    "median_non_responder_pct double, u_statistic double, p_value double, `significant_p<0.05` boolean"
)


def export_csv(spark: SparkSession, frequencies: DataFrame, stats: DataFrame, out_dir: str) -> DataFrame:
    """Write the frequency and statistics tables as CSV with headers, and read the statistics back.

    The flag column is written under its report name ``significant_p<0.05``; the
    result is the statistics table as parsed from the written CSV.
    """
    out_dir = out_dir.rstrip("/")
    with ThreadPoolExecutor(max_workers=2) as pool:
        list(pool.map(lambda job: job(), [
            lambda: write_csv(frequencies, f"{out_dir}/frequency_table"),
            lambda: write_csv(stats, f"{out_dir}/responder_stats", {"significant": "significant_p<0.05"}),
        ]))
    return read_csv_table(spark, f"{out_dir}/responder_stats", STATS_CSV_SCHEMA)


_MASTER_CACHE: dict[tuple[str, str, str], tuple[DataFrame, str | None]] = {}


def dashboard_master(spark: SparkSession, tables_root: str, exports: DataFrame | None = None,
                     build_root: str | None = None, cache_root: str | None = None) -> DataFrame:
    """Master rows with totals and shares, computed once per session.

    The stored tables are read from ``tables_root``. When one is absent, the store
    is built from the ``exports`` lines into ``build_root`` first; a rejected load,
    or no exports, is an error. With ``cache_root`` the master is written there
    once as Parquet, so later dashboard queries prune columns and push filters
    into that scan; without it the master is persisted on the executors.
    """
    names = ("trial_subjects", "trial_samples", "trial_counts")
    if all(is_complete(spark, table_path(tables_root, n)) for n in names):
        key = (spark.sparkContext.applicationId, tables_root, "tables")

        def loader():
            return read_trial_tables(spark, tables_root)
    else:
        if exports is None or build_root is None:
            raise StoreMissing(f"no stored tables in {tables_root} and no exports to build them from")
        store = Store(spark, build_root)
        if not store.exists(STORE_TABLES):
            status = store_tables(spark, exports, build_root).select("status").first()["status"]
            if status != "written":
                raise ValueError("the export lines failed validation; the store was not built")
        key = (spark.sparkContext.applicationId, build_root, store.current_version())

        def loader():
            return tuple(store.read(n) for n in STORE_TABLES)
    cached, path = _MASTER_CACHE.get(key, (None, None))
    if cached is None or path and not exists(spark, path):
        path = None
        shares = master.shares(*loader())
        if cache_root:
            path = f"{cache_root}/master"
            shares.write.mode("errorifexists").parquet(path)
            cached = spark.read.parquet(path)
        else:
            cached = shares.persist(StorageLevel.MEMORY_AND_DISK)
        _MASTER_CACHE[key] = cached, path
    return cached
