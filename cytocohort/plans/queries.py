"""Every query of the library as a function of (spark, tables_dir).

``tables_dir`` is a folder holding one Parquet table per name (trial_rows,
trial_subjects, trial_samples, trial_counts, subject_updates, count_feed). Each
function reads what it needs from there and returns a DataFrame. Jobs that write
tables do so in a fresh folder below the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytocohort.operators.distribution import exact_distribution
from cytocohort.operators import (
    boxstats, checks, cohorts, effects, joint, longitudinal, master, merges, odds, pooled, predictor,
    ranktest, trajectories,
)
from cytocohort.plans import analysis, merging
from cytocohort.schema import SHARE_COLUMNS
from cytocohort.session import made_folders, materialize, workspace
from cytocohort.sources.exports import export_lines, write_csv
from cytocohort.sources.files import is_complete, is_file
from cytocohort.streaming import CountFeedStream, LineStream, SubjectUpdateStream
from cytocohort.sources.tables import read_table, read_trial_tables, scan_counts, table_path


# ---- inputs -------------------------------------------------------------------------------------

def lines(spark: SparkSession, d: str) -> DataFrame:
    """Export lines of a table folder, selected by column name."""
    return export_lines(read_table(spark, table_path(d, "trial_rows")))


def raw_lines(spark: SparkSession, d: str) -> DataFrame:
    """The export-lines table as stored."""
    return read_table(spark, table_path(d, "trial_rows"))


def tables(spark: SparkSession, d: str):
    """The stored subjects, samples and counts of a table folder."""
    return read_trial_tables(spark, d)


def _shares(spark, d):
    return master.shares(*tables(spark, d))


def _cohort(spark, d):
    return analysis.cohort_rows(*tables(spark, d))


def _responders(spark, d):
    return analysis.responder_rows(*tables(spark, d))


def _baseline_samples(spark, d):
    return cohorts.baseline_samples(analysis.baseline_rows(*tables(spark, d)))


def _merged(spark, d):
    subjects, samples, counts = tables(spark, d)
    updates = read_table(spark, table_path(d, "subject_updates"))
    feed = read_table(spark, table_path(d, "count_feed"))
    merged_subjects, _ = merges.merge_subject_updates(subjects, updates)
    return merged_subjects, samples, merges.merge_count_feed(counts, feed, samples)


# ---- export lines: reading, cleaning, normalising -----------------------------------------------

def csv_ingest(spark, d):
    """Export lines by column name as untouched text, with their order in the input."""
    return lines(spark, d)


# ---- checks -------------------------------------------------------------------------------------

def duplicate_keys(spark, d):
    """Sample values found on two or more lines, which make a load fail."""
    return checks.duplicate_keys(lines(spark, d))


def null_violations(spark, d):
    """Per required column, how many lines have it NULL or blank."""
    return checks.null_violations(lines(spark, d))


def invalid_fields(spark, d):
    """Every failing field of every line, with the rule broken and the raw text."""
    return checks.invalid_fields(lines(spark, d))


def orphan_keys(spark, d):
    """Stored samples without a stored subject and counts without a stored sample."""
    return checks.orphan_keys(*tables(spark, d))


def validate_store(spark, d):
    """Counts of key, NOT NULL and reference violations in the stored tables."""
    return checks.validate_store(*tables(spark, d))


def conflicting_subject_rows(spark, d):
    """Subject attributes whose lines disagree, with the value first-wins keeps."""
    return checks.conflicting_subject_rows(lines(spark, d))


def zero_total_samples(spark, d):
    """Stored samples whose counts sum to zero, so their shares are undefined."""
    return checks.zero_total_samples(tables(spark, d)[2])


def category_profile(spark, d):
    """Line counts of each cleaned category value, exposing case and spelling variants."""
    return checks.category_profile(lines(spark, d))


# ---- loading ------------------------------------------------------------------------------------

def scan_tables(spark, d):
    """Row counts of the stored tables, read with declared schemas; a missing table fails."""
    subjects, samples, counts = tables(spark, d)
    return scan_counts({"trial_subjects": subjects, "trial_samples": samples, "trial_counts": counts})


# ---- master and frequencies ---------------------------------------------------------------------

def master_join(spark, d):
    """Counts joined to their samples and subjects, one row per sample and population."""
    return master.master_join(*tables(spark, d))


def sample_totals(spark, d):
    """Master rows with their sample's total count over all populations."""
    return master.sample_totals(master_join(spark, d)).select("sample", "population", "count", "total_count")


def relative_frequency(spark, d):
    """Master rows with the percentage share of their sample's total."""
    return _shares(spark, d).select("sample", "population", "count", "total_count", "percentage")


def frequency_table(spark, d):
    """Shares of every population in every sample, sorted by sample and population."""
    return master.frequency_table(_shares(spark, d))


def population_filter(spark, d, populations=None):
    """Frequency rows of chosen populations (all by default), shares unchanged."""
    return master.population_filter(frequency_table(spark, d), populations)


def population_list(spark, d):
    """Distinct populations of the frequency table, sorted, for a picker."""
    return master.population_list(master.frequency_table(_shares(spark, d), sort=False))


def distinct_samples(spark, d):
    """Row and distinct-sample counts of the frequency table and the baseline subset."""
    freq = master.frequency_table(_shares(spark, d), sort=False)
    return master.distinct_samples(freq, analysis.baseline_rows(*tables(spark, d)))


_DASHBOARDS: dict[tuple[str, str], tuple[str, str]] = {}


def dashboard_master(spark, d):
    """The dashboard's master relation, built from the exports when the store is absent.

    Store and master are built once per table folder and session, and again only after their folders
    have been removed.
    """
    key = (spark.sparkContext.applicationId, d)
    if not set(_DASHBOARDS.get(key, [""])) <= set(made_folders()):
        _DASHBOARDS[key] = workspace(spark, "dashboard-store"), workspace(spark, "dashboard-master")
    store, cache = _DASHBOARDS[key]
    exports = lines(spark, d) if _has(spark, d, "trial_rows") else None
    return analysis.dashboard_master(spark, d, exports, store, cache).select(*SHARE_COLUMNS)


def _has(spark, d, name):
    return is_complete(spark, table_path(d, name))


# ---- cohorts and the baseline summary -----------------------------------------------------------

def cohort_filter(spark, d):
    """Master rows of the melanoma, miraclib, PBMC cohort, shares over whole samples."""
    return _cohort(spark, d)


def response_filter(spark, d):
    """Cohort rows of responders and non-responders, all timepoints."""
    return _responders(spark, d)


def baseline_filter(spark, d):
    """Cohort rows at treatment start, any response."""
    return analysis.baseline_rows(*tables(spark, d))


def baseline_samples(spark, d):
    """One row per baseline sample with its sample and subject attributes."""
    return _baseline_samples(spark, d)


def baseline_subjects(spark, d):
    """One row per baseline subject."""
    return cohorts.baseline_subjects(_baseline_samples(spark, d))


def samples_by_project(spark, d):
    """Baseline samples per project."""
    return cohorts.samples_by_project(_baseline_samples(spark, d))


def subjects_by_response(spark, d):
    """Baseline subjects per response."""
    return cohorts.subjects_by_response(cohorts.baseline_subjects(_baseline_samples(spark, d)))


def subjects_by_sex(spark, d):
    """Baseline subjects per sex."""
    return cohorts.subjects_by_sex(cohorts.baseline_subjects(_baseline_samples(spark, d)))


def subset_summary(spark, d):
    """The baseline total and the three breakdowns as one sectioned table, also written as CSV."""
    summary = cohorts.subset_summary(_baseline_samples(spark, d))
    write_csv(summary, workspace(spark, "subset-summary"))
    return summary


def subset_summary_current(spark, d):
    """The baseline summary after both change feeds are merged."""
    subjects, samples, counts = _merged(spark, d)
    return cohorts.subset_summary(cohorts.baseline_samples(analysis.baseline_rows(subjects, samples, counts)))


def approx_subjects_by_project(spark, d):
    """Estimated distinct subjects per project, from a HyperLogLog sketch."""
    return cohorts.approx_subjects_by_project(master_join(spark, d))


# ---- the responder comparison -------------------------------------------------------------------

def _comparison(spark, d):
    return ranktest.comparison(ranktest.tested(_responders(spark, d)), ["population"])


def _in_list_order(df):
    return df.orderBy(ranktest.list_order())


def arm_sizes(spark, d):
    """Responder and non-responder rows per tested population with both arms."""
    sizes = ranktest.arm_sizes(ranktest.tested(_responders(spark, d)), ["population"])
    return _in_list_order(sizes).select("population", "n_responders", "n_non_responders")


def arm_medians(spark, d):
    """Exact median share of each arm per tested population."""
    return _in_list_order(_comparison(spark, d)).select(
        "population", "median_responder_pct", "median_non_responder_pct")


def mwu_statistic(spark, d):
    """The U statistic of the responders and the tie term per tested population."""
    return _in_list_order(_comparison(spark, d)).select("population", "u_statistic", "ties_t")


def mwu_p_asymptotic(spark, d):
    """The normal-approximation z and two-sided p per tested population."""
    return _in_list_order(_comparison(spark, d)).select(
        "population", "z", F.col("p_asymptotic").alias("p_value"))


def round_and_flag(spark, d):
    """Rounded medians, U and p with the significance flag on the unrounded p."""
    cmp = _comparison(spark, d)
    return _in_list_order(ranktest.round_and_flag(cmp, ["population"])).select(
        "population", "median_responder_pct", "median_non_responder_pct", "u_statistic", "p_value", "significant")


def responder_stats(spark, d):
    """The responder comparison per tested population, in list order."""
    return ranktest.responder_stats(_responders(spark, d))


def significant_populations(spark, d):
    """Populations flagged significant, with their place in the list."""
    return ranktest.significant_populations(responder_stats(spark, d))


def responder_stats_by_project(spark, d):
    """The responder comparison within every project."""
    obs = _responders(spark, d).filter(F.col("project").isNotNull())
    return ranktest.responder_stats(obs, ["project"])


def responder_stats_by_timepoint(spark, d):
    """The responder comparison at every timepoint."""
    obs = _responders(spark, d).filter(F.col("time_from_treatment_start").isNotNull())
    return ranktest.responder_stats(obs, ["time_from_treatment_start"])


def responder_stats_current(spark, d):
    """The responder comparison after both change feeds are merged."""
    subjects, samples, counts = _merged(spark, d)
    return ranktest.responder_stats(analysis.responder_rows(subjects, samples, counts))


def responder_stats_subject_level(spark, d):
    """The responder comparison on one mean share per subject."""
    obs = ranktest.subject_observations(ranktest.tested(_responders(spark, d)))
    return ranktest.responder_stats(obs)


def joint_responder_test(spark, d):
    """The rank test of all tested populations together, on one mean share per subject."""
    return joint.joint_responder_test(ranktest.subject_observations(ranktest.tested(_responders(spark, d))))


def responder_effect_sizes(spark, d):
    """How far responders' shares lie above non-responders' per population, with a 95% interval."""
    return effects.responder_effect_sizes(_responders(spark, d))


def effect_across_projects(spark, d):
    """The projects' own differences between the arms, pooled per population, and how far projects disagree."""
    rows = _responders(spark, d).where("project IS NOT NULL AND percentage IS NOT NULL")
    per_subject = rows.groupBy("subject", "population", "project", "response").agg(F.avg("percentage").alias("percentage"))
    return pooled.effect_across_projects(per_subject)


def _exact_groups(spark, d):
    obs = ranktest.tested(_responders(spark, d)).filter(F.col("project").isNotNull())
    cmp = ranktest.comparison(obs, ["project", "population"])
    return cmp.filter("exact")


def mwu_p_exact(spark, d):
    """Exact two-sided p for every small tie-free project and population group."""
    return _exact_groups(spark, d).select(
        "project", "population", "n_responders", "n_non_responders", "u_statistic",
        F.col("p_exact").alias("p_value"))


def mwu_exact_distribution(spark, d):
    """The exact null distribution of U for every small tie-free group."""
    groups = _exact_groups(spark, d).select("project", "population", "n_responders", "n_non_responders")
    return exact_distribution(groups, ["project", "population"])


# ---- boxplots -----------------------------------------------------------------------------------

def box_stats(spark, d):
    """Quartiles and whisker ends of the cohort shares per population and arm."""
    return boxstats.box_stats(_responders(spark, d))


def box_outliers(spark, d):
    """Cohort observations outside the whiskers of their population and arm."""
    obs = materialize(_responders(spark, d), "responders")
    return boxstats.box_outliers(obs, boxstats.box_stats(obs))


def box_stats_by_project(spark, d):
    """Boxplot statistics per project, population and arm."""
    obs = _responders(spark, d).filter(F.col("project").isNotNull())
    return boxstats.box_stats(obs, ["project"])


def approx_arm_quantiles(spark, d):
    """Sketch-based quartiles per population and arm within a rank error."""
    return boxstats.approx_arm_quantiles(_responders(spark, d))


# ---- change feeds -------------------------------------------------------------------------------

def merge_subject_updates(spark, d):
    """Stored subjects with the newest non-conflicting update of each applied, written with its conflicts."""
    subjects = tables(spark, d)[0]
    updates = read_table(spark, table_path(d, "subject_updates"))
    return merging.write_subject_merge(spark, subjects, updates, workspace(spark, "subject-merge")).read("subjects")


def subject_history(spark, d):
    """Every dated version of each subject, written as a table of spans that never overlap."""
    updates = read_table(spark, table_path(d, "subject_updates"))
    return merging.write_subject_history(spark, tables(spark, d)[0], updates, workspace(spark, "subject-history")).read(
        "subject_history")


def merge_count_feed(spark, d):
    """Stored counts with the newest usable, non-conflicting report of each key applied, written with its rejects."""
    _, samples, counts = tables(spark, d)
    feed = read_table(spark, table_path(d, "count_feed"))
    return merging.write_count_merge(spark, counts, feed, samples, workspace(spark, "count-merge")).read("cell_counts")


def count_feed_rejects(spark, d):
    """Count-feed rows the merge sets aside, with each reason."""
    samples = tables(spark, d)[1]
    return merges.count_feed_rejects(read_table(spark, table_path(d, "count_feed")), samples)


def subject_update_conflicts(spark, d):
    """Subjects whose newest updates disagree at the same time."""
    return merges.subject_update_conflicts(read_table(spark, table_path(d, "subject_updates")), tables(spark, d)[0])


# ---- batch analysis -----------------------------------------------------------------------------

def export_csv(spark, d):
    """Writes frequencies and statistics as CSV and returns the statistics read back."""
    all_rows = _shares(spark, d)
    stats = ranktest.responder_stats(_responders(spark, d))
    return analysis.export_csv(spark, master.frequency_table(all_rows), stats, workspace(spark, "export-csv"))


def analysis_outputs(spark, d):
    """Writes the five analysis outputs as CSV and reports the rows of each."""
    return analysis.analysis_outputs(spark, *tables(spark, d), workspace(spark, "analysis-outputs"))



# ---- streams ------------------------------------------------------------------------------------

def table_stream(spark, d, name, **options):
    """A table of the folder read as a file stream; each new file is a new arrival.

    A table kept as one file is streamed from the folder with a file-name filter;
    a table kept as a folder of files is streamed from that folder.
    """
    path = table_path(d, name)
    schema = read_table(spark, path).schema
    reader = spark.readStream.schema(schema)
    for k, v in options.items():
        reader = reader.option(k, v)
    if is_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(d)
    return reader.parquet(path)


def _count_stream(spark, d):
    subjects, samples, counts = tables(spark, d)
    job = CountFeedStream(spark, workspace(spark, "count-feed-stream"), samples)
    job.run(table_stream(spark, d, "count_feed"))
    return subjects, samples, job.merged(counts)


def stream_count_feed(spark, d):
    """Counts after applying the count feed as a stream, published with the rejected rows."""
    _, samples, counts = tables(spark, d)
    job = CountFeedStream(spark, workspace(spark, "count-feed-stream"), samples)
    job.run(table_stream(spark, d, "count_feed"))
    return job.publish(counts).read("cell_counts")


def stream_frequencies(spark, d):
    """The frequency table after the count feed is applied as a stream."""
    subjects, samples, counts = _count_stream(spark, d)
    return master.frequency_table(master.shares(subjects, samples, counts), sort=False)


def stream_responder_stats(spark, d):
    """The responder comparison after both feeds are applied as streams."""
    subjects, samples, counts = _count_stream(spark, d)
    updates = SubjectUpdateStream(spark, workspace(spark, "subject-update-stream"))
    updates.run(table_stream(spark, d, "subject_updates"))
    merged = updates.merged(subjects)
    return ranktest.responder_stats(analysis.responder_rows(merged, samples, counts))


def stream_load_rows(spark, d):
    """The quarantine of a streaming load of the export lines."""
    job = LineStream(spark, workspace(spark, "line-stream"))
    return job.run(export_lines_stream(spark, d)).read("quarantine")


def export_lines_stream(spark, d):
    """The export lines as a stream, selected by column name."""
    raw = table_stream(spark, d, "trial_rows")
    return export_lines(raw)


# ---- response prediction ------------------------------------------------------------------------

def response_predictor(spark, d):
    """Held-out and training predictions of response from baseline shares."""
    subjects, samples, counts = tables(spark, d)
    base = cohorts.response_filter(analysis.baseline_rows(subjects, samples, counts))
    return predictor.response_predictions(predictor.subject_features(base))


def response_odds(spark, d):
    """Odds of response per percentage point of baseline share, adjusted for age and sex."""
    subjects, samples, counts = tables(spark, d)
    base = cohorts.response_filter(analysis.baseline_rows(subjects, samples, counts))
    return odds.response_odds(base, subjects)


# ---- changes over treatment ---------------------------------------------------------------------

def cohort_sizes_by_project(spark, d):
    """Cohort samples, subjects and samples per arm for each project."""
    return longitudinal.cohort_sizes_by_project(_cohort(spark, d))


def share_change_from_baseline(spark, d):
    """Each subject's change of share from baseline at later timepoints."""
    return longitudinal.share_change_from_baseline(_cohort(spark, d))


def share_trajectories(spark, d):
    """How fast each population's share changes during treatment in each arm, samples of one subject being related."""
    return trajectories.share_trajectories(_responders(spark, d))


def responder_change_stats(spark, d):
    """The responder comparison per timepoint on the change of share from baseline."""
    changes = longitudinal.share_change_from_baseline(_responders(spark, d))
    obs = changes.select("subject", "population", "time_from_treatment_start", "response",
                         F.col("change").alias("percentage"))
    return ranktest.responder_stats(obs, ["time_from_treatment_start"])


def share_summary_by_timepoint(spark, d):
    """Count, mean, spread, range and exact median of cohort shares per timepoint, population and arm."""
    return longitudinal.share_summary_by_timepoint(_responders(spark, d))
