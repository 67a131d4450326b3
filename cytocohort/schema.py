"""Names, defaults and declared schemas shared by every module."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The five tested cell populations, in reporting order.
POPULATIONS: tuple[str, ...] = ("b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte")

# Response labels of the two arms: responders first, then non-responders.
ARMS: tuple[str, str] = ("yes", "no")

# Significance threshold applied to the unrounded p-value.
ALPHA = 0.05


@dataclass(frozen=True)
class Cohort:
    """Equality predicate on subject and sample attributes that defines the cohort."""

    condition: str = "melanoma"
    treatment: str = "miraclib"
    sample_type: str = "PBMC"


COHORT = Cohort()

# Subject attributes of an export line that are trimmed text.
SUBJECT_TEXT = ("project", "condition", "sex", "treatment", "response")
# All six trimmed text attributes of an export line.
TEXT_FIELDS = ("project", "condition", "sex", "treatment", "response", "sample_type")
# Integer attributes of an export line; blank means NULL.
INT_FIELDS = ("age", "time_from_treatment_start")
# Fields of an export line, in the order of the wide schema.
EXPORT_FIELDS = (
    "project", "subject", "condition", "age", "sex", "treatment", "response",
    "sample", "sample_type", "time_from_treatment_start", *POPULATIONS,
)

SUBJECTS_SCHEMA = T.StructType([
    T.StructField("subject_id", T.StringType()),
    T.StructField("project", T.StringType()),
    T.StructField("condition", T.StringType()),
    T.StructField("age", T.LongType()),
    T.StructField("sex", T.StringType()),
    T.StructField("treatment", T.StringType()),
    T.StructField("response", T.StringType()),
])

SAMPLES_SCHEMA = T.StructType([
    T.StructField("sample_id", T.StringType()),
    T.StructField("subject_id", T.StringType()),
    T.StructField("sample_type", T.StringType()),
    T.StructField("time_from_treatment_start", T.LongType()),
])

COUNTS_SCHEMA = T.StructType([
    T.StructField("sample_id", T.StringType()),
    T.StructField("population", T.StringType()),
    T.StructField("count", T.LongType()),
])

SUBJECT_ATTRS = tuple(f.name for f in SUBJECTS_SCHEMA.fields[1:])

MASTER_COLUMNS = (
    "sample", "population", "count", "subject", "sample_type", "time_from_treatment_start",
    "project", "condition", "treatment", "response", "sex",
)
SHARE_COLUMNS = (*MASTER_COLUMNS, "total_count", "percentage")
FREQUENCY_COLUMNS = ("sample", "total_count", "population", "count", "percentage")

STATS_SCHEMA = T.StructType([
    T.StructField("population", T.StringType()),
    T.StructField("n_responders", T.LongType()),
    T.StructField("n_non_responders", T.LongType()),
    T.StructField("median_responder_pct", T.DoubleType()),
    T.StructField("median_non_responder_pct", T.DoubleType()),
    T.StructField("u_statistic", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()),
    T.StructField("significant", T.BooleanType()),
])
STATS_COLUMNS = tuple(f.name for f in STATS_SCHEMA.fields)
