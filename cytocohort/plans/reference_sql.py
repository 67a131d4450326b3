"""Reference SQL for DuckDB that states what each query returns.

Each constant is one SELECT over the tables registered as views under their
names (trial_rows, trial_subjects, trial_samples, trial_counts,
subject_updates, count_feed). The tests run these statements in DuckDB and
compare the results with the Spark queries of the same name. Queries whose
result SQL cannot state exactly (the exact Mann-Whitney branch, sketches,
learned models) have no entry here and are tested against brute force instead.
"""

from __future__ import annotations

# Leading and trailing Unicode white space plus U+001C..U+001F, as an RE2 class.
_WS = r"[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]"
_TRIM = f"'^{_WS}+|{_WS}+$'"


def _clean(c: str) -> str:
    return f"nullif(regexp_replace({c}, {_TRIM}, '', 'g'), '')"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, {_TRIM}, '', 'g')"


def _int(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({_strip(c)}, '[+-]?[0-9]+') THEN TRY_CAST({_strip(c)} AS BIGINT) END)"


def _int_ok(c: str, blank_ok: bool = True) -> str:
    parsed = f"{_int(c)} IS NOT NULL"
    return f"({_clean(c)} IS NULL OR {parsed})" if blank_ok else f"({parsed})"


def _key(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} <> '')"


POPS = ("b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte")
_POP_LIST = ", ".join(f"'{p}'" for p in POPS)
_POP_ORDER = f"list_position([{_POP_LIST}], population)"

CSV_INGEST = f"""
SELECT row_seq, project, subject, condition, age, sex, treatment, response, sample, sample_type,
       time_from_treatment_start, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte
FROM trial_rows
"""

CLEAN_TEXT = f"""
SELECT row_seq, {_clean('project')} AS project, {_clean('condition')} AS condition, {_clean('sex')} AS sex,
       {_clean('treatment')} AS treatment, {_clean('response')} AS response, {_clean('sample_type')} AS sample_type
FROM trial_rows
"""

CLEAN_INT = f"""
SELECT row_seq, {_int('age')} AS age, {_int_ok('age')} AS age_valid,
       {_int('time_from_treatment_start')} AS time_from_treatment_start,
       {_int_ok('time_from_treatment_start')} AS time_valid
FROM trial_rows
"""

STRICT_COUNTS = "\nUNION ALL\n".join(
    f"SELECT row_seq, '{p}' AS population, {_int(p)} AS count, {_int_ok(p, False)} AS valid FROM trial_rows"
    for p in POPS
)

SAMPLES_TABLE = f"""
SELECT row_seq, sample AS sample_id, subject AS subject_id, {_clean('sample_type')} AS sample_type,
       {_int('time_from_treatment_start')} AS time_from_treatment_start
FROM trial_rows WHERE {_key('sample')} AND {_key('subject')}
"""

UNPIVOT_COUNTS = "\nUNION ALL\n".join(
    f"SELECT row_seq, sample AS sample_id, '{p}' AS population, {_int(p)} AS count "
    f"FROM trial_rows WHERE {_key('sample')}"
    for p in POPS
)

_SUBJECT_ATTRS = f"""
SELECT row_seq, subject AS subject_id, {_clean('project')} AS project, {_clean('condition')} AS condition,
       {_int('age')} AS age, {_clean('sex')} AS sex, {_clean('treatment')} AS treatment,
       {_clean('response')} AS response
FROM trial_rows WHERE {_key('subject')}
"""

SUBJECTS_FIRST_WINS = f"""
SELECT subject_id, project, condition, age, sex, treatment, response FROM (
  SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY row_seq) AS rn FROM ({_SUBJECT_ATTRS})
) WHERE rn = 1
"""

DUPLICATE_KEYS = f"""
SELECT sample, count(*) AS n_rows FROM trial_rows WHERE {_key('sample')} GROUP BY sample HAVING count(*) > 1
"""

NULL_VIOLATIONS = "\nUNION ALL\n".join(
    [f"SELECT '{k}' AS column_name, count(*) FILTER (WHERE NOT {_key(k)}) AS n_violations FROM trial_rows"
     for k in ("subject", "sample")]
    + [f"SELECT '{p}' AS column_name, count(*) FILTER (WHERE {_clean(p)} IS NULL) AS n_violations FROM trial_rows"
       for p in POPS]
)

INVALID_FIELDS = "\nUNION ALL\n".join(
    [f"SELECT row_seq, '{k}' AS column_name, 'missing' AS rule, {k} AS raw_value FROM trial_rows WHERE NOT {_key(k)}"
     for k in ("subject", "sample")]
    + [f"SELECT row_seq, '{c}' AS column_name, 'bad_integer' AS rule, {c} AS raw_value FROM trial_rows "
       f"WHERE NOT {_int_ok(c)}" for c in ("age", "time_from_treatment_start")]
    + [f"SELECT row_seq, '{p}' AS column_name, 'bad_count' AS rule, {p} AS raw_value FROM trial_rows "
       f"WHERE NOT {_int_ok(p, False)}" for p in POPS]
)

ORPHAN_KEYS = """
SELECT 'samples' AS relation, s.sample_id AS key_value, CAST(1 AS BIGINT) AS n_rows
FROM trial_samples s WHERE NOT EXISTS (SELECT 1 FROM trial_subjects j WHERE j.subject_id = s.subject_id)
UNION ALL
SELECT 'cell_counts', c.sample_id, count(*) FROM trial_counts c
WHERE NOT EXISTS (SELECT 1 FROM trial_samples s WHERE s.sample_id = c.sample_id) GROUP BY c.sample_id
"""

VALIDATE_STORE = """
SELECT 'subjects_duplicate_id' AS check_name,
       (SELECT count(*) FROM (SELECT subject_id FROM trial_subjects GROUP BY 1 HAVING count(*) > 1)) AS n_violations
UNION ALL SELECT 'samples_duplicate_id',
       (SELECT count(*) FROM (SELECT sample_id FROM trial_samples GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'counts_duplicate_key',
       (SELECT count(*) FROM (SELECT sample_id, population FROM trial_counts GROUP BY 1, 2 HAVING count(*) > 1))
UNION ALL SELECT 'samples_null_subject', (SELECT count(*) FROM trial_samples WHERE subject_id IS NULL)
UNION ALL SELECT 'counts_null',
       (SELECT count(*) FROM trial_counts WHERE sample_id IS NULL OR population IS NULL OR count IS NULL)
UNION ALL SELECT 'samples_orphan', (SELECT count(*) FROM trial_samples s
       WHERE NOT EXISTS (SELECT 1 FROM trial_subjects j WHERE j.subject_id = s.subject_id))
UNION ALL SELECT 'counts_orphan', (SELECT count(*) FROM trial_counts c
       WHERE NOT EXISTS (SELECT 1 FROM trial_samples s WHERE s.sample_id = c.sample_id))
"""

CONFLICTING_SUBJECT_ROWS = f"""
WITH a AS ({_SUBJECT_ATTRS}),
long AS (
  SELECT subject_id AS subject, row_seq, u.attribute, u.value FROM a,
  LATERAL (VALUES ('project', project), ('condition', condition), ('age', CAST(age AS VARCHAR)),
                  ('sex', sex), ('treatment', treatment), ('response', response)) u(attribute, value)
)
SELECT subject, attribute, count(DISTINCT coalesce(value, chr(0) || 'null')) AS n_values,
       (arg_min([value], row_seq))[1] AS first_value
FROM long GROUP BY subject, attribute
HAVING count(DISTINCT coalesce(value, chr(0) || 'null')) >= 2
"""

ZERO_TOTAL_SAMPLES = """
SELECT sample_id, count(*) AS n_populations FROM trial_counts GROUP BY sample_id HAVING sum(count) = 0
"""

CATEGORY_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS attribute, {_clean(c)} AS value, count(*) AS n_rows FROM trial_rows GROUP BY 2"
    for c in ("project", "condition", "sex", "treatment", "response", "sample_type")
)

_REASONED = f"""
reasoned AS (
  SELECT t.*,
         NOT ({_key('subject')} AND {_key('sample')}) AS missing_key,
         NOT ({_int_ok('age')} AND {_int_ok('time_from_treatment_start')}) AS bad_integer,
         NOT ({' AND '.join(_int_ok(p, False) for p in POPS)}) AS bad_count,
         coalesce({_key('sample')} AND count(*) OVER (PARTITION BY sample) > 1, false) AS duplicate_sample
  FROM trial_rows t
),
loaded AS (
  SELECT * FROM reasoned WHERE NOT (missing_key OR bad_integer OR bad_count OR duplicate_sample)
)
"""

LOAD_WITH_QUARANTINE = f"""
WITH {_REASONED}
SELECT row_seq, 'missing_key' AS reason FROM reasoned WHERE missing_key
UNION ALL SELECT row_seq, 'bad_integer' FROM reasoned WHERE bad_integer
UNION ALL SELECT row_seq, 'bad_count' FROM reasoned WHERE bad_count
UNION ALL SELECT row_seq, 'duplicate_sample' FROM reasoned WHERE duplicate_sample
"""

LOAD_COUNTS = f"""
WITH {_REASONED}
SELECT 'subjects' AS table_name, count(DISTINCT subject) AS n_rows FROM loaded
UNION ALL SELECT 'samples', count(*) FROM loaded
UNION ALL SELECT 'cell_counts', 5 * count(*) FROM loaded
UNION ALL SELECT 'quarantine',
  (SELECT count(*) FILTER (WHERE missing_key) + count(*) FILTER (WHERE bad_integer)
        + count(*) FILTER (WHERE bad_count) + count(*) FILTER (WHERE duplicate_sample) FROM reasoned)
"""

APPEND_TO_STORE = f"""
WITH {_REASONED},
added AS (
  SELECT * FROM loaded l WHERE NOT EXISTS (SELECT 1 FROM trial_samples s WHERE s.sample_id = l.sample)
                           AND NOT EXISTS (SELECT 1 FROM trial_counts c WHERE c.sample_id = l.sample)
),
samples AS (
  SELECT * FROM trial_samples
  UNION ALL SELECT sample, subject, {_clean('sample_type')}, {_int('time_from_treatment_start')} FROM added
),
subjects AS (
  SELECT * FROM trial_subjects
  UNION ALL SELECT subject, {_clean('project')}, {_clean('condition')}, {_int('age')}, {_clean('sex')}, {_clean('treatment')},
                   {_clean('response')} FROM added a
  WHERE NOT EXISTS (SELECT 1 FROM trial_subjects s WHERE s.subject_id = a.subject)
    AND row_seq = (SELECT min(row_seq) FROM added b WHERE b.subject = a.subject)
),
counts AS (
  SELECT sample_id, count FROM trial_counts
  {" ".join(f"UNION ALL SELECT sample, {_int(p)} FROM added" for p in POPS)}
),
totals AS (SELECT sample_id, count(*) AS n, sum(count) AS total FROM counts GROUP BY sample_id)
SELECT s.sample_id, s.subject_id, s.sample_type, s.time_from_treatment_start, j.project, j.condition, j.age, j.sex, j.treatment,
       j.response, coalesce(n, 0) AS n_populations, total AS total_count
FROM samples s LEFT JOIN subjects j USING (subject_id) LEFT JOIN totals USING (sample_id)
"""

STORE_TABLES = f"""
WITH {_REASONED},
status AS (
  SELECT CASE WHEN count(*) FILTER (WHERE missing_key OR bad_integer OR bad_count OR duplicate_sample) > 0
              THEN 'rejected' ELSE 'written' END AS status FROM reasoned
)
SELECT 'subjects' AS table_name, (SELECT count(DISTINCT subject) FROM trial_rows WHERE {_key('subject')}) AS n_rows,
       (SELECT status FROM status) AS status
UNION ALL SELECT 'samples', (SELECT count(*) FROM trial_rows WHERE {_key('sample')}), (SELECT status FROM status)
UNION ALL SELECT 'cell_counts', (SELECT 5 * count(*) FROM trial_rows WHERE {_key('sample')}),
          (SELECT status FROM status)
"""

SCAN_TABLES = """
SELECT 'trial_subjects' AS table_name, (SELECT count(*) FROM trial_subjects) AS n_rows
UNION ALL SELECT 'trial_samples', (SELECT count(*) FROM trial_samples)
UNION ALL SELECT 'trial_counts', (SELECT count(*) FROM trial_counts)
"""


def _master_cte(subjects: str = "trial_subjects", counts: str = "trial_counts") -> str:
    return f"""
master AS (
  SELECT c.sample_id AS sample, c.population, c.count, s.subject_id AS subject, s.sample_type,
         s.time_from_treatment_start, j.project, j.condition, j.treatment, j.response, j.sex
  FROM {counts} c JOIN trial_samples s ON c.sample_id = s.sample_id
  JOIN {subjects} j ON s.subject_id = j.subject_id
),
totals AS (SELECT *, CAST(sum(count) OVER (PARTITION BY sample) AS BIGINT) AS total_count FROM master),
shares AS (
  SELECT *, CAST(count AS DOUBLE) / nullif(CAST(total_count AS DOUBLE), 0) * 100 AS percentage FROM totals
),
cohort AS (
  SELECT * FROM shares WHERE condition = 'melanoma' AND treatment = 'miraclib' AND sample_type = 'PBMC'
),
responders AS (SELECT * FROM cohort WHERE response IN ('yes', 'no')),
baseline AS (SELECT * FROM cohort WHERE time_from_treatment_start = 0),
baseline_samples AS (
  SELECT DISTINCT sample, subject, project, response, sex, sample_type, time_from_treatment_start FROM baseline
),
baseline_subjects AS (SELECT DISTINCT subject, project, response, sex FROM baseline_samples)
"""


_MASTER = _master_cte()
_SHARE_COLS = ("sample, population, count, subject, sample_type, time_from_treatment_start, project, condition, "
               "treatment, response, sex, total_count, percentage")

MASTER_JOIN = f"""WITH {_MASTER}
SELECT sample, population, count, subject, sample_type, time_from_treatment_start, project, condition,
       treatment, response, sex FROM master
"""
SAMPLE_TOTALS = f"WITH {_MASTER} SELECT sample, population, count, total_count FROM totals"
RELATIVE_FREQUENCY = f"WITH {_MASTER} SELECT sample, population, count, total_count, percentage FROM shares"
FREQUENCY_TABLE = f"""WITH {_MASTER}
SELECT sample, total_count, population, count, percentage FROM shares ORDER BY sample, population
"""
POPULATION_FILTER = FREQUENCY_TABLE
POPULATION_LIST = f"WITH {_MASTER} SELECT DISTINCT population FROM shares ORDER BY population"
DISTINCT_SAMPLES = f"""WITH {_MASTER}
SELECT 'frequencies' AS scope, count(*) AS n_rows, count(DISTINCT sample) AS n_samples FROM shares
UNION ALL SELECT 'baseline', count(*), count(DISTINCT sample) FROM baseline
"""
DASHBOARD_MASTER = f"WITH {_MASTER} SELECT {_SHARE_COLS} FROM shares"
COHORT_FILTER = f"WITH {_MASTER} SELECT {_SHARE_COLS} FROM cohort"
RESPONSE_FILTER = f"WITH {_MASTER} SELECT {_SHARE_COLS} FROM responders"
BASELINE_FILTER = f"WITH {_MASTER} SELECT {_SHARE_COLS} FROM baseline"
BASELINE_SAMPLES = f"WITH {_MASTER} SELECT * FROM baseline_samples"
BASELINE_SUBJECTS = f"WITH {_MASTER} SELECT * FROM baseline_subjects"
SAMPLES_BY_PROJECT = f"""WITH {_MASTER}
SELECT project, count(DISTINCT sample) AS n_samples FROM baseline_samples WHERE project IS NOT NULL
GROUP BY project ORDER BY project
"""
SUBJECTS_BY_RESPONSE = f"""WITH {_MASTER}
SELECT response, count(DISTINCT subject) AS n_subjects FROM baseline_subjects WHERE response IS NOT NULL
GROUP BY response ORDER BY response
"""
SUBJECTS_BY_SEX = f"""WITH {_MASTER}
SELECT sex, count(DISTINCT subject) AS n_subjects FROM baseline_subjects WHERE sex IS NOT NULL
GROUP BY sex ORDER BY sex
"""


def _summary(master: str) -> str:
    return f"""WITH {master}
SELECT section, group_value, n FROM (
  SELECT 1 AS o, 'total_samples' AS section, CAST(NULL AS VARCHAR) AS group_value,
         count(DISTINCT sample) AS n FROM baseline_samples
  UNION ALL SELECT 2, 'samples_by_project', project, count(DISTINCT sample) FROM baseline_samples
            WHERE project IS NOT NULL GROUP BY project
  UNION ALL SELECT 3, 'subjects_by_response', response, count(DISTINCT subject) FROM baseline_subjects
            WHERE response IS NOT NULL GROUP BY response
  UNION ALL SELECT 4, 'subjects_by_sex', sex, count(DISTINCT subject) FROM baseline_subjects
            WHERE sex IS NOT NULL GROUP BY sex
) ORDER BY o, group_value
"""


SUBSET_SUMMARY = _summary(_MASTER)

# Tested observations and their distinct values with arm counts and counts strictly below.
_RANKS = f"""
obs AS (SELECT * FROM responders WHERE population IN ({_POP_LIST})),
sizes AS (
  SELECT population, count(*) FILTER (WHERE response = 'yes') AS n1, count(*) FILTER (WHERE response = 'no') AS n2,
         count(*) FILTER (WHERE percentage IS NULL) AS n_null
  FROM obs GROUP BY population HAVING n1 > 0 AND n2 > 0
),
vals AS (
  SELECT population, percentage AS v, count(*) FILTER (WHERE response = 'yes') AS a,
         count(*) FILTER (WHERE response = 'no') AS b
  FROM obs WHERE percentage IS NOT NULL GROUP BY population, percentage
),
ranked AS (
  SELECT *, coalesce(sum(b) OVER (PARTITION BY population ORDER BY v
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS b_before FROM vals
),
sums AS (
  SELECT population, sum(CAST(a AS HUGEINT) * (2 * CAST(b_before AS HUGEINT) + b)) AS u2,
         sum(CAST(a + b AS HUGEINT) * (a + b) * (a + b) - (a + b)) AS t
  FROM ranked GROUP BY population
),
mwu AS (
  SELECT z.population, z.n1, z.n2,
         CASE WHEN z.n_null = 0 THEN CAST(s.u2 AS DOUBLE) / 2 END AS u,
         CASE WHEN z.n_null = 0 THEN CAST(s.t AS DECIMAL(38, 0)) END AS t
  FROM sizes z LEFT JOIN sums s USING (population)
),
sigma AS (
  SELECT *, sqrt(CAST(n1 AS DOUBLE) * n2 / 12.0 * ((n1 + n2) + 1 - CAST(t AS DOUBLE) / ((n1 + n2) * (n1 + n2 - 1.0))))
            AS sd FROM mwu
),
zs AS (
  SELECT *, CASE WHEN u IS NOT NULL AND sd > 0 THEN (abs(u - CAST(n1 AS DOUBLE) * n2 / 2.0) - 0.5) / sd END AS z
  FROM sigma
),
asym AS (
  SELECT *, z / sqrt(2.0) AS x FROM zs
),
pvals AS (
  SELECT population, n1, n2, u, t, z,
    CASE WHEN u IS NULL THEN NULL
         WHEN z IS NULL OR z <= 0 THEN 1.0
         WHEN x < 2 THEN least(1.0, 1 - 2 / sqrt(pi()) * x * exp(-x * x) * list_reduce(
              list_concat([1.0::DOUBLE], range(40, 0, -1)::DOUBLE[]), lambda s, k: 1 + s * 2 * x * x / (2 * k + 1)))
         ELSE least(1.0, exp(-x * x) / (sqrt(pi()) * list_reduce(
              list_concat([x], range(60, 0, -1)::DOUBLE[]), lambda f, k: x + (k / 2) / f)))
    END AS p
  FROM asym
),
arm_vals AS (
  SELECT population, response, percentage AS v,
         row_number() OVER (PARTITION BY population, response ORDER BY percentage) - 1 AS pos,
         count(*) OVER (PARTITION BY population, response) AS n
  FROM obs WHERE percentage IS NOT NULL
),
medians AS (
  SELECT population, response,
         (max(v) FILTER (WHERE pos = (n - 1) // 2) + max(v) FILTER (WHERE pos = n // 2)) / 2.0 AS median
  FROM arm_vals GROUP BY population, response
)
"""

ARM_SIZES = f"""WITH {_MASTER}, {_RANKS}
SELECT population, n1 AS n_responders, n2 AS n_non_responders FROM sizes ORDER BY {_POP_ORDER}
"""

ARM_MEDIANS = f"""WITH {_MASTER}, {_RANKS}
SELECT z.population,
       (SELECT median FROM medians m WHERE m.population = z.population AND m.response = 'yes')
         AS median_responder_pct,
       (SELECT median FROM medians m WHERE m.population = z.population AND m.response = 'no')
         AS median_non_responder_pct
FROM sizes z ORDER BY {_POP_ORDER.replace('population', 'z.population')}
"""

MWU_STATISTIC = f"""WITH {_MASTER}, {_RANKS}
SELECT population, u AS u_statistic, t AS ties_t FROM mwu ORDER BY {_POP_ORDER}
"""

MWU_P_ASYMPTOTIC = f"""WITH {_MASTER}, {_RANKS}
SELECT population, z, p AS p_value FROM pvals ORDER BY {_POP_ORDER}
"""


def _box(master: str, by_project: bool) -> str:
    g = "project, " if by_project else ""
    filt = "AND project IS NOT NULL" if by_project else ""
    return f"""WITH {master},
obs AS (SELECT * FROM responders WHERE population IN ({_POP_LIST}) AND percentage IS NOT NULL {filt}),
arm_vals AS (
  SELECT {g} population, response, percentage AS v,
         row_number() OVER (PARTITION BY {g} population, response ORDER BY percentage) - 1 AS pos,
         count(*) OVER (PARTITION BY {g} population, response) AS n
  FROM obs
),
q AS (
  SELECT {g} population, response, n,
         max(v) FILTER (WHERE pos = floor(0.25 * (n - 1))) AS q1_lo, max(v) FILTER (WHERE pos = ceil(0.25 * (n - 1))) AS q1_hi,
         0.25 * (n - 1) - floor(0.25 * (n - 1)) AS q1_t,
         max(v) FILTER (WHERE pos = floor(0.5 * (n - 1))) AS q2_lo, max(v) FILTER (WHERE pos = ceil(0.5 * (n - 1))) AS q2_hi,
         0.5 * (n - 1) - floor(0.5 * (n - 1)) AS q2_t,
         max(v) FILTER (WHERE pos = floor(0.75 * (n - 1))) AS q3_lo, max(v) FILTER (WHERE pos = ceil(0.75 * (n - 1))) AS q3_hi,
         0.75 * (n - 1) - floor(0.75 * (n - 1)) AS q3_t
  FROM arm_vals GROUP BY {g} population, response, n
),
quart AS (
  SELECT {g} population, response, n,
         CASE WHEN q1_t = 0 THEN q1_lo ELSE q1_lo + (q1_hi - q1_lo) * q1_t END AS q1,
         CASE WHEN q2_t = 0 THEN q2_lo ELSE q2_lo + (q2_hi - q2_lo) * q2_t END AS median,
         CASE WHEN q3_t = 0 THEN q3_lo ELSE q3_lo + (q3_hi - q3_lo) * q3_t END AS q3
  FROM q
),
box AS (
  SELECT q.*,
         least(q.q1, (SELECT min(o.v) FROM arm_vals o WHERE {'o.project = q.project AND' if by_project else ''}
                      o.population = q.population AND o.response = q.response
                      AND o.v >= q.q1 - 1.5 * (q.q3 - q.q1))) AS whisker_low,
         greatest(q.q3, (SELECT max(o.v) FROM arm_vals o WHERE {'o.project = q.project AND' if by_project else ''}
                         o.population = q.population AND o.response = q.response
                         AND o.v <= q.q3 + 1.5 * (q.q3 - q.q1))) AS whisker_high
  FROM quart q
)
"""


BOX_STATS = _box(_MASTER, False) + "SELECT population, response, n, q1, median, q3, whisker_low, whisker_high FROM box"
BOX_STATS_BY_PROJECT = _box(_MASTER, True) + (
    "SELECT project, population, response, n, q1, median, q3, whisker_low, whisker_high FROM box")
BOX_OUTLIERS = _box(_MASTER, False) + """
SELECT o.population, o.response, o.sample, o.percentage FROM obs o JOIN box b USING (population, response)
WHERE o.percentage < b.whisker_low OR o.percentage > b.whisker_high
"""

COHORT_SIZES_BY_PROJECT = f"""WITH {_MASTER},
cohort_samples AS (SELECT DISTINCT sample, subject, project, response FROM cohort)
SELECT project, count(*) AS n_samples, count(DISTINCT subject) AS n_subjects,
       count(*) FILTER (WHERE response = 'yes') AS n_responder_samples,
       count(*) FILTER (WHERE response = 'no') AS n_non_responder_samples
FROM cohort_samples WHERE project IS NOT NULL GROUP BY project ORDER BY project
"""

SHARE_CHANGE_FROM_BASELINE = f"""WITH {_MASTER},
per_time AS (
  SELECT subject, population, time_from_treatment_start, avg(percentage) AS pct, any_value(response) AS response
  FROM cohort WHERE percentage IS NOT NULL AND time_from_treatment_start IS NOT NULL
  GROUP BY subject, population, time_from_treatment_start
)
SELECT l.subject, l.population, l.time_from_treatment_start, l.response, b.pct AS baseline_pct, l.pct,
       l.pct - b.pct AS change
FROM per_time l JOIN per_time b ON l.subject = b.subject AND l.population = b.population
WHERE b.time_from_treatment_start = 0 AND l.time_from_treatment_start <> 0
"""

SHARE_SUMMARY_BY_TIMEPOINT = f"""WITH {_MASTER},
obs AS (
  SELECT time_from_treatment_start, population, response, percentage FROM responders
  WHERE population IN ({_POP_LIST}) AND percentage IS NOT NULL AND time_from_treatment_start IS NOT NULL
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY time_from_treatment_start, population, response
                               ORDER BY percentage) - 1 AS pos,
         count(*) OVER (PARTITION BY time_from_treatment_start, population, response) AS cnt
  FROM obs
)
SELECT time_from_treatment_start, population, response, count(*) AS n, avg(percentage) AS mean_pct,
       stddev_samp(percentage) AS sd_pct, min(percentage) AS min_pct,
       (max(percentage) FILTER (WHERE pos = (cnt - 1) // 2) + max(percentage) FILTER (WHERE pos = cnt // 2)) / 2.0
         AS median_pct,
       max(percentage) AS max_pct
FROM ordered GROUP BY time_from_treatment_start, population, response
"""

ANALYSIS_OUTPUTS = _box(_MASTER, False) + f"""
SELECT 'frequency_table' AS output_name, (SELECT count(*) FROM shares) AS n_rows
UNION ALL SELECT 'responder_stats', (SELECT count(*) FROM (
  SELECT population FROM responders WHERE population IN ({_POP_LIST}) GROUP BY population
  HAVING count(*) FILTER (WHERE response = 'yes') > 0 AND count(*) FILTER (WHERE response = 'no') > 0))
UNION ALL SELECT 'box_stats', (SELECT count(*) FROM box)
UNION ALL SELECT 'box_outliers', (SELECT count(*) FROM obs o JOIN box b USING (population, response)
  WHERE o.percentage < b.whisker_low OR o.percentage > b.whisker_high)
UNION ALL SELECT 'subset_summary', (SELECT 1 + count(DISTINCT project) FILTER (WHERE project IS NOT NULL)
  FROM baseline_samples)
  + (SELECT count(DISTINCT response) + count(DISTINCT sex) FROM baseline_subjects)
"""

def _comparison(groups: tuple[str, ...], source: str, extra_filter: str = "") -> str:
    """CTEs of the full responder comparison per (groups, population) over ``source`` rows.

    The exact p-value counts arrangements with the polynomial
    prod_{i<=m} (1 - q^(M+i)) / (1 - q^i), unrolled for m <= 8: dividing by
    (1 - q^i) is a running sum with stride i, multiplying by (1 - q^(M+i)) a
    shifted subtraction. Counts are exact 128-bit integers.
    """
    keys = ", ".join((*groups, "population"))
    on = " AND ".join(f"m.{k} = z.{k}" for k in (*groups, "population"))
    steps = []
    prev = "e0"
    for i in range(1, 9):
        steps.append(f"""
d{i} AS (
  SELECT {keys}, m, big, k, x,
         CASE WHEN m >= {i} THEN sum(c) OVER (PARTITION BY {keys}, x % {i} ORDER BY x
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) ELSE c END AS c
  FROM {prev}
),
e{i} AS (
  SELECT {keys}, m, big, k, x,
         CASE WHEN m >= {i} THEN c - coalesce(lag(c, big + {i}) OVER (PARTITION BY {keys} ORDER BY x), 0)
              ELSE c END AS c
  FROM d{i}
)""")
        prev = f"e{i}"
    return f"""
obs AS (
  SELECT {keys}, response, percentage FROM {source}
  WHERE population IN ({_POP_LIST}) AND response IN ('yes', 'no') {extra_filter}
),
sizes AS (
  SELECT {keys}, count(*) FILTER (WHERE response = 'yes') AS n1, count(*) FILTER (WHERE response = 'no') AS n2,
         count(*) FILTER (WHERE percentage IS NULL) AS n_null
  FROM obs GROUP BY {keys} HAVING n1 > 0 AND n2 > 0
),
vals AS (
  SELECT {keys}, percentage AS v, count(*) FILTER (WHERE response = 'yes') AS a,
         count(*) FILTER (WHERE response = 'no') AS b
  FROM obs WHERE percentage IS NOT NULL GROUP BY {keys}, percentage
),
ranked AS (
  SELECT *, coalesce(sum(b) OVER (PARTITION BY {keys} ORDER BY v
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS b_before FROM vals
),
sums AS (
  SELECT {keys}, sum(CAST(a AS HUGEINT) * (2 * CAST(b_before AS HUGEINT) + b)) AS u2,
         sum(CAST(a + b AS HUGEINT) * (a + b) * (a + b) - (a + b)) AS t
  FROM ranked GROUP BY {keys}
),
arm_vals AS (
  SELECT {keys}, response, percentage AS v,
         row_number() OVER (PARTITION BY {keys}, response ORDER BY percentage) - 1 AS pos,
         count(*) OVER (PARTITION BY {keys}, response) AS n
  FROM obs WHERE percentage IS NOT NULL
),
medians AS (
  SELECT {keys}, response,
         (max(v) FILTER (WHERE pos = (n - 1) // 2) + max(v) FILTER (WHERE pos = n // 2)) / 2.0 AS median
  FROM arm_vals GROUP BY {keys}, response
),
mwu AS (
  SELECT z.*,
         CASE WHEN z.n_null = 0 THEN CAST(s.u2 AS DOUBLE) / 2 END AS u,
         CASE WHEN z.n_null = 0 THEN s.t END AS t,
         (SELECT median FROM medians m WHERE {on} AND m.response = 'yes') AS med_yes,
         (SELECT median FROM medians m WHERE {on} AND m.response = 'no') AS med_no
  FROM sizes z LEFT JOIN sums s USING ({keys})
),
asym AS (
  SELECT *, CASE WHEN u IS NOT NULL AND sd > 0 THEN (abs(u - CAST(n1 AS DOUBLE) * n2 / 2.0) - 0.5) / sd END / sqrt(2.0)
            AS x
  FROM (SELECT *, sqrt(CAST(n1 AS DOUBLE) * n2 / 12.0
                  * ((n1 + n2) + 1 - CAST(t AS DOUBLE) / ((n1 + n2) * (n1 + n2 - 1.0)))) AS sd FROM mwu)
),
pvals AS (
  SELECT *,
    CASE WHEN u IS NULL THEN NULL
         WHEN x IS NULL OR x <= 0 THEN 1.0
         WHEN x < 2 THEN least(1.0, 1 - 2 / sqrt(pi()) * x * exp(-x * x) * list_reduce(
              list_concat([1.0::DOUBLE], range(40, 0, -1)::DOUBLE[]), lambda s, k: 1 + s * 2 * x * x / (2 * k + 1)))
         ELSE least(1.0, exp(-x * x) / (sqrt(pi()) * list_reduce(
              list_concat([x], range(60, 0, -1)::DOUBLE[]), lambda f, k: x + (k / 2) / f)))
    END AS p_asym
  FROM asym
),
elig AS (
  SELECT {keys}, n1, n2, u, least(n1, n2) AS m, greatest(n1, n2) AS big,
         CAST(floor(least(u, n1 * n2 - u)) AS BIGINT) AS k
  FROM pvals WHERE u IS NOT NULL AND least(n1, n2) <= 8 AND t = 0
),
e0 AS (
  SELECT {keys}, m, big, k, x, CASE WHEN x = 0 THEN CAST(1 AS HUGEINT) ELSE CAST(0 AS HUGEINT) END AS c
  FROM (SELECT *, unnest(range(0, m * big + 1)) AS x FROM elig)
),{",".join(steps)},
exact_p AS (
  SELECT {keys}, least(1.0, 2 * CAST(sum(c) FILTER (WHERE x <= k) AS DOUBLE) / CAST(sum(c) AS DOUBLE)) AS p_exact
  FROM e8 GROUP BY {keys}
),
final AS (
  SELECT p.*, e.p_exact, CASE WHEN e.p_exact IS NOT NULL THEN e.p_exact ELSE p.p_asym END AS pv
  FROM pvals p LEFT JOIN exact_p e USING ({keys})
),
stats AS (
  SELECT {keys}, n1 AS n_responders, n2 AS n_non_responders,
         round_even(med_yes * 1000, 0) / 1000 AS median_responder_pct,
         round_even(med_no * 1000, 0) / 1000 AS median_non_responder_pct,
         round_even(u * 10, 0) / 10 AS u_statistic,
         round_even(pv * 10000, 0) / 10000 AS p_value,
         coalesce(pv < 0.05, false) AS significant
  FROM final
)
"""


_STATS_COLS = ("n_responders, n_non_responders, median_responder_pct, median_non_responder_pct, u_statistic, "
               "p_value, significant")


def _stats_sql(master: str, groups: tuple[str, ...] = (), source: str = "responders", extra_filter: str = "",
               pre: str = "") -> str:
    lead = "".join(f"{g}, " for g in groups)
    return f"""WITH {master}, {pre}{_comparison(groups, source, extra_filter)}
SELECT {lead}population, {_STATS_COLS} FROM stats ORDER BY {lead}{_POP_ORDER}
"""


RESPONDER_STATS = _stats_sql(_MASTER)
ROUND_AND_FLAG = f"""WITH {_MASTER}, {_comparison((), "responders")}
SELECT population, median_responder_pct, median_non_responder_pct, u_statistic, p_value, significant
FROM stats ORDER BY {_POP_ORDER}
"""
SIGNIFICANT_POPULATIONS = f"""WITH {_MASTER}, {_comparison((), "responders")}
SELECT population, CAST({_POP_ORDER} AS INTEGER) AS position FROM stats WHERE significant ORDER BY position
"""
RESPONDER_STATS_BY_PROJECT = _stats_sql(_MASTER, ("project",), extra_filter="AND project IS NOT NULL")
RESPONDER_STATS_BY_TIMEPOINT = _stats_sql(_MASTER, ("time_from_treatment_start",),
                                          extra_filter="AND time_from_treatment_start IS NOT NULL")
MWU_P_EXACT = f"""WITH {_MASTER}, {_comparison(("project",), "responders", "AND project IS NOT NULL")}
SELECT project, population, n1 AS n_responders, n2 AS n_non_responders, u AS u_statistic, p_exact AS p_value
FROM final WHERE p_exact IS NOT NULL
"""
MWU_EXACT_DISTRIBUTION = f"""WITH {_MASTER}, {_comparison(("project",), "responders", "AND project IS NOT NULL")}
SELECT project, population, x AS u, CAST(c AS DECIMAL(38, 0)) AS n_splits,
       CAST(c AS DOUBLE) / CAST(sum(c) OVER (PARTITION BY project, population) AS DOUBLE) AS probability
FROM e8
"""
EXPORT_CSV = f"""WITH {_MASTER}, {_comparison((), "responders")}
SELECT population, {_STATS_COLS.replace("significant", '"significant_p<0.05"').replace(
    'p_value, "significant_p<0.05"', 'p_value, significant AS "significant_p<0.05"')}
FROM stats
"""

RESPONDER_CHANGE_STATS = _stats_sql(_MASTER, ("time_from_treatment_start",), source="changes", pre=f"""
per_time AS (
  SELECT subject, population, time_from_treatment_start, avg(percentage) AS pct, any_value(response) AS response
  FROM responders WHERE percentage IS NOT NULL AND time_from_treatment_start IS NOT NULL
  GROUP BY subject, population, time_from_treatment_start
),
changes AS (
  SELECT l.subject, l.population, l.time_from_treatment_start, l.response, l.pct - b.pct AS percentage
  FROM per_time l JOIN per_time b ON l.subject = b.subject AND l.population = b.population
  WHERE b.time_from_treatment_start = 0 AND l.time_from_treatment_start <> 0
),""")
RESPONDER_STATS_SUBJECT_LEVEL = _stats_sql(_MASTER, source="subject_obs", pre=f"""
subject_obs AS (
  SELECT subject, population, avg(percentage) AS percentage, any_value(response) AS response FROM responders
  WHERE percentage IS NOT NULL AND population IN ({_POP_LIST}) GROUP BY subject, population
),""")

EFFECT_ACROSS_PROJECTS = f"""WITH {_MASTER},
obs AS (
  SELECT subject, population, project, response, avg(percentage) AS x FROM responders
  WHERE percentage IS NOT NULL AND project IS NOT NULL AND population IN ({_POP_LIST}) GROUP BY ALL
),
arms AS (SELECT *, avg(x) OVER (PARTITION BY population, project, response) AS mean FROM obs),
projects AS (
  SELECT population, project, count(*) FILTER (WHERE response = 'yes') AS n1, count(*) FILTER (WHERE response = 'no') AS n2,
         avg(x) FILTER (WHERE response = 'yes') - avg(x) FILTER (WHERE response = 'no') AS d, sum((x - mean) ** 2) AS within
  FROM arms GROUP BY population, project HAVING n1 > 0 AND n2 > 0
),
noise AS (
  SELECT population, count(*) AS k, sum(n1 + n2) AS n,
         CASE WHEN sum(n1 + n2) > 2 * count(*) AND sum(within) > 0 THEN sum(within) / (sum(n1 + n2) - 2 * count(*)) END AS r
  FROM projects GROUP BY population
),
weighed AS (SELECT *, r * (1.0::DOUBLE / n1 + 1.0::DOUBLE / n2) AS v, 1 / v AS w FROM projects JOIN noise USING (population)),
fixed AS (SELECT *, sum(w * d) OVER p / sum(w) OVER p AS m, sum(w) OVER p AS sw, sum(w * w) OVER p AS sw2 FROM weighed
          WINDOW p AS (PARTITION BY population)),
spread AS (
  SELECT population, CASE WHEN any_value(r) IS NULL THEN NULL WHEN any_value(k) = 1 THEN 0
         ELSE greatest(0, (sum(w * (d - m) ** 2) - any_value(k) + 1) / (any_value(sw) - any_value(sw2) / any_value(sw))) END AS t
  FROM fixed GROUP BY population
),
pooled AS (
  SELECT population, any_value(k) AS n_projects, any_value(n)::BIGINT AS n_subjects, sum(d / (v + t)) / sum(1 / (v + t)) AS diff_pct,
         1.959964::DOUBLE / sqrt(sum(1 / (v + t))) AS half, sqrt(any_value(t)) AS between_sd
  FROM weighed JOIN spread USING (population) GROUP BY population
)
SELECT population, n_projects, n_subjects, diff_pct, diff_pct - half AS ci_low, diff_pct + half AS ci_high, between_sd
FROM pooled ORDER BY {_POP_ORDER}
"""

# All differences between a responder and a non-responder, sorted: fine for small tables only.
RESPONDER_EFFECT_SIZES = f"""WITH {_MASTER},
obs AS (SELECT population, response, percentage FROM responders
        WHERE percentage IS NOT NULL AND population IN ({_POP_LIST})),
sizes AS (
  SELECT population, count(*) FILTER (WHERE response = 'yes') AS n1, count(*) FILTER (WHERE response = 'no') AS n2
  FROM obs GROUP BY population HAVING n1 > 0 AND n2 > 0
),
bounds AS (
  SELECT *, n1 * n2 AS n, greatest(1, CAST(floor(n1 * n2 / 2.0::DOUBLE - 1.959964::DOUBLE
                                   * sqrt(n1 * n2 * (n1 + n2 + 1) / 12.0::DOUBLE)) AS BIGINT)) AS k FROM sizes
),
diffs AS (
  SELECT x.population, x.percentage - y.percentage AS d,
         row_number() OVER (PARTITION BY x.population ORDER BY x.percentage - y.percentage) AS i
  FROM obs x JOIN obs y ON x.population = y.population AND x.response = 'yes' AND y.response = 'no'
)
SELECT population, any_value(n1) AS n_responders, any_value(n2) AS n_non_responders,
       (max(d) FILTER (WHERE i = (n + 1) // 2) + max(d) FILTER (WHERE i = n // 2 + 1)) / 2 AS shift_pct,
       max(d) FILTER (WHERE i = k) AS ci_low, max(d) FILTER (WHERE i = n + 1 - k) AS ci_high,
       (count(*) FILTER (WHERE d > 0) + count(*) FILTER (WHERE d = 0) / 2) / CAST(count(*) AS DOUBLE) AS superiority
FROM diffs JOIN bounds USING (population) GROUP BY population ORDER BY {_POP_ORDER}
"""

# Newest update per subject; a time carrying several distinct rows is a conflict.
_SUBJECT_MERGE = """
upd AS (SELECT DISTINCT subject_id, project, condition, age, sex, treatment, response, updated_at FROM subject_updates),
newest AS (SELECT subject_id, max(updated_at) AS updated_at FROM upd GROUP BY subject_id),
at_newest AS (SELECT u.* FROM upd u JOIN newest n USING (subject_id, updated_at)),
versions AS (SELECT subject_id, updated_at, count(*) AS n_versions FROM at_newest GROUP BY 1, 2),
winners AS (
  SELECT a.subject_id, a.project, a.condition, a.age, a.sex, a.treatment, a.response
  FROM at_newest a JOIN versions v USING (subject_id) WHERE v.n_versions = 1
),
merged_subjects AS (
  SELECT * FROM trial_subjects s WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.subject_id = s.subject_id)
  UNION ALL SELECT * FROM winners
)
"""

_COUNT_MERGE = """
feed AS (SELECT DISTINCT sample_id, population, count, reported_at, received_at FROM count_feed),
usable AS (
  SELECT * FROM feed f WHERE count IS NOT NULL
  AND EXISTS (SELECT 1 FROM trial_samples s WHERE s.sample_id = f.sample_id)
),
latest AS (SELECT sample_id, population, max(reported_at) AS reported_at FROM usable GROUP BY 1, 2),
at_latest AS (
  SELECT u.sample_id, u.population, u.reported_at, count(DISTINCT u.count) AS n_counts, min(u.count) AS count
  FROM usable u JOIN latest l USING (sample_id, population, reported_at) GROUP BY 1, 2, 3
),
count_winners AS (SELECT sample_id, population, count FROM at_latest WHERE n_counts = 1),
merged_counts AS (
  SELECT sample_id, population, count FROM trial_counts c
  WHERE NOT EXISTS (SELECT 1 FROM count_winners w WHERE w.sample_id = c.sample_id AND w.population = c.population)
  UNION ALL SELECT * FROM count_winners
)
"""

MERGE_SUBJECT_UPDATES = f"WITH {_SUBJECT_MERGE} SELECT * FROM merged_subjects"

# The state at each update time, then spans of equal states; a conflicting time shows the stored row.
SUBJECT_HISTORY = """WITH
upd AS (SELECT DISTINCT subject_id, project, condition, age, sex, treatment, response, updated_at FROM subject_updates),
times AS (SELECT subject_id, updated_at, count(*) AS n FROM upd GROUP BY 1, 2),
stored AS (
  SELECT subject_id, min({'p': project, 'c': condition, 'a': age, 's': sex, 't': treatment, 'r': response}) AS v
  FROM trial_subjects GROUP BY 1
),
states AS (
  SELECT subject_id, CAST(NULL AS TIMESTAMPTZ) AS valid_from, v FROM stored
  UNION ALL
  SELECT subject_id, updated_at, {'p': project, 'c': condition, 'a': age, 's': sex, 't': treatment, 'r': response}
  FROM upd JOIN times USING (subject_id, updated_at) WHERE n = 1
  UNION ALL SELECT t.subject_id, t.updated_at, v FROM times t LEFT JOIN stored USING (subject_id) WHERE n > 1
),
starts AS (
  SELECT *, row_number() OVER w AS i, lag(v) OVER w AS was FROM states
  WINDOW w AS (PARTITION BY subject_id ORDER BY valid_from NULLS FIRST)
),
changes AS (SELECT * FROM starts WHERE CASE WHEN i = 1 THEN v IS NOT NULL ELSE v IS DISTINCT FROM was END),
spans AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY subject_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM changes
)
SELECT subject_id, valid_from AT TIME ZONE 'UTC' AS valid_from, valid_to AT TIME ZONE 'UTC' AS valid_to,
       v.p AS project, v.c AS condition, v.a AS age, v.s AS sex, v.t AS treatment, v.r AS response
FROM spans WHERE v IS NOT NULL
"""

SUBJECT_UPDATE_CONFLICTS = f"""WITH {_SUBJECT_MERGE}
SELECT v.subject_id, v.updated_at AT TIME ZONE 'UTC' AS updated_at, v.n_versions,
       EXISTS (SELECT 1 FROM trial_subjects s WHERE s.subject_id = v.subject_id) AS in_store
FROM versions v WHERE v.n_versions > 1
"""

MERGE_COUNT_FEED = f"WITH {_COUNT_MERGE} SELECT * FROM merged_counts"

COUNT_FEED_REJECTS = f"""WITH {_COUNT_MERGE}
SELECT sample_id, population, count, reported_at AT TIME ZONE 'UTC' AS reported_at,
       received_at AT TIME ZONE 'UTC' AS received_at, reason FROM (
  SELECT sample_id, population, count, reported_at, received_at, 'null_count' AS reason FROM feed
  WHERE count IS NULL
  UNION ALL
  SELECT sample_id, population, count, reported_at, received_at, 'unknown_sample' FROM feed f
  WHERE NOT EXISTS (SELECT 1 FROM trial_samples s WHERE s.sample_id = f.sample_id)
  UNION ALL
  SELECT u.sample_id, u.population, u.count, u.reported_at, u.received_at, 'same_time_conflict'
  FROM usable u JOIN at_latest a USING (sample_id, population, reported_at) WHERE a.n_counts > 1
)
"""

SUBSET_SUMMARY_CURRENT = _summary(
    _SUBJECT_MERGE + "," + _COUNT_MERGE + "," + _master_cte("merged_subjects", "merged_counts"))

RESPONDER_STATS_CURRENT = _stats_sql(
    _SUBJECT_MERGE + "," + _COUNT_MERGE + "," + _master_cte("merged_subjects", "merged_counts"))
STREAM_RESPONDER_STATS = RESPONDER_STATS_CURRENT

STREAM_COUNT_FEED = MERGE_COUNT_FEED
STREAM_FREQUENCIES = f"""WITH {_COUNT_MERGE}, {_master_cte("trial_subjects", "merged_counts")}
SELECT sample, total_count, population, count, percentage FROM shares
"""
STREAM_LOAD_ROWS = LOAD_WITH_QUARANTINE
INCREMENTAL_LOAD = LOAD_COUNTS

# Query name -> reference SQL.
BY_QUERY = {
    "csv_ingest": CSV_INGEST,
    "duplicate_keys": DUPLICATE_KEYS,
    "null_violations": NULL_VIOLATIONS,
    "invalid_fields": INVALID_FIELDS,
    "orphan_keys": ORPHAN_KEYS,
    "validate_store": VALIDATE_STORE,
    "conflicting_subject_rows": CONFLICTING_SUBJECT_ROWS,
    "zero_total_samples": ZERO_TOTAL_SAMPLES,
    "category_profile": CATEGORY_PROFILE,
    "scan_tables": SCAN_TABLES,
    "master_join": MASTER_JOIN,
    "sample_totals": SAMPLE_TOTALS,
    "relative_frequency": RELATIVE_FREQUENCY,
    "frequency_table": FREQUENCY_TABLE,
    "population_filter": POPULATION_FILTER,
    "population_list": POPULATION_LIST,
    "distinct_samples": DISTINCT_SAMPLES,
    "dashboard_master": DASHBOARD_MASTER,
    "cohort_filter": COHORT_FILTER,
    "response_filter": RESPONSE_FILTER,
    "baseline_filter": BASELINE_FILTER,
    "baseline_samples": BASELINE_SAMPLES,
    "baseline_subjects": BASELINE_SUBJECTS,
    "samples_by_project": SAMPLES_BY_PROJECT,
    "subjects_by_response": SUBJECTS_BY_RESPONSE,
    "subjects_by_sex": SUBJECTS_BY_SEX,
    "subset_summary": SUBSET_SUMMARY,
    "subset_summary_current": SUBSET_SUMMARY_CURRENT,
    "arm_sizes": ARM_SIZES,
    "arm_medians": ARM_MEDIANS,
    "mwu_statistic": MWU_STATISTIC,
    "mwu_p_asymptotic": MWU_P_ASYMPTOTIC,
    "box_stats": BOX_STATS,
    "box_stats_by_project": BOX_STATS_BY_PROJECT,
    "box_outliers": BOX_OUTLIERS,
    "subject_history": SUBJECT_HISTORY,
    "merge_subject_updates": MERGE_SUBJECT_UPDATES,
    "subject_update_conflicts": SUBJECT_UPDATE_CONFLICTS,
    "merge_count_feed": MERGE_COUNT_FEED,
    "count_feed_rejects": COUNT_FEED_REJECTS,
    "stream_count_feed": STREAM_COUNT_FEED,
    "stream_frequencies": STREAM_FREQUENCIES,
    "stream_load_rows": STREAM_LOAD_ROWS,
    "analysis_outputs": ANALYSIS_OUTPUTS,
    "responder_stats": RESPONDER_STATS,
    "round_and_flag": ROUND_AND_FLAG,
    "significant_populations": SIGNIFICANT_POPULATIONS,
    "responder_stats_by_project": RESPONDER_STATS_BY_PROJECT,
    "responder_stats_by_timepoint": RESPONDER_STATS_BY_TIMEPOINT,
    "responder_stats_subject_level": RESPONDER_STATS_SUBJECT_LEVEL,
    "responder_stats_current": RESPONDER_STATS_CURRENT,
    "stream_responder_stats": STREAM_RESPONDER_STATS,
    "effect_across_projects": EFFECT_ACROSS_PROJECTS,
    "responder_effect_sizes": RESPONDER_EFFECT_SIZES,
    "mwu_p_exact": MWU_P_EXACT,
    "responder_change_stats": RESPONDER_CHANGE_STATS,
    "mwu_exact_distribution": MWU_EXACT_DISTRIBUTION,
    "export_csv": EXPORT_CSV,
    "share_summary_by_timepoint": SHARE_SUMMARY_BY_TIMEPOINT,
    "cohort_sizes_by_project": COHORT_SIZES_BY_PROJECT,
    "share_change_from_baseline": SHARE_CHANGE_FROM_BASELINE,
}
