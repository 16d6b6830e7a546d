"""Reference SQL (DuckDB dialect) for the education jobs.

Each constant states what one job returns, over the report tables registered
as views under their table names. Tests run them in DuckDB and compare the
results with the Spark jobs. The SQL is written for clarity, not speed.
"""

from __future__ import annotations

from ..functions.measures import MISSING_SPELLINGS, NUMBER_PATTERN, TOKEN_VALUES


def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _decode(raw: str, strict: bool) -> str:
    tokens = " ".join(f"WHEN {raw} = '{t}' THEN {v}" for t, v in TOKEN_VALUES.items())
    pattern = NUMBER_PATTERN.strip("^$")
    tail = f"error('undecodable value: ' || {raw})" if strict else "NULL"
    return (f"(CASE WHEN {raw} IS NULL OR {raw} IN ({_sql_list(MISSING_SPELLINGS)}) THEN NULL "
            f"{tokens} "
            f"WHEN regexp_full_match({raw}, '{pattern}') THEN CAST({raw} AS DOUBLE) "
            f"ELSE {tail} END)::DOUBLE")


def _kind(raw: str) -> str:
    pattern = NUMBER_PATTERN.strip("^$")
    return (f"(CASE WHEN {raw} IS NULL OR {raw} IN ({_sql_list(MISSING_SPELLINGS)}) THEN 'missing' "
            f"WHEN {raw} IN ({_sql_list(TOKEN_VALUES)}) THEN 'token' "
            f"WHEN regexp_full_match({raw}, '{pattern}') THEN 'number' "
            f"ELSE 'undecodable' END)")


def _code(col: str) -> str:
    return f"(CASE WHEN regexp_full_match({col}, '[+-]?[0-9]+') THEN TRY_CAST({col} AS BIGINT) END)"


def _recip(*factors: str) -> str:
    product = " * ".join(f"({f})" for f in factors)
    nulls = " OR ".join(f"({f}) IS NULL" for f in factors)
    return (f"(CASE WHEN {nulls} THEN NULL WHEN {product} = 0 THEN 'inf'::DOUBLE "
            f"ELSE 1.0 / ({product}) END)")


SCHOOL_SLICES_SQL = f"""
enr_slice AS (
  SELECT school_year, {_code('building_code')} AS building_code,
         building_official_name AS building_name, {_code('district_code')} AS district_code,
         pct_enrolled_ihe_6m AS raw, source_file, line_no
  FROM enrollment_report
  WHERE district_official_name IS DISTINCT FROM 'All Districts'
    AND {_code('building_code')} IS DISTINCT FROM 0
    AND {_code('district_code')} IS DISTINCT FROM 0
    AND ihe_type = 'All' AND subgroup = 'All Students' AND gender = 'All Students'
),
sci_slice AS (
  SELECT school_year, {_code('building_code')} AS building_code, building_name,
         {_code('district_code')} AS district_code, percent_met AS raw, source_file, line_no
  FROM assessment_report
  WHERE test_type = 'M-STEP' AND {_code('building_code')} IS DISTINCT FROM 0
    AND report_category = 'All Students' AND subject = 'Science'
),
soc_slice AS (
  SELECT school_year, {_code('building_code')} AS building_code, building_name,
         {_code('district_code')} AS district_code, percent_met AS raw, source_file, line_no
  FROM assessment_report
  WHERE test_type = 'M-STEP' AND {_code('building_code')} IS DISTINCT FROM 0
    AND report_category = 'All Students' AND subject = 'Social Studies'
),
eff_slice AS (
  SELECT school_year, {_code('building_code')} AS building_code, building_name,
         {_code('district_code')} AS district_code, percentage AS raw, source_file, line_no
  FROM effectiveness_report
  WHERE {_code('building_code')} IS DISTINCT FROM 0
    AND effectiveness_category = 'HighlyEffective'
),
enr1 AS (SELECT * FROM enr_slice QUALIFY row_number() OVER
         (PARTITION BY school_year, building_code ORDER BY source_file, line_no) = 1),
sci1 AS (SELECT * FROM sci_slice QUALIFY row_number() OVER
         (PARTITION BY school_year, building_code ORDER BY source_file, line_no) = 1),
soc1 AS (SELECT * FROM soc_slice QUALIFY row_number() OVER
         (PARTITION BY school_year, building_code ORDER BY source_file, line_no) = 1),
eff1 AS (SELECT * FROM eff_slice QUALIFY row_number() OVER
         (PARTITION BY school_year, building_code ORDER BY source_file, line_no) = 1)
"""

SCHOOL_MEASURE_JOIN_SQL = f"""
WITH {SCHOOL_SLICES_SQL},
subj AS (
  SELECT coalesce(a.school_year, b.school_year) AS school_year,
         coalesce(a.building_code, b.building_code) AS building_code,
         coalesce(a.building_name, b.building_name) AS building_name,
         coalesce(a.district_code, b.district_code) AS district_code,
         a.raw AS sci_raw, b.raw AS soc_raw
  FROM sci1 a FULL OUTER JOIN soc1 b
    ON a.school_year = b.school_year
   AND a.building_code IS NOT DISTINCT FROM b.building_code
   AND a.building_name IS NOT DISTINCT FROM b.building_name
   AND a.district_code IS NOT DISTINCT FROM b.district_code
),
se AS (
  SELECT coalesce(s.school_year, e.school_year) AS school_year,
         coalesce(s.building_code, e.building_code) AS building_code,
         coalesce(s.building_name, e.building_name) AS building_name,
         coalesce(s.district_code, e.district_code) AS district_code,
         s.sci_raw, s.soc_raw, e.raw AS enr_raw
  FROM subj s FULL OUTER JOIN enr1 e
    ON s.school_year = e.school_year
   AND s.building_code IS NOT DISTINCT FROM e.building_code
   AND s.building_name IS NOT DISTINCT FROM e.building_name
),
joined AS (
  SELECT se.*, f.raw AS eff_raw
  FROM se LEFT JOIN eff1 f
    ON se.school_year = f.school_year
   AND se.building_code IS NOT DISTINCT FROM f.building_code
   AND se.district_code IS NOT DISTINCT FROM f.district_code
   AND se.building_name IS NOT DISTINCT FROM f.building_name
)
SELECT school_year, building_code AS school_code, building_name AS school_name, district_code,
       {_decode('enr_raw', True)} AS enrolled,
       {_decode('sci_raw', True)} AS percent_met_sci,
       {_decode('soc_raw', True)} AS percent_met_soc,
       {_decode('eff_raw', True)} AS percentage_highly_effective
FROM joined
"""

_SCORE_TAIL = """
means AS (
  SELECT school_year, count(*) AS joined_rows, avg(enrolled) AS mean_enrolled,
         avg(percent_met_sci) AS mean_sci, avg(percent_met_soc) AS mean_soc
  FROM rows GROUP BY school_year
),
imputed AS (
  SELECT r.*, m.mean_sci, m.mean_soc,
         CASE WHEN r.enrolled = 0.05::DOUBLE THEN m.mean_enrolled ELSE r.enrolled END AS total_enrolled
  FROM rows r JOIN means m USING (school_year)
),
scored AS (
  SELECT *, CASE WHEN percent_met_sci IS NULL OR percent_met_soc IS NULL
                 THEN {fallback} ELSE {primary} END AS amalgam_education_score
  FROM imputed
)
"""

SCHOOL_SCORES_SQL = f"""
WITH rows AS ({SCHOOL_MEASURE_JOIN_SQL}),
{_SCORE_TAIL.format(
    fallback=_recip('total_enrolled', 'percentage_highly_effective', 'mean_sci', 'mean_soc'),
    primary=_recip('total_enrolled', 'percentage_highly_effective', 'percent_met_sci', 'percent_met_soc'))}
SELECT school_year, school_code, school_name, percent_met_sci, percent_met_soc, total_enrolled,
       district_code, percentage_highly_effective, amalgam_education_score,
       ln(amalgam_education_score) AS log_correct_education_score
FROM scored WHERE amalgam_education_score IS NOT NULL
"""

DISTRICT_SLICES_SQL = f"""
d_atrisk AS (SELECT school_year, {_code('district_code')} AS district_code,
                    college_not_ready AS raw FROM atrisk_report),
d_enr AS (SELECT school_year, {_code('district_code')} AS district_code, pct_enrolled_ihe_6m AS raw
          FROM enrollment_report
          WHERE building_official_name = 'All Buildings' AND ihe_type = 'All'
            AND subgroup = 'All Students' AND gender = 'All Students'
            AND {_code('district_code')} IS DISTINCT FROM 0),
d_sci AS (SELECT school_year, {_code('district_code')} AS district_code, percent_met AS raw
          FROM assessment_report
          WHERE test_type = 'M-STEP' AND building_name = 'All Buildings'
            AND report_category = 'All Students' AND subject = 'Science'
            AND {_code('district_code')} IS DISTINCT FROM 0),
d_soc AS (SELECT school_year, {_code('district_code')} AS district_code, percent_met AS raw
          FROM assessment_report
          WHERE test_type = 'M-STEP' AND building_name = 'All Buildings'
            AND report_category = 'All Students' AND subject = 'Social Studies'
            AND {_code('district_code')} IS DISTINCT FROM 0)
"""

DISTRICT_MEASURE_ROWS_SQL = f"""
WITH {DISTRICT_SLICES_SQL},
ss AS (
  SELECT coalesce(a.school_year, b.school_year) AS school_year,
         coalesce(a.district_code, b.district_code) AS district_code,
         a.raw AS sci_raw, b.raw AS soc_raw
  FROM d_sci a FULL OUTER JOIN d_soc b
    ON a.school_year = b.school_year AND a.district_code IS NOT DISTINCT FROM b.district_code
),
sse AS (
  SELECT coalesce(s.school_year, e.school_year) AS school_year,
         coalesce(s.district_code, e.district_code) AS district_code,
         s.sci_raw, s.soc_raw, e.raw AS enr_raw
  FROM ss s FULL OUTER JOIN d_enr e
    ON s.school_year = e.school_year AND s.district_code IS NOT DISTINCT FROM e.district_code
),
joined AS (
  SELECT a.school_year, a.district_code, a.raw AS cnr_raw, m.sci_raw, m.soc_raw, m.enr_raw
  FROM d_atrisk a LEFT JOIN sse m
    ON a.school_year = m.school_year AND a.district_code IS NOT DISTINCT FROM m.district_code
)
SELECT school_year, district_code,
       {_decode('cnr_raw', True)} AS college_not_ready,
       {_decode('enr_raw', True)} AS enrolled,
       {_decode('sci_raw', True)} AS percent_met_sci,
       {_decode('soc_raw', True)} AS percent_met_soc
FROM joined
"""

DISTRICT_SCORES_SQL = f"""
WITH rows AS ({DISTRICT_MEASURE_ROWS_SQL}),
{_SCORE_TAIL.format(
    fallback=_recip('total_enrolled', 'mean_sci', 'mean_soc'),
    primary=_recip('total_enrolled', 'percent_met_sci', 'percent_met_soc'))}
SELECT school_year, district_code, college_not_ready, percent_met_sci, percent_met_soc,
       total_enrolled, amalgam_education_score,
       ln(amalgam_education_score) AS log_correct_education_score
FROM scored WHERE amalgam_education_score IS NOT NULL
"""

REPORT_FIRST_ROWS_SQL = f"""
WITH {SCHOOL_SLICES_SQL}
SELECT 'enrollment' AS measure_set, school_year, building_code, source_file, line_no,
       building_name, district_code, raw FROM enr1
UNION ALL SELECT 'science', school_year, building_code, source_file, line_no,
       building_name, district_code, raw FROM sci1
UNION ALL SELECT 'social_studies', school_year, building_code, source_file, line_no,
       building_name, district_code, raw FROM soc1
UNION ALL SELECT 'effectiveness', school_year, building_code, source_file, line_no,
       building_name, district_code, raw FROM eff1
"""

REPORT_COLUMN_MEANS_SQL = f"""
WITH s AS ({SCHOOL_MEASURE_JOIN_SQL}), d AS ({DISTRICT_MEASURE_ROWS_SQL})
SELECT 'school' AS level, school_year, count(*) AS joined_rows, avg(enrolled) AS mean_enrolled,
       avg(percent_met_sci) AS mean_sci, avg(percent_met_soc) AS mean_soc
FROM s GROUP BY school_year
UNION ALL
SELECT 'district', school_year, count(*), avg(enrolled), avg(percent_met_sci), avg(percent_met_soc)
FROM d GROUP BY school_year
"""

DISTRICT_MEASURE_FANOUT_SQL = f"""
WITH {DISTRICT_SLICES_SQL},
keys AS (SELECT DISTINCT school_year, district_code FROM d_atrisk),
c AS (
  SELECT k.school_year, k.district_code,
    (SELECT count(*) FROM d_atrisk x WHERE x.school_year = k.school_year
       AND x.district_code IS NOT DISTINCT FROM k.district_code) AS atrisk_rows,
    (SELECT count(*) FROM d_sci x WHERE x.school_year = k.school_year
       AND x.district_code IS NOT DISTINCT FROM k.district_code) AS sci_rows,
    (SELECT count(*) FROM d_soc x WHERE x.school_year = k.school_year
       AND x.district_code IS NOT DISTINCT FROM k.district_code) AS soc_rows,
    (SELECT count(*) FROM d_enr x WHERE x.school_year = k.school_year
       AND x.district_code IS NOT DISTINCT FROM k.district_code) AS enrollment_rows
  FROM keys k
)
SELECT *, atrisk_rows * greatest(sci_rows, 1) * greatest(soc_rows, 1)
          * greatest(enrollment_rows, 1) AS joined_rows
FROM c
"""

_DECODED_CELLS = " UNION ALL ".join(
    f"""SELECT '{report}' AS report, source_file, line_no, '{measure}' AS measure,
       {measure} AS raw, {_kind(measure)} AS kind, {_decode(measure, False)} AS value,
       school_year FROM {report}"""
    for report, measure in [
        ("enrollment_report", "pct_enrolled_ihe_6m"),
        ("assessment_report", "percent_met"),
        ("effectiveness_report", "percentage"),
        ("atrisk_report", "college_not_ready"),
    ])

REPORT_MEASURES_DECODED_SQL = f"""
SELECT report, source_file, line_no, measure, raw, kind, value FROM ({_DECODED_CELLS})
"""

SUPPRESSED_TOKEN_COUNTS_SQL = f"""
SELECT report, measure, school_year, raw, kind, count(*) AS cells
FROM ({_DECODED_CELLS}) WHERE kind <> 'number'
GROUP BY report, measure, school_year, raw, kind
"""

ENROLLMENT_SENTINEL_COUNTS_SQL = f"""
WITH {SCHOOL_SLICES_SQL}, {DISTRICT_SLICES_SQL},
t AS (SELECT 'school' AS level, school_year, raw FROM enr1
      UNION ALL SELECT 'district', school_year, raw FROM d_enr)
SELECT level, school_year, count(*) AS slice_rows,
       count(*) FILTER (WHERE {_decode('raw', False)} = 0.05::DOUBLE) AS sentinel_rows,
       count(*) FILTER (WHERE {_kind('raw')} = 'missing') AS missing_rows,
       count(*) FILTER (WHERE {_decode('raw', False)} = 0.05::DOUBLE) / count(*) AS share
FROM t GROUP BY level, school_year
"""

SCHOOL_NAME_CONFLICTS_SQL = f"""
WITH n AS (
  SELECT school_year, {_code('building_code')} AS building_code, building_official_name AS name
  FROM enrollment_report WHERE {_code('building_code')} IS DISTINCT FROM 0
  UNION ALL
  SELECT school_year, {_code('building_code')}, building_name
  FROM assessment_report WHERE {_code('building_code')} IS DISTINCT FROM 0
  UNION ALL
  SELECT school_year, {_code('building_code')}, building_name
  FROM effectiveness_report WHERE {_code('building_code')} IS DISTINCT FROM 0
),
g AS (
  SELECT school_year, building_code,
         list_sort(list_distinct(list(name) FILTER (WHERE name IS NOT NULL))) AS names,
         bool_or(name IS NULL) AS has_null
  FROM n GROUP BY school_year, building_code
)
SELECT school_year, building_code,
       (len(coalesce(names, [])) + CASE WHEN has_null THEN 1 ELSE 0 END)::INTEGER AS name_count,
       coalesce(names, []) AS names, has_null
FROM g
WHERE len(coalesce(names, [])) + CASE WHEN has_null THEN 1 ELSE 0 END >= 2
"""

DISTRICT_SCORE_SUMMARY_SQL = f"""
WITH s AS ({DISTRICT_SCORES_SQL})
SELECT school_year, district_code, count(*) AS score_rows,
       count(*) FILTER (WHERE amalgam_education_score = 'inf'::DOUBLE) AS infinite_rows,
       min(log_correct_education_score) FILTER (WHERE isfinite(log_correct_education_score)) AS min_log,
       max(log_correct_education_score) FILTER (WHERE isfinite(log_correct_education_score)) AS max_log,
       avg(log_correct_education_score) FILTER (WHERE isfinite(log_correct_education_score)) AS avg_log
FROM s GROUP BY school_year, district_code
"""

TOP_SCHOOLS_STATEWIDE_SQL = f"""
WITH s AS ({SCHOOL_SCORES_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY school_year ORDER BY amalgam_education_score,
        school_code, school_name NULLS LAST, district_code NULLS LAST) AS rank_no FROM s)
SELECT school_year, rank_no::INTEGER AS rank_no, school_code, school_name, district_code,
       amalgam_education_score, log_correct_education_score
FROM r WHERE rank_no <= 10
"""

SCHOOL_SCORE_DECILES_SQL = f"""
WITH s AS ({SCHOOL_SCORES_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY school_year ORDER BY amalgam_education_score,
        school_code, school_name NULLS LAST, district_code NULLS LAST) AS rn,
        count(*) OVER (PARTITION BY school_year) AS n FROM s)
SELECT school_year, school_code, school_name, district_code, amalgam_education_score,
       (1 + floor(10 * (rn - 1) / n))::INTEGER AS decile
FROM r
"""

SCHOOL_SCORE_RANK_IN_DISTRICT_SQL = f"""
WITH s AS ({SCHOOL_SCORES_SQL})
SELECT school_year, district_code, school_code, school_name, amalgam_education_score,
       (rank() OVER (PARTITION BY school_year, district_code
                     ORDER BY amalgam_education_score))::INTEGER AS rank_in_district,
       count(*) OVER (PARTITION BY school_year, district_code) AS schools_in_district
FROM s
"""

SCHOOL_SCORE_YOY_CHANGE_SQL = f"""
WITH s AS ({SCHOOL_SCORES_SQL}),
y AS (SELECT school_code, school_year, avg(log_correct_education_score) AS log_score
      FROM s WHERE isfinite(log_correct_education_score) GROUP BY school_code, school_year),
p AS (SELECT *, (CAST(split_part(school_year, '-', 1) AS INTEGER) - 1)::VARCHAR || '-' ||
             lpad(((CAST(split_part(school_year, '-', 2) AS INTEGER) + 99) % 100)::VARCHAR, 2, '0')
             AS prev_year FROM y)
SELECT p.school_code, p.school_year, p.prev_year, p.log_score, q.log_score AS prev_log_score,
       p.log_score - q.log_score AS log_change
FROM p JOIN y q ON q.school_code IS NOT DISTINCT FROM p.school_code AND q.school_year = p.prev_year
"""

DISTRICT_COVERAGE_GAPS_SQL = f"""
WITH {DISTRICT_SLICES_SQL},
t AS (SELECT school_year, district_code, 'a' AS i FROM d_atrisk
      UNION ALL SELECT school_year, district_code, 'e' FROM d_enr
      UNION ALL SELECT school_year, district_code, 's' FROM d_sci
      UNION ALL SELECT school_year, district_code, 'o' FROM d_soc),
p AS (SELECT school_year, district_code, bool_or(i = 'a') AS in_atrisk,
             bool_or(i = 'e') AS has_enrollment, bool_or(i = 's') AS has_science,
             bool_or(i = 'o') AS has_social_studies
      FROM t GROUP BY school_year, district_code),
sc AS (SELECT DISTINCT school_year, district_code FROM ({DISTRICT_SCORES_SQL}))
SELECT p.*, EXISTS (SELECT 1 FROM sc WHERE sc.school_year = p.school_year
                    AND sc.district_code IS NOT DISTINCT FROM p.district_code) AS scored
FROM p
"""
