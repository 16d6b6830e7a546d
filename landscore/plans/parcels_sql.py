"""Reference SQL (DuckDB dialect) for the parcel feed jobs.

Each constant states what one job returns, over ``parcel_lines`` registered
as a view. Tests run them in DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

from ..functions.measures import NUMBER_PATTERN
from ..functions.text import WHITESPACE
from .parcels import NUMERIC_FIELDS, PARCEL_FIELDS

_WS = WHITESPACE.replace("'", "''")
_NUM = NUMBER_PATTERN.strip("^$")


def _pos(name: str) -> str:
    return "pos_" + "".join(ch if ch.isalnum() else "_" for ch in name.lower())


def _f(name: str) -> str:
    return f"fields[{_pos(name)}]"


_POSITIONS = ",\n         ".join(
    f"CASE WHEN header IS NOT NULL THEN list_position(string_split(header, '|'), '{n}') END "
    f"AS {_pos(n)}" for n in PARCEL_FIELDS)

PARSED_LINES = f"""
hdr AS (
  SELECT archive, trim(try(decode(line)), '{_WS}') AS header
  FROM parcel_lines WHERE line_no = 1
),
hp AS (
  SELECT archive, header,
         CASE WHEN header IS NOT NULL THEN len(string_split(header, '|')) END::INTEGER AS field_count,
         {_POSITIONS}
  FROM hdr
),
d AS (
  SELECT archive, line_no, extracted_at, line, try(decode(line)) AS text
  FROM parcel_lines WHERE line_no > 1
),
p AS (
  SELECT d.archive, d.line_no, d.extracted_at, d.line, d.text IS NOT NULL AS valid,
         trim(d.text, '{_WS}') AS stripped,
         string_split(trim(d.text, '{_WS}'), '|') AS fields,
         len(string_split(trim(d.text, '{_WS}'), '|')) AS n_fields,
         hp.* EXCLUDE (archive, header)
  FROM d LEFT JOIN hp USING (archive)
),
st AS (
  SELECT *,
    CASE WHEN NOT valid THEN 'invalid_utf8'
         WHEN stripped = '' OR {_pos('SITUS STATE')} IS NULL OR n_fields < {_pos('SITUS STATE')}
              THEN 'too_short'
         WHEN {_f('SITUS STATE')} = 'MI' THEN 'kept'
         ELSE 'other_state' END AS status
  FROM p
)
"""

PARCEL_HEADER_BIND_SQL = f"""
WITH {PARSED_LINES}
SELECT archive, header, field_count, {_pos('SITUS STATE')}::INTEGER AS state_position,
       {_pos('CLIP')}::INTEGER AS clip_position,
       {_pos('PROPERTY INDICATOR CODE')}::INTEGER AS code_position
FROM hp
"""

PARCEL_HEADER_VARIANTS_SQL = f"""
WITH {PARSED_LINES},
per AS (SELECT archive, count(*) AS data_lines FROM parcel_lines WHERE line_no > 1 GROUP BY archive)
SELECT header, count(*) AS archives, coalesce(sum(data_lines), 0)::BIGINT AS data_lines,
       min(archive) AS first_archive
FROM hp LEFT JOIN per USING (archive) GROUP BY header
"""

PARCEL_SPLIT_FIELDS_SQL = f"""
WITH {PARSED_LINES}
SELECT archive, line_no, fields, n_fields::INTEGER AS field_count,
       coalesce(n_fields = field_count, false) AS fits
FROM p WHERE valid
"""

PARCEL_STATE_EXTRACT_SQL = f"""
WITH {PARSED_LINES}
SELECT archive, line_no, {_f('CLIP')} AS clip, stripped AS line FROM st WHERE status = 'kept'
"""

PARCEL_STATE_SPLIT_SQL = f"""
WITH {PARSED_LINES}
SELECT archive, line_no, {_f('SITUS STATE')} AS situs_state, stripped AS line
FROM st WHERE status IN ('kept', 'other_state')
"""

PARCEL_EXTRACT_AUDIT_SQL = f"""
WITH {PARSED_LINES},
a AS (SELECT DISTINCT archive FROM parcel_lines)
SELECT a.archive,
       count(st.archive) AS data_lines,
       count(*) FILTER (WHERE status = 'kept') AS kept,
       count(*) FILTER (WHERE status = 'other_state') AS other_state,
       count(*) FILTER (WHERE status = 'invalid_utf8') AS invalid_utf8,
       count(*) FILTER (WHERE status = 'too_short') AS too_short
FROM a LEFT JOIN st USING (archive) GROUP BY a.archive
"""

_BAD_NUMBER = " OR ".join(
    f"coalesce({_f(n)} <> '' AND NOT regexp_full_match({_f(n)}, '{_NUM}'), false)"
    for n in NUMERIC_FIELDS)

PARCEL_BAD_ROWS_QUARANTINE_SQL = f"""
WITH {PARSED_LINES},
r AS (
  SELECT archive, line_no, line,
    CASE WHEN NOT valid THEN 'invalid_utf8'
         WHEN stripped = '' THEN 'empty'
         WHEN n_fields < field_count THEN 'short'
         WHEN n_fields > field_count THEN 'long'
         WHEN NOT coalesce(regexp_full_match({_f('CLIP')}, '[0-9]{{10}}'), false) THEN 'bad_clip'
         WHEN {_BAD_NUMBER} THEN 'bad_number'
    END AS reason
  FROM p
)
SELECT archive, line_no, reason, decode(line) AS line_text
FROM r WHERE reason IS NOT NULL AND reason <> 'invalid_utf8'
"""

PARCEL_STATE_COUNTS_SQL = f"""
WITH {PARSED_LINES}
SELECT {_f('SITUS STATE')} AS situs_state, count(*) AS lines,
       count(DISTINCT {_f('CLIP')}) AS parcels
FROM st WHERE status IN ('kept', 'other_state') GROUP BY 1
"""

PARCEL_COUNTY_COUNTS_SQL = f"""
WITH {PARSED_LINES},
g AS (SELECT {_f('FIPS CODE')} AS fips_code, count(*) AS lines,
             count(DISTINCT {_f('CLIP')}) AS parcels
      FROM p WHERE valid AND n_fields >= field_count GROUP BY 1)
SELECT fips_code, lines, parcels, lines / sum(lines) OVER () AS share FROM g
"""


def _num(name: str) -> str:
    return f"CASE WHEN regexp_full_match({_f(name)}, '{_NUM}') THEN CAST({_f(name)} AS DOUBLE) END"


def _txt(name: str) -> str:
    return f"nullif({_f(name)}, '')"


ACCEPTED = f"""
acc AS (
  SELECT * FROM p
  WHERE valid AND n_fields >= field_count
    AND coalesce(regexp_full_match({_f('CLIP')}, '[0-9]{{10}}'), false)
),
listing AS (
  SELECT CAST({_f('CLIP')} AS BIGINT) AS clip, {_txt('SITUS STATE')} AS situs_state,
         {_txt('FIPS CODE')} AS fips_code, {_txt('PROPERTY INDICATOR CODE')} AS property_indicator_code,
         {_f('STATE USE DESCRIPTION')} AS status_use_description,
         {_num('TOTAL VALUE CALCULATED')} AS total_value_calculated,
         {_num('BLOCK LEVEL LATITUDE')} AS block_level_latitude,
         {_num('BLOCK LEVEL LONGITUDE')} AS block_level_longitude,
         {_num('LIVING SQUARE FEET - ALL BUILDINGS')} AS size_living,
         archive, line_no, extracted_at,
         coalesce({_f('TOTAL VALUE CALCULATED')}, '') AS value_text, stripped
  FROM acc
),
cur AS (
  SELECT * EXCLUDE (value_text, stripped) FROM listing
  QUALIFY row_number() OVER (PARTITION BY clip
                             ORDER BY extracted_at DESC, archive DESC, line_no DESC) = 1
)
"""

PARCEL_MASTER_UPSERT_SQL = f"""
WITH {PARSED_LINES}, {ACCEPTED}
SELECT * FROM cur
"""

PARCEL_DUPLICATE_CLIPS_SQL = f"""
WITH {PARSED_LINES}, {ACCEPTED}
SELECT clip, count(*) AS lines, count(DISTINCT archive) AS archives,
       count(DISTINCT value_text) AS value_variants,
       count(*) - count(DISTINCT stripped) AS exact_repeats
FROM listing GROUP BY clip HAVING count(*) >= 2
"""

PARCEL_VALUE_BY_COUNTY_SQL = f"""
WITH {PARSED_LINES}, {ACCEPTED}
SELECT fips_code, property_indicator_code, count(*) AS parcels,
       count(*) FILTER (WHERE total_value_calculated > 0) AS valued,
       sum(total_value_calculated) FILTER (WHERE total_value_calculated > 0) AS total_value,
       avg(total_value_calculated) FILTER (WHERE total_value_calculated > 0) AS avg_value,
       min(total_value_calculated) FILTER (WHERE total_value_calculated > 0) AS min_value,
       max(total_value_calculated) FILTER (WHERE total_value_calculated > 0) AS max_value
FROM cur GROUP BY fips_code, property_indicator_code
"""

PARCEL_USE_DESCRIPTION_TOP_SQL = f"""
WITH {PARSED_LINES}, {ACCEPTED},
g AS (SELECT status_use_description, count(*) AS parcels FROM cur
      WHERE situs_state = 'MI' GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY parcels DESC, status_use_description NULLS LAST)
             AS rank_no FROM g)
SELECT rank_no::INTEGER AS rank_no, status_use_description, parcels FROM r WHERE rank_no <= 10
"""

PARCEL_PARTITION_WRITE_SQL = f"""
WITH {PARSED_LINES}
SELECT {_txt('PROPERTY INDICATOR CODE')} AS property_indicator_code, count(*) AS parcel_rows
FROM st WHERE status = 'kept' GROUP BY 1
"""


def _strict(name: str) -> str:
    v = _txt(name)
    return (f"CASE WHEN {v} IS NULL THEN NULL WHEN regexp_full_match({v}, '{_NUM}') "
            f"THEN CAST({v} AS DOUBLE) ELSE error('not a number') END")


PARCEL_PARTITION_POINTS_SQL = f"""
WITH {PARSED_LINES},
k AS (SELECT * FROM st WHERE status = 'kept' AND {_txt('PROPERTY INDICATOR CODE')} = '10'),
t AS (
  SELECT CASE WHEN regexp_full_match({_f('CLIP')}, '[+-]?[0-9]+') THEN TRY_CAST({_f('CLIP')} AS BIGINT) END AS clip,
         {_strict('BLOCK LEVEL LATITUDE')} AS block_level_latitude,
         {_strict('BLOCK LEVEL LONGITUDE')} AS block_level_longitude,
         {_strict('TOTAL VALUE CALCULATED')} AS total_value_calculated,
         {_txt('STATE USE DESCRIPTION')} AS status_use_description,
         {_strict('ACRES')} AS size_parcel,
         {_strict('UNIVERSAL BUILDING SQUARE FEET')} AS size_building,
         {_strict('LIVING SQUARE FEET - ALL BUILDINGS')} AS size_living
  FROM k
)
SELECT *, CASE WHEN block_level_longitude IS NOT NULL AND block_level_latitude IS NOT NULL
               THEN {{'x': block_level_longitude, 'y': block_level_latitude}} END AS geometry
FROM t
"""
