"""Reference SQL (DuckDB dialect) for the tile and school location jobs."""

from __future__ import annotations

from .locations import DEFAULT_BOX, EXCLUDED_TYPES

_XMIN, _YMIN, _XMAX, _YMAX = DEFAULT_BOX
_TYPES = ", ".join(f"'{t}'" for t in EXCLUDED_TYPES)

CLASSIFIED = """
cls AS (
  SELECT *,
    CASE WHEN http_status <> 200 THEN 'http'
         WHEN NOT coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false) THEN 'invalid'
         WHEN json_exists(body, '$.error') THEN 'error'
         WHEN coalesce(lower(json_extract_string(body, '$.exceededTransferLimit')) = 'true', false)
              THEN 'truncated'
         WHEN coalesce(json_type(body, '$.features') = 'ARRAY', false) THEN 'complete'
         ELSE 'invalid' END AS category,
    http_status = 200 AND coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false)
      AND NOT coalesce(json_exists(body, '$.error'), false)
      AND coalesce(json_type(body, '$.features') = 'ARRAY', false) AS usable,
    coalesce(lower(json_extract_string(body, '$.exceededTransferLimit')) = 'true', false) AS truncated
  FROM (SELECT * FROM tile_responses)
),
picked AS (
  SELECT * FROM cls WHERE usable
  QUALIFY row_number() OVER (PARTITION BY run_id, tile_id
                             ORDER BY (NOT truncated) DESC, fetched_at DESC) = 1
),
feat AS (
  SELECT run_id, tile_id, grid_n, u.i AS pos,
         json_extract(body, '$.features[' || u.i || '].attributes') AS attrs
  FROM picked,
       LATERAL (SELECT unnest(range(0, json_array_length(body, '$.features')::BIGINT)) AS i) u
),
pts AS (
  SELECT run_id, tile_id, pos,
         CASE WHEN regexp_full_match(json_extract_string(attrs, '$.ENTITYCD'), '[+-]?[0-9]+')
              THEN TRY_CAST(json_extract_string(attrs, '$.ENTITYCD') AS BIGINT) END AS school_code,
         json_extract_string(attrs, '$.OFFICIALNM') AS school_name,
         TRY_CAST(json_extract_string(attrs, '$.LATITUDE') AS DOUBLE) AS latitude,
         TRY_CAST(json_extract_string(attrs, '$.LONGITUDE') AS DOUBLE) AS longitude
  FROM feat
),
lds AS (SELECT run_id, max(grid_n) AS grid_n FROM tile_responses GROUP BY run_id),
tiles AS (SELECT run_id, grid_n, unnest(range(1, grid_n * grid_n + 1)) AS tile_id FROM lds)
"""

SCHOOL_LOCATIONS_FROM_RESPONSES_SQL = f"""
WITH {CLASSIFIED}
SELECT run_id, tile_id, school_code, school_name, latitude, longitude,
       CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL
            THEN {{'x': longitude, 'y': latitude}} END AS geometry
FROM pts
"""

SCHOOL_LOCATION_DEDUP_SQL = f"""
WITH {CLASSIFIED}
SELECT run_id, school_code, first(school_name ORDER BY tile_id, pos) AS school_name,
       first(latitude ORDER BY tile_id, pos) AS latitude,
       first(longitude ORDER BY tile_id, pos) AS longitude,
       min(tile_id)::INTEGER AS tile_id, count(*) AS copies
FROM pts GROUP BY run_id, school_code
"""

TILE_FEATURE_COUNTS_SQL = f"""
WITH {CLASSIFIED}
SELECT t.run_id, t.grid_n::INTEGER AS grid_n, t.tile_id::INTEGER AS tile_id,
       coalesce(json_array_length(p.body, '$.features'), 0)::BIGINT AS features,
       coalesce(p.truncated, false) AS truncated
FROM tiles t LEFT JOIN picked p USING (run_id, tile_id)
"""

RESPONSE_ATTRIBUTE_KEYS_SQL = f"""
WITH {CLASSIFIED},
kv AS (SELECT run_id, attrs, unnest(json_keys(attrs)) AS attribute FROM feat)
SELECT attribute, count(*) AS features,
       count(*) FILTER (WHERE json_type(attrs, '$."' || attribute || '"') = 'NULL') AS null_values,
       count(DISTINCT run_id) AS runs
FROM kv GROUP BY attribute
"""

TILES_TO_REFETCH_SQL = f"""
WITH {CLASSIFIED},
per AS (
  SELECT run_id, tile_id, bool_or(usable AND NOT truncated) AS has_complete,
         count(DISTINCT fetched_at) AS attempts, max(fetched_at) AS last_fetched_at,
         arg_max(category, fetched_at) AS last_category
  FROM cls GROUP BY run_id, tile_id
)
SELECT t.run_id, t.grid_n::INTEGER AS grid_n, t.tile_id::INTEGER AS tile_id,
       coalesce(p.last_category, 'missing') AS reason,
       coalesce(p.attempts, 0)::BIGINT AS attempts, p.last_fetched_at
FROM tiles t LEFT JOIN per p USING (run_id, tile_id)
WHERE NOT coalesce(p.has_complete, false)
"""

TILE_RESPONSE_ERRORS_SQL = f"""
WITH r AS ({TILES_TO_REFETCH_SQL}), {CLASSIFIED},
per_tile AS (SELECT run_id, tile_id, count(DISTINCT fetched_at) AS n FROM cls GROUP BY ALL)
SELECT c.run_id, max(c.grid_n)::INTEGER AS grid_n, (max(c.grid_n) * max(c.grid_n))::INTEGER AS tiles,
       count(*) AS responses,
       count(*) FILTER (WHERE category = 'http') AS http_rows,
       count(*) FILTER (WHERE category = 'invalid') AS invalid_rows,
       count(*) FILTER (WHERE category = 'error') AS error_rows,
       count(*) FILTER (WHERE category = 'truncated') AS truncated_rows,
       (SELECT count(*) FROM per_tile p WHERE p.run_id = c.run_id AND p.n > 1) AS retried_tiles,
       (SELECT count(*) FROM r WHERE r.run_id = c.run_id) AS incomplete_tiles
FROM cls c GROUP BY c.run_id
"""

TILE_GRID_SQL = f"""
WITH g AS (SELECT DISTINCT grid_n::INTEGER AS n FROM tile_responses),
k AS (SELECT n, unnest(range(0, n * n)) AS k FROM g)
SELECT n AS grid_n, (k + 1)::INTEGER AS tile_id,
       {_XMIN} + (k % n) * (({_XMAX}) - ({_XMIN})) / n AS tile_xmin,
       {_YMIN} + (k // n) * (({_YMAX}) - ({_YMIN})) / n AS tile_ymin,
       {_XMIN} + (k % n + 1) * (({_XMAX}) - ({_XMIN})) / n AS tile_xmax,
       {_YMIN} + (k // n + 1) * (({_YMAX}) - ({_YMIN})) / n AS tile_ymax
FROM k
"""

SCHOOL_LOCATIONS_FROM_DIRECTORY_SQL = f"""
WITH grid AS (
  SELECT (k + 1)::INTEGER AS tile_id,
         {_XMIN} + (k % 8) * (({_XMAX}) - ({_XMIN})) / 8 AS x0,
         {_YMIN} + (k // 8) * (({_YMAX}) - ({_YMIN})) / 8 AS y0,
         {_XMIN} + (k % 8 + 1) * (({_XMAX}) - ({_XMIN})) / 8 AS x1,
         {_YMIN} + (k // 8 + 1) * (({_YMAX}) - ({_YMIN})) / 8 AS y1
  FROM (SELECT unnest(range(0, 64)) AS k)
),
d AS (SELECT * FROM school_directory
      WHERE enttypenm NOT IN ({_TYPES}) AND status NOT LIKE '%Closed%')
SELECT g.tile_id, d.objectid,
       CASE WHEN regexp_full_match(entitycd, '[+-]?[0-9]+') THEN TRY_CAST(entitycd AS BIGINT) END
         AS school_code,
       d.officialnm AS school_name, d.latitude, d.longitude,
       CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL
            THEN {{'x': longitude, 'y': latitude}} END AS geometry
FROM d JOIN grid g ON d.web_x BETWEEN g.x0 AND g.x1 AND d.web_y BETWEEN g.y0 AND g.y1
"""

SCHOOL_DIRECTORY_LATEST_SQL = """
SELECT entitycd,
       CASE WHEN regexp_full_match(entitycd, '[+-]?[0-9]+') THEN TRY_CAST(entitycd AS BIGINT) END
         AS school_code,
       objectid, officialnm, enttypenm, status, latitude, longitude, updated_at,
       count(*) OVER (PARTITION BY entitycd) AS records
FROM school_directory
QUALIFY row_number() OVER (PARTITION BY entitycd ORDER BY updated_at DESC, objectid DESC) = 1
"""

TILE_FETCH_HOURLY_SQL = f"""
WITH {CLASSIFIED}
SELECT date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AS window_start, count(*) AS responses,
       count(*) FILTER (WHERE category = 'complete') AS complete_rows,
       count(*) FILTER (WHERE category = 'truncated') AS truncated_rows,
       count(*) FILTER (WHERE category IN ('http', 'invalid', 'error')) AS failed_rows
FROM cls GROUP BY 1
"""
