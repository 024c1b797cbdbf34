-- Validated long observations from the newest usable copy of each page.
WITH usable AS (
  SELECT * FROM series_pages
  WHERE http_status = 200 AND coalesce(json_valid(body), false) AND json_type(body) = 'ARRAY'
    AND json_type(body, '$[1]') = 'ARRAY'
),
counting AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, page ORDER BY fetched_at DESC, page_id DESC) AS rn FROM usable
  ) WHERE rn = 1
),
recs AS (
  SELECT page_id, fetched_at, unnest(json_extract(body, '$[1][*]')) AS r FROM counting
),
flat AS (
  SELECT page_id, fetched_at, r->>'$.indicator.id' AS api_code, r->>'$.countryiso3code' AS country_code,
    r->>'$.country.value' AS country_name, TRY_CAST(r->>'$.date' AS INTEGER) AS year,
    TRY_CAST(r->>'$.value' AS DOUBLE) AS value
  FROM recs
),
valid AS (
  SELECT c.indicator, f.* FROM flat f JOIN indicator_catalog c ON c.api_code = f.api_code
  WHERE f.value IS NOT NULL AND f.country_code IS NOT NULL AND f.country_code <> '' AND f.year IS NOT NULL
),
ingested AS (
  SELECT indicator, country_code, country_name, year, value, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY indicator, country_code, year ORDER BY fetched_at DESC, page_id DESC) AS rn FROM valid
  ) WHERE rn = 1
)
SELECT indicator, country_code, country_name, year, value FROM ingested
