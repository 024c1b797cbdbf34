-- Current value of each indicator, area and year.
WITH revisions AS (
  SELECT indicator, country_code, country_name, year, value, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY indicator, country_code, year ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM indicator_obs
    WHERE value IS NOT NULL AND NOT isnan(value) AND country_code <> ''
  ) WHERE rn = 1
)
SELECT * FROM revisions
