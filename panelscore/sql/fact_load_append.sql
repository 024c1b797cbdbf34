-- Stored facts with newly landed area-years appended, ids going on after the highest one.
WITH current_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT country_code, country_name, year,
    CASE WHEN isnan(gdp_per_capita_usd) THEN NULL ELSE gdp_per_capita_usd END AS gdp_per_capita_usd,
    CASE WHEN isnan(gdp_growth_pct) THEN NULL ELSE gdp_growth_pct END AS gdp_growth_pct,
    CASE WHEN isnan(life_expectancy) THEN NULL ELSE life_expectancy END AS life_expectancy,
    CASE WHEN isnan(school_enrollment_pct) THEN NULL ELSE school_enrollment_pct END AS school_enrollment_pct,
    CASE WHEN isnan(control_of_corruption) THEN NULL ELSE control_of_corruption END AS control_of_corruption,
    CASE WHEN isnan(trade_pct_gdp) THEN NULL ELSE trade_pct_gdp END AS trade_pct_gdp,
    row_number() OVER (PARTITION BY country_code, year ORDER BY loaded_at DESC) AS rn
    FROM panel_facts
  ) WHERE rn = 1
),
clean AS (
  SELECT country_code, country_name, year, gdp_per_capita_usd, gdp_growth_pct, life_expectancy, school_enrollment_pct, control_of_corruption, trade_pct_gdp FROM current_rows WHERE NOT (gdp_per_capita_usd IS NULL AND gdp_growth_pct IS NULL AND life_expectancy IS NULL AND school_enrollment_pct IS NULL AND control_of_corruption IS NULL AND trade_pct_gdp IS NULL)
),
usable AS (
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
),
pos AS (SELECT min(c.position) AS p FROM ingested r JOIN indicator_catalog c ON c.indicator = r.indicator),
landed AS (
  SELECT r.country_code, max(CASE WHEN c.position = (SELECT p FROM pos) THEN r.country_name END) AS country_name, r.year,
    max(CASE WHEN r.indicator = 'gdp_per_capita_usd' THEN r.value END) AS gdp_per_capita_usd,
    max(CASE WHEN r.indicator = 'gdp_growth_pct' THEN r.value END) AS gdp_growth_pct,
    max(CASE WHEN r.indicator = 'life_expectancy' THEN r.value END) AS life_expectancy,
    max(CASE WHEN r.indicator = 'school_enrollment_pct' THEN r.value END) AS school_enrollment_pct,
    max(CASE WHEN r.indicator = 'control_of_corruption' THEN r.value END) AS control_of_corruption,
    max(CASE WHEN r.indicator = 'trade_pct_gdp' THEN r.value END) AS trade_pct_gdp
  FROM ingested r JOIN indicator_catalog c ON c.indicator = r.indicator
  GROUP BY r.country_code, r.year
),
new_rows AS (SELECT * FROM landed l WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.country_code = l.country_code AND c.year = l.year))
SELECT row_number() OVER (ORDER BY country_code, year) AS id, *, false AS appended FROM clean
UNION ALL
SELECT (SELECT count(*) FROM clean) + row_number() OVER (ORDER BY country_code, year), *, true FROM new_rows
