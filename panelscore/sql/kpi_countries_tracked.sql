-- Distinct areas in each saved selection.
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
dim AS (
  SELECT code, region FROM (
    SELECT area_id AS code, region.value AS region, row_number() OVER (PARTITION BY area_id ORDER BY fetched_at) AS rn
    FROM area_records WHERE (region IS NULL OR region.id IS NULL OR region.id <> 'NA') AND area_id <> 'XWO'
  ) WHERE rn = 1
),
selected AS (
  SELECT s.selection_id, c.country_code, c.year
  FROM clean c LEFT JOIN dim d ON d.code = c.country_code
  JOIN dashboard_selections s ON (s.years IS NULL OR list_contains(s.years, c.year))
  WHERE (s.area_codes IS NULL OR coalesce(list_contains(s.area_codes, c.country_code), false))
    AND (s.regions IS NULL OR (d.region IS NOT NULL AND coalesce(list_contains(s.regions, d.region), false)))
    AND (s.name_search IS NULL OR (c.country_name IS NOT NULL AND contains(lower(c.country_name), lower(s.name_search))))
)
SELECT s.selection_id, count(DISTINCT x.country_code) AS value
FROM dashboard_selections s LEFT JOIN selected x ON x.selection_id = s.selection_id GROUP BY s.selection_id
