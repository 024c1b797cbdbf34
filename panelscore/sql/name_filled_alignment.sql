-- Current observations pivoted wide; name from the first indicator with a name.
WITH revisions AS (
  SELECT indicator, country_code, country_name, year, value, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY indicator, country_code, year ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM indicator_obs
    WHERE value IS NOT NULL AND NOT isnan(value) AND country_code <> ''
  ) WHERE rn = 1
)
SELECT r.country_code, arg_min(r.country_name, c.position) FILTER (WHERE r.country_name IS NOT NULL) AS country_name, r.year,
  max(CASE WHEN r.indicator = 'gdp_per_capita_usd' THEN r.value END) AS gdp_per_capita_usd,
  max(CASE WHEN r.indicator = 'gdp_growth_pct' THEN r.value END) AS gdp_growth_pct,
  max(CASE WHEN r.indicator = 'life_expectancy' THEN r.value END) AS life_expectancy,
  max(CASE WHEN r.indicator = 'school_enrollment_pct' THEN r.value END) AS school_enrollment_pct,
  max(CASE WHEN r.indicator = 'control_of_corruption' THEN r.value END) AS control_of_corruption,
  max(CASE WHEN r.indicator = 'trade_pct_gdp' THEN r.value END) AS trade_pct_gdp
FROM revisions r JOIN indicator_catalog c ON c.indicator = r.indicator
GROUP BY r.country_code, r.year
