-- Per feature over the clean panel: values, gaps, areas covered, range and exact median.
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
)
  SELECT 'gdp_per_capita_usd' AS feature, count(gdp_per_capita_usd) AS n_values, count(*) - count(gdp_per_capita_usd) AS n_missing,
    count(DISTINCT CASE WHEN gdp_per_capita_usd IS NOT NULL THEN country_code END) AS n_areas,
    min(gdp_per_capita_usd) AS min_value, max(gdp_per_capita_usd) AS max_value, median(gdp_per_capita_usd) AS median_value
  FROM clean
UNION ALL
  SELECT 'gdp_growth_pct' AS feature, count(gdp_growth_pct) AS n_values, count(*) - count(gdp_growth_pct) AS n_missing,
    count(DISTINCT CASE WHEN gdp_growth_pct IS NOT NULL THEN country_code END) AS n_areas,
    min(gdp_growth_pct) AS min_value, max(gdp_growth_pct) AS max_value, median(gdp_growth_pct) AS median_value
  FROM clean
UNION ALL
  SELECT 'life_expectancy' AS feature, count(life_expectancy) AS n_values, count(*) - count(life_expectancy) AS n_missing,
    count(DISTINCT CASE WHEN life_expectancy IS NOT NULL THEN country_code END) AS n_areas,
    min(life_expectancy) AS min_value, max(life_expectancy) AS max_value, median(life_expectancy) AS median_value
  FROM clean
UNION ALL
  SELECT 'school_enrollment_pct' AS feature, count(school_enrollment_pct) AS n_values, count(*) - count(school_enrollment_pct) AS n_missing,
    count(DISTINCT CASE WHEN school_enrollment_pct IS NOT NULL THEN country_code END) AS n_areas,
    min(school_enrollment_pct) AS min_value, max(school_enrollment_pct) AS max_value, median(school_enrollment_pct) AS median_value
  FROM clean
UNION ALL
  SELECT 'control_of_corruption' AS feature, count(control_of_corruption) AS n_values, count(*) - count(control_of_corruption) AS n_missing,
    count(DISTINCT CASE WHEN control_of_corruption IS NOT NULL THEN country_code END) AS n_areas,
    min(control_of_corruption) AS min_value, max(control_of_corruption) AS max_value, median(control_of_corruption) AS median_value
  FROM clean
UNION ALL
  SELECT 'trade_pct_gdp' AS feature, count(trade_pct_gdp) AS n_values, count(*) - count(trade_pct_gdp) AS n_missing,
    count(DISTINCT CASE WHEN trade_pct_gdp IS NOT NULL THEN country_code END) AS n_areas,
    min(trade_pct_gdp) AS min_value, max(trade_pct_gdp) AS max_value, median(trade_pct_gdp) AS median_value
  FROM clean
