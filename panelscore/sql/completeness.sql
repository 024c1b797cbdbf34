-- Per year: current rows and NULLs of each feature before imputation.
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
)
SELECT year, count(*) AS total_rows,
  count(*) FILTER (WHERE gdp_per_capita_usd IS NULL) AS missing_gdp_pc,
  count(*) FILTER (WHERE gdp_growth_pct IS NULL) AS missing_gdp_growth,
  count(*) FILTER (WHERE life_expectancy IS NULL) AS missing_life_exp,
  count(*) FILTER (WHERE school_enrollment_pct IS NULL) AS missing_school,
  count(*) FILTER (WHERE control_of_corruption IS NULL) AS missing_corruption,
  count(*) FILTER (WHERE trade_pct_gdp IS NULL) AS missing_trade
FROM current_rows GROUP BY year ORDER BY year
