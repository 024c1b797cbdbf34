-- Current, scoreable rows of the stored wide panel.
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
SELECT * FROM clean
