-- Remaining gaps filled with each feature's median after the area fill.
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
m1 AS (
  SELECT country_code, country_name, year,
    coalesce(gdp_per_capita_usd, median(gdp_per_capita_usd) OVER (PARTITION BY country_code)) AS gdp_per_capita_usd,
    coalesce(gdp_growth_pct, median(gdp_growth_pct) OVER (PARTITION BY country_code)) AS gdp_growth_pct,
    coalesce(life_expectancy, median(life_expectancy) OVER (PARTITION BY country_code)) AS life_expectancy,
    coalesce(school_enrollment_pct, median(school_enrollment_pct) OVER (PARTITION BY country_code)) AS school_enrollment_pct,
    coalesce(control_of_corruption, median(control_of_corruption) OVER (PARTITION BY country_code)) AS control_of_corruption,
    coalesce(trade_pct_gdp, median(trade_pct_gdp) OVER (PARTITION BY country_code)) AS trade_pct_gdp
  FROM clean
),
m2 AS (
  SELECT country_code, country_name, year,
    coalesce(gdp_per_capita_usd, (SELECT median(gdp_per_capita_usd) FROM m1)) AS gdp_per_capita_usd,
    coalesce(gdp_growth_pct, (SELECT median(gdp_growth_pct) FROM m1)) AS gdp_growth_pct,
    coalesce(life_expectancy, (SELECT median(life_expectancy) FROM m1)) AS life_expectancy,
    coalesce(school_enrollment_pct, (SELECT median(school_enrollment_pct) FROM m1)) AS school_enrollment_pct,
    coalesce(control_of_corruption, (SELECT median(control_of_corruption) FROM m1)) AS control_of_corruption,
    coalesce(trade_pct_gdp, (SELECT median(trade_pct_gdp) FROM m1)) AS trade_pct_gdp
  FROM m1
)
SELECT * FROM m2
