-- Exact quartiles of each raw indicator per region and year.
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
  SELECT code, name, region, income_level FROM (
    SELECT area_id AS code, name, region.value AS region, income_level.value AS income_level,
      row_number() OVER (PARTITION BY area_id ORDER BY fetched_at) AS rn
    FROM area_records
    WHERE (region IS NULL OR region.id IS NULL OR region.id <> 'NA') AND area_id <> 'XWO'
  ) WHERE rn = 1
),
vals AS (
  SELECT feature, region, year, value FROM (
    SELECT d.region, c.* EXCLUDE (country_code, country_name) FROM clean c LEFT JOIN dim d ON d.code = c.country_code
  ) UNPIVOT (value FOR feature IN (gdp_per_capita_usd, gdp_growth_pct, life_expectancy, school_enrollment_pct, control_of_corruption, trade_pct_gdp))
)
SELECT feature, region, year, count(*) AS n_values, quantile_cont(value, 0.25) AS q1,
  quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
FROM vals GROUP BY feature, region, year
