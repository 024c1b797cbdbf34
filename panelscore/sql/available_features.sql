-- Feature columns with at least one stored value, with catalogue position.
WITH counts AS (
  SELECT count(CASE WHEN isnan(gdp_per_capita_usd) THEN NULL ELSE gdp_per_capita_usd END) AS gdp_per_capita_usd, count(CASE WHEN isnan(gdp_growth_pct) THEN NULL ELSE gdp_growth_pct END) AS gdp_growth_pct, count(CASE WHEN isnan(life_expectancy) THEN NULL ELSE life_expectancy END) AS life_expectancy, count(CASE WHEN isnan(school_enrollment_pct) THEN NULL ELSE school_enrollment_pct END) AS school_enrollment_pct, count(CASE WHEN isnan(control_of_corruption) THEN NULL ELSE control_of_corruption END) AS control_of_corruption, count(CASE WHEN isnan(trade_pct_gdp) THEN NULL ELSE trade_pct_gdp END) AS trade_pct_gdp FROM panel_facts
),
long AS (
  SELECT 'gdp_per_capita_usd' AS feature, gdp_per_capita_usd AS n FROM counts
  UNION ALL SELECT 'gdp_growth_pct' AS feature, gdp_growth_pct AS n FROM counts
  UNION ALL SELECT 'life_expectancy' AS feature, life_expectancy AS n FROM counts
  UNION ALL SELECT 'school_enrollment_pct' AS feature, school_enrollment_pct AS n FROM counts
  UNION ALL SELECT 'control_of_corruption' AS feature, control_of_corruption AS n FROM counts
  UNION ALL SELECT 'trade_pct_gdp' AS feature, trade_pct_gdp AS n FROM counts
)
SELECT l.feature, c.position FROM long l JOIN indicator_catalog c ON c.indicator = l.feature WHERE l.n > 0
