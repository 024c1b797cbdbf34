-- Area-years stored more than once, with row count and distinct load times.
SELECT country_code, year, count(*) AS n, count(DISTINCT loaded_at) AS distinct_versions
FROM panel_facts GROUP BY country_code, year HAVING count(*) > 1
