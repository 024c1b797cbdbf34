-- Area dimension: aggregates dropped, earliest fetched record per code.
SELECT code, name, region, income_level FROM (
  SELECT area_id AS code, name, region.value AS region, income_level.value AS income_level,
    row_number() OVER (PARTITION BY area_id ORDER BY fetched_at) AS rn
  FROM area_records
  WHERE (region IS NULL OR region.id IS NULL OR region.id <> 'NA') AND area_id <> 'XWO'
) WHERE rn = 1
