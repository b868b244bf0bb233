WITH obs AS (
  SELECT gh_id,
         name AS station_name,
         el_abbreviation AS parameter,
         year, month, day,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
         CAST(try_strptime(concat_ws('-', year, month, day), '%Y-%m-%d') AS DATE) AS obs_date,
         CASE right(gh_id, 1)
           WHEN 'S' THEN 'Synoptique' WHEN 'P' THEN 'Pluviometrique' WHEN 'A' THEN 'Agrometeorologique'
           WHEN 'C' THEN 'Climatologique' WHEN 'W' THEN 'Automatique' ELSE 'Inconnue' END AS station_type
  FROM obs_export
),
cmp AS (
  SELECT parameter, year, station_type, station_name, month,
         ((((CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) * 1000) // (count(*))) + CASE WHEN 2 * ((CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) * 1000) % (count(*))) > (count(*)) OR (2 * ((CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) * 1000) % (count(*))) = (count(*)) AND ((CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) * 1000) // (count(*))) % 2 = 1) THEN 1 ELSE 0 END) / 10.0) AS pct_miss
  FROM obs GROUP BY ALL
),
cmp_t AS (SELECT *, CAST(round(pct_miss * 10) AS BIGINT) AS tenths FROM cmp),
stations AS (SELECT DISTINCT parameter, year, station_type, station_name FROM cmp),
grid AS (SELECT s.*, m AS month FROM stations s, range(1, 13) t(m))
SELECT g.parameter, g.year, g.station_type, g.station_name, CAST(g.month AS INTEGER) AS month, c.pct_miss
FROM grid g LEFT JOIN cmp c
  ON g.parameter IS NOT DISTINCT FROM c.parameter AND g.year = c.year
 AND g.station_type = c.station_type AND g.station_name IS NOT DISTINCT FROM c.station_name AND g.month = c.month
