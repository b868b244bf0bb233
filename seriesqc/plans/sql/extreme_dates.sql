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
series AS (SELECT DISTINCT station_name, parameter FROM obs),
d AS (SELECT * FROM obs WHERE value IS NOT NULL AND obs_date IS NOT NULL),
lo AS (SELECT station_name, parameter, obs_date,
              row_number() OVER (PARTITION BY station_name, parameter ORDER BY value, obs_date) AS rk FROM d),
hi AS (SELECT station_name, parameter, obs_date,
              row_number() OVER (PARTITION BY station_name, parameter ORDER BY value DESC, obs_date) AS rk FROM d)
SELECT s.station_name, s.parameter, lo.obs_date AS date_min, hi.obs_date AS date_max
FROM series s
LEFT JOIN lo ON s.station_name IS NOT DISTINCT FROM lo.station_name AND s.parameter IS NOT DISTINCT FROM lo.parameter AND lo.rk = 1
LEFT JOIN hi ON s.station_name IS NOT DISTINCT FROM hi.station_name AND s.parameter IS NOT DISTINCT FROM hi.parameter AND hi.rk = 1
