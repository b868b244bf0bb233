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
located AS (SELECT o.*, g.lon, g.lat FROM obs o LEFT JOIN station_geography g ON o.gh_id = g.gh_id)
SELECT station_name, parameter, lon, lat,
       CAST(count(*) FILTER (WHERE value IS NULL) AS DOUBLE) / count(*) AS missing_rate,
       min(obs_date) FILTER (WHERE value IS NOT NULL) AS first_date,
       max(obs_date) FILTER (WHERE value IS NOT NULL) AS last_date
FROM located GROUP BY station_name, parameter, lon, lat
