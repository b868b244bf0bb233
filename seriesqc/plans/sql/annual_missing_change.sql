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
annual AS (
  SELECT station_name, parameter, year,
         (((CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) * 1000) // (count(*))) + CASE WHEN 2 * ((CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) * 1000) % (count(*))) > (count(*)) OR (2 * ((CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) * 1000) % (count(*))) = (count(*)) AND ((CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) * 1000) // (count(*))) % 2 = 1) THEN 1 ELSE 0 END) AS tenths
  FROM obs GROUP BY ALL
),
prev AS (
  SELECT *, lag(year) OVER (PARTITION BY station_name, parameter ORDER BY year) AS prev_year,
            lag(tenths) OVER (PARTITION BY station_name, parameter ORDER BY year) AS prev_tenths
  FROM annual
)
SELECT station_name, parameter, year, tenths / 10.0 AS pct_miss, prev_year, prev_tenths / 10.0 AS prev_pct,
       (tenths - prev_tenths) / 10.0 AS change
FROM prev
