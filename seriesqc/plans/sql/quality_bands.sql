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
  SELECT station_name, parameter, year, ((((CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) * 1000) // (count(*))) + CASE WHEN 2 * ((CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) * 1000) % (count(*))) > (count(*)) OR (2 * ((CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) * 1000) % (count(*))) = (count(*)) AND ((CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) * 1000) // (count(*))) % 2 = 1) THEN 1 ELSE 0 END) / 10.0) AS pct_miss
  FROM obs GROUP BY ALL
),
banded AS (
  SELECT *, CASE WHEN pct_miss = 0 THEN 0 WHEN pct_miss < 5 THEN 1 WHEN pct_miss < 10 THEN 2 WHEN pct_miss < 20 THEN 3
                 WHEN pct_miss < 30 THEN 4 WHEN pct_miss < 50 THEN 5 ELSE 6 END AS band
  FROM annual
)
SELECT station_name, parameter, year, pct_miss, band,
       ['#d1fae5', '#a7f3d0', '#fef08a', '#fdba74', '#f97316', '#ef4444', '#991b1b'][band + 1] AS colour,
       pct_miss >= 20 AS light_text
FROM banded
