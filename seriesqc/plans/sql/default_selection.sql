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
names AS (SELECT DISTINCT station_name FROM obs WHERE station_name IS NOT NULL),
firsts AS (SELECT station_name, row_number() OVER (ORDER BY station_name) AS rk FROM names)
SELECT (SELECT station_name FROM firsts WHERE rk = 1) AS station_1,
       (SELECT station_name FROM firsts WHERE rk = 2) AS station_2,
       (SELECT min(parameter) FROM obs) AS parameter,
       (SELECT min(year) FROM obs) AS year_min,
       (SELECT max(year) FROM obs) AS year_max,
       (SELECT max(year) FROM obs) AS comparison_year
