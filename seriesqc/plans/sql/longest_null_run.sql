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
dated AS (
  SELECT station_name, parameter, obs_date, value IS NULL AS is_null FROM obs WHERE obs_date IS NOT NULL
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY station_name, parameter ORDER BY obs_date, is_null) AS rn
  FROM dated
),
run_groups AS (
  SELECT *, rn - row_number() OVER (PARTITION BY station_name, parameter, is_null ORDER BY obs_date, rn) AS grp
  FROM ordered
),
runs AS (
  SELECT station_name, parameter, min(obs_date) AS run_start, max(obs_date) AS run_end, count(*) AS n_rows
  FROM run_groups WHERE is_null GROUP BY station_name, parameter, grp
),
series AS (SELECT DISTINCT station_name, parameter FROM dated),
best AS (
  SELECT *, row_number() OVER (PARTITION BY station_name, parameter ORDER BY n_rows DESC, run_start) AS rk FROM runs
)
SELECT s.station_name, s.parameter, COALESCE(b.n_rows, 0) AS run_length, b.run_start, b.run_end
FROM series s LEFT JOIN best b ON s.station_name IS NOT DISTINCT FROM b.station_name AND s.parameter IS NOT DISTINCT FROM b.parameter AND b.rk = 1
