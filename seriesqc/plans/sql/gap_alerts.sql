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
series_years AS (SELECT DISTINCT station_name, parameter, year FROM obs),
calendar AS (
  SELECT station_name, parameter, year,
         CAST(unnest(generate_series(make_date(year, 1, 1), make_date(year, 12, 31), INTERVAL 1 DAY)) AS DATE) AS day_date
  FROM series_years
),
valid_days AS (
  SELECT DISTINCT station_name, parameter, obs_date FROM obs WHERE value IS NOT NULL AND obs_date IS NOT NULL
),
flagged AS (
  SELECT c.station_name, c.parameter, c.year, c.day_date, v.obs_date IS NOT NULL AS ok
  FROM calendar c LEFT JOIN valid_days v
    ON c.station_name IS NOT DISTINCT FROM v.station_name AND c.parameter IS NOT DISTINCT FROM v.parameter
   AND c.day_date = v.obs_date
),
islands AS (
  SELECT *, row_number() OVER (PARTITION BY station_name, parameter, year ORDER BY day_date)
          - row_number() OVER (PARTITION BY station_name, parameter, year, ok ORDER BY day_date) AS grp
  FROM flagged
),
year_gaps AS (
  SELECT station_name, parameter, year, min(day_date) AS gap_start, max(day_date) AS gap_end,
         CAST(count(*) AS INTEGER) AS gap_days
  FROM islands WHERE NOT ok GROUP BY station_name, parameter, year, grp
),
best_run AS (
  SELECT *, row_number() OVER (PARTITION BY station_name, parameter ORDER BY n_rows DESC, run_start) AS rk FROM runs
),
best_gap AS (
  SELECT *, row_number() OVER (PARTITION BY station_name, parameter, year ORDER BY gap_days DESC, gap_start) AS rk
  FROM year_gaps
)
SELECT 'null_run' AS kind, station_name, parameter, CAST(NULL AS INTEGER) AS year, n_rows AS length,
       run_start AS start, run_end AS "end"
FROM best_run WHERE rk = 1 AND n_rows > 7
UNION ALL
SELECT 'calendar_gap' AS kind, station_name, parameter, year, CAST(gap_days AS BIGINT) AS length,
       gap_start AS start, gap_end AS "end"
FROM best_gap WHERE rk = 1 AND gap_days > 10
