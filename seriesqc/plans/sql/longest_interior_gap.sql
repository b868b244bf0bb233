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
series_dates AS (
  SELECT DISTINCT station_name, parameter, obs_date FROM obs WHERE obs_date IS NOT NULL
),
spans AS (
  SELECT station_name, parameter, min(obs_date) AS lo, max(obs_date) AS hi FROM series_dates GROUP BY ALL
),
span_days AS (
  SELECT station_name, parameter,
         CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d
  FROM spans
),
absent AS (
  SELECT s.station_name, s.parameter, s.d FROM span_days s
  WHERE NOT EXISTS (SELECT 1 FROM series_dates x WHERE x.station_name IS NOT DISTINCT FROM s.station_name
                    AND x.parameter IS NOT DISTINCT FROM s.parameter AND x.obs_date = s.d)
),
hole_groups AS (
  SELECT *, d - CAST(row_number() OVER (PARTITION BY station_name, parameter ORDER BY d) AS INTEGER) AS grp FROM absent
),
holes AS (
  SELECT station_name, parameter, min(d) AS gap_start, max(d) AS gap_end, CAST(count(*) AS INTEGER) AS gap_days
  FROM hole_groups GROUP BY station_name, parameter, grp
),
series AS (SELECT DISTINCT station_name, parameter FROM obs),
best AS (
  SELECT *, row_number() OVER (PARTITION BY station_name, parameter ORDER BY gap_days DESC, gap_start) AS rk FROM holes
)
SELECT s.station_name, s.parameter, COALESCE(b.gap_days, 0) AS gap_days, b.gap_start, b.gap_end
FROM series s LEFT JOIN best b ON s.station_name IS NOT DISTINCT FROM b.station_name AND s.parameter IS NOT DISTINCT FROM b.parameter AND b.rk = 1
