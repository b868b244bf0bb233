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
per_year AS (
  SELECT station_name, parameter, year, count(*) FILTER (WHERE NOT ok) AS n_bad, count(*) AS n_days
  FROM flagged GROUP BY ALL
),
best AS (
  SELECT station_name, parameter, year, gap_days, gap_start, gap_end,
         row_number() OVER (PARTITION BY station_name, parameter, year ORDER BY gap_days DESC, gap_start) AS rk
  FROM year_gaps
)
SELECT p.station_name, p.parameter, p.year, CAST(p.n_bad AS DOUBLE) / p.n_days AS missing_rate,
       COALESCE(b.gap_days, 0) AS max_gap, b.gap_start, b.gap_end
FROM per_year p LEFT JOIN best b
  ON p.station_name IS NOT DISTINCT FROM b.station_name AND p.parameter IS NOT DISTINCT FROM b.parameter AND p.year = b.year AND b.rk = 1
