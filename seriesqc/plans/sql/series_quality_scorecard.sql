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
monthly AS (
  SELECT station_name, parameter, year, month,
         count(*) AS n_total,
         count(*) FILTER (WHERE value IS NULL) AS n_missing
  FROM obs GROUP BY ALL
),
monthly_pct AS (
  SELECT *, ((((CAST(n_missing AS BIGINT) * 1000) // (n_total)) + CASE WHEN 2 * ((CAST(n_missing AS BIGINT) * 1000) % (n_total)) > (n_total) OR (2 * ((CAST(n_missing AS BIGINT) * 1000) % (n_total)) = (n_total) AND ((CAST(n_missing AS BIGINT) * 1000) // (n_total)) % 2 = 1) THEN 1 ELSE 0 END) / 10.0) AS pct_miss,
         CAST(round(((((CAST(n_missing AS BIGINT) * 1000) // (n_total)) + CASE WHEN 2 * ((CAST(n_missing AS BIGINT) * 1000) % (n_total)) > (n_total) OR (2 * ((CAST(n_missing AS BIGINT) * 1000) % (n_total)) = (n_total) AND ((CAST(n_missing AS BIGINT) * 1000) // (n_total)) % 2 = 1) THEN 1 ELSE 0 END) / 10.0) * 10) AS BIGINT) AS tenths
  FROM monthly
),
qi AS (
  SELECT station_name, parameter,
         (((CAST(sum(tenths) AS BIGINT) * 1) // (count(*))) + CASE WHEN 2 * ((CAST(sum(tenths) AS BIGINT) * 1) % (count(*))) > (count(*)) OR (2 * ((CAST(sum(tenths) AS BIGINT) * 1) % (count(*))) = (count(*)) AND ((CAST(sum(tenths) AS BIGINT) * 1) // (count(*))) % 2 = 1) THEN 1 ELSE 0 END) / 10.0 AS mean_pct,
         max(pct_miss) AS max_pct,
         count(*) AS n_months,
         count(*) FILTER (WHERE pct_miss = 0) AS n_complete,
         count(*) FILTER (WHERE pct_miss < 10) AS n_good,
         count(*) FILTER (WHERE pct_miss >= 50) AS n_critical
  FROM monthly_pct GROUP BY station_name, parameter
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
dated_series AS (SELECT DISTINCT station_name, parameter FROM dated),
best_run AS (
  SELECT d.station_name, d.parameter, COALESCE(max(r.n_rows), 0) AS run_length
  FROM dated_series d LEFT JOIN runs r ON d.station_name IS NOT DISTINCT FROM r.station_name
   AND d.parameter IS NOT DISTINCT FROM r.parameter
  GROUP BY d.station_name, d.parameter
),
per_year AS (
  SELECT station_name, parameter, year, CAST(count(*) FILTER (WHERE NOT ok) AS DOUBLE) / count(*) AS missing_rate
  FROM flagged GROUP BY ALL
),
year_max_gap AS (
  SELECT p.station_name, p.parameter, p.year, p.missing_rate, COALESCE(max(g.gap_days), 0) AS max_gap
  FROM per_year p LEFT JOIN year_gaps g ON p.station_name IS NOT DISTINCT FROM g.station_name AND p.parameter IS NOT DISTINCT FROM g.parameter AND p.year = g.year
  GROUP BY p.station_name, p.parameter, p.year, p.missing_rate
),
worst AS (
  SELECT station_name, parameter, year AS worst_year, missing_rate AS worst_rate,
         max(max_gap) OVER (PARTITION BY station_name, parameter) AS longest_gap,
         row_number() OVER (PARTITION BY station_name, parameter ORDER BY missing_rate DESC, year) AS rk
  FROM year_max_gap
)
SELECT q.station_name, q.parameter, q.mean_pct, CASE WHEN q.mean_pct = 0 THEN 'Complet' WHEN q.mean_pct < 5 THEN 'Excellent' WHEN q.mean_pct < 10 THEN 'Bon' WHEN q.mean_pct < 20 THEN 'Acceptable' WHEN q.mean_pct < 30 THEN 'Dégradé' WHEN q.mean_pct < 50 THEN 'Mauvais' ELSE 'Critique' END AS grade, b.run_length,
       w.worst_year, w.worst_rate, w.longest_gap
FROM qi q
LEFT JOIN best_run b ON q.station_name IS NOT DISTINCT FROM b.station_name AND q.parameter IS NOT DISTINCT FROM b.parameter
LEFT JOIN worst w ON q.station_name IS NOT DISTINCT FROM w.station_name AND q.parameter IS NOT DISTINCT FROM w.parameter AND w.rk = 1
