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
base AS (
  SELECT station_name, parameter,
         min(obs_date) AS first_date, max(obs_date) AS last_date,
         count(*) AS n_total, count(value) AS n_present,
         min(obs_date) FILTER (WHERE value IS NOT NULL) AS first_obs,
         max(obs_date) FILTER (WHERE value IS NOT NULL) AS last_obs,
         round_even(min(value), 2) AS v_min, round_even(max(value), 2) AS v_max,
         round_even(avg(value), 2) AS v_mean, round_even(stddev_samp(value), 2) AS v_sd
  FROM obs GROUP BY station_name, parameter
),
d AS (SELECT * FROM obs WHERE value IS NOT NULL AND obs_date IS NOT NULL),
lo AS (SELECT station_name, parameter, obs_date,
              row_number() OVER (PARTITION BY station_name, parameter ORDER BY value, obs_date) AS rk FROM d),
hi AS (SELECT station_name, parameter, obs_date,
              row_number() OVER (PARTITION BY station_name, parameter ORDER BY value DESC, obs_date) AS rk FROM d),
best AS (
  SELECT *, row_number() OVER (PARTITION BY station_name, parameter ORDER BY n_rows DESC, run_start) AS rk FROM runs
),
annual AS (
  SELECT station_name, parameter, year, count(*) AS n_total, count(*) FILTER (WHERE value IS NULL) AS n_missing
  FROM obs GROUP BY ALL
),
annual_list AS (
  SELECT station_name, parameter,
         list(struct_pack(year := year, n_total := n_total, n_missing := n_missing,
                          pct_miss := ((((CAST(n_missing AS BIGINT) * 1000) // (n_total)) + CASE WHEN 2 * ((CAST(n_missing AS BIGINT) * 1000) % (n_total)) > (n_total) OR (2 * ((CAST(n_missing AS BIGINT) * 1000) % (n_total)) = (n_total) AND ((CAST(n_missing AS BIGINT) * 1000) // (n_total)) % 2 = 1) THEN 1 ELSE 0 END) / 10.0),
                          grade := CASE WHEN ((((CAST(n_missing AS BIGINT) * 1000) // (n_total)) + CASE WHEN 2 * ((CAST(n_missing AS BIGINT) * 1000) % (n_total)) > (n_total) OR (2 * ((CAST(n_missing AS BIGINT) * 1000) % (n_total)) = (n_total) AND ((CAST(n_missing AS BIGINT) * 1000) // (n_total)) % 2 = 1) THEN 1 ELSE 0 END) / 10.0) = 0 THEN 'Complet' WHEN ((((CAST(n_missing AS BIGINT) * 1000) // (n_total)) + CASE WHEN 2 * ((CAST(n_missing AS BIGINT) * 1000) % (n_total)) > (n_total) OR (2 * ((CAST(n_missing AS BIGINT) * 1000) % (n_total)) = (n_total) AND ((CAST(n_missing AS BIGINT) * 1000) // (n_total)) % 2 = 1) THEN 1 ELSE 0 END) / 10.0) < 5 THEN 'Excellent' WHEN ((((CAST(n_missing AS BIGINT) * 1000) // (n_total)) + CASE WHEN 2 * ((CAST(n_missing AS BIGINT) * 1000) % (n_total)) > (n_total) OR (2 * ((CAST(n_missing AS BIGINT) * 1000) % (n_total)) = (n_total) AND ((CAST(n_missing AS BIGINT) * 1000) // (n_total)) % 2 = 1) THEN 1 ELSE 0 END) / 10.0) < 10 THEN 'Bon' WHEN ((((CAST(n_missing AS BIGINT) * 1000) // (n_total)) + CASE WHEN 2 * ((CAST(n_missing AS BIGINT) * 1000) % (n_total)) > (n_total) OR (2 * ((CAST(n_missing AS BIGINT) * 1000) % (n_total)) = (n_total) AND ((CAST(n_missing AS BIGINT) * 1000) // (n_total)) % 2 = 1) THEN 1 ELSE 0 END) / 10.0) < 20 THEN 'Acceptable' WHEN ((((CAST(n_missing AS BIGINT) * 1000) // (n_total)) + CASE WHEN 2 * ((CAST(n_missing AS BIGINT) * 1000) % (n_total)) > (n_total) OR (2 * ((CAST(n_missing AS BIGINT) * 1000) % (n_total)) = (n_total) AND ((CAST(n_missing AS BIGINT) * 1000) // (n_total)) % 2 = 1) THEN 1 ELSE 0 END) / 10.0) < 30 THEN 'Dégradé' WHEN ((((CAST(n_missing AS BIGINT) * 1000) // (n_total)) + CASE WHEN 2 * ((CAST(n_missing AS BIGINT) * 1000) % (n_total)) > (n_total) OR (2 * ((CAST(n_missing AS BIGINT) * 1000) % (n_total)) = (n_total) AND ((CAST(n_missing AS BIGINT) * 1000) // (n_total)) % 2 = 1) THEN 1 ELSE 0 END) / 10.0) < 50 THEN 'Mauvais' ELSE 'Critique' END) ORDER BY year) AS annual
  FROM annual GROUP BY station_name, parameter
)
SELECT b.station_name, b.parameter, b.first_date, b.last_date,
       CAST(date_diff('day', b.first_date, b.last_date) + 1 AS INTEGER) AS span_days,
       b.n_total, b.n_present, b.n_total - b.n_present AS n_missing,
       ((((CAST(b.n_total - b.n_present AS BIGINT) * 1000) // (b.n_total)) + CASE WHEN 2 * ((CAST(b.n_total - b.n_present AS BIGINT) * 1000) % (b.n_total)) > (b.n_total) OR (2 * ((CAST(b.n_total - b.n_present AS BIGINT) * 1000) % (b.n_total)) = (b.n_total) AND ((CAST(b.n_total - b.n_present AS BIGINT) * 1000) // (b.n_total)) % 2 = 1) THEN 1 ELSE 0 END) / 10.0) AS pct_miss,
       b.first_obs, b.last_obs, b.v_min, b.v_max, b.v_mean, b.v_sd,
       lo.obs_date AS date_min, hi.obs_date AS date_max,
       COALESCE(r.n_rows, 0) AS run_length,
       r.run_start, r.run_end,
       CASE WHEN ((((CAST(b.n_total - b.n_present AS BIGINT) * 1000) // (b.n_total)) + CASE WHEN 2 * ((CAST(b.n_total - b.n_present AS BIGINT) * 1000) % (b.n_total)) > (b.n_total) OR (2 * ((CAST(b.n_total - b.n_present AS BIGINT) * 1000) % (b.n_total)) = (b.n_total) AND ((CAST(b.n_total - b.n_present AS BIGINT) * 1000) // (b.n_total)) % 2 = 1) THEN 1 ELSE 0 END) / 10.0) < 10 THEN 'success'
            WHEN ((((CAST(b.n_total - b.n_present AS BIGINT) * 1000) // (b.n_total)) + CASE WHEN 2 * ((CAST(b.n_total - b.n_present AS BIGINT) * 1000) % (b.n_total)) > (b.n_total) OR (2 * ((CAST(b.n_total - b.n_present AS BIGINT) * 1000) % (b.n_total)) = (b.n_total) AND ((CAST(b.n_total - b.n_present AS BIGINT) * 1000) // (b.n_total)) % 2 = 1) THEN 1 ELSE 0 END) / 10.0) < 20 THEN 'warn' ELSE 'danger' END AS severity,
       a.annual
FROM base b
LEFT JOIN lo ON b.station_name IS NOT DISTINCT FROM lo.station_name AND b.parameter IS NOT DISTINCT FROM lo.parameter AND lo.rk = 1
LEFT JOIN hi ON b.station_name IS NOT DISTINCT FROM hi.station_name AND b.parameter IS NOT DISTINCT FROM hi.parameter AND hi.rk = 1
LEFT JOIN best r ON b.station_name IS NOT DISTINCT FROM r.station_name AND b.parameter IS NOT DISTINCT FROM r.parameter AND r.rk = 1
LEFT JOIN annual_list a ON b.station_name IS NOT DISTINCT FROM a.station_name AND b.parameter IS NOT DISTINCT FROM a.parameter
