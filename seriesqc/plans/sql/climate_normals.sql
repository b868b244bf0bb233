WITH obs AS (
  SELECT gh_id, el_abbreviation AS parameter, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, loaded_at,
         CAST(try_strptime(concat_ws('-', year, month, day), '%Y-%m-%d') AS DATE) AS obs_date
  FROM obs_export
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY gh_id, parameter, obs_date ORDER BY loaded_at DESC, value DESC) AS place
  FROM obs WHERE obs_date BETWEEN DATE '1991-01-01' AND DATE '2020-12-31' AND value IS NOT NULL
),
daily AS (SELECT gh_id, parameter, obs_date, value FROM ranked WHERE place = 1),
series_months AS (
  SELECT gh_id, parameter, date_trunc('month', obs_date) AS first_day, avg(value) AS mean
  FROM daily GROUP BY ALL
),
calendar AS (
  SELECT gh_id, parameter, first_day,
         CAST(unnest(generate_series(first_day, first_day + INTERVAL 1 MONTH - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS obs_date
  FROM series_months
),
missing AS (
  SELECT c.gh_id, c.parameter, c.first_day, c.obs_date,
         dayofmonth(c.obs_date) - row_number() OVER (PARTITION BY c.gh_id, c.parameter, c.first_day ORDER BY c.obs_date) AS run
  FROM calendar c ANTI JOIN daily d USING (gh_id, parameter, obs_date)
),
runs AS (SELECT gh_id, parameter, first_day, run, count(*) AS days FROM missing GROUP BY ALL),
gaps AS (SELECT gh_id, parameter, first_day, sum(days) AS days, max(days) AS longest FROM runs GROUP BY ALL),
judged AS (
  SELECT m.*, coalesce(g.days, 0) < 11 AND coalesce(g.longest, 0) < 5 AS usable
  FROM series_months m LEFT JOIN gaps g USING (gh_id, parameter, first_day)
)
SELECT gh_id, parameter, CAST(month(first_day) AS INTEGER) AS month, CAST(count(*) FILTER (WHERE usable) AS INTEGER) AS n_years,
       CASE WHEN upper(parameter) <> 'DD' THEN avg(mean) FILTER (WHERE usable) END AS normal_value,
       count(*) FILTER (WHERE usable) >= 24 AS is_normal
FROM judged GROUP BY gh_id, parameter, month(first_day)
