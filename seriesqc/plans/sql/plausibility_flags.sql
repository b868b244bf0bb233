WITH obs AS (
  SELECT gh_id, el_abbreviation AS parameter, value, loaded_at,
         CAST(try_strptime(concat_ws('-', year, month, day), '%Y-%m-%d') AS DATE) AS obs_date
  FROM obs_export WHERE value IS NOT NULL AND NOT isnan(value)
),
daily AS (
  SELECT gh_id, parameter, obs_date, arg_max(value, (loaded_at, value)) AS value
  FROM obs WHERE obs_date IS NOT NULL GROUP BY ALL
),
limits(unit, low, high) AS (
  VALUES ('%', 0, 100), ('degrés', 0, 360), ('h', 0, 24), ('mm', 0, NULL), ('m/s', 0, NULL), ('MJ/m²', 0, NULL)
),
ordered(lower, upper) AS (
  VALUES ('TN', 'TM'), ('TN', 'TX'), ('TM', 'TX'), ('UN', 'UM'), ('UN', 'UX'), ('UM', 'UX'), ('FF', 'FXI')
),
crossed AS (
  SELECT a.gh_id, a.obs_date, o.lower, o.upper
  FROM ordered o JOIN daily a ON a.parameter = o.lower
  JOIN daily b ON b.parameter = o.upper AND b.gh_id = a.gh_id AND b.obs_date = a.obs_date AND b.value < a.value
),
-- A run goes on while the day before has the same value.
changes AS (
  SELECT *, (lag(obs_date) OVER w IS DISTINCT FROM obs_date - 1 OR lag(value) OVER w <> value)::INTEGER AS starts
  FROM daily WINDOW w AS (PARTITION BY gh_id, parameter ORDER BY obs_date)
),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY gh_id, parameter ORDER BY obs_date) AS run FROM changes),
long_runs AS (
  SELECT gh_id, parameter, run FROM runs WHERE value <> 0 GROUP BY ALL HAVING count(*) > 7
)
SELECT d.gh_id, d.parameter, d.obs_date, 'range' AS kind, d.value
FROM daily d JOIN parameter_codes c ON c.el_abbreviation = d.parameter JOIN limits l ON l.unit = c.unit
WHERE d.value < l.low OR d.value > l.high
UNION ALL
SELECT d.gh_id, d.parameter, d.obs_date, 'order', d.value
FROM daily d WHERE EXISTS (
  SELECT 1 FROM crossed x WHERE x.gh_id = d.gh_id AND x.obs_date = d.obs_date AND d.parameter IN (x.lower, x.upper))
UNION ALL
SELECT gh_id, parameter, obs_date, 'stuck', value FROM runs SEMI JOIN long_runs USING (gh_id, parameter, run)
