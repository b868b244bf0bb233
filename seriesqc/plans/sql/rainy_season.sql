WITH obs AS (
  SELECT gh_id, el_abbreviation AS parameter, value, loaded_at,
         CAST(try_strptime(concat_ws('-', year, month, day), '%Y-%m-%d') AS DATE) AS obs_date
  FROM obs_export WHERE value IS NOT NULL AND NOT isnan(value)
),
daily AS (
  SELECT gh_id, parameter, obs_date, arg_max(value, (loaded_at, value)) AS value
  FROM obs WHERE obs_date IS NOT NULL GROUP BY ALL
),
rain AS (SELECT gh_id, obs_date, greatest(value, 0) AS amount FROM daily WHERE parameter = 'RR'),
years AS (SELECT DISTINCT gh_id, CAST(year(obs_date) AS INTEGER) AS year FROM rain),
-- Each year twice: missing days without rain, and with 20 mm each.
calendar AS (
  SELECT gh_id, year, missing, CAST(unnest(generate_series(make_date(year, 5, 1), make_date(year, 12, 31), INTERVAL 1 DAY)) AS DATE) AS day
  FROM years, (VALUES (0), (20)) AS m(missing)
),
days AS (
  SELECT c.gh_id, c.year, c.missing, c.day, COALESCE(r.amount, c.missing) AS amount
  FROM calendar c LEFT JOIN rain r ON r.gh_id = c.gh_id AND r.obs_date = c.day
),
spells AS (
  SELECT *, sum(amount) OVER (w ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS three_days,
         max(amount) OVER (w ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) < 1 AS eight_dry,
         max(amount) OVER (w ROWS BETWEEN 1 FOLLOWING AND 20 FOLLOWING) < 1 AS dry_after
  FROM days WINDOW w AS (PARTITION BY gh_id, year, missing ORDER BY day)
),
-- Eight dry days that start 1 to 23 days later lie within the next 30 days.
followed AS (
  SELECT *, bool_or(eight_dry) OVER (PARTITION BY gh_id, year, missing ORDER BY day ROWS BETWEEN 1 FOLLOWING AND 23 FOLLOWING) AS dries
  FROM spells
),
dates AS (
  SELECT gh_id, year, missing,
         min(day) FILTER (WHERE day <= make_date(year, 8, 31) AND amount >= 1 AND round(three_days, 3) >= 20 AND NOT dries) AS onset,
         min(day) FILTER (WHERE day BETWEEN make_date(year, 9, 1) AND make_date(year, 11, 30) AND dry_after) AS season_end
  FROM followed GROUP BY ALL
)
SELECT gh_id, year, max(onset) FILTER (WHERE missing = 20) AS onset_early, max(onset) FILTER (WHERE missing = 0) AS onset_late,
       max(season_end) FILTER (WHERE missing = 0) AS end_early, max(season_end) FILTER (WHERE missing = 20) AS end_late
FROM dates GROUP BY gh_id, year
