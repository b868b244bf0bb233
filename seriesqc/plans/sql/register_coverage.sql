WITH reported AS (
  SELECT DISTINCT gh_id, CAST(try_strptime(concat_ws('-', year, month, day), '%Y-%m-%d') AS DATE) AS d
  FROM obs_export WHERE value IS NOT NULL AND NOT isnan(value)
),
days AS (SELECT * FROM reported WHERE d IS NOT NULL),
periods AS (
  SELECT g.gh_id, g.name, coalesce(g.opened, (SELECT min(d) FROM days WHERE days.gh_id = g.gh_id)) AS period_start,
         coalesce(g.closed, (SELECT max(d) FROM days)) AS period_end
  FROM station_geography g
),
sized AS (SELECT *, coalesce(greatest(datediff('day', period_start, period_end) + 1, 0), 0) AS n_days FROM periods),
calendar AS (
  SELECT gh_id, CAST(unnest(generate_series(period_start, period_end, INTERVAL 1 DAY)) AS DATE) AS d
  FROM sized WHERE n_days > 0
),
silent AS (
  SELECT c.gh_id, c.d, datediff('day', DATE '1900-01-01', c.d) - row_number() OVER (PARTITION BY c.gh_id ORDER BY c.d) AS run
  FROM calendar c ANTI JOIN days USING (gh_id, d)
),
runs AS (SELECT gh_id, count(*) AS n, min(d) AS s, max(d) AS e FROM silent GROUP BY gh_id, run),
longest AS (SELECT *, row_number() OVER (PARTITION BY gh_id ORDER BY n DESC, s) AS place FROM runs),
counts AS (
  SELECT p.gh_id, count(*) FILTER (WHERE n_days > 0 AND d BETWEEN period_start AND period_end) AS inside, count(d) AS everything
  FROM sized p LEFT JOIN days ON days.gh_id = p.gh_id GROUP BY p.gh_id
)
SELECT p.gh_id, p.name, p.period_start, p.period_end, CAST(p.n_days AS INTEGER) AS n_days, CAST(c.inside AS INTEGER) AS n_reported,
       CAST(c.everything - c.inside AS INTEGER) AS n_outside,
       CASE WHEN p.n_days > 0 THEN (p.n_days - c.inside) / p.n_days END AS missing_rate,
       CAST(coalesce(l.n, 0) AS INTEGER) AS longest_silence, l.s AS silence_start, l.e AS silence_end
FROM sized p JOIN counts c ON c.gh_id = p.gh_id LEFT JOIN longest l ON l.gh_id = p.gh_id AND l.place = 1
