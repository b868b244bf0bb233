WITH obs AS (
  SELECT gh_id, el_abbreviation AS parameter, year, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, loaded_at,
         CAST(try_strptime(concat_ws('-', year, month, day), '%Y-%m-%d') AS DATE) AS d
  FROM obs_export
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY gh_id, parameter, d ORDER BY loaded_at DESC, value DESC) AS place
  FROM obs WHERE d IS NOT NULL AND value IS NOT NULL
),
daily AS (SELECT gh_id, parameter, d, value FROM ranked WHERE place = 1),
calendar AS (
  SELECT gh_id, parameter, CAST(unnest(generate_series(make_date(year, 1, 1), make_date(year, 12, 31), INTERVAL 1 DAY)) AS DATE) AS d
  FROM (SELECT DISTINCT gh_id, parameter, year FROM obs)
),
missing AS (SELECT * FROM calendar ANTI JOIN daily USING (gh_id, parameter, d)),
stations AS (SELECT gh_id, radians(lon) AS lon, radians(lat) AS lat FROM station_geography WHERE lon IS NOT NULL AND lat IS NOT NULL),
covered AS (
  SELECT DISTINCT m.gh_id, m.parameter, v.gh_id AS donor_id
  FROM missing m JOIN daily v ON v.parameter = m.parameter AND v.d = m.d AND v.gh_id <> m.gh_id
),
measured AS (
  SELECT c.*, round(2 * 6371 * asin(least(1, sqrt(sin((b.lat - a.lat) / 2) ** 2
         + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))), 3) AS distance_km
  FROM covered c JOIN stations a ON a.gh_id = c.gh_id JOIN stations b ON b.gh_id = c.donor_id
),
placed AS (SELECT *, row_number() OVER (PARTITION BY gh_id, parameter ORDER BY distance_km, donor_id) AS position FROM measured),
lines AS (
  SELECT n.gh_id, n.parameter, n.donor_id, n.position, round(corr(x.value, y.value), 4) AS correlation,
         regr_slope(x.value, y.value) AS slope, regr_intercept(x.value, y.value) AS intercept
  FROM placed n JOIN daily x ON x.gh_id = n.gh_id AND x.parameter = n.parameter
  JOIN daily y ON y.gh_id = n.donor_id AND y.parameter = n.parameter AND y.d = x.d
  WHERE n.position <= 5 AND upper(n.parameter) <> 'DD'
  GROUP BY ALL HAVING count(*) >= 30 AND count(DISTINCT x.value) > 1 AND count(DISTINCT y.value) > 1
),
limits AS (SELECT gh_id, parameter, min(value) AS low, max(value) AS high FROM daily GROUP BY ALL),
offers AS (
  SELECT m.gh_id, m.parameter, m.d, l.donor_id, l.correlation, greatest(least(l.intercept + l.slope * v.value, r.high), r.low) AS estimate,
         row_number() OVER (PARTITION BY m.gh_id, m.parameter, m.d ORDER BY l.correlation DESC, l.position) AS place
  FROM missing m JOIN lines l USING (gh_id, parameter) JOIN limits r USING (gh_id, parameter)
  JOIN daily v ON v.gh_id = l.donor_id AND v.parameter = m.parameter AND v.d = m.d
)
SELECT m.gh_id, m.parameter, m.d AS obs_date, o.estimate, o.donor_id, o.correlation
FROM missing m LEFT JOIN offers o ON o.gh_id = m.gh_id AND o.parameter = m.parameter AND o.d = m.d AND o.place = 1
